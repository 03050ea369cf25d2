"""Telemetry jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from meshlake.plans import telemetry as T
from tests.oracle import assert_same

CASES = [
    (T.response_correlate, T.CORRELATED_REQUESTS_SQL),
    (T.battery_level, T.BATTERY_LEVELS_SQL),
    (T.uptime_parts, T.UPTIME_PARTS_SQL),
    (T.telemetry_latest_values, T.LATEST_METRIC_VALUES_SQL),
    (T.telemetry_hourly_rollup, T.HOURLY_ROLLUP_SQL),
    (T.repeater_silence_report, T.SILENT_REPEATERS_SQL),
    (T.telemetry_history, T.BUSIEST_REPEATER_HISTORY_SQL),
    (T.telemetry_conform, T.TELEMETRY_CONFORM_SQL),
    (T.request_response_latency, T.LATENCY_BY_GATEWAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql, job.__name__)


DERIVED = [
    (T.sensor_extract, T.SENSOR_READINGS_SQL),
    (T.status_report, T.STATUS_REPORTS_SQL),
    (T.status_json_export, T.STATUS_REPORTS_SQL),
    (T.telemetry_collect, T.COLLECTED_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", DERIVED, ids=[c[0].__name__ for c in DERIVED])
def test_derived_metrics_match_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql, job.__name__)


@pytest.mark.parametrize("job,sql", DERIVED, ids=[c[0].__name__ for c in DERIVED])
def test_derived_metrics_match_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql, job.__name__)
