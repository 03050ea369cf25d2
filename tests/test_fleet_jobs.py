"""Fleet reports and the merged history against their reference SQL."""

from datetime import datetime, timedelta, timezone

import pytest

from meshlake.operators import fleet
from meshlake.plans import devices as D
from meshlake.plans import fleet as P
from meshlake.plans import messages as M
from meshlake.plans import registries as R
from meshlake.plans import telemetry as T
from tests.oracle import assert_same

CASES = [
    (P.channel_traffic_daily, P.CHANNEL_TRAFFIC_SQL),
    (P.poll_drain_health, P.POLL_HEALTH_SQL),
    (P.telemetry_gap_report, P.TELEMETRY_GAPS_SQL),
    (P.battery_trend_monthly, P.BATTERY_TREND_SQL),
    (P.repeater_availability_monthly, P.AVAILABILITY_SQL),
    (P.repeater_traffic_daily, P.TRAFFIC_SQL),
    (P.message_reach, P.MESSAGE_REACH_SQL),
    (P.sent_message_reach, P.SENT_REACH_SQL),
    (P.repeater_fault_report, P.FAULTS_SQL),
    (D.node_map, D.NODE_MAP_SQL),
    (R.login_failure_runs, R.LOGIN_FAILURE_RUNS_SQL),
    (M.message_search_index, M.MESSAGE_WORDS_SQL),
    (T.telemetry_history_merge, T.MERGED_TELEMETRY_SQL),
    (M.message_history_merge, M.MERGED_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql, job.__name__)


def test_gap_across_a_month_and_at_the_limit(spark):
    start = datetime(2026, 1, 31, 12, tzinfo=timezone.utc)
    limit = timedelta(seconds=600 * 144)
    times = [start, start + limit, start + 2 * limit + timedelta(seconds=1)]
    rows = spark.createDataFrame([("a", t, "battery_voltage") for t in times * 2],
                                 "repeater_id string, recorded_at timestamp, metric_key string")
    assert [r.gap_intervals for r in fleet.telemetry_gap_report(rows).collect()] == [144]


def test_merging_twice_adds_no_copy(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = M.message_history_merge(spark, sf001, store).count()
    again = M.message_history_merge(spark, sf001, store)
    assert again.count() == first
    assert {r.source for r in again.select("source").distinct().collect()} == {"received", "sent"}
