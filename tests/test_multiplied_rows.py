"""Rows that a job multiplies before a join are shuffled, not sent whole to every executor."""

import re

import pytest

from meshlake.operators import contacts, faults, fleet, telemetry
from tests.test_fleet_rules import table
from tests.test_mesh_reports import contact


@pytest.fixture
def stored(spark, tmp_path):
    """Writes rows as a table, since Spark knows the size of files only."""
    def write(name, rows):
        df = table(spark, name, rows)
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{tmp_path}/{name}")
    return write


def joins_on(df, column):
    """The kinds of join that are planned on a column."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return set(re.findall(rf"(\w+Join) [^\n]*\b{column}#", plan))


def test_key_searches_of_several_lengths(spark, stored):
    listed = stored("contacts", [contact(1, 2, "AB12cd"), contact(1, 1, "ab99"), contact(1, 0, None), contact(2, 0, "ab12cd")])
    keys = [(1, "ab12"), (1, "aB"), (1, "ab12cdef"), (1, ""), (1, None), (2, "AB12CD"), (2, "ab9")]
    searches = spark.createDataFrame(keys, "gateway_id long, public_key string")
    found = contacts.contact_by_key_prefix(searches, listed)
    assert {(r.gateway_id, r.public_key): r.position for r in found.collect()} == {
        (1, "ab12"): 2, (1, "aB"): 1, (1, "ab12cdef"): None, (1, ""): 1, (1, None): None, (2, "AB12CD"): 0, (2, "ab9"): None}
    assert joins_on(found, "_p") == {"SortMergeJoin"}


def test_live_report_shuffles_key_prefixes(stored):
    report = telemetry.live_telemetry_report(stored("contacts", [contact(1, 0, "ab12")]), stored("request_attempts", []),
                                             stored("device_responses", []))
    assert joins_on(report, "_p") == {"SortMergeJoin"}


def test_live_report_shuffles_requests_responses_and_contacts(stored):
    report = telemetry.live_telemetry_report(stored("contacts", [contact(1, 0, "ab12")]), stored("request_attempts", []),
                                             stored("device_responses", []))
    for column in ("bucket", "request_id", "response_seq", "_sensor_seq", "position"):
        assert joins_on(report, column) == {"SortMergeJoin"}, column


def test_collected_readings_are_shuffled(stored):
    readings = telemetry.collected_readings(stored("repeaters", []), stored("contacts", []), stored("request_attempts", []),
                                            stored("device_responses", []))
    for column in ("bucket", "request_id", "response_seq", "_sensor_seq"):
        assert joins_on(readings, column) == {"SortMergeJoin"}, column


def test_sent_messages_are_shuffled_with_their_seconds(spark, stored, tmp_path):
    spark.createDataFrame([(1, 1, "73" * 16, 100, "Ann", "hi")], "seq long, gateway_id long, secret_hex string, "
                          "sender_timestamp long, sender_name string, text string").write.parquet(f"{tmp_path}/sent")
    reach = fleet.sent_message_reach(spark.read.parquet(f"{tmp_path}/sent"), stored("message_events", []), stored("channel_slots", []))
    assert joins_on(reach, "sender_timestamp") == {"SortMergeJoin"}


def test_name_searches_shuffle_parts_of_names(stored):
    listed = stored("contacts", [contact(1, 0, "ab12", "Hill repeater")])
    found = contacts.contact_resolve(stored("repeaters", [dict(id="a", gateway_id=1, name="repeater")]), listed)
    assert [(r.outcome, r.position) for r in found.collect()] == [("by_name", 0)]
    assert joins_on(found, "_gram") == {"SortMergeJoin"}


def test_fault_report_shuffles_key_prefixes(stored):
    report = faults.repeater_fault_report(stored("repeaters", []), stored("contacts", [contact(1, 0, "ab12")]),
                                          stored("request_attempts", []), stored("device_responses", []))
    assert joins_on(report, "_p") == {"SortMergeJoin"}


def test_fault_report_shuffles_requests_and_responses(stored):
    report = faults.repeater_fault_report(stored("repeaters", []), stored("contacts", [contact(1, 0, "ab12")]),
                                          stored("request_attempts", []), stored("device_responses", []))
    for column in ("bucket", "request_id", "_sender"):
        assert joins_on(report, column) == {"SortMergeJoin"}, column
