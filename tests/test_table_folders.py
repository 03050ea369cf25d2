"""Streams read tables that Spark wrote as folders of several files; stores keep every producer."""

import pytest
from pyspark.sql import functions as F

from meshlake.plans import telemetry as tp
from meshlake.sources.tables import SCHEMAS, message_append
from meshlake.streaming import feed, ingest
from tests.oracle import data_dir

TABLES = ["message_events", "messages", "channel_slots", "contacts", "repeaters", "request_attempts", "device_responses"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for table in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("run", [
    ingest.message_ingest_stream, ingest.telemetry_ingest_stream, feed.message_feed_stream, feed.feed_debounce_stream])
def test_stream_over_folder_equals_single_file(spark, folders, run):
    one, several = run(spark, data_dir("sf0.001")), run(spark, folders)
    assert one.count() > 0
    assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()


def test_producers_share_a_store(spark, tmp_path):
    rows = spark.read.schema(SCHEMAS["messages"]).parquet(f"{data_dir('sf0.001')}/messages.parquet").limit(40).cache()
    store = str(tmp_path / "store")
    for load in ("received-a-0000000000", "received-a-0000000001", "received-b", "sent-a"):
        message_append(rows, store, load)
    assert ingest.read_ingested_messages(spark, store).count() == 2 * rows.count()


def test_history_ends_at_reference_time_and_takes_a_repeater(spark):
    root = data_dir("sf0.01")
    early = F.to_timestamp(F.lit("2025-12-10"))
    as_of = spark.range(1).select(early.alias("t")).first().t
    assert tp.telemetry_history(spark, root, as_of=as_of).where(F.col("recorded_at") > early).isEmpty()
    rows = spark.read.parquet(f"{root}/repeater_telemetry.parquet")
    some = rows.where("metric_key = 'battery_voltage' and recorded_at between '2025-12-05' and '2026-01-10'").first()
    found = tp.telemetry_history(spark, root, repeater_id=some.repeater_id)
    assert some.seq in {r.seq for r in found.collect()}


def test_response_matching_reads_no_payload(spark):
    root = data_dir("sf0.001")
    plan = tp.response_correlate(spark, root)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "received_at" in line]
    assert scans and not any("status" in line or "lpp" in line for line in scans)
