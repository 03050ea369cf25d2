"""Streams equal their batch forms and survive restarts; plans keep their scale properties."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from meshlake.operators import messages as mo
from meshlake.operators.ingest import message_ingest
from meshlake.plans import messages as M
from meshlake.plans import telemetry as T
from meshlake.sources.tables import read_table
from meshlake.streaming import feed, ingest
from tests.oracle import assert_same, spark_rows


def capture_copy(src: str, tables: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="captures-")
    for t in tables:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder


def test_message_stream_restart_adds_nothing(spark, sf001):
    folder = capture_copy(sf001, ["message_events"])
    work = tempfile.mkdtemp(prefix="stream-")
    for _ in range(2):
        ingest.start_message_ingest(spark, folder, sf001, f"{work}/store", f"{work}/ckpt",
                                    interval=None).awaitTermination()
    stored = ingest.read_ingested_messages(spark, f"{work}/store")
    raw = spark.read.parquet(f"{work}/store")
    assert raw.count() == raw.select("seq").distinct().count()
    batch = message_ingest(read_table(spark, sf001, "message_events"), read_table(spark, sf001, "channel_slots"),
                           read_table(spark, sf001, "contacts"))
    assert spark_rows(stored) == spark_rows(batch)


def test_telemetry_stream_equals_batch(spark, sf001):
    from meshlake.streaming.ingest import telemetry_ingest_stream
    assert spark_rows(telemetry_ingest_stream(spark, sf001)) == spark_rows(T.telemetry_collect(spark, sf001))


def test_feed_stream_one_event_per_row(spark, sf001, duck001):
    out = feed.message_feed_stream(spark, sf001)
    assert_same(out, duck001, M.PUBLISHED_FEED_SQL, "feed stream")
    assert out.count() == read_table(spark, sf001, "messages").count()
    assert out.select("seq").distinct().count() == out.count()


def test_debounce_stream_matches_sql(spark, sf001, duck001):
    assert_same(feed.feed_debounce_stream(spark, sf001), duck001, feed.FEED_BURSTS_SQL, "bursts")


def test_series_matches_sql(spark, sf001, duck001, odd, duck_odd):
    assert_same(T.telemetry_series(spark, sf001), duck001, T.SERIES_POINTS_SQL, "series")
    assert_same(T.telemetry_series(spark, odd), duck_odd, T.SERIES_POINTS_SQL, "series odd")


def test_debounce_stream_equals_batch(spark, sf001):
    stream = feed.feed_debounce_stream(spark, sf001)
    batch = feed.debounce_batch(read_table(spark, sf001, "messages"))
    assert spark_rows(stream) == spark_rows(batch)
    assert stream.filter(F.col("position") >= 100).count() == 0


def test_dedup_is_idempotent_and_partition_independent(spark, sf001):
    msgs = read_table(spark, sf001, "messages")
    once = mo.messages_dedup(msgs)
    assert spark_rows(mo.messages_dedup(once)) == spark_rows(once)
    assert spark_rows(mo.messages_dedup(msgs.repartition(3, "text"))) == spark_rows(once)


def test_pages_tile_the_history(spark, sf001):
    msgs = read_table(spark, sf001, "messages")
    full = [tuple(r) for r in mo.messages_since(msgs, 7, "Public", since=__import__("datetime").datetime(2000, 1, 1),
                                                order="desc").orderBy("rank").collect()]
    tiles = []
    for offset in range(0, len(full) + 1, 250):
        tiles += [tuple(r) for r in mo.messages_page(msgs, 7, "Public", offset, 250, "desc").orderBy("rank").collect()]
    assert tiles == full


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_or_python(spark, sf001):
    jobs = [M.messages_dedup, M.message_channel_summary, T.response_correlate, T.request_response_latency]
    for job in jobs:
        text = plan_text(job(spark, sf001))
        for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
            assert bad not in text, (job.__name__, bad)


def test_history_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = mo.messages_page(read_table(spark, sf001, "messages"), 7, "Public", 0, 100, "desc")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(gateway_id), EqualTo(gateway_id,7)" in text
    assert "ReadSchema: struct<seq:bigint,gateway_id:bigint,received_at:timestamp,msg_type:string" in text
    assert "WindowGroupLimit" in text or "TakeOrderedAndProject" in text


def test_stream_over_several_files_with_restart_equals_batch(spark, sf001):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(sf001, "message_events.parquet"))
    polls = sorted(set(table.column("poll_id").to_pylist()))
    cuts = [polls[len(polls) * i // 4] for i in range(4)] + [polls[-1] + 1]
    folder = tempfile.mkdtemp(prefix="captures-")
    parts = []
    for i in range(4):
        mask = pc.and_(pc.greater_equal(table.column("poll_id"), cuts[i]), pc.less(table.column("poll_id"), cuts[i + 1]))
        parts.append(table.filter(mask))
    work = tempfile.mkdtemp(prefix="stream-")
    for i in range(2):
        pq.write_table(parts[i], os.path.join(folder, f"message_events-{i}.parquet"))
    ingest.start_message_ingest(spark, folder, sf001, f"{work}/store", f"{work}/ckpt", interval=None,
                                max_files=1).awaitTermination()
    for i in range(2, 4):
        pq.write_table(parts[i], os.path.join(folder, f"message_events-{i}.parquet"))
    ingest.start_message_ingest(spark, folder, sf001, f"{work}/store", f"{work}/ckpt", interval=None,
                                max_files=1).awaitTermination()
    loads = {r.load_id for r in spark.read.parquet(f"{work}/store").select("load_id").distinct().collect()}
    assert len(loads) == 4
    stored = ingest.read_ingested_messages(spark, f"{work}/store")
    batch = message_ingest(read_table(spark, sf001, "message_events"), read_table(spark, sf001, "channel_slots"),
                           read_table(spark, sf001, "contacts"))
    assert spark_rows(stored) == spark_rows(batch)


def test_telemetry_history_pushes_keys_and_time_bounds(spark, sf001):
    from meshlake.operators import telemetry as tm
    telemetry = read_table(spark, sf001, "repeater_telemetry")
    ids = telemetry.select("repeater_id").limit(1)
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        scan = plan_text(tm.history_rows(telemetry, ids, ["battery_voltage", "temperature_c"], T.HISTORY_START,
                                         T.HISTORY_END))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "In(metric_key, [battery_voltage,temperature_c])" in scan
    assert "GreaterThanOrEqual(recorded_at" in scan and "LessThanOrEqual(recorded_at" in scan


def test_current_versions_limit_before_the_shuffle(spark, sf001):
    from meshlake.operators.registry import repeaters_current
    text = plan_text(repeaters_current(read_table(spark, sf001, "repeaters")))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text[partial:] and text.index("Exchange") < text.rindex("Partial")


def test_history_bursts_match_sql(spark, sf001, duck001, odd, duck_odd):
    assert_same(feed.debounce_history(read_table(spark, sf001, "messages")), duck001, feed.FEED_BURSTS_SQL, "bursts")
    assert_same(feed.debounce_history(read_table(spark, odd, "messages")), duck_odd, feed.FEED_BURSTS_SQL, "odd")
