"""Monthly stores: replays replace their own load, empty batches write nothing, rewrites keep results."""

import os
import tempfile

from pyspark.sql import functions as F

from meshlake.operators import messages as mo
from meshlake.plans import messages as M
from meshlake.sources.tables import (MESSAGE_COLUMNS, message_append, read_message_store, read_table,
                                     telemetry_append)
from tests.oracle import spark_rows


def test_replayed_load_replaces_itself(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-") + "/messages"
    rows = read_table(spark, sf001, "messages")
    message_append(rows, store, "load-a")
    message_append(rows, store, "load-a")
    message_append(rows.limit(10), store, "load-b")
    stored = read_message_store(spark, store)
    assert stored.filter(F.col("load_id") == "load-a").count() == rows.count()
    assert stored.filter(F.col("load_id") == "load-b").count() == 10
    months = {r.ym for r in stored.select("ym").distinct().collect()}
    assert months == {r.ym for r in rows.select((F.year("received_at") * 100 + F.month("received_at"))
                                                 .alias("ym")).distinct().collect()}


def test_empty_batch_writes_nothing(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-") + "/messages"
    message_append(read_table(spark, sf001, "messages").limit(0), store, "empty")
    assert not os.path.exists(store) or not any(n.startswith("ym=") for n in os.listdir(store))
    telemetry = tempfile.mkdtemp(prefix="store-") + "/telemetry"
    telemetry_append(read_table(spark, sf001, "repeater_telemetry").limit(0), telemetry, "empty")
    assert not os.path.exists(telemetry) or not any(n.startswith("ym=") for n in os.listdir(telemetry))


def test_compaction_keeps_every_history_answer(spark, sf001):
    compacted = M.messages_compact(spark, sf001)
    original = read_table(spark, sf001, "messages")
    assert spark_rows(mo.messages_dedup(compacted)) == spark_rows(mo.messages_dedup(original))
    assert spark_rows(mo.messages_page(compacted, 7, "Public", 0, 100, "desc")) == \
        spark_rows(mo.messages_page(original, 7, "Public", 0, 100, "desc"))
    assert spark_rows(mo.message_channel_summary(mo.messages_dedup(compacted)).drop("copies")) == \
        spark_rows(mo.message_channel_summary(original).drop("copies"))


def test_store_history_reads_prune_months(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-") + "/messages"
    message_append(read_table(spark, sf001, "messages"), store, "load-a")
    stored = read_message_store(spark, store)
    df = mo.channel_history(stored.select(*MESSAGE_COLUMNS, "ym"), 7, "Public", M.HISTORY_SINCE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ym" in plan and "(ym#" in plan and ">= 202601)" in plan
    assert "EqualTo(gateway_id,7)" in plan


def test_status_json_keeps_null_fields(spark, odd):
    import glob
    import json

    from meshlake.plans import telemetry as T
    back = T.status_json_export(spark, odd)
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    folder = sorted(glob.glob(os.path.join(shared, "status-json-*")), key=os.path.getmtime)[-1]
    docs = [json.loads(line) for path in glob.glob(os.path.join(folder, "part-*")) for line in open(path)]
    assert len(docs) == back.count()
    assert all(set(d) == {"seq", "battery", "uptime", "radio", "packets", "airtime", "pubkey_prefix"} for d in docs)
    assert any(d["pubkey_prefix"] is None for d in docs)
    assert sorted(d["seq"] for d in docs) == sorted(r.seq for r in back.collect())


def test_telemetry_store_history_prunes_months(spark, sf001):
    from meshlake.operators import telemetry as tm
    from meshlake.plans import telemetry as T
    from meshlake.sources.tables import read_telemetry_store

    store = tempfile.mkdtemp(prefix="store-") + "/telemetry"
    rows = read_table(spark, sf001, "repeater_telemetry")
    telemetry_append(rows.drop("seq"), store, "load-a")
    stored = read_telemetry_store(spark, store).withColumn("seq", F.lit(0).cast("long"))
    ids = stored.select("repeater_id").limit(1)
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = tm.history_rows(stored, ids, ["battery_voltage"], T.HISTORY_START, T.HISTORY_END)
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "PartitionFilters: [isnotnull(ym" in text and ">= 202512)" in text and "<= 202601)" in text
