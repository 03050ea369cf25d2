"""The feed's sessions as a stream: bursts of open sessions, restarts, late rows; rows are made up."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from meshlake.sources.tables import SCHEMAS
from meshlake.streaming import feed

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def deliver(spark, folder, name, rows):
    fields = [f.name for f in SCHEMAS["messages"].fields]
    data = [tuple({"seq": seq, "gateway_id": g, "received_at": T0 + timedelta(seconds=s)}.get(f) for f in fields)
            for seq, g, s in rows]
    spark.createDataFrame(data, SCHEMAS["messages"]).coalesce(1).write.parquet(f"{folder}/messages-{name}.parquet")


def run(spark, folder):
    feed.start_feed_debounce(spark, folder, f"{folder}/sink", f"{folder}/checkpoint", "2 seconds").awaitTermination()
    return spark.read.parquet(f"{folder}/sink")


def test_long_session_comes_out_while_open_and_across_restarts(spark, tmp_path):
    folder = str(tmp_path)
    # One session of 3,000 rows, half a second apart, in three deliveries; its rows arrive in any order.
    for k in range(3):
        deliver(spark, folder, k, [(i, 7, i / 2) for i in sorted(range(1000 * k, 1000 * k + 1000), key=lambda i: i * 7 % 1000)])
        out = run(spark, folder)
        done = out.count()
        assert 1000 * k + 990 <= done < 1000 * k + 1000
    held = spark.read.format("statestore").load(f"{folder}/checkpoint").select("value.groupState.*").first()
    assert len(held.times) < 10 and held.rows == done
    found = out.unionByName(feed.waiting_bursts(spark, f"{folder}/checkpoint")).orderBy("seq").collect()
    start = T0.replace(tzinfo=None)
    assert [(r.seq, r.burst_no, r.position) for r in found] == [(i, i // 100, i % 100) for i in range(3000)]
    assert all(r.session_start == start and r.burst_start == start + timedelta(seconds=50 * r.burst_no) for r in found)


def test_late_rows_are_missing_not_wrong(spark, tmp_path):
    folder = str(tmp_path)
    deliver(spark, folder, "a", [(1, 1, 0), (2, 1, 1), (3, 1, 2.001), (4, 2, 100)])
    run(spark, folder)
    deliver(spark, folder, "b", [(5, 1, 1.5), (6, 1, 100), (7, 2, 101), (8, 2, 102.5)])
    out = run(spark, folder).unionByName(feed.waiting_bursts(spark, f"{folder}/checkpoint"))
    since = F.unix_micros("session_start") - F.unix_micros(F.lit(T0))
    found = {r.seq: (r.gateway_id, r.s / 1e6, r.position) for r in out.withColumn("s", since).collect()}
    assert found == {1: (1, 0, 0), 2: (1, 0, 1), 3: (1, 2.001, 0), 4: (2, 100, 0), 6: (1, 100, 0), 7: (2, 100, 1), 8: (2, 102.5, 0)}
    assert out.count() == len(found)
