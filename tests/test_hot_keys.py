"""Groups far larger than the rest: results stay exact when one key holds most rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from meshlake.operators import ingest, messages as mo
from meshlake.operators.ordering import with_rank
from meshlake.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def hot_poll_events(spark, hot=6000, cold_polls=40):
    # Made-up radio events for the test: one poll far larger than the others.
    rows = []
    seq = 0
    for i in range(hot):
        kind = "NO_MORE_MSGS" if i == 4500 else ("CHANNEL_MSG_RECV" if i % 3 else "CONTACT_MSG_RECV")
        rows.append((seq, 7, 1, T0, kind, 0, "abc", 0, 0, 0.0, f"n: {i}", 0, ""))
        seq += 1
    for p in range(cold_polls):
        for i in range(5):
            rows.append((seq, 1, 100 + p, T0, "CHANNEL_MSG_RECV", 0, None, 0, 0, 0.0, "x", 0, ""))
            seq += 1
    return spark.createDataFrame(rows, SCHEMAS["message_events"]).repartition(16)


def test_positions_in_a_poll_spread_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(ingest, "POLL_SLICE", 1000)
    events = hot_poll_events(spark)
    routed = ingest.event_route(events)
    hot = routed.filter(F.col("poll_id") == 1)
    got = {r.seq: (r.position, r.route, r.deferred) for r in hot.collect()}
    assert len(got) == 6000
    for seq, (position, route, deferred) in got.items():
        assert position == seq + 1
        assert deferred == (position > 200)
        assert (route == "after_stop") == (seq >= 4500)
    cold = routed.filter(F.col("poll_id") >= 100).groupBy("poll_id").agg(F.collect_set("position").alias("p"))
    assert all(sorted(r.p) == [1, 2, 3, 4, 5] for r in cold.collect())


def test_rank_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 20000).withColumn("k", (F.col("id") * 7919) % 20000).repartition(13)
    ranked = with_rank(df, [F.col("k").asc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 20001))
    assert all(r["rank"] == r.k + 1 for r in ranked)


def test_hot_identity_dedup_keeps_latest_copy(spark):
    rows = [(i, 7, datetime(2026, 1, 1 + i % 28, tzinfo=timezone.utc), "CHAN", 0, "Public", 5, "", f"s{i % 3}",
             i % 4, 0.0, "same text", 0, "") for i in range(5000)]
    rows.append((9999, 7, datetime(2026, 1, 28, tzinfo=timezone.utc), "CHAN", 0, "Public", 5, "", "last", 0, 0.0,
                 "same text", 0, ""))
    df = spark.createDataFrame(rows, SCHEMAS["messages"]).repartition(16)
    winners = mo.messages_dedup(df).collect()
    assert [r.seq for r in winners] == [9999]


def test_history_bursts_of_one_busy_gateway(spark):
    from datetime import timedelta

    from meshlake.streaming import feed
    # Made-up feed rows for the test: one gateway with long sessions, others sparse.
    rows = []
    for i in range(3000):
        gap = timedelta(seconds=5) if i % 700 == 0 else timedelta(milliseconds=300)
        rows.append((i, 7, gap))
    stamps, t = [], T0
    for seq, gw, gap in rows:
        t = t + gap
        stamps.append((seq, gw, t))
    stamps += [(10000 + k, 1, T0 + timedelta(seconds=3 * k)) for k in range(50)]
    df = spark.createDataFrame(stamps, "seq long, gateway_id long, received_at timestamp").repartition(12)
    got = {r.seq: r for r in feed.debounce_history(df).collect()}
    want = {r.seq: r for r in feed.debounce_batch(df).collect()}
    assert got.keys() == want.keys()
    assert all(tuple(got[k]) == tuple(want[k]) for k in got)
    assert max(r.burst_no for r in got.values()) >= 6
