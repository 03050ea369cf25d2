"""Approximate queries within their error bounds; feed events round-trip as JSON."""

import json
import math

from meshlake.operators.messages import approx_distinct_senders
from meshlake.plans import messages as M
from meshlake.plans import telemetry as T
from meshlake.sources.tables import read_table

EXACT_SENDERS_SQL = """
WITH w AS (SELECT * FROM messages QUALIFY row_number() OVER (
             PARTITION BY gateway_id, msg_type, channel_idx, sender_timestamp, sender_pubkey_prefix, text
             ORDER BY received_at DESC, seq DESC) = 1)
SELECT gateway_id, channel_name, year(received_at) * 100 + month(received_at) AS ym,
       count(DISTINCT CASE WHEN msg_type = 'PRIV' AND sender_pubkey_prefix <> '' THEN 'k:' || sender_pubkey_prefix
                           WHEN msg_type <> 'PRIV' AND sender_name <> '' THEN 'n:' || sender_name END) AS n
FROM w GROUP BY 1, 2, 3
"""


def test_few_senders_are_counted_exactly(spark):
    # A sketch of few senders is small and lists them.
    rows = spark.range(200_000).selectExpr(
        "id AS seq", "id % 100 AS gateway_id", "timestamp '2026-01-01' AS received_at", "'CHAN' AS msg_type", "0 AS channel_idx",
        "'c' AS channel_name", "id AS sender_timestamp", "'' AS sender_pubkey_prefix", "'hi' AS text",
        "concat('node ', (id DIV 100) % (10 * (id % 100) + 1)) AS sender_name")
    found = {r.gateway_id: r.senders for r in approx_distinct_senders(rows).collect()}
    assert found == {g: 10 * g + 1 for g in range(100)}


def test_approx_distinct_senders_within_bound(spark, sf001, duck001):
    got = {(r.gateway_id, r.channel_name, r.ym): r.senders for r in M.approx_distinct_senders(spark, sf001).collect()}
    want = {(g, c, ym): n for g, c, ym, n in duck001.execute(EXACT_SENDERS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n), (k, got[k], n)


def test_battery_percentiles_within_rank_bound(spark, sf001, duck001):
    values = {}
    for rid, v in duck001.execute("SELECT repeater_id, metric_value FROM repeater_telemetry "
                                  "WHERE metric_key = 'battery_voltage' AND NOT isnan(metric_value)").fetchall():
        if not math.isnan(v):
            values.setdefault(rid, []).append(v)
    rows = T.battery_percentile_approx(spark, sf001).collect()
    assert {r.repeater_id for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.repeater_id])
        n = len(vs)
        assert r.n == n
        for q, got in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert got in vs
            lo, hi = vs.index(got) + 1, n - vs[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.repeater_id, q, got)


def test_feed_events_parse_back_to_the_row(spark, sf001):
    events = {r.seq: json.loads(r.event) for r in M.feed_event(spark, sf001).collect()}
    rows = read_table(spark, sf001, "messages").collect()
    assert len(events) == len(rows)
    for row in rows:
        e = events[row.seq]
        assert e["type"] == "new_message"
        d = e["data"]
        assert set(d) == {"msg_type", "channel_idx", "channel_name", "sender_name", "text", "sender_timestamp", "snr",
                          "received_at"}
        assert (d["msg_type"], d["channel_idx"], d["channel_name"], d["sender_name"], d["text"]) == \
            (row.msg_type, row.channel_idx, row.channel_name, row.sender_name, row.text)
        assert d["sender_timestamp"] == row.sender_timestamp
        assert d["snr"] == row.snr
        stamp = row.received_at.isoformat() + "+00:00"
        assert d["received_at"] == stamp
