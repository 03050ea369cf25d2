"""Fleet reports over a folder of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meshlake.operators import faults, fleet
from meshlake.plans.messages import (LATEST_MESSAGE_COPIES_SQL, LISTED_CHANNELS_SQL, OUTBOUND_RECORDS_SQL, outbound_rows,
                                     sql_strip)
from meshlake.plans.registries import CURRENT_REPEATERS_SQL
from meshlake.plans.telemetry import CORRELATED_REQUESTS_SQL
from meshlake.session import use_utc
from meshlake.sources.tables import read_table


def channel_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Messages and senders of every channel per day."""
    return fleet.channel_traffic_daily(read_table(use_utc(spark), root, "messages"))


def poll_drain_health(spark: SparkSession, root: str) -> DataFrame:
    """Capped, failed and late polls of every gateway per day."""
    return fleet.poll_drain_health(read_table(use_utc(spark), root, "message_events"))


def telemetry_gap_report(spark: SparkSession, root: str, intervals: int = fleet.GAP_INTERVALS) -> DataFrame:
    """Long stretches without a battery reading, for every repeater."""
    return fleet.telemetry_gap_report(read_table(use_utc(spark), root, "repeater_telemetry"), intervals)


def battery_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Battery trend and days left of every repeater per month."""
    return fleet.battery_trend_monthly(read_table(use_utc(spark), root, "repeater_telemetry"))


AVAILABILITY_AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def repeater_availability_monthly(spark: SparkSession, root: str, as_of: datetime = AVAILABILITY_AS_OF) -> DataFrame:
    """Share of the due collections that every repeater answered per month."""
    return fleet.repeater_availability_monthly(read_table(use_utc(spark), root, "repeaters"),
                                               read_table(spark, root, "repeater_telemetry"), as_of)


def repeater_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Packets, airtime and restarts of every repeater per day."""
    return fleet.repeater_traffic_daily(read_table(use_utc(spark), root, "device_responses"))


def message_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many gateways heard each channel message, and which heard it first."""
    return fleet.message_reach(read_table(use_utc(spark), root, "message_events"), read_table(spark, root, "channel_slots"))


def sent_message_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many other gateways heard each message sent from the dashboard."""
    slots = read_table(use_utc(spark), root, "channel_slots")
    sent = outbound_rows(read_table(spark, root, "outbound_sends"), slots).filter("outcome = 'stored'")
    return fleet.sent_message_reach(sent, read_table(spark, root, "message_events"), slots)


def repeater_fault_report(spark: SparkSession, root: str) -> DataFrame:
    """Why each monitored repeater delivers no data at present, and since when."""
    return faults.repeater_fault_report(*(read_table(use_utc(spark), root, table) for table in (
        "repeaters", "contacts", "request_attempts", "device_responses")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names, UTC session).

CHANNEL_TRAFFIC_SQL = f"""
SELECT gateway_id, channel_name, CAST(date_trunc('day', received_at) AS DATE) AS day, count(*) AS messages,
       count(DISTINCT nullif(sender_name, '')) AS senders
FROM ({LATEST_MESSAGE_COPIES_SQL}) WHERE channel_name <> '' GROUP BY 1, 2, 3
"""

POLL_HEALTH_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) seq, gateway_id, poll_id, type, received_at FROM message_events),
n AS (SELECT *, row_number() OVER (PARTITION BY gateway_id, poll_id ORDER BY seq) AS i FROM e),
p AS (SELECT gateway_id, poll_id, min(received_at) AS polled_at, min(seq) AS first_seq, count(*) AS events,
             arg_min(type, seq) FILTER (WHERE i <= 200 AND type IN ('NO_MORE_MSGS', 'ERROR')) AS marker
      FROM n GROUP BY 1, 2),
l AS (SELECT *, lag(polled_at) OVER (PARTITION BY gateway_id ORDER BY first_seq) AS previous FROM p)
SELECT gateway_id, CAST(date_trunc('day', polled_at) AS DATE) AS day, count(*) AS polls,
       count(*) FILTER (WHERE events >= 200 AND marker IS NULL) AS capped,
       count(*) FILTER (WHERE marker = 'ERROR') AS errored, count(*) FILTER (WHERE polled_at < previous) AS late
FROM l GROUP BY 1, 2
"""

TELEMETRY_GAPS_SQL = """
WITH t AS (SELECT DISTINCT repeater_id, recorded_at FROM repeater_telemetry WHERE metric_key = 'battery_voltage'),
g AS (SELECT repeater_id, lag(recorded_at) OVER (PARTITION BY repeater_id ORDER BY recorded_at) AS gap_start,
             recorded_at AS gap_end FROM t)
SELECT repeater_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 600000000 AS gap_intervals
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
"""

BATTERY_TREND_SQL = """
WITH r AS (SELECT DISTINCT repeater_id, recorded_at, metric_value AS v, date_trunc('month', recorded_at) AS m
           FROM repeater_telemetry
           WHERE metric_key = 'battery_voltage' AND isfinite(metric_value) AND metric_value > 0),
x AS (SELECT *, (epoch_us(recorded_at) - epoch_us(m)) / 86400000000.0 AS d FROM r),
l AS (SELECT repeater_id, m, count(*) AS readings, max(recorded_at) AS last_at,
             CASE WHEN min(d) < max(d) THEN covar_pop(v, d) / var_pop(d) END AS slope,
             max(d) - avg(d) AS ahead, avg(v) AS mean FROM x GROUP BY 1, 2)
SELECT repeater_id, CAST(m AS DATE) AS month, readings, last_at, round(slope, 6) AS volts_per_day,
       CASE WHEN round(slope, 6) < -0.001 THEN greatest((mean + slope * ahead - 3.2) / -slope, 0) END AS days_left
FROM l
"""

AVAILABILITY_SQL = """
WITH v AS (SELECT * FROM repeaters WHERE created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY seq DESC) = 1),
h AS (SELECT id, enabled, created_at AS a, coalesce(lead(created_at) OVER (PARTITION BY id ORDER BY created_at),
                                                    TIMESTAMPTZ '2026-03-01 00:00:00+00') AS b FROM v),
e AS (SELECT id, a, b, unnest(generate_series(date_trunc('month', a), b, INTERVAL 1 MONTH)) AS m FROM h WHERE enabled),
t AS (SELECT id, m, greatest(a, m) AS a, least(b, m + INTERVAL 1 MONTH) AS b FROM e WHERE m < b),
r AS (SELECT DISTINCT repeater_id AS id, recorded_at FROM repeater_telemetry WHERE metric_key = 'battery_voltage'),
n AS (SELECT t.id, t.m, count(*) AS n FROM t JOIN r ON r.id = t.id AND r.recorded_at >= t.a AND r.recorded_at < t.b
      GROUP BY 1, 2),
s AS (SELECT id, m, CAST(sum(epoch_us(b) - epoch_us(a)) // 1000000 AS BIGINT) AS secs FROM t GROUP BY 1, 2)
SELECT s.id, CAST(s.m AS DATE) AS month, secs AS enabled_seconds, coalesce(n, 0) AS readings,
       CASE WHEN secs > 0 THEN coalesce(n, 0) * 600.0 / secs END AS availability
FROM s LEFT JOIN n ON n.id = s.id AND n.m = s.m
"""


def _grown(counter: str) -> str:
    """A common table with the increases of one counter per repeater and day."""
    return f"""{counter}_i AS (
  SELECT p, received_at, up, status.{counter} AS c, lag(status.{counter}) OVER w AS c0,
         epoch_us(received_at) - lag(epoch_us(received_at)) OVER w AS passed
  FROM s WHERE status.{counter} IS NOT NULL WINDOW w AS (PARTITION BY p ORDER BY received_at, seq)),
{counter}_d AS (
  SELECT p, CAST(received_at AS DATE) AS day,
         sum(CASE WHEN c0 IS NULL THEN 0 WHEN c < c0 OR coalesce(up * 1000000 < passed, false) THEN c ELSE c - c0 END)
           AS n FROM {counter}_i GROUP BY 1, 2)"""


TRAFFIC_SQL = f"""
WITH s AS (SELECT DISTINCT ON (seq) seq, received_at, lower(pubkey_prefix) AS p, status.uptime AS up, status
           FROM device_responses WHERE kind = 'STATUS' AND pubkey_prefix <> ''),
r AS (SELECT p, received_at, up, epoch_us(received_at)
               - lag(epoch_us(received_at)) OVER (PARTITION BY p ORDER BY received_at, seq) AS passed FROM s),
d AS (SELECT p, CAST(received_at AS DATE) AS day, count(*) AS responses,
             count(*) FILTER (WHERE up * 1000000 < passed) AS restarts FROM r GROUP BY 1, 2),
{", ".join(_grown(c) for c in fleet.COUNTERS)}
SELECT d.p AS pubkey_prefix, d.day, responses, restarts,
       {", ".join(f"CAST(coalesce({c}_d.n, 0) AS BIGINT) AS {name}" for c, name in fleet.COUNTERS.items())}
FROM d {" ".join(f"LEFT JOIN {c}_d ON {c}_d.p = d.p AND {c}_d.day = d.day" for c in fleet.COUNTERS)}
"""

HEARD_MESSAGES_SQL = f"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM message_events),
p AS (SELECT *, min(CASE WHEN type IN ('NO_MORE_MSGS', 'ERROR') THEN seq END)
                  OVER (PARTITION BY gateway_id, poll_id) AS stop FROM e),
c AS (SELECT gateway_id, channel_idx, arg_max(secret_hex, slot) AS secret, arg_max(name, slot) AS name
      FROM ({LISTED_CHANNELS_SQL}) GROUP BY 1, 2)
SELECT p.seq, p.gateway_id, p.received_at, p.path_len, c.secret, c.name, coalesce(p.text, '') AS text,
       coalesce(p.sender_timestamp, 0) AS sender_timestamp
FROM p JOIN c ON c.gateway_id = p.gateway_id AND c.channel_idx = p.channel_idx
WHERE p.type = 'CHANNEL_MSG_RECV' AND (p.stop IS NULL OR p.seq < p.stop) AND NOT regexp_matches(c.secret, '^(00)*$')
"""

MESSAGE_REACH_SQL = f"""
SELECT arg_min(seq, (received_at, seq)) AS first_seq, arg_min(gateway_id, (received_at, seq)) AS first_gateway_id,
       min(received_at) AS first_at, arg_min(name, (received_at, seq)) AS channel_name, sender_timestamp, text,
       count(DISTINCT gateway_id) AS gateways, count(*) AS copies, min(path_len) AS min_hops
FROM ({HEARD_MESSAGES_SQL}) GROUP BY secret, sender_timestamp, text
"""

SENT_REACH_SQL = f"""
WITH s AS (SELECT o.seq, o.gateway_id, o.sender_timestamp AS second, o.sender_name || ': ' || o.text AS said,
                  arg_min(c.secret_hex, c.slot) AS secret
           FROM ({OUTBOUND_RECORDS_SQL}) o JOIN outbound_sends x USING (seq)
           JOIN ({LISTED_CHANNELS_SQL}) c ON c.gateway_id = o.gateway_id
                AND lower(ltrim(c.name, '#')) = lower(ltrim({sql_strip("x.channel")}, '#'))
           WHERE o.outcome = 'stored' GROUP BY 1, 2, 3, 4),
h AS ({HEARD_MESSAGES_SQL}),
b AS (SELECT h.seq AS event, arg_min(s.seq, (s.second, s.seq)) AS seq
      FROM h JOIN s ON s.secret = h.secret AND s.said = h.text AND s.gateway_id <> h.gateway_id
                   AND s.second - h.sender_timestamp BETWEEN 0 AND 10 GROUP BY 1)
SELECT s.seq, s.gateway_id, count(DISTINCT h.gateway_id) AS heard_by, min(h.received_at) AS first_heard_at,
       min(h.path_len) AS min_hops
FROM s LEFT JOIN b ON b.seq = s.seq LEFT JOIN h ON h.seq = b.event GROUP BY 1, 2
"""

FAULTS_SQL = f"""
WITH r AS (SELECT *, lower(coalesce(public_key, '')) AS k FROM ({CURRENT_REPEATERS_SQL}) WHERE enabled),
a AS (SELECT request_id, lower(coalesce(min(public_key), '')) AS k, min(sent_at) AS sent FROM request_attempts GROUP BY 1),
q AS (SELECT r.id, c.*, a.sent FROM ({CORRELATED_REQUESTS_SQL}) c JOIN a USING (request_id)
      JOIN r ON r.gateway_id = c.gateway_id AND r.k = a.k),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent, request_id) AS i FROM q WHERE kind = 'STATUS'),
g AS (SELECT id, coalesce(max(i) FILTER (WHERE answered), 0) AS good FROM n GROUP BY 1),
f AS (SELECT g.id, count(*) FILTER (WHERE i > good) AS failed, min(sent) FILTER (WHERE i > good) AS since,
             max(response_at) FILTER (WHERE i = good) AS answer_at FROM g JOIN n USING (id) GROUP BY 1),
t AS (SELECT f.id, arg_min(q.answered, (q.sent, q.request_id)) AS sensors
      FROM f JOIN q ON q.id = f.id AND q.kind = 'TELEMETRY'
                   AND q.sent BETWEEN f.answer_at AND f.answer_at + INTERVAL 60 SECOND GROUP BY 1)
SELECT r.id, r.name, r.gateway_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM contacts c WHERE c.gateway_id = r.gateway_id AND starts_with(lower(c.public_key), r.k))
              THEN 'no_contact'
            WHEN f.id IS NULL THEN 'never_asked'
            WHEN f.failed > 0 AND EXISTS (SELECT 1 FROM device_responses d WHERE d.kind = 'STATUS' AND d.gateway_id = r.gateway_id
                                          AND (r.k = '' OR d.pubkey_prefix = substr(r.k, 1, 12)) AND d.received_at >= f.since)
              THEN 'too_late'
            WHEN f.failed > 0 THEN 'no_answer' WHEN t.sensors IS NOT TRUE THEN 'no_sensors' END AS fault,
       coalesce(f.failed, 0) AS failed_requests, f.since AS failing_since, f.answer_at AS last_answer_at
FROM r LEFT JOIN f USING (id) LEFT JOIN t USING (id)
"""
