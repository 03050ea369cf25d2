"""Telemetry jobs over a folder of tables: correlation, derived metrics, collection and reads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.functions.text import to_millis
from meshlake.operators import telemetry as tm
from meshlake.operators.ordering import latest_per_key
from meshlake.session import new_work_dir, use_utc
from meshlake.sources.captures import read_sensor_captures
from meshlake.sources.loads import READING_KEY, capture_id, load_readings
from meshlake.sources.tables import (TELEMETRY_COLUMNS, kept, month_key, read_table, read_telemetry_store, table_path,
                                     write_new)

UTC = timezone.utc
HISTORY_KEYS = ["battery_voltage", "temperature_c"]
SERIES_KEYS = ["battery_voltage", "temperature_c", "battery_voltage", "no_such_key"]
HISTORY_START = datetime(2025, 12, 1, tzinfo=UTC)
HISTORY_END = datetime(2026, 1, 15, tzinfo=UTC)
TELEMETRY_AS_OF = datetime(2026, 1, 15, tzinfo=UTC)


def _read(spark: SparkSession, root: str, table: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, table, columns)


def response_correlate(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its first valid response."""
    corr = tm.response_correlate(_read(spark, root, "request_attempts"), _read(spark, root, "device_responses"))
    return corr.select("request_id", "gateway_id", "kind", "attempts", "answered", "response_seq", "response_at")


def battery_level(spark: SparkSession, root: str) -> DataFrame:
    """Battery volts and percentage of every status response."""
    return tm.battery_level(_read(spark, root, "device_responses"))


def uptime_parts(spark: SparkSession, root: str) -> DataFrame:
    """Uptime of every status response split into days, hours, minutes and seconds."""
    return tm.uptime_parts(_read(spark, root, "device_responses"))


def status_report(spark: SparkSession, root: str) -> DataFrame:
    """Nested status report of every status response."""
    return tm.status_report(tm.status_responses(_read(spark, root, "device_responses")))


def status_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every status report as JSON documents, nulls kept; returns the documents read back."""
    reports = status_report(spark, root)
    out = new_work_dir(spark, "status-json")
    reports.write.mode("errorifexists").option("ignoreNullFields", "false").json(out)
    return spark.read.schema(reports.schema).json(out)


def sensor_extract(spark: SparkSession, root: str) -> DataFrame:
    """Temperature, humidity and pressure of every sensor response."""
    return tm.sensor_extract(tm.sensor_responses(_read(spark, root, "device_responses")))


def sensor_capture_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every sensor response captured as a JSON document, whatever its payload's form."""
    use_utc(spark)
    captures = read_sensor_captures(spark, folder)
    return captures.select("seq", F.coalesce(F.size("lpp"), F.lit(0)).alias("entries"),
                           *[c.alias(k) for k, c in tm.sensor_values().items()])


def collect_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (_read(spark, root, "repeaters"), _read(spark, root, "contacts"),
            _read(spark, root, "request_attempts"), _read(spark, root, "device_responses"))


def telemetry_collect(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One collection run over the captured requests and responses, added to a telemetry store.

    A store grows with every capture, also if all are delivered through one path;
    running the job again on the same capture adds nothing.
    """
    rows = tm.telemetry_collect(*collect_inputs(spark, root))
    store = store or new_work_dir(spark, "telemetry-store")
    capture = capture_id(spark, table_path(root, "device_responses"), table_path(root, "request_attempts"))
    times = _read(spark, root, "device_responses", ["received_at"])
    return load_readings(rows, store, "collected", capture, times).select(*TELEMETRY_COLUMNS)


def telemetry_history_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored telemetry and the readings found in captured responses as one history, read back from one store.

    Both kinds are loads of their own, so no collection replaces or repeats
    earlier readings.  Where both hold a value for the same repeater, metric and
    millisecond, the stored one stays, and of several stored ones the last by
    ``seq``.
    """
    telemetry = _read(spark, root, "repeater_telemetry")
    stored = latest_per_key(telemetry.withColumn("recorded_at", to_millis(F.col("recorded_at"))), READING_KEY,
                            [F.col("seq").desc()])
    store = store or new_work_dir(spark, "telemetry-history")
    load_readings(stored, store, "stored", capture_id(spark, table_path(root, "repeater_telemetry")),
                  telemetry.select("recorded_at"))
    telemetry_collect(spark, root, store)
    history = read_telemetry_store(spark, store).withColumn("source", F.substring_index("load_id", "-", 1))
    kept_rows = latest_per_key(history, READING_KEY, [F.col("source").desc(), F.col("load_id").desc()])
    return kept_rows.select("repeater_id", "recorded_at", "metric_key", "source", "repeater_name", "metric_value")


def live_telemetry_report(spark: SparkSession, root: str, name: str | None = None,
                          public_key: str | None = None) -> DataFrame:
    """Live report for every answered status request: contact, nested status and sensors.

    With a ``name`` or the start of a ``public_key``, only for the contact that each gateway
    finds by them, by name first.
    """
    contacts = _read(spark, root, "contacts")
    search = None
    if name or public_key:
        search = contacts.select("gateway_id").distinct().withColumns(
            {"name": F.lit(name).cast("string"), "public_key": F.lit(public_key).cast("string")})
    return tm.live_telemetry_report(contacts, _read(spark, root, "request_attempts"),
                                    _read(spark, root, "device_responses"), search)


def _busiest_repeater(telemetry: DataFrame) -> DataFrame:
    """The repeater with the most rows (ties: smallest id), as a one-row DataFrame."""
    return (telemetry.groupBy("repeater_id").count()
                     .orderBy(F.col("count").desc(), F.col("repeater_id").asc()).limit(1)
                     .select("repeater_id"))


def telemetry_history(spark: SparkSession, root: str, keys: list[str] | None = None,
                      start: datetime = HISTORY_START, end: datetime | None = None,
                      as_of: datetime = TELEMETRY_AS_OF, repeater_id: str | None = None) -> DataFrame:
    """Rows of a repeater (by default the busiest) for a key list and an inclusive time range.

    ``end`` defaults to the reference time ``as_of``.
    """
    telemetry = _read(spark, root, "repeater_telemetry")
    end = end or as_of
    if repeater_id:
        telemetry = telemetry.filter(F.col("repeater_id") == repeater_id)
    return tm.telemetry_history(telemetry, _busiest_repeater(telemetry), keys or HISTORY_KEYS, start, end)


def telemetry_series(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """Per requested key, the busiest repeater's (date, value) list over the range."""
    keys = keys or SERIES_KEYS
    history = telemetry_history(spark, root, list(dict.fromkeys(keys)))
    key_rows = spark.createDataFrame([(k,) for k in keys], "metric_key string")
    return tm.telemetry_series(history, key_rows)


def telemetry_conform(spark: SparkSession, root: str, as_of: datetime = TELEMETRY_AS_OF) -> DataFrame:
    """Validate stored telemetry; problems go to quarantine, good rows to a monthly folder."""
    checked = tm.telemetry_conform(_read(spark, root, "repeater_telemetry"), as_of)
    out = new_work_dir(spark, "telemetry-conform")
    bad = kept(checked.filter(~F.col("ok")), f"{out}/quarantine")
    write_new(checked.filter(F.col("ok")).drop("ok", "problem")
                     .withColumn("ym", month_key(F.col("recorded_at"))), f"{out}/telemetry", ["ym"])
    good = spark.read.schema(checked.schema).parquet(f"{out}/telemetry").withColumn("ok", F.lit(True))
    columns = ["seq", "ok", "problem", "recorded_at"]
    return good.select(*columns).unionByName(bad.select(*columns))


def telemetry_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading of every metric of every repeater."""
    return tm.telemetry_latest_values(_read(spark, root, "repeater_telemetry"))


def telemetry_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly min, mean, max and counts per repeater and metric."""
    return tm.telemetry_hourly_rollup(_read(spark, root, "repeater_telemetry"))


def repeater_silence_report(spark: SparkSession, root: str, as_of: datetime = TELEMETRY_AS_OF) -> DataFrame:
    """Enabled repeaters silent for a day before the reference time."""
    return tm.repeater_silence_report(_read(spark, root, "repeaters"),
                                      _read(spark, root, "repeater_telemetry", ["repeater_id", "recorded_at"]),
                                      as_of)


def request_response_latency(spark: SparkSession, root: str) -> DataFrame:
    """Answer rate and median delay per gateway and request kind."""
    return tm.request_response_latency(_read(spark, root, "request_attempts"),
                                       _read(spark, root, "device_responses"))


def battery_percentile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate battery-voltage percentiles per repeater."""
    return tm.battery_percentile_approx(_read(spark, root, "repeater_telemetry"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names, UTC session).

_TIMEOUT = "CASE WHEN a.kind = 'STATUS' THEN INTERVAL 15 SECOND ELSE INTERVAL 20 SECOND END"

CORRELATED_REQUESTS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (request_id, attempt) * FROM request_attempts),
r AS (SELECT DISTINCT ON (seq) * FROM device_responses),
req AS (SELECT request_id, min(gateway_id) AS gateway_id, min(kind) AS kind,
               CAST(count(*) AS INTEGER) AS attempts FROM a GROUP BY 1),
hit AS (
  SELECT a.request_id, min((r.received_at, r.seq)) AS first
  FROM a JOIN r ON r.gateway_id = a.gateway_id AND r.kind = a.kind
               AND (coalesce(a.public_key, '') = '' OR r.pubkey_prefix = lower(substr(a.public_key, 1, 12)))
               AND r.received_at BETWEEN a.sent_at AND a.sent_at + {_TIMEOUT}
  GROUP BY 1)
SELECT req.request_id, req.gateway_id, req.kind, req.attempts, hit.first IS NOT NULL AS answered,
       hit.first[2] AS response_seq, hit.first[1] AS response_at
FROM req LEFT JOIN hit USING (request_id)
"""

BATTERY_LEVELS_SQL = """
SELECT seq, coalesce(status.bat, 0) AS mv, round(coalesce(status.bat, 0) / 1000.0, 3) AS volts,
       CASE WHEN coalesce(status.bat, 0) <= 0 THEN 0.0
            ELSE round(least(greatest((coalesce(status.bat, 0) - 3200) / 1000.0 * 100, 0), 100), 1) END
         AS percentage
FROM (SELECT DISTINCT ON (seq) * FROM device_responses WHERE kind = 'STATUS')
"""

UPTIME_PARTS_SQL = """
SELECT seq, s AS seconds, s // 86400 AS days, (s % 86400) // 3600 AS hours, (s % 3600) // 60 AS minutes,
       s % 60 AS secs,
       CASE WHEN s // 86400 <> 0 THEN CAST(s // 86400 AS VARCHAR) || 'd ' ELSE '' END
         || CAST((s % 86400) // 3600 AS VARCHAR) || 'h ' || CAST((s % 3600) // 60 AS VARCHAR) || 'm '
         || CAST(s % 60 AS VARCHAR) || 's' AS label
FROM (SELECT seq, coalesce(status.uptime, 0) AS s
      FROM (SELECT DISTINCT ON (seq) * FROM device_responses WHERE kind = 'STATUS'))
"""

LATEST_METRIC_VALUES_SQL = """
SELECT repeater_id, metric_key, repeater_name, recorded_at, metric_value FROM repeater_telemetry
QUALIFY row_number() OVER (PARTITION BY repeater_id, metric_key ORDER BY recorded_at DESC, seq DESC) = 1
"""

HOURLY_ROLLUP_SQL = """
SELECT repeater_id, metric_key, date_trunc('hour', recorded_at) AS hour, count(*) AS n,
       count(*) FILTER (WHERE lower(metric_value::VARCHAR) LIKE '%nan') AS nan_count,
       min(metric_value) FILTER (WHERE lower(metric_value::VARCHAR) NOT LIKE '%nan') AS min_value,
       avg(metric_value) FILTER (WHERE lower(metric_value::VARCHAR) NOT LIKE '%nan') AS mean_value,
       max(metric_value) FILTER (WHERE lower(metric_value::VARCHAR) NOT LIKE '%nan') AS max_value
FROM repeater_telemetry GROUP BY 1, 2, 3
"""

SILENT_REPEATERS_SQL = """
WITH c AS (SELECT * FROM repeaters
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, seq DESC) = 1),
l AS (SELECT repeater_id AS id, max(recorded_at) AS last_seen FROM repeater_telemetry
      WHERE recorded_at <= TIMESTAMPTZ '2026-01-15 00:00:00+00' GROUP BY 1)
SELECT c.id, c.name, c.gateway_id, l.last_seen FROM c LEFT JOIN l USING (id)
WHERE c.enabled AND (l.last_seen IS NULL OR l.last_seen < TIMESTAMPTZ '2026-01-14 00:00:00+00')
"""

BUSIEST_REPEATER_HISTORY_SQL = """
WITH top AS (SELECT repeater_id FROM repeater_telemetry GROUP BY 1 ORDER BY count(*) DESC, repeater_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY metric_key, recorded_at, seq) AS INTEGER) AS rank, seq, metric_key,
       recorded_at, metric_value
FROM repeater_telemetry
WHERE repeater_id = (SELECT repeater_id FROM top) AND metric_key IN ('battery_voltage', 'temperature_c')
  AND recorded_at BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-15 00:00:00+00'
"""

TELEMETRY_CONFORM_SQL = """
SELECT seq, problem IS NULL AS ok, problem,
       date_trunc('millisecond', coalesce(recorded_at, TIMESTAMPTZ '2026-01-15 00:00:00+00')) AS recorded_at
FROM (SELECT *, CASE WHEN coalesce(repeater_id, '') = '' THEN 'missing_repeater_id'
                     WHEN coalesce(metric_key, '') = '' THEN 'missing_metric_key'
                     WHEN metric_value IS NULL THEN 'missing_value' END AS problem
      FROM repeater_telemetry)
"""

LATENCY_BY_GATEWAY_SQL = f"""
WITH c AS ({CORRELATED_REQUESTS_SQL}),
f AS (SELECT request_id, min(sent_at) AS first_sent FROM request_attempts GROUP BY 1)
SELECT gateway_id, kind, count(*) AS requests, count(*) FILTER (WHERE answered) AS answered,
       sum(attempts - 1)::BIGINT AS retries,
       CAST(quantile_disc((epoch_us(response_at) - epoch_us(first_sent)) // 1000, 0.5)
              FILTER (WHERE answered) AS BIGINT) AS median_delay_ms
FROM c JOIN f USING (request_id) GROUP BY 1, 2
"""

SENSOR_READINGS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, lpp FROM device_responses WHERE kind = 'TELEMETRY'),
e AS (SELECT seq, unnest(lpp) AS e, generate_subscripts(lpp, 1) AS i FROM r),
p AS (
  SELECT seq, i,
         CASE WHEN starts_with(trim(e.type), '{') THEN json_extract_string(trim(e.type), '$.name')
              ELSE e.type END AS t,
         CASE WHEN starts_with(trim(e.value), '"')
                THEN TRY_CAST(trim(json_extract_string('[' || trim(e.value) || ']', '$[0]')) AS DOUBLE)
              WHEN trim(e.value) = 'true' THEN 1.0
              WHEN trim(e.value) = 'false' THEN 0.0
              WHEN regexp_matches(trim(e.value), '^[\[{]') THEN NULL
              ELSE TRY_CAST(trim(e.value) AS DOUBLE) END AS v
  FROM e),
f AS (SELECT seq, t, arg_min(v, i) AS v FROM p WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT r.seq,
       CAST(printf('%.2f', max(f.v) FILTER (WHERE f.t = 'temperature')) AS DOUBLE) AS temperature_c,
       CAST(printf('%.2f', max(f.v) FILTER (WHERE f.t = 'humidity')) AS DOUBLE) AS humidity_pct,
       CAST(printf('%.2f', max(f.v) FILTER (WHERE f.t = 'barometer')) AS DOUBLE) AS pressure_hpa
FROM r LEFT JOIN f USING (seq) GROUP BY r.seq
"""

STATUS_REPORTS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) seq, status FROM device_responses WHERE kind = 'STATUS'),
z AS (SELECT seq, coalesce(status.bat, 0) AS bat, coalesce(status.uptime, 0) AS up, status FROM s)
SELECT seq,
  {'mv': bat, 'v': round(bat / 1000.0, 3),
   'percentage': CASE WHEN bat <= 0 THEN 0.0 ELSE round(least(greatest((bat - 3200) / 1000.0 * 100, 0), 100), 1) END}
    AS battery,
  {'seconds': up, 'days': up // 86400, 'hours': (up % 86400) // 3600, 'minutes': (up % 3600) // 60,
   'seconds_rem': up % 60} AS uptime,
  {'noise_floor': coalesce(status.noise_floor, 0), 'last_rssi': coalesce(status.last_rssi, 0),
   'last_snr': CAST(printf('%.2f', coalesce(status.last_snr, 0.0)) AS DOUBLE),
   'tx_queue': coalesce(status.tx_queue_len, 0), 'queue_full_events': coalesce(status.full_evts, 0)} AS radio,
  {'sent': {'total': coalesce(status.nb_sent, 0), 'flood': coalesce(status.sent_flood, 0),
            'direct': coalesce(status.sent_direct, 0)},
   'received': {'total': coalesce(status.nb_recv, 0), 'flood': coalesce(status.recv_flood, 0),
                'direct': coalesce(status.recv_direct, 0)},
   'duplicates': {'direct': coalesce(status.direct_dups, 0), 'flood': coalesce(status.flood_dups, 0)}} AS packets,
  {'tx': coalesce(status.airtime, 0), 'rx': coalesce(status.rx_airtime, 0)} AS airtime,
  status.pubkey_pre AS pubkey_prefix
FROM z
"""

COLLECTED_METRICS_SQL = f"""
WITH cur AS (SELECT * FROM repeaters
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, seq DESC) = 1),
tg AS (SELECT c.id, c.name, c.gateway_id, lower(coalesce(c.public_key, '')) AS lkey FROM cur c
       WHERE c.enabled AND EXISTS (SELECT 1 FROM contacts k WHERE k.gateway_id = c.gateway_id
                                   AND starts_with(lower(k.public_key), lower(coalesce(c.public_key, ''))))),
corr AS ({CORRELATED_REQUESTS_SQL}),
att AS (SELECT request_id, min(public_key) AS public_key, min(sent_at) AS first_sent FROM request_attempts GROUP BY 1),
pr AS (SELECT corr.*, att.first_sent, tg.id AS repeater_id, tg.name AS repeater_name
       FROM corr JOIN att USING (request_id)
       JOIN tg ON tg.gateway_id = corr.gateway_id AND tg.lkey = lower(coalesce(att.public_key, ''))),
st AS (SELECT * FROM pr WHERE kind = 'STATUS' AND answered),
nx AS (SELECT st.request_id, st.repeater_id, st.repeater_name, st.response_at, st.response_seq,
              min({{'t': t.first_sent, 'r': t.request_id, 's': t.response_seq}}) AS nxt
       FROM st LEFT JOIN pr t ON t.repeater_id = st.repeater_id AND t.kind = 'TELEMETRY'
                              AND t.first_sent BETWEEN st.response_at AND st.response_at + INTERVAL 60 SECOND
       GROUP BY ALL),
one AS (SELECT *, date_trunc('millisecond', response_at) AS recorded_at FROM nx
        QUALIFY row_number() OVER (PARTITION BY repeater_id, recorded_at ORDER BY request_id) = 1),
b AS (SELECT seq, battery FROM ({STATUS_REPORTS_SQL})),
sn AS ({SENSOR_READINGS_SQL}),
w AS (SELECT one.repeater_id, one.repeater_name, one.recorded_at,
             b.battery.v AS battery_voltage, b.battery.percentage AS battery_percentage,
             sn.temperature_c, sn.humidity_pct, sn.pressure_hpa
      FROM one LEFT JOIN b ON b.seq = one.response_seq LEFT JOIN sn ON sn.seq = one.nxt.s)
SELECT recorded_at, repeater_id, repeater_name, metric_key, metric_value
FROM (UNPIVOT w ON battery_voltage, battery_percentage, temperature_c, humidity_pct, pressure_hpa
      INTO NAME metric_key VALUE metric_value)
"""

_ISO_NO_SUFFIX = ("strftime(recorded_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(recorded_at) % 1000000 = 0 "
                  "THEN '' ELSE '.' || lpad(CAST(microsecond(recorded_at) % 1000000 AS VARCHAR), 6, '0') END")

SERIES_POINTS_SQL = f"""
WITH h AS ({BUSIEST_REPEATER_HISTORY_SQL}),
k AS (SELECT DISTINCT unnest(['battery_voltage', 'temperature_c', 'battery_voltage', 'no_such_key']) AS metric_key),
p AS (SELECT metric_key,
             list({{'date': {_ISO_NO_SUFFIX},
                   'value': CASE WHEN isnan(metric_value) THEN 'nan' ELSE CAST(metric_value AS VARCHAR) END}}
                  ORDER BY recorded_at, seq) AS points
      FROM h GROUP BY 1)
SELECT k.metric_key, coalesce(p.points, []) AS points FROM k LEFT JOIN p USING (metric_key)
"""

MERGED_TELEMETRY_SQL = f"""
WITH h AS (
  SELECT repeater_id, date_trunc('millisecond', recorded_at) AS recorded_at, metric_key, 'stored' AS source,
         repeater_name, metric_value, seq FROM repeater_telemetry
  UNION ALL
  SELECT repeater_id, recorded_at, metric_key, 'collected', repeater_name, metric_value, 0 FROM ({COLLECTED_METRICS_SQL}))
SELECT repeater_id, recorded_at, metric_key, source, repeater_name, metric_value FROM h
QUALIFY row_number() OVER (PARTITION BY repeater_id, recorded_at, metric_key ORDER BY source DESC, seq DESC) = 1
"""
