"""Repeater telemetry: matching requests to responses, deriving metrics, reading the series.

A gateway asks a repeater for its status or its sensor readings and retries a
few times.  A request is answered by the first response of the right kind
from the repeater's key prefix that arrives within the timeout of any attempt
(15 s for status, 20 s for sensors).  This interval join is made an equi-join
by cutting time into buckets as wide as the longest timeout: an attempt can
only be answered in its own bucket or the next one, so each attempt is looked
up in at most two buckets and no response is compared with requests far away
in time.

A collection run turns every answered status request of an enabled repeater
into a reading: battery volts and percentage, plus temperature, humidity and
pressure from the answer to the next sensor request sent within 60 s.  The
metric rows of one reading share the status response's receive time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.readings import (SENSOR_TYPES, battery_percentage, battery_volts, first_reading,
                                         round_half_even_exact, uptime_parts as uptime_columns)
from meshlake.functions.text import iso_utc, python_float_text, to_millis
from meshlake.operators.contacts import contact_resolve, contact_rows, first_by_key_prefix
from meshlake.operators.joins import multiplied, shuffled
from meshlake.operators.ordering import latest_per_key, with_rank
from meshlake.operators.registry import repeaters_current
from meshlake.sources.tables import month_key

TIMEOUT_SECONDS = {"STATUS": 15, "TELEMETRY": 20}
BUCKET_SECONDS = 20
ANY_SENDER = "*"  # join key of keyless requests; never a hex key prefix
SENSOR_WINDOW_SECONDS = 60
METRICS = ["battery_voltage", "battery_percentage", "temperature_c", "humidity_pct", "pressure_hpa"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed responses repeat whole rows, so a plain distinct suffices."""
    return responses.distinct()


def status_responses(responses: DataFrame) -> DataFrame:
    return distinct_responses(responses.filter(F.col("kind") == "STATUS"))


def sensor_responses(responses: DataFrame) -> DataFrame:
    return distinct_responses(responses.filter(F.col("kind") == "TELEMETRY"))


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / 1_000_000


def _bucket(ts: Column, width: int) -> Column:
    return F.floor(_epoch_seconds(ts) / width).cast("long")


def _timeout(kind: Column) -> Column:
    return F.when(kind == "STATUS", F.lit(TIMEOUT_SECONDS["STATUS"])).otherwise(F.lit(TIMEOUT_SECONDS["TELEMETRY"]))


def request_summary(attempts: DataFrame) -> DataFrame:
    """One row per request: gateway, kind, key, number of attempts and first send time.

    The attempt log holds each (request, attempt) once.
    """
    return attempts.groupBy("request_id").agg(
        F.min("gateway_id").alias("gateway_id"), F.min("kind").alias("kind"),
        F.min("public_key").alias("public_key"), F.count(F.lit(1)).cast("int").alias("attempts"),
        F.min("sent_at").alias("first_sent_at"))


def response_correlate(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Each request with its first valid response (``response_seq``, ``response_at``) or nulls."""
    # A request for a keyless contact accepts any sender: responses are offered
    # under their own prefix and under the wildcard key such requests look up,
    # so both kinds of request are matched by one equi-join.
    keyless = F.coalesce(F.col("public_key"), F.lit("")) == ""
    att = (attempts.withColumn("_match", F.when(keyless, F.lit(ANY_SENDER))
                                          .otherwise(F.lower(F.substring("public_key", 1, 12))))
              .withColumn("_until", F.col("sent_at") + F.make_dt_interval(
                  secs=_timeout(F.col("kind")).cast("decimal(8,6)")))
              .withColumn("bucket", F.explode(F.sequence(_bucket(F.col("sent_at"), BUCKET_SECONDS),
                                                         _bucket(F.col("_until"), BUCKET_SECONDS)))))
    # Replayed responses need no removal: the earliest match is the same with copies.
    resp = (responses
            .select("seq", "gateway_id", "kind", "received_at",
                    F.explode(F.array(F.col("pubkey_prefix"), F.lit(ANY_SENDER))).alias("_match"))
            .withColumn("bucket", _bucket(F.col("received_at"), BUCKET_SECONDS)))
    hits = (att.join(multiplied(resp), ["gateway_id", "kind", "bucket", "_match"])
                 .filter((F.col("received_at") >= F.col("sent_at")) & (F.col("received_at") <= F.col("_until")))
                 .groupBy("request_id")
                 .agg(F.min(F.struct("received_at", "seq")).alias("_first")))
    return (request_summary(attempts).join(shuffled(hits), "request_id", "left")
            .select("request_id", "gateway_id", "kind", "attempts",
                    F.col("_first").isNotNull().alias("answered"),
                    F.col("_first.seq").alias("response_seq"),
                    F.col("_first.received_at").alias("response_at"),
                    "public_key", "first_sent_at"))


def battery_level(responses: DataFrame) -> DataFrame:
    """Battery of each status response; of the payload only this field is read and shuffled."""
    status = responses.filter(F.col("kind") == "STATUS").select("seq", F.col("status.bat").alias("bat")).distinct()
    mv = F.coalesce(F.col("bat"), F.lit(0)).cast("long")
    return status.select("seq", mv.alias("mv"), battery_volts(mv).alias("volts"),
                         battery_percentage(mv).alias("percentage"))


def uptime_parts(responses: DataFrame) -> DataFrame:
    """Uptime of each status response; of the payload only this field is read and shuffled."""
    status = responses.filter(F.col("kind") == "STATUS").select("seq", F.col("status.uptime").alias("up")).distinct()
    p = uptime_columns(F.col("up"))
    return status.select("seq", *[p[k].alias(k) for k in ["seconds", "days", "hours", "minutes", "secs", "label"]])


def _zero(field: str) -> Column:
    return F.coalesce(F.col(f"status.{field}"), F.lit(0)).cast("long")


def status_report_struct() -> dict[str, Column]:
    """The nested status report built from a response's flat status fields."""
    mv = _zero("bat")
    up = uptime_columns(F.col("status.uptime"))
    return {
        "battery": F.struct(mv.alias("mv"), battery_volts(mv).alias("v"),
                            battery_percentage(mv).alias("percentage")),
        "uptime": F.struct(up["seconds"].alias("seconds"), up["days"].alias("days"),
                           up["hours"].alias("hours"), up["minutes"].alias("minutes"),
                           up["secs"].alias("seconds_rem")),
        "radio": F.struct(_zero("noise_floor").alias("noise_floor"), _zero("last_rssi").alias("last_rssi"),
                          round_half_even_exact(F.coalesce(F.col("status.last_snr"), F.lit(0.0)), 2)
                          .alias("last_snr"),
                          _zero("tx_queue_len").alias("tx_queue"),
                          _zero("full_evts").alias("queue_full_events")),
        "packets": F.struct(
            F.struct(_zero("nb_sent").alias("total"), _zero("sent_flood").alias("flood"),
                     _zero("sent_direct").alias("direct")).alias("sent"),
            F.struct(_zero("nb_recv").alias("total"), _zero("recv_flood").alias("flood"),
                     _zero("recv_direct").alias("direct")).alias("received"),
            F.struct(_zero("direct_dups").alias("direct"), _zero("flood_dups").alias("flood")).alias("duplicates")),
        "airtime": F.struct(_zero("airtime").alias("tx"), _zero("rx_airtime").alias("rx")),
        "pubkey_prefix": F.col("status.pubkey_pre"),
    }


REPORT_FIELDS = ["battery", "uptime", "radio", "packets", "airtime", "pubkey_prefix"]


def status_report(status: DataFrame) -> DataFrame:
    report = status_report_struct()
    return status.select("seq", *[c.alias(k) for k, c in report.items()])


def sensor_values() -> dict[str, Column]:
    return {name: first_reading(F.col("lpp"), kind) for name, kind in SENSOR_TYPES.items()}


def sensor_extract(sensors: DataFrame) -> DataFrame:
    return sensors.select("seq", *[c.alias(k) for k, c in sensor_values().items()])


def _with_next_sensor_request(requests: DataFrame, keys: list[str]) -> DataFrame:
    """Answered status requests with the next sensor request sent within 60 s of the answer.

    ``requests`` holds correlated requests (``request_id``, ``kind``,
    ``answered``, ``response_at``, ``response_seq``, ``first_sent_at``) and the
    ``keys`` that tie a sensor request to a status request.  Status answers and
    sensor requests are put on one time line and cut into 60 s buckets; a
    status answer is also looked up in the following bucket.  Inside a
    (keys, bucket) partition, ordered by time descending, the nearest sensor
    request at or after an answer is the last one seen before it, which a
    running window finds in one pass.  The result adds ``_next``, a struct of
    the sensor request's send time, id and answer, or null.
    """
    is_status = (F.col("kind") == "STATUS") & F.col("answered")
    is_sensor = F.col("kind") == "TELEMETRY"
    t = F.when(is_status, F.col("response_at")).otherwise(F.col("first_sent_at"))
    rows = (requests.filter(is_status | is_sensor)
                    .withColumn("_status", is_status)
                    .withColumn("_t", t)
                    .withColumn("_b", F.explode(F.when(
                        is_status, F.array(_bucket(t, SENSOR_WINDOW_SECONDS), _bucket(t, SENSOR_WINDOW_SECONDS) + 1))
                        .otherwise(F.array(_bucket(t, SENSOR_WINDOW_SECONDS))))))
    order = Window.partitionBy(*keys, "_b").orderBy(
        F.col("_t").desc(), F.col("_status").asc(), F.col("request_id").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sensor = F.when(~F.col("_status"), F.struct(F.col("first_sent_at").alias("t"), F.col("request_id").alias("id"),
                                                 F.col("response_seq").alias("seq")))
    found = rows.withColumn("_cand", F.last(sensor, ignorenulls=True).over(order)).filter(F.col("_status"))
    in_window = F.when(F.col("_cand.t") <= F.col("_t") + F.make_dt_interval(secs=F.lit(SENSOR_WINDOW_SECONDS)),
                       F.col("_cand"))
    carried = [c for c in requests.columns if c not in keys and c != "request_id"]
    return (found.withColumn("_cand", in_window)
                 .groupBy(*keys, "request_id")
                 .agg(*[F.first(c).alias(c) for c in carried], F.min("_cand").alias("_next")))


def _targets(repeaters: DataFrame, contacts: DataFrame) -> DataFrame:
    """Enabled current repeaters that have a contact whose key starts with theirs."""
    current = repeaters_current(repeaters).filter(F.col("enabled"))
    found = first_by_key_prefix(current.withColumn("_search", F.col("public_key")), contacts, "_search")
    return found.filter(F.col("position").isNotNull()).select(
        F.col("id").alias("repeater_id"), F.col("name").alias("repeater_name"), "gateway_id",
        F.lower(F.coalesce("public_key", F.lit(""))).alias("_lkey"))


def collected_readings(repeaters: DataFrame, contacts: DataFrame, attempts: DataFrame,
                       responses: DataFrame) -> DataFrame:
    """One row per reading: repeater, receive time, battery and sensor values.

    The correlated requests of the targets are computed once and the
    next-sensor-request lookup runs over them in a single windowed pass.
    """
    targets = _targets(repeaters, contacts)
    corr = response_correlate(attempts, responses).withColumn(
        "_lkey", F.lower(F.coalesce("public_key", F.lit(""))))
    per_repeater = corr.join(targets, ["gateway_id", "_lkey"]).select(
        "repeater_id", "repeater_name", "request_id", "kind", "answered", "response_seq", "response_at",
        "first_sent_at")
    with_next = _with_next_sensor_request(per_repeater, ["repeater_id"])
    readings = with_next.withColumn("_sensor_seq", F.col("_next.seq"))
    # Battery and sensor values are derived on the response tables, once per
    # response, so the joins carry three numbers instead of the raw payloads.
    battery = battery_level(status_responses(responses)).select(
        F.col("seq").alias("response_seq"), F.col("volts").alias("battery_voltage"),
        F.col("percentage").alias("battery_percentage"))
    sensors = sensor_extract(sensor_responses(responses)).withColumnRenamed("seq", "_sensor_seq")
    readings = readings.join(shuffled(battery), "response_seq", "left").join(shuffled(sensors), "_sensor_seq", "left")
    out = readings.select("repeater_id", "repeater_name", "request_id", to_millis(F.col("response_at")).alias("recorded_at"),
                          *[F.col(k).cast("double").alias(k) for k in METRICS])
    # Requests answered by one response, or within one millisecond, give one reading.
    return latest_per_key(out, ["repeater_id", "recorded_at"], [F.col("request_id").asc()])


def metrics_unpivot(readings: DataFrame) -> DataFrame:
    """One wide reading to 2-5 long metric rows sharing its time; missing sensors give no row."""
    long = readings.unpivot(["recorded_at", "repeater_id", "repeater_name"], METRICS,
                            "metric_key", "metric_value")
    return long.filter(F.col("metric_value").isNotNull()).select(
        "recorded_at", "repeater_id", "repeater_name", "metric_key", "metric_value")


def telemetry_collect(repeaters: DataFrame, contacts: DataFrame, attempts: DataFrame,
                      responses: DataFrame) -> DataFrame:
    """Metric rows of one collection run, in the store's long form."""
    return metrics_unpivot(collected_readings(repeaters, contacts, attempts, responses))


def _requested_contacts(contacts: DataFrame, attempts: DataFrame, search: DataFrame | None) -> DataFrame:
    """Per gateway and requested key: the first contact whose key starts with it, or only that searched for."""
    keys = attempts.select("gateway_id", F.lower("public_key").alias("_lkey")).filter("_lkey <> ''").distinct()
    found = first_by_key_prefix(keys, contacts, "_lkey")
    if search is not None:
        wanted = contact_resolve(search, contacts).select("gateway_id", "position")
        found = found.join(wanted, ["gateway_id", "position"], "left_semi")
    names = contact_rows(contacts).select("gateway_id", "position", F.col("adv_name").alias("contact_name"),
                                          F.col("public_key").alias("contact_key"))
    return found.join(shuffled(names), ["gateway_id", "position"], "left").drop("position")


def live_telemetry_report(contacts: DataFrame, attempts: DataFrame, responses: DataFrame,
                          search: DataFrame | None = None) -> DataFrame:
    """Live report per answered status request: the contact, the nested status and its sensors.

    The contact is the first one whose key starts with the request's key; the
    sensors are the answer to the next sensor request for the same key sent
    within 60 s of the status response, or null without readings.  ``search``
    (``gateway_id``, ``name``, ``public_key``) keeps only the contacts that are
    found by name or else by key.
    """
    known = _requested_contacts(contacts, attempts, search)
    corr = response_correlate(attempts, responses).withColumn(
        "_lkey", F.lower(F.coalesce("public_key", F.lit(""))))
    corr = corr.join(known, ["gateway_id", "_lkey"], "left" if search is None else "inner")
    with_next = _with_next_sensor_request(corr, ["gateway_id", "_lkey"])
    r = with_next.withColumn("_sensor_seq", F.col("_next.seq"))
    reports = status_report(status_responses(responses)).withColumnRenamed("seq", "response_seq")
    r = r.join(shuffled(reports), "response_seq")
    readings = sensor_extract(sensor_responses(responses)).withColumnRenamed("seq", "_sensor_seq")
    r = r.join(shuffled(readings), "_sensor_seq", "left")
    any_reading = F.col("temperature_c").isNotNull() | F.col("humidity_pct").isNotNull() | \
        F.col("pressure_hpa").isNotNull()
    sensors = F.when(any_reading, F.struct(*list(SENSOR_TYPES)))
    return r.select("request_id", "gateway_id", F.col("response_at").alias("received_at"), "contact_name",
                    F.coalesce("contact_key", "public_key").alias("public_key"),
                    *REPORT_FIELDS, sensors.alias("sensors"))


def history_rows(telemetry: DataFrame, repeater_ids: DataFrame, keys: list[str], start: datetime,
                 end: datetime) -> DataFrame:
    """Rows of the given repeaters for a key list and an inclusive time range; duplicates kept.

    ``repeater_ids`` is a DataFrame with a ``repeater_id`` column, of any size.  The key list and the bounds reach
    the Parquet scan; on a monthly store (with a ``ym`` column) the bounds
    also prune months, which Spark does not derive from the timestamp filter.
    """
    if "ym" in telemetry.columns:
        telemetry = telemetry.filter(F.col("ym").between(month_key(F.lit(start)), month_key(F.lit(end))))
    return (telemetry.filter(F.col("metric_key").isin(*keys) &
                             F.col("recorded_at").between(F.lit(start), F.lit(end)))
                     .join(repeater_ids.select("repeater_id"), "repeater_id", "left_semi"))


def telemetry_history(telemetry: DataFrame, repeater_ids: DataFrame, keys: list[str], start: datetime,
                      end: datetime) -> DataFrame:
    """History rows (``history_rows``) ranked by key, then time, then seq."""
    rows = history_rows(telemetry, repeater_ids, keys, start, end)
    ranked = with_rank(rows, [F.col("metric_key").asc(), F.col("recorded_at").asc(), F.col("seq").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "seq", "metric_key", "recorded_at",
                         "metric_value")


def telemetry_series(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Per requested key, the ordered list of (date, value) text pairs; [] for a key without rows."""
    points = history.groupBy("metric_key").agg(F.array_sort(F.collect_list(F.struct(
        "recorded_at", "seq", iso_utc(F.col("recorded_at"), "").alias("date"),
        python_float_text(F.col("metric_value")).alias("value")))).alias("_p"))
    empty = F.array().cast("array<struct<date:string,value:string>>")
    return (keys.select("metric_key").distinct().join(points, "metric_key", "left")
                .select("metric_key", F.coalesce(
                    F.transform("_p", lambda p: F.struct(p["date"].alias("date"), p["value"].alias("value"))),
                    empty).alias("points")))


def telemetry_conform(raw: DataFrame, as_of: datetime) -> DataFrame:
    problem = (F.when(F.coalesce(F.col("repeater_id"), F.lit("")) == "", F.lit("missing_repeater_id"))
                .when(F.coalesce(F.col("metric_key"), F.lit("")) == "", F.lit("missing_metric_key"))
                .when(F.col("metric_value").isNull(), F.lit("missing_value")))
    return (raw.withColumn("recorded_at", to_millis(F.coalesce(F.col("recorded_at"), F.lit(as_of))))
               .withColumn("problem", problem).withColumn("ok", F.col("problem").isNull()))


def telemetry_latest_values(telemetry: DataFrame) -> DataFrame:
    latest = latest_per_key(telemetry, ["repeater_id", "metric_key"],
                            [F.col("recorded_at").desc(), F.col("seq").desc()])
    return latest.select("repeater_id", "metric_key", "repeater_name", "recorded_at", "metric_value")


def telemetry_hourly_rollup(telemetry: DataFrame) -> DataFrame:
    v = F.when(~F.isnan("metric_value"), F.col("metric_value"))
    return telemetry.groupBy("repeater_id", "metric_key", F.date_trunc("hour", "recorded_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.isnan("metric_value"), True)).alias("nan_count"),
        F.min(v).alias("min_value"), F.avg(v).alias("mean_value"), F.max(v).alias("max_value"))


def repeater_silence_report(repeaters: DataFrame, telemetry: DataFrame, as_of: datetime,
                            silence_hours: int = 24) -> DataFrame:
    last = (telemetry.filter(F.col("recorded_at") <= F.lit(as_of))
                     .groupBy(F.col("repeater_id").alias("id")).agg(F.max("recorded_at").alias("last_seen")))
    enabled = repeaters_current(repeaters).filter(F.col("enabled"))
    cutoff = F.lit(as_of) - F.make_dt_interval(hours=F.lit(silence_hours))
    return (enabled.join(last, "id", "left")
                   .filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
                   .select("id", "name", "gateway_id", "last_seen"))


def request_response_latency(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    corr = response_correlate(attempts, responses)
    delay = F.when(F.col("answered"), F.floor(
        (F.unix_micros("response_at") - F.unix_micros("first_sent_at")) / 1000).cast("long"))
    return (corr.withColumn("_delay", delay)
                .groupBy("gateway_id", "kind")
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.count(F.when(F.col("answered"), True)).alias("answered"),
                     F.sum(F.col("attempts") - 1).cast("long").alias("retries"),
                     F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _delay)").cast("long")
                      .alias("median_delay_ms")))


def battery_percentile_approx(telemetry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    v = telemetry.filter((F.col("metric_key") == "battery_voltage") & ~F.isnan("metric_value"))
    q = F.percentile_approx("metric_value", [0.1, 0.5, 0.9], accuracy)
    return (v.groupBy("repeater_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("repeater_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                     F.col("_q")[2].alias("p90")))
