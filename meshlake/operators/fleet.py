"""Reports over a whole fleet: channel traffic, capture quality, silent stretches, batteries.

Several reports compare a row with the one before it.  ``with_previous`` does so
in slices of the order, so that a gateway or repeater with a large share of all
rows is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.text import all_zero_secret
from meshlake.operators.channels import channel_list
from meshlake.operators.ingest import DRAIN_CAP, STOP_TYPES, distinct_events, drained_messages
from meshlake.operators.joins import multiplied
from meshlake.operators.messages import messages_dedup
from meshlake.operators.ordering import latest_per_key
from meshlake.sources.tables import month_key

#: Seconds between two collections of a repeater's telemetry.
COLLECTION_SECONDS = 600
GAP_INTERVALS = 144
#: Voltage of an empty battery, and the slope above which a battery isn't taken to run down.
EMPTY_VOLTS, FALLING_VOLTS_PER_DAY = 3.2, -0.001
DAY_MICROS = 86_400_000_000
#: Event numbers in a slice of a gateway's polls.
POLL_SLICE = 1_000_000
#: A send may take this long, so its message can carry an earlier time than the log of sends.
SEND_SECONDS = 10


def with_previous(df: DataFrame, key: str, order: str, value: str, part: Column) -> DataFrame:
    """Add ``previous``: ``value`` of the row before, by ``order`` within ``key``, or null.

    ``part`` numbers slices of the order.  A slice's first row takes the last
    value of the slice before it.  Keys and values must not be null.
    """
    rows = df.withColumn("_part", part).withColumn(
        "previous", F.lag(value).over(Window.partitionBy(key, "_part").orderBy(order)))
    lasts = rows.groupBy(key, "_part").agg(F.max_by(value, order).alias("_last"))
    carried = lasts.select(key, "_part", F.lag("_last").over(Window.partitionBy(key).orderBy("_part")).alias("_carried"))
    return (rows.join(carried, [key, "_part"])
                .withColumn("previous", F.coalesce("previous", "_carried")).drop("_part", "_carried"))


def channel_traffic_daily(messages: DataFrame) -> DataFrame:
    """Messages and distinct named senders per gateway, channel and UTC day, each message once."""
    kept = messages_dedup(messages).filter(F.col("channel_name") != "")
    return kept.groupBy("gateway_id", "channel_name", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.when(F.col("sender_name") != "", F.col("sender_name"))).alias("senders"))


def poll_drain_health(events: DataFrame, max_drain: int = DRAIN_CAP) -> DataFrame:
    """Polls per gateway and UTC day, and those that hit the drain cap, failed or came late.

    A poll is late if it was received before the gateway's previous poll.
    """
    ev = distinct_events(events.select("seq", "gateway_id", "poll_id", "type", "received_at"))
    poll = ["gateway_id", "poll_id"]
    polls = ev.groupBy(*poll).agg(F.min("received_at").alias("polled_at"), F.min("seq").alias("first_seq"),
                                  F.count(F.lit(1)).alias("events"))
    # Spark cuts each poll to the cap before the shuffle.
    head = (ev.withColumn("_position", F.row_number().over(Window.partitionBy(*poll).orderBy("seq")))
              .filter(F.col("_position") <= max_drain))
    markers = head.filter(F.col("type").isin(*STOP_TYPES)).groupBy(*poll).agg(F.min_by("type", "seq").alias("marker"))
    polls = with_previous(polls.join(markers, poll, "left"), "gateway_id", "first_seq", "polled_at",
                          F.floor(F.col("first_seq") / POLL_SLICE))
    return polls.groupBy("gateway_id", F.to_date("polled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if((F.col("events") >= max_drain) & F.col("marker").isNull()).alias("capped"),
        F.count_if(F.col("marker") == "ERROR").alias("errored"),
        F.count_if(F.col("polled_at") < F.col("previous")).alias("late"))


def telemetry_gap_report(telemetry: DataFrame, intervals: int = GAP_INTERVALS) -> DataFrame:
    """Stretches between two battery readings that are longer than so many collection intervals."""
    times = telemetry.filter(F.col("metric_key") == "battery_voltage").select("repeater_id", "recorded_at").distinct()
    times = with_previous(times, "repeater_id", "recorded_at", "recorded_at", month_key(F.col("recorded_at")))
    length = F.unix_micros("recorded_at") - F.unix_micros("previous")
    interval = COLLECTION_SECONDS * 1_000_000
    return times.filter(length > intervals * interval).select(
        "repeater_id", F.col("previous").alias("gap_start"), F.col("recorded_at").alias("gap_end"),
        F.floor(length / interval).cast("long").alias("gap_intervals"))


def battery_trend_monthly(telemetry: DataFrame) -> DataFrame:
    """Slope of each repeater's battery voltage per month, and the days left until it is empty.

    The slope is that of the least-squares line through the month's readings.
    """
    volts = F.col("metric_value")
    readings = telemetry.filter(
        (F.col("metric_key") == "battery_voltage") & (volts > 0) & (volts < float("inf"))
    ).select("repeater_id", "recorded_at", volts.alias("volts")).distinct()
    month = F.date_trunc("month", "recorded_at")
    day = (F.unix_micros("recorded_at") - F.unix_micros(month)) / DAY_MICROS
    lines = readings.withColumn("_day", day).groupBy("repeater_id", F.to_date(month).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("recorded_at").alias("last_at"),
        F.when(F.min("_day") < F.max("_day"), F.regr_slope("volts", "_day")).alias("_slope"),
        (F.max("_day") - F.avg("_day")).alias("_ahead"), F.avg("volts").alias("_mean"))
    slope = F.round("_slope", 6)
    left = (F.col("_mean") + F.col("_slope") * F.col("_ahead") - EMPTY_VOLTS) / -F.col("_slope")
    return lines.select("repeater_id", "month", "readings", "last_at", slope.alias("volts_per_day"),
                        F.when(slope < FALLING_VOLTS_PER_DAY, F.greatest(left, F.lit(0.0))).alias("days_left"))


def enabled_times(versions: DataFrame, as_of: datetime) -> DataFrame:
    """When each repeater's monitoring was enabled before ``as_of``, cut at months.

    A version holds from its time to that of the repeater's next one, the last
    to ``as_of``; of versions with equal times the greatest ``seq`` holds.
    Returns ``id``, ``month`` and the half-open stretch ``start`` to ``end``.
    """
    held = latest_per_key(versions.filter(F.col("created_at") < F.lit(as_of)), ["id", "created_at"], [F.col("seq").desc()])
    following = F.lead("created_at").over(Window.partitionBy("id").orderBy("created_at"))
    held = held.withColumn("until", F.coalesce(following, F.lit(as_of))).filter("enabled")
    first, last = F.date_trunc("month", "created_at"), F.date_trunc("month", F.col("until") - F.expr("INTERVAL 1 MICROSECOND"))
    months = held.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    return months.select("id", "month", F.greatest("created_at", "month").alias("start"),
                         F.least("until", F.col("month") + F.expr("INTERVAL 1 MONTH")).alias("end"))


def repeater_availability_monthly(versions: DataFrame, telemetry: DataFrame, as_of: datetime) -> DataFrame:
    """Share of the due collections that each repeater answered per month while it was enabled.

    A battery reading shows an answer.  It counts if it falls in a stretch of
    enabled time of its repeater, which is looked up within the month.
    """
    times = enabled_times(versions, as_of)
    readings = (telemetry.filter((F.col("metric_key") == "battery_voltage") & (F.col("recorded_at") < F.lit(as_of)))
                .select(F.col("repeater_id").alias("id"), "recorded_at").distinct()
                .withColumn("month", F.date_trunc("month", "recorded_at")))
    answered = (readings.join(times, ["id", "month"])
                .filter((F.col("recorded_at") >= F.col("start")) & (F.col("recorded_at") < F.col("end")))
                .groupBy("id", "month").agg(F.count(F.lit(1)).alias("readings")))
    enabled = times.groupBy("id", "month").agg(
        F.floor(F.sum(F.unix_micros("end") - F.unix_micros("start")) / 1_000_000).cast("long").alias("enabled_seconds"))
    count = F.coalesce("readings", F.lit(0))
    return enabled.join(answered, ["id", "month"], "left").select(
        "id", F.to_date("month").alias("month"), "enabled_seconds", count.cast("long").alias("readings"),
        F.try_divide(count * COLLECTION_SECONDS, F.col("enabled_seconds")).alias("availability"))


#: Running counters of a status response and the daily sums made of them.
COUNTERS = {"nb_sent": "packets_sent", "nb_recv": "packets_received", "airtime": "tx_airtime", "rx_airtime": "rx_airtime"}


def repeater_traffic_daily(responses: DataFrame) -> DataFrame:
    """Packets, airtime and restarts per repeater and UTC day, from the running counters of its status.

    A counter grows by its difference from the last response that had it, or by
    all it shows if the repeater has started since: the counter fell, or the
    uptime is less than the time passed.  Days are handled apart, and each takes
    over the last values of the days before it, so a repeater with a large share
    of all responses is spread over many tasks.
    """
    rows = responses.filter((F.col("kind") == "STATUS") & (F.col("pubkey_prefix") != "")).select(
        F.lower("pubkey_prefix").alias("pubkey_prefix"), "seq", "received_at", F.to_date("received_at").alias("day"),
        F.col("status.uptime").alias("uptime"), *(F.col(f"status.{c}").alias(c) for c in COUNTERS)).distinct()
    repeater_day, order = ["pubkey_prefix", "day"], F.struct("received_at", "seq")
    # The response itself is a track of its own, since restarts look at the last one with or without counters.
    tracks = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("n"), F.col("received_at").alias("at")))
              for c in COUNTERS} | {"response": F.struct(F.lit(0).cast("long").alias("n"), F.col("received_at").alias("at"))}
    rows = rows.withColumns({f"_{t}": value for t, value in tracks.items()})
    days = rows.groupBy(*repeater_day).agg(*(
        F.max_by(f"_{t}", F.when(F.col(f"_{t}").isNotNull(), order)).alias(f"_{t}") for t in tracks))
    before_day = Window.partitionBy("pubkey_prefix").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*repeater_day, *(F.last(f"_{t}", True).over(before_day).alias(f"_before_{t}") for t in tracks))
    within_day = Window.partitionBy(*repeater_day).orderBy("received_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(carried, repeater_day).withColumns({
        f"_last_{t}": F.coalesce(F.last(f"_{t}", True).over(within_day), f"_before_{t}") for t in tracks})

    def restarted(track: str) -> Column:
        passed = F.unix_micros("received_at") - F.unix_micros(F.col(f"_last_{track}.at"))
        return F.coalesce(F.col("uptime") * 1_000_000 < passed, F.lit(False))

    def grown(counter: str) -> Column:
        last = F.col(f"_last_{counter}.n")
        return F.when(last.isNotNull(), F.when(restarted(counter) | (F.col(counter) < last), F.col(counter))
                      .otherwise(F.col(counter) - last))

    return rows.groupBy(*repeater_day).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(restarted("response")).alias("restarts"),
        *(F.coalesce(F.sum(grown(c)), F.lit(0)).alias(name) for c, name in COUNTERS.items()))


def heard_channel_messages(events: DataFrame, slots: DataFrame) -> DataFrame:
    """Channel events as stored by the ingest, with the secret and name of their gateway's slot.

    The secret, not the name, tells a channel throughout the fleet.  Events without a slot or
    with an empty secret are left out; of several slots with one index the highest counts.
    """
    secrets = channel_list(slots).groupBy("gateway_id", "channel_idx").agg(
        F.max_by(F.struct("secret_hex", "name"), "slot").alias("_slot"))
    heard = drained_messages(events).filter(F.col("route") == "CHAN").join(secrets, ["gateway_id", "channel_idx"])
    return heard.filter(~all_zero_secret(F.col("_slot.secret_hex"))).select(
        "seq", "gateway_id", "received_at", "path_len", F.col("_slot.secret_hex").alias("secret_hex"),
        F.col("_slot.name").alias("channel_name"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("sender_timestamp", F.lit(0)).cast("long").alias("sender_timestamp"))


def message_reach(events: DataFrame, slots: DataFrame) -> DataFrame:
    """Each channel message once for the fleet: who heard it first, how many did, over how few hops.

    Copies are first counted per gateway, so that a message that all of them hear again and
    again is small before its gateways meet.
    """
    message = ["secret_hex", "sender_timestamp", "text"]
    first = F.struct("received_at", "seq", "gateway_id", "channel_name")
    per_gateway = heard_channel_messages(events, slots).groupBy(*message, "gateway_id").agg(
        F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"), F.min("path_len").alias("min_hops"))
    found = per_gateway.groupBy(*message).agg(
        F.min("first").alias("first"), F.count(F.lit(1)).alias("gateways"), F.sum("copies").alias("copies"),
        F.min("min_hops").alias("min_hops"))
    return found.select(
        F.col("first.seq").alias("first_seq"), F.col("first.gateway_id").alias("first_gateway_id"),
        F.col("first.received_at").alias("first_at"), F.col("first.channel_name").alias("channel_name"),
        "sender_timestamp", "text", "gateways", "copies", F.col("min_hops").cast("int").alias("min_hops"))


def sent_message_reach(sent: DataFrame, events: DataFrame, slots: DataFrame) -> DataFrame:
    """How many other gateways heard each message sent from the dashboard, when first, over how few hops.

    ``sent`` holds the stored sends with the secret of their channel.  What a gateway heard belongs
    to the earliest send with the same channel secret and text that another gateway made at most
    ten seconds later.
    """
    message = ["secret_hex", "text", "sender_timestamp"]
    heard = heard_channel_messages(events, slots).groupBy(*message, "gateway_id").agg(
        F.min("received_at").alias("heard_at"), F.min("path_len").alias("hops"))
    said = sent.select("seq", F.col("gateway_id").alias("_from"), "secret_hex", F.col("sender_timestamp").alias("_second"),
                       F.concat("sender_name", F.lit(": "), "text").alias("text"))
    # Of equal messages sent within a second, an event can only belong to the first or,
    # if it comes from that one's gateway, to the first of another gateway.
    second = ["secret_hex", "text", "_second"]
    firsts = (said.groupBy(*second, "_from").agg(F.min("seq").alias("seq"))
              .withColumn("_order", F.row_number().over(Window.partitionBy(*second).orderBy("seq"))).filter("_order <= 2")
              .withColumn("sender_timestamp", F.explode(F.sequence(F.col("_second") - SEND_SECONDS, F.col("_second")))))
    matched = (heard.join(multiplied(firsts), message).filter(F.col("gateway_id") != F.col("_from"))
               .groupBy(*message, "gateway_id")
               .agg(F.min(F.struct("_second", "seq")).alias("_send"), F.min("heard_at").alias("heard_at"), F.min("hops").alias("hops")))
    reach = matched.groupBy(F.col("_send.seq").alias("seq")).agg(
        F.count_distinct("gateway_id").alias("heard_by"), F.min("heard_at").alias("first_heard_at"), F.min("hops").alias("min_hops"))
    return sent.select("seq", "gateway_id").join(reach, "seq", "left").select(
        "seq", "gateway_id", F.coalesce("heard_by", F.lit(0)).cast("long").alias("heard_by"), "first_heard_at", "min_hops")
