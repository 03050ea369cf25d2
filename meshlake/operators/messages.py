"""Message history: deduplication, paging, summaries and the live-feed form.

The stored message log keeps every copy of a message that was heard more than
once.  A message's identity is (gateway, type, channel index, sender clock,
sender key prefix, text); the copy received last wins, ties broken by the
highest ``seq``.  Every read deduplicates first and filters after, because the
channel name is outside the identity: filtering first could revive an older
copy.  Filters on identity columns (gateway, type) and lower bounds on the
receive time cannot change a surviving winner, so those are applied before the
shuffle.
"""

from __future__ import annotations

from datetime import datetime
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.text import iso_utc, to_millis
from meshlake.operators.contacts import contact_prefix_index
from meshlake.operators.ordering import latest_per_key, small_rank, with_rank
from meshlake.sources.tables import month_key

IDENTITY = ["gateway_id", "msg_type", "channel_idx", "sender_timestamp", "sender_pubkey_prefix", "text"]


def latest_first() -> list[Column]:
    """Latest received first; ``seq`` breaks ties (a poll shares one receive time)."""
    return [F.col("received_at").desc(), F.col("seq").desc()]


PAGE_LIMIT_MAX = 1000


def messages_dedup(messages: DataFrame) -> DataFrame:
    """Latest received copy of each message identity, all columns as stored."""
    return latest_per_key(messages, IDENTITY, latest_first())


def _channel_arg(channel: str) -> str:
    name = channel.strip() if channel is not None else ""
    if not name:
        raise ValueError("channel must be a non-empty name")
    return name


def channel_history(messages: DataFrame, gateway_id: int, channel: str,
                    since: datetime | None = None) -> DataFrame:
    """Deduplicated channel messages of one gateway whose channel name is exactly ``channel``.

    Before the deduplication shuffle the rows are cut to the gateway, to
    ``received_at >= since`` and to the (type, channel index) pairs that ever
    carried this name on the gateway (a winner with the name has one of them);
    the name itself is checked on the winners.
    """
    name = _channel_arg(channel)
    pre = messages.filter(F.col("gateway_id") == F.lit(gateway_id))
    if since is not None:
        pre = pre.filter(F.col("received_at") >= F.lit(since))
        pre = pre.filter(F.col("ym") >= month_key(F.lit(since))) if "ym" in messages.columns else pre
    indexes = pre.filter(F.col("channel_name") == name).select("msg_type", "channel_idx").distinct()
    # Two message types times 256 eight-bit indexes at most: a broadcast of bounded size.
    pre = pre.join(F.broadcast(indexes), ["msg_type", "channel_idx"], "left_semi")
    return messages_dedup(pre).filter(F.col("channel_name") == name)


def _page_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("rank").cast("int").alias("rank"), F.col("received_at").alias("ts"), F.col("sender_name").alias("sender"),
                     F.col("path_len").alias("hops"), "text")


def _order(order: str) -> list[Column]:
    if order == "asc":
        return [F.col("received_at").asc(), F.col("seq").asc()]
    if order == "desc":
        return [F.col("received_at").desc(), F.col("seq").desc()]
    raise ValueError("order must be 'asc' or 'desc'")


def messages_page(messages: DataFrame, gateway_id: int, channel: str, offset: int = 0,
                  limit: int = 100, order: str = "asc") -> DataFrame:
    """One page of a channel's history: rows ``offset+1 .. offset+limit`` in the order.

    ``rank`` is the 1-based position before the offset.  The sort is a
    top-k (``TakeOrderedAndProject``), so its cost is bounded by the page.
    """
    if offset < 0:
        raise ValueError("offset must be >= 0")
    if not 1 <= limit <= PAGE_LIMIT_MAX:
        raise ValueError(f"limit must be between 1 and {PAGE_LIMIT_MAX}")
    ordering = _order(order)
    top = channel_history(messages, gateway_id, channel).orderBy(*ordering).limit(offset + limit)
    return _page_columns(small_rank(top, ordering).filter(F.col("rank") > offset))


def messages_since(messages: DataFrame, gateway_id: int, channel: str, since: datetime,
                   order: str = "asc") -> DataFrame:
    """Every deduplicated message of the channel received at or after ``since``; no limit."""
    ordering = _order(order)
    return _page_columns(with_rank(channel_history(messages, gateway_id, channel, since), ordering))


def message_envelope(page: DataFrame, channel: str) -> DataFrame:
    """Fold a page into one row: channel, rows returned and the ordered message list."""
    name = _channel_arg(channel)
    item = F.struct("rank", "ts", "sender", "hops", "text")
    return page.agg(
        F.count(F.lit(1)).cast("int").alias("count"),
        F.array_sort(F.collect_list(item)).alias("_items"),
    ).select(F.lit(name).alias("channel"), "count",
             F.transform("_items", lambda m: F.struct(m["ts"].alias("ts"), m["sender"].alias("sender"),
                                                       m["hops"].alias("hops"), m["text"].alias("text")))
              .alias("messages"))


def channel_latest_pages(messages: DataFrame, per_channel: int = 100) -> DataFrame:
    """Newest ``per_channel`` deduplicated messages of every named channel on every gateway.

    The per-group limit plans as a partial ``WindowGroupLimit`` before the
    shuffle, so a busy channel contributes at most ``per_channel`` rows per task.
    """
    winners = messages_dedup(messages).filter(F.col("channel_name") != "")
    w = Window.partitionBy("gateway_id", "channel_name").orderBy(*latest_first())
    ranked = winners.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= per_channel)
    return ranked.select("gateway_id", "channel_name", "rank", "seq", F.col("received_at").alias("ts"),
                         F.col("sender_name").alias("sender"), F.col("path_len").alias("hops"), "text")


def _identity_groups(messages: DataFrame, *extra: Column) -> DataFrame:
    """One row per identity with its copy count, winner and any extra aggregates.

    A hash aggregation with map-side partial aggregation: an identity with
    many copies is reduced in every task before the exchange.
    """
    winner = F.max_by(F.struct("channel_name", "sender_name", "received_at", "seq"),
                      F.struct("received_at", "seq"))
    return messages.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("copies"), winner.alias("w"), *extra)


def message_channel_summary(messages: DataFrame) -> DataFrame:
    """Per gateway and channel: winners, distinct senders, time range and all copies."""
    ids = _identity_groups(messages)
    return (ids.groupBy("gateway_id", "msg_type", "channel_idx", F.col("w.channel_name").alias("channel_name"))
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count_distinct(F.when(F.col("w.sender_name") != "", F.col("w.sender_name"))).alias("senders"),
                    F.min("w.received_at").alias("first_at"),
                    F.max("w.received_at").alias("last_at"),
                    F.sum("copies").alias("copies")))


def message_redelivery_stats(messages: DataFrame) -> DataFrame:
    """Per gateway: rows, identities, repeated identities, largest repeat delay, cross-month repeats."""
    ids = _identity_groups(
        messages,
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"),
        F.min(month_key(F.col("received_at"))).alias("_m0"), F.max(month_key(F.col("received_at"))).alias("_m1"))
    delay = F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / 1_000_000).cast("long")
    return ids.groupBy("gateway_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("identities"),
        F.count(F.when(F.col("copies") > 1, True)).alias("repeated"),
        F.coalesce(F.max(delay), F.lit(0)).cast("long").alias("max_delay_seconds"),
        F.count(F.when(F.col("_m0") != F.col("_m1"), True)).alias("cross_month"))


def identity_collisions(messages: DataFrame) -> DataFrame:
    """Identities whose copies name different senders, with the name the winner keeps."""
    ids = _identity_groups(messages, F.collect_set("sender_name").alias("_names"))
    return (ids.filter(F.size("_names") >= 2)
               .select(*IDENTITY, F.array_sort("_names").alias("names"),
                       F.col("w.sender_name").alias("kept_name"), F.col("copies").alias("rows")))


def approx_distinct_senders(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct senders per gateway, channel name and month.

    Channel rows count non-empty sender names, direct rows non-empty key prefixes.  A sketch
    grows with its senders up to the size that ``rsd``, the relative standard deviation, needs,
    and a task holds few sketches at once, however many channels and months there are.
    """
    size = min(max(ceil(2 * log2(1.04 / rsd)), 4), 21)
    w = messages_dedup(messages)
    sender = (F.when((F.col("msg_type") == "PRIV") & (F.col("sender_pubkey_prefix") != ""),
                     F.concat(F.lit("k:"), F.col("sender_pubkey_prefix")))
               .when((F.col("msg_type") != "PRIV") & (F.col("sender_name") != ""),
                     F.concat(F.lit("n:"), F.col("sender_name"))))
    return (w.groupBy("gateway_id", "channel_name", month_key(F.col("received_at")).alias("ym"))
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg(sender, size)).alias("senders")))


def direct_sender_activity(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per gateway and sender key prefix: deduplicated direct messages and the indexed contact name."""
    direct = messages_dedup(messages.filter(F.col("msg_type") == "PRIV"))
    per_sender = direct.groupBy("gateway_id", "sender_pubkey_prefix").agg(
        F.count(F.lit(1)).alias("messages"), F.max("received_at").alias("last_at"))
    index = contact_prefix_index(contacts).select(
        "gateway_id", F.col("prefix").alias("sender_pubkey_prefix"), F.col("name").alias("contact_name"))
    return per_sender.join(index, ["gateway_id", "sender_pubkey_prefix"], "left")


def feed_event(messages: DataFrame) -> DataFrame:
    """Each message row as its live-feed JSON event ``{"type": "new_message", "data": {...}}``.

    All eight data fields are always present; the receive time is ISO-8601 UTC
    with ``+00:00``.  Needs a UTC session.
    """
    data = F.struct(
        "msg_type", "channel_idx", "channel_name", "sender_name", "text", "sender_timestamp",
        F.col("snr").cast("double").alias("snr"),
        iso_utc(F.col("received_at")).alias("received_at"))
    event = F.to_json(F.struct(F.lit("new_message").alias("type"), data.alias("data")),
                      {"ignoreNullFields": "false"})
    return messages.select("seq", "gateway_id", event.alias("event"))


def messages_conform(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Fill stored defaults, check ranges and name each row's first problem (null if none).

    Returns the conformed rows with ``ok`` and ``problem`` added; timestamps are
    cut to milliseconds and the SNR is narrowed to float.
    """
    filled = raw.select(
        "seq", "gateway_id",
        to_millis(F.coalesce(F.col("received_at"), F.lit(as_of))).alias("received_at"),
        "msg_type",
        F.coalesce("channel_idx", F.lit(-1)).alias("channel_idx"),
        F.coalesce("channel_name", F.lit("")).alias("channel_name"),
        F.coalesce("sender_timestamp", F.lit(0)).cast("long").alias("sender_timestamp"),
        F.coalesce("sender_pubkey_prefix", F.lit("")).alias("sender_pubkey_prefix"),
        F.coalesce("sender_name", F.lit("")).alias("sender_name"),
        F.coalesce("path_len", F.lit(0)).alias("path_len"),
        F.coalesce(F.col("snr").cast("float"), F.lit(0.0).cast("float")).alias("snr"),
        "text",
        F.coalesce("txt_type", F.lit(0)).alias("txt_type"),
        F.coalesce("signature", F.lit("")).alias("signature"))
    problem = (F.when(F.coalesce(F.col("msg_type"), F.lit("")) == "", F.lit("missing_msg_type"))
                .when(F.col("text").isNull(), F.lit("missing_text"))
                .when(~F.col("channel_idx").between(-128, 127), F.lit("channel_idx_range"))
                .when(~F.col("sender_timestamp").between(0, 4294967295), F.lit("sender_timestamp_range"))
                .when(~F.col("path_len").between(0, 255), F.lit("path_len_range"))
                .when(~F.col("txt_type").between(0, 255), F.lit("txt_type_range")))
    return filled.withColumn("problem", problem).withColumn("ok", F.col("problem").isNull())
