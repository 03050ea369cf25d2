"""From captured device events to stored message rows.

A gateway drains its radio in polls.  Within a poll the events are read in
arrival order (``seq``) until the first end marker (``NO_MORE_MSGS``) or
``ERROR``; channel and direct messages before it become message rows, other
event types are ignored.  The drain cap counts every event; events past it are
still stored (they would have been read by the next poll) and only flagged.

Channel messages get their channel name from the gateway's listed slots and
their sender from the text (``"Sender: body"``); direct messages get their
sender name from the contact index by key prefix.  Replayed captures repeat
whole events with the same ``seq``; those are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.text import sender_split, to_millis
from meshlake.operators.channels import channel_list
from meshlake.operators.contacts import contact_prefix_index
from meshlake.sources.tables import MESSAGE_COLUMNS

DRAIN_CAP = 200
# Event numbers in a slice of a poll.
POLL_SLICE = 65_536
STOP_TYPES = ["NO_MORE_MSGS", "ERROR"]
ROUTES = {"CHANNEL_MSG_RECV": "CHAN", "CONTACT_MSG_RECV": "PRIV"}


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``seq``: capture replays repeat whole rows, so equal ``seq`` means equal rows.

    A plain ``distinct`` is a hash aggregation with a map-side partial step,
    cheaper than keeping the first row of each ``seq``.
    """
    return events.distinct()


def _first_stop() -> F.Column:
    return F.min(F.when(F.col("type").isin(*STOP_TYPES), F.col("seq"))).alias("_stop")


def _route() -> F.Column:
    return (F.when(F.col("_stop").isNotNull() & (F.col("seq") >= F.col("_stop")), F.lit("after_stop"))
             .when(F.col("type") == "CHANNEL_MSG_RECV", F.lit("CHAN"))
             .when(F.col("type") == "CONTACT_MSG_RECV", F.lit("PRIV"))
             .otherwise(F.lit("ignored")))


def drained_messages(events: DataFrame) -> DataFrame:
    """Distinct channel and direct events before their poll's first stop marker, with ``route``.

    Only the per-poll stop marker is needed here (events past the drain cap
    are stored too), so no positions are computed: the marker comes from a
    partially aggregated ``min`` joined back on the poll.
    """
    ev = distinct_events(events)
    stops = ev.groupBy("gateway_id", "poll_id").agg(_first_stop())
    return (ev.join(stops, ["gateway_id", "poll_id"])
              .withColumn("route", _route())
              .filter(F.col("route").isin("CHAN", "PRIV"))
              .drop("_stop"))


def event_route(events: DataFrame, max_drain: int = DRAIN_CAP) -> DataFrame:
    """Route each event of a poll: CHAN, PRIV, ignored, or after_stop; flag deferred ones.

    ``position`` numbers the events of a (gateway, poll) in seq order from 1;
    ``deferred`` is true past ``max_drain``.  A poll is numbered in slices of
    its event numbers, each starting from the count of the slices before it, so
    even a poll with a large share of all events is spread over many tasks.
    """
    poll = ["gateway_id", "poll_id"]
    ev = distinct_events(events).withColumn("_slice", F.floor(F.col("seq") / POLL_SLICE))
    slices = ev.groupBy(*poll, "_slice").agg(F.count(F.lit(1)).alias("_events"), _first_stop())
    whole = Window.partitionBy(*poll)
    earlier = F.sum("_events").over(whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(*poll, "_slice", F.coalesce(earlier, F.lit(0)).alias("_before"),
                           F.min("_stop").over(whole).alias("_stop"))
    in_slice = F.row_number().over(Window.partitionBy(*poll, "_slice").orderBy("seq"))
    return (ev.withColumn("_number", in_slice).join(slices, [*poll, "_slice"])
              .withColumn("position", (F.col("_before") + F.col("_number")).cast("int"))
              .withColumn("route", _route())
              .withColumn("deferred", F.col("position") > max_drain)
              .drop("_stop", "_slice", "_before", "_number"))


def _common(df: DataFrame) -> dict:
    return {
        "seq": F.col("seq"),
        "gateway_id": F.col("gateway_id"),
        "received_at": to_millis(F.col("received_at")),
        "sender_timestamp": F.coalesce("sender_timestamp", F.lit(0)).cast("long"),
        "path_len": F.coalesce("path_len", F.lit(0)).cast("int"),
        "snr": F.coalesce("snr", F.lit(0.0)).cast("float"),
        "txt_type": F.coalesce("txt_type", F.lit(0)).cast("int"),
    }


def channel_message_normalize(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel events to message rows: name from the listed slot, sender split from the text."""
    names = channels.groupBy("gateway_id", "channel_idx").agg(F.min_by("name", "slot").alias("_cname"))
    ev = events.withColumn("channel_idx", F.coalesce("channel_idx", F.lit(-1)))
    ev = ev.join(names, ["gateway_id", "channel_idx"], "left")
    sender, body = sender_split(F.col("text"))
    cols = _common(ev)
    cols.update({
        "msg_type": F.lit("CHAN"),
        "channel_idx": F.col("channel_idx").cast("int"),
        "channel_name": F.coalesce("_cname", F.lit("")),
        "sender_pubkey_prefix": F.lit(""),
        "sender_name": sender,
        "text": body,
        "signature": F.lit(""),
    })
    return ev.select(*[cols[c].alias(c) for c in MESSAGE_COLUMNS])


def direct_message_normalize(events: DataFrame, index: DataFrame) -> DataFrame:
    """Direct events to message rows: lower-cased key prefix, sender name from the contact index."""
    ev = events.withColumn("_prefix", F.lower(F.coalesce("pubkey_prefix", F.lit(""))))
    idx = index.select("gateway_id", F.col("prefix").alias("_prefix"), F.col("name").alias("_sname"))
    ev = ev.join(idx, ["gateway_id", "_prefix"], "left")
    cols = _common(ev)
    cols.update({
        "msg_type": F.lit("PRIV"),
        "channel_idx": F.lit(-1).cast("int"),
        "channel_name": F.lit(""),
        "sender_pubkey_prefix": F.col("_prefix"),
        "sender_name": F.coalesce("_sname", F.lit("")),
        "text": F.coalesce("text", F.lit("")),
        "signature": F.coalesce("signature", F.lit("")),
    })
    return ev.select(*[cols[c].alias(c) for c in MESSAGE_COLUMNS])


def message_union(*producers: DataFrame) -> DataFrame:
    """Bag union of message rows from channel, direct and outbound producers, in the stored columns."""
    rows = [p.select(*MESSAGE_COLUMNS) for p in producers]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def message_ingest(events: DataFrame, slots: DataFrame, contacts: DataFrame) -> DataFrame:
    """Captured events of whole polls to stored message rows (one per message event)."""
    routed = drained_messages(events)
    chan = channel_message_normalize(routed.filter(F.col("route") == "CHAN"), channel_list(slots))
    priv = direct_message_normalize(routed.filter(F.col("route") == "PRIV"), contact_prefix_index(contacts))
    return message_union(chan, priv)
