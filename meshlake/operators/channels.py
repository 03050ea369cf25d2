"""Channel slots of every gateway: listing, name resolution, secrets, create and delete.

A gateway radio has eight channel slots.  A snapshot row per (gateway, slot)
records the name, the 16-byte secret and whether reading the slot failed; a
failed read hides that slot and every higher one.  Slot snapshots are tiny
(eight rows per gateway), but the number of gateways is not bounded, so joins
against them are left to adaptive execution, which broadcasts them when their
measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.text import (all_zero_bytes, bytes_hex, drop_leading_hashes, is_blank,
                                     secret_hex_of, strip_ws)

SLOTS_PER_DEVICE = 8
ZERO_SECRET_HEX = "00" * 16


def _slot_snapshot(slots: DataFrame) -> DataFrame:
    """Each (gateway, slot) with its visibility; a snapshot holds every slot once."""
    snap = slots
    first_failed = (snap.filter(F.col("failed"))
                        .groupBy("gateway_id").agg(F.min("slot").alias("_first_failed")))
    empty = (F.coalesce(F.col("channel_name"), F.lit("")) == "") & all_zero_bytes(F.col("channel_secret"))
    return (snap.join(first_failed, "gateway_id", "left")
                .withColumn("_readable", F.col("slot").between(0, SLOTS_PER_DEVICE - 1) &
                            (F.col("_first_failed").isNull() | (F.col("slot") < F.col("_first_failed"))))
                .withColumn("_empty", empty))


def channel_list(slots: DataFrame) -> DataFrame:
    """Configured channels: readable, non-empty slots.

    Columns: gateway_id, slot, channel_idx (the slot's index, or the slot
    number), name, secret_hex (lower-case hex, '' for none).
    """
    snap = _slot_snapshot(slots)
    return (snap.filter(F.col("_readable") & ~F.col("_empty"))
                .select("gateway_id", "slot",
                        F.coalesce("channel_idx", "slot").alias("channel_idx"),
                        F.coalesce("channel_name", F.lit("")).alias("name"),
                        F.coalesce(bytes_hex(F.col("channel_secret")), F.lit("")).alias("secret_hex")))


def send_channel_key(name):
    """Name as a sender types it: no surrounding white space, no leading '#', lower case."""
    return F.lower(drop_leading_hashes(strip_ws(name)))


def channel_resolve(requests: DataFrame, channels: DataFrame, name_col: str = "channel") -> DataFrame:
    """Resolve each request's channel name to the lowest matching listed slot.

    Names are compared without leading '#' and ignoring case.  Surrounding white
    space is removed from the requested name only; in a slot's name it counts.  ``requests``
    needs ``seq``, ``gateway_id`` and ``name_col``; the result adds ``found``,
    ``channel_idx``, ``channel_name`` and ``secret_hex``.
    """
    by_key = (channels.withColumn("_key", F.lower(drop_leading_hashes(F.col("name"))))
                      .groupBy("gateway_id", "_key")
                      .agg(F.min_by(F.struct("channel_idx", "name", "secret_hex"), F.col("slot")).alias("_hit")))
    req = requests.withColumn("_key", F.when(~is_blank(F.col(name_col)),
                                             send_channel_key(F.col(name_col))))
    out = req.join(by_key, ["gateway_id", "_key"], "left")
    return (out.withColumn("found", F.col("_hit").isNotNull())
               .withColumn("channel_idx", F.col("_hit.channel_idx"))
               .withColumn("channel_name", F.col("_hit.name"))
               .withColumn("secret_hex", F.col("_hit.secret_hex"))
               .drop("_key", "_hit"))


def channel_secret(requests: DataFrame) -> DataFrame:
    """Secret of each create request: password if given and non-empty, else the stripped name."""
    source = F.when(F.coalesce(F.col("password"), F.lit("")) != "", F.col("password")) \
              .otherwise(strip_ws(F.col("name")))
    return requests.withColumn("secret_hex", secret_hex_of(source))


def _creates(requests: DataFrame) -> DataFrame:
    return (requests.filter(F.col("route") == "channel_create")
                    .select("seq", "gateway_id", F.col("name").alias("_raw"), "password")
                    .withColumn("name", strip_ws(F.col("_raw"))))


def channel_allocate(requests: DataFrame, slots: DataFrame) -> DataFrame:
    """Place create requests in each gateway's lowest free slots, judged against the snapshot.

    Outcomes in order: 'blank_name'; 'duplicate' when a listed slot or an
    earlier accepted request of the gateway has the same name ignoring case
    ('#' kept); 'full' when no free slot is left; else 'created' with the slot
    and the derived secret.  Free slots are readable empty slots, taken lowest
    first by accepted requests in seq order.
    """
    snap = _slot_snapshot(slots)
    listed_names = (snap.filter(F.col("_readable") & ~F.col("_empty"))
                        .select("gateway_id", F.lower(F.coalesce("channel_name", F.lit(""))).alias("_lname"))
                        .distinct().withColumn("_listed", F.lit(True)))
    free = (snap.filter(F.col("_readable") & F.col("_empty"))
                .withColumn("_k", F.row_number().over(Window.partitionBy("gateway_id").orderBy("slot")))
                .select("gateway_id", "_k", "slot"))
    req = channel_secret(_creates(requests)).withColumn("_lname", F.lower(F.col("name")))
    req = req.join(listed_names, ["gateway_id", "_lname"], "left")
    blank = is_blank(F.col("_raw"))
    candidate = ~blank & F.col("_listed").isNull()
    # The first request of each new name is the one that can be accepted;
    # later requests with that name are duplicates of it when it is created.
    first_of_name = F.row_number().over(Window.partitionBy("gateway_id", "_lname").orderBy("seq")) == 1
    req = req.withColumn("_first", F.when(candidate, first_of_name).otherwise(F.lit(False)))
    firsts = (req.filter("_first")
                 .withColumn("_k", F.row_number().over(Window.partitionBy("gateway_id").orderBy("seq")))
                 .join(free, ["gateway_id", "_k"], "left")
                 .select("seq", F.col("slot").alias("_slot"), "gateway_id", "_lname"))
    created_names = (firsts.filter(F.col("_slot").isNotNull())
                           .select("gateway_id", "_lname", F.lit(True).alias("_taken")))
    out = (req.join(firsts.select("seq", "_slot"), "seq", "left")
              .join(created_names, ["gateway_id", "_lname"], "left"))
    outcome = (F.when(blank, F.lit("blank_name"))
                .when(F.col("_listed").isNotNull(), F.lit("duplicate"))
                .when(F.col("_slot").isNotNull(), F.lit("created"))
                .when(~F.col("_first") & F.col("_taken").isNotNull(), F.lit("duplicate"))
                .otherwise(F.lit("full")))
    created = outcome == "created"
    return out.select("seq", "gateway_id", outcome.alias("outcome"),
                      F.when(created, F.col("_slot")).alias("slot"), "name",
                      F.when(created, F.col("secret_hex")).alias("secret_hex"))


def channel_release(requests: DataFrame, slots: DataFrame) -> DataFrame:
    """Delete requests: clear the lowest listed slot whose name equals the request's, ignoring case.

    Judged against the snapshot: when several requests reach the same slot,
    the lowest seq deletes it and the others are 'not_found'.
    """
    listed = channel_list(slots)
    targets = (listed.withColumn("_lname", F.lower(F.col("name")))
                     .groupBy("gateway_id", "_lname").agg(F.min("slot").alias("_slot")))
    req = (requests.filter(F.col("route") == "channel_delete")
                   .select("seq", "gateway_id", F.lower(strip_ws(F.col("name"))).alias("_lname"),
                           is_blank(F.col("name")).alias("_blank")))
    out = req.join(targets, ["gateway_id", "_lname"], "left")
    out = out.withColumn("_slot", F.when(~F.col("_blank"), F.col("_slot")))
    first = F.row_number().over(Window.partitionBy("gateway_id", "_slot").orderBy("seq")) == 1
    deleted = F.col("_slot").isNotNull() & first
    return out.select("seq", "gateway_id",
                      F.when(deleted, F.lit("deleted")).otherwise(F.lit("not_found")).alias("outcome"),
                      F.when(deleted, F.col("_slot")).alias("slot"))


def snapshot_after(slots: DataFrame, created: DataFrame | None, deleted: DataFrame | None) -> DataFrame:
    """The slot snapshot after created and deleted outcomes (either may be None); other slots unchanged."""
    parts = []
    if created is not None:
        parts.append(created.filter(F.col("outcome") == "created")
                            .select("gateway_id", "slot", F.col("name").alias("_new_name"),
                                    F.col("secret_hex").alias("_new_secret")))
    if deleted is not None:
        parts.append(deleted.filter(F.col("outcome") == "deleted")
                            .select("gateway_id", "slot", F.lit("").alias("_new_name"),
                                    F.lit(ZERO_SECRET_HEX).alias("_new_secret")))
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    out = slots.join(changes, ["gateway_id", "slot"], "left")
    changed = F.col("_new_secret").isNotNull()
    return out.select(
        "gateway_id", "slot", "failed",
        F.when(changed, F.col("_new_name")).otherwise(F.col("channel_name")).alias("name"),
        F.when(changed, F.col("_new_secret")).otherwise(bytes_hex(F.col("channel_secret"))).alias("secret_hex"))


def channel_changes_apply(requests: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply creates and deletes to the snapshot; returns (new snapshot, outcomes)."""
    created = channel_allocate(requests, slots)
    deleted = channel_release(requests, slots)
    outcomes = created.select("seq", "gateway_id", "outcome", "slot").unionByName(deleted)
    return snapshot_after(slots, created, deleted), outcomes
