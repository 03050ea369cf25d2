"""Replay of repeater change requests one at a time, each judged against what all earlier ones left.

Two requests affect each other only if they name one repeater or public key, directly or through
others.  Requests are therefore split into groups that share neither, and each group is replayed
in order by one task, which reads it as a stream and holds only the group's current repeaters.
A key that very many requests contest is one such stream, since their order decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshlake.operators.components import connected_components
from meshlake.operators.registry import REPEATER_COLUMNS, new_repeater_id, repeater_requests, repeaters_current, validation_rule
from meshlake.session import new_work_dir
from meshlake.sources.tables import kept

VERSION = "id string, gateway_id long, name string, public_key string, password string, enabled boolean, at long"
REPLAYED = f"seq long, route string, outcome string, {VERSION}"


class Registry:
    """The current repeaters of a group."""

    def __init__(self):
        self.current: dict[str, dict] = {}
        self.holders: dict[str, set[str]] = defaultdict(set)

    def put(self, version: dict) -> None:
        """Add a version; it is current unless the repeater has one of a later time."""
        old = self.current.get(version["id"])
        if old is None or old["at"] <= version["at"]:
            self.remove(version["id"])
            self.current[version["id"]] = version
            self.holders[version["public_key"]].add(version["id"])

    def remove(self, id: str) -> None:
        if old := self.current.pop(id, None):
            self.holders[old["public_key"]].discard(id)

    def taken(self, key: str, own: str | None = None) -> bool:
        """Does a repeater other than ``own`` hold the key?"""
        return len(self.holders[key]) > (own in self.holders[key])

    def apply(self, request: dict) -> tuple[str, dict]:
        """Outcome of a valid request, and the version that it writes, if any."""
        route, id, given = request["route"], request["id"], {k: v for k, v in request.items() if v is not None}
        if route == "repeater_add":
            if self.taken(request["public_key"]):
                return "conflict", {}
            outcome, version = "created", {"password": "", "enabled": True} | given
        elif (old := self.current.get(id)) is None:
            return "not_found", {"id": id}
        elif route == "repeater_delete":
            self.remove(id)
            return "deleted", {"id": id}
        elif route == "repeater_patch":
            if request["public_key"] not in (None, old["public_key"]) and self.taken(request["public_key"], id):
                return "conflict", {"id": id}
            changes = {k: given[k] for k in ("name", "public_key", "password") if k in given}
            outcome, version = "updated", old | changes | {"at": request["at"]}
        else:
            outcome, version = "done", old | {"enabled": route == "repeater_enable", "at": request["at"]}
        self.put(version)
        return outcome, version


def _replay(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, registry = None, Registry()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["group"] != group:
                    group, registry = row["group"], Registry()
                if row["route"] is None:
                    registry.put(row)
                else:
                    outcome, version = registry.apply(row)
                    out.append(version | {"seq": row["seq"], "route": row["route"], "outcome": outcome})
            yield pa.RecordBatch.from_pylist(out, schema)
    return run


def _grouped(rows: DataFrame, work_dir: str) -> DataFrame:
    """Rows with ``group``, equal for all that share a repeater or key, also through others."""
    def node(kind: str, name: str) -> Column:
        return F.xxhash64(F.lit(kind), name)

    rows = rows.withColumn("_node", node("repeater", "id"))
    links = rows.filter(F.col("public_key").isNotNull()).select(F.col("_node").alias("a"), node("key", "public_key").alias("b"))
    roots = connected_components(links.distinct(), work_dir).select(F.col("node").alias("_node"), "root")
    return rows.join(roots, "_node", "left").withColumn("group", F.coalesce("root", "_node")).drop("_node", "root")


def repeater_change_replay(requests: DataFrame, repeaters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay repeater requests one at a time in seq order; returns (outcomes, final log).

    Requests that fail validation don't depend on others and are decided at once.  The replayed
    requests are written to the shared folder, so that both results come from one replay.
    """
    work = new_work_dir(requests.sparkSession, "replay")
    judged = repeater_requests(requests).withColumn("rule", validation_rule())
    is_add = F.col("route") == "repeater_add"
    invalid = judged.filter("rule IS NOT NULL").select(
        "seq", "route", F.col("rule").alias("outcome"), F.when(~is_add, F.col("_rid")).alias("id"))
    valid = judged.filter("rule IS NULL").select(
        "seq", "route", F.when(is_add, new_repeater_id()).otherwise(F.col("_rid")).alias("id"), "gateway_id",
        F.col("_name").alias("name"), F.col("_key").alias("public_key"), "password", F.lit(None).cast("boolean").alias("enabled"),
        F.unix_micros("requested_at").alias("at"))
    # The repeaters as they are before the first request come first in their group.
    start = repeaters_current(repeaters).select(
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("route"), "id", "gateway_id", "name", "public_key",
        "password", "enabled", F.unix_micros("created_at").alias("at"))
    rows = _grouped(valid.unionByName(start), f"{work}/groups")
    types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in REPLAYED.split(", "))])
    replayed = kept(rows.repartition("group").sortWithinPartitions("group", F.col("seq").asc_nulls_first())
                    .mapInArrow(_replay(schema), REPLAYED), f"{work}/replayed")

    newest = repeaters.select(F.max("seq")).scalar()
    versions = replayed.filter(F.col("outcome").isin("created", "updated", "done")).withColumns(
        {"seq": F.coalesce(newest, F.lit(0)) + F.col("seq"), "created_at": F.timestamp_micros("at")})
    gone = replayed.filter("outcome = 'deleted'").select("id")
    log = repeaters.select(*REPEATER_COLUMNS).unionByName(versions.select(*REPEATER_COLUMNS)).join(gone, "id", "left_anti")
    return replayed.select("seq", "route", "outcome", "id").unionByName(invalid), log.select(*REPEATER_COLUMNS)
