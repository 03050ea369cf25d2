"""Repeater registry: an append-only version log and the changes applied to it.

The current repeater is the version with the greatest ``created_at`` (really
the time of the last change), ties broken by the highest ``seq``.  Filters such
as "enabled" apply after that step, so an old enabled version never comes
back.

Change requests (add, patch, enable, disable, delete) are applied in bulk:
every request of a batch is judged against the log as it was before the batch.
The lowest ``seq`` wins a contested public key, accepted patches to one
repeater fold in ``seq`` order, and deletes take effect after the other
changes.  A key freed in a batch can be taken again only in the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.text import canonical_uuid, derived_uuid, is_blank, iso_utc, strip_ws
from meshlake.operators.ordering import latest_per_key, with_rank

REPEATER_COLUMNS = ["seq", "id", "gateway_id", "name", "public_key", "password", "enabled", "created_at"]
ROUTES = ["repeater_add", "repeater_patch", "repeater_enable", "repeater_disable", "repeater_delete"]


def latest_versions(log: DataFrame, key: str, version: str) -> DataFrame:
    """Current row per key of a version log: greatest version time, then greatest seq."""
    return latest_per_key(log, [key], [F.col(version).desc(), F.col("seq").desc()])


def repeaters_current(repeaters: DataFrame) -> DataFrame:
    return latest_versions(repeaters, "id", "created_at").select(
        "id", "seq", "gateway_id", "name", "public_key", "password", "enabled", "created_at")


def repeaters_list(repeaters: DataFrame) -> DataFrame:
    """Current repeaters, most recently changed first, without passwords."""
    ranked = with_rank(repeaters_current(repeaters), [F.col("created_at").desc(), F.col("id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "name", "public_key", "enabled",
                         iso_utc(F.col("created_at")).alias("created_at_text"))


def enabled_repeaters(repeaters: DataFrame) -> DataFrame:
    """Repeaters whose current version is enabled, by name: the collection targets."""
    current = repeaters_current(repeaters).filter(F.col("enabled"))
    ranked = with_rank(current, [F.col("name").asc(), F.col("id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "name", "public_key", "password",
                         "gateway_id")


def repeater_requests(requests: DataFrame) -> DataFrame:
    """Repeater route requests with their normalised id, name and key."""
    return (requests.filter(F.col("route").isin(*ROUTES))
                    .withColumn("_rid", canonical_uuid(F.col("repeater_id")))
                    .withColumn("_name", strip_ws(F.col("name")))
                    .withColumn("_key", strip_ws(F.col("public_key"))))


def validation_rule(route: Column = None) -> Column:
    """First failing validation rule of a request, or null."""
    route = F.col("route") if route is None else route
    bad_id = F.col("_rid").isNull()
    add = (F.when(is_blank(F.col("name")), F.lit("blank_name"))
            .when(is_blank(F.col("public_key")), F.lit("blank_key")))
    patch = (F.when(bad_id, F.lit("bad_id"))
              .when(F.col("name").isNull() & F.col("public_key").isNull() & F.col("password").isNull(),
                    F.lit("no_fields"))
              .when(F.col("name").isNotNull() & is_blank(F.col("name")), F.lit("blank_name"))
              .when(F.col("public_key").isNotNull() & is_blank(F.col("public_key")), F.lit("blank_key")))
    other = F.when(bad_id, F.lit("bad_id"))
    return (F.when(route == "repeater_add", add)
             .when(route == "repeater_patch", patch)
             .otherwise(other))


def repeater_change_validate(requests: DataFrame) -> DataFrame:
    return repeater_requests(requests).select("seq", "route", validation_rule().alias("rule"))


def _with_current(req: DataFrame, current: DataFrame) -> DataFrame:
    cur = current.select(F.col("id").alias("_rid"), F.col("gateway_id").alias("_cur_gateway"),
                         F.col("name").alias("_cur_name"), F.col("public_key").alias("_cur_key"),
                         F.col("password").alias("_cur_password"), F.col("enabled").alias("_cur_enabled"),
                         F.lit(True).alias("_found"))
    return req.join(cur, "_rid", "left").withColumn("_found", F.coalesce("_found", F.lit(False)))


def _key_holders(current: DataFrame) -> DataFrame:
    """Per exact public key: how many current repeaters hold it, and the lowest/highest id."""
    return current.groupBy(F.col("public_key").alias("_key")).agg(
        F.count(F.lit(1)).alias("_holders"), F.min("id").alias("_holder_min"), F.max("id").alias("_holder_max"))


def _held_by_other(own_id: Column) -> Column:
    """True when a current repeater other than ``own_id`` holds the key (after joining holders)."""
    n = F.coalesce(F.col("_holders"), F.lit(0))
    only_self = (n == 1) & own_id.isNotNull() & (F.col("_holder_min") == own_id)
    return (n >= 2) | ((n == 1) & ~only_self)


def repeater_key_conflicts(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """Add and patch requests with a non-blank key: is it held by another current repeater?"""
    current = repeaters_current(repeaters)
    req = _with_current(repeater_requests(requests), current).filter(
        F.col("route").isin("repeater_add", "repeater_patch") & ~is_blank(F.col("public_key")))
    req = req.join(_key_holders(current), "_key", "left")
    own = F.when(F.col("route") == "repeater_patch", F.col("_rid"))
    conflict = F.when((F.col("route") == "repeater_patch") & (F.col("_cur_key") == F.col("_key")), F.lit(False)) \
                .otherwise(_held_by_other(own))
    return req.select("seq", F.col("_key").alias("public_key"), conflict.alias("conflict"))


def _judged(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """Every repeater request judged against the log before the batch.

    Adds ``rule``, ``_found``, the current row, whether the key is held by
    another repeater and whether the request competes for a key.  The first
    competitor (lowest seq) of each key wins it.
    """
    current = repeaters_current(repeaters)
    req = _with_current(repeater_requests(requests), current).withColumn("rule", validation_rule())
    req = req.join(_key_holders(current), "_key", "left")
    is_add = F.col("route") == "repeater_add"
    is_patch = F.col("route") == "repeater_patch"
    key_changes = F.col("_key").isNotNull() & (F.coalesce(F.col("_cur_key") != F.col("_key"), F.lit(True)))
    held = F.when(is_add, _held_by_other(F.lit(None).cast("string"))) \
            .when(is_patch & key_changes, _held_by_other(F.col("_rid"))) \
            .otherwise(F.lit(False))
    competes = F.col("rule").isNull() & ~held & (is_add | (is_patch & F.col("_found") & key_changes))
    req = req.withColumn("_held", held).withColumn("_competes", competes)
    winners = (req.filter("_competes")
                  .groupBy("_key")
                  .agg(F.min_by(F.struct("seq", "route", "_rid"), F.col("seq")).alias("_winner")))
    return req.join(winners, "_key", "left")


def _outcomes(judged: DataFrame) -> DataFrame:
    is_add = F.col("route") == "repeater_add"
    is_patch = F.col("route") == "repeater_patch"
    won = F.col("_competes") & (
        (F.col("_winner.seq") == F.col("seq")) |
        (is_patch & (F.col("_winner.route") == "repeater_patch") & (F.col("_winner._rid") == F.col("_rid"))))
    add = (F.when(F.col("rule").isNotNull(), F.col("rule"))
            .when(F.col("_held") | ~won, F.lit("conflict"))
            .otherwise(F.lit("created")))
    patch = (F.when(F.col("rule").isNotNull(), F.col("rule"))
              .when(~F.col("_found"), F.lit("not_found"))
              .when(F.col("_held") | (F.col("_competes") & ~won), F.lit("conflict"))
              .otherwise(F.lit("updated")))
    toggle = (F.when(F.col("rule").isNotNull(), F.col("rule"))
               .when(~F.col("_found"), F.lit("not_found"))
               .otherwise(F.lit("done")))
    delete = (F.when(F.col("rule").isNotNull(), F.col("rule"))
               .when(~F.col("_found"), F.lit("not_found"))
               .otherwise(F.lit("deleted")))
    outcome = (F.when(is_add, add).when(is_patch, patch)
                .when(F.col("route") == "repeater_delete", delete).otherwise(toggle))
    return (judged.withColumn("outcome", outcome)
                  .withColumn("id", F.when(is_add, F.when(outcome == "created", new_repeater_id())).otherwise(F.col("_rid"))))


def new_repeater_id() -> Column:
    """Id of the repeater that an add request creates: the same whenever the request is replayed."""
    return derived_uuid(F.lit("repeater"), F.col("seq"), F.unix_micros("requested_at"), F.col("_key"))


def versions_before(repeaters: DataFrame, requests: DataFrame) -> DataFrame:
    """The log without the versions that these requests have written to it.

    A rerun of requests is judged against it as the first run was.
    """
    own_id = F.when(F.col("route") == "repeater_add", new_repeater_id()).otherwise(F.col("_rid"))
    own = repeater_requests(requests).select(own_id.alias("id"), F.col("requested_at").alias("created_at"))
    return repeaters.join(own, ["id", "created_at"], "left_anti")


def _folded_versions(changes: DataFrame) -> DataFrame:
    """New versions from accepted patches and toggles, folded per repeater in seq order."""
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_patch = F.col("route") == "repeater_patch"
    toggled = F.when(F.col("route") == "repeater_enable", F.lit(True)) \
               .when(F.col("route") == "repeater_disable", F.lit(False))
    c = (changes.withColumn("_p_name", F.when(is_patch, F.col("_name")))
                .withColumn("_p_key", F.when(is_patch, F.col("_key")))
                .withColumn("_p_password", F.when(is_patch, F.col("password")))
                .withColumn("_t_enabled", toggled))
    return c.select(
        "seq", "route", "outcome", "id",
        F.col("_cur_gateway").alias("gateway_id"),
        F.coalesce(F.last("_p_name", ignorenulls=True).over(w), F.col("_cur_name")).alias("name"),
        F.coalesce(F.last("_p_key", ignorenulls=True).over(w), F.col("_cur_key")).alias("public_key"),
        F.coalesce(F.last("_p_password", ignorenulls=True).over(w), F.col("_cur_password")).alias("password"),
        F.coalesce(F.last("_t_enabled", ignorenulls=True).over(w), F.col("_cur_enabled")).alias("enabled"),
        F.col("requested_at").alias("created_at"))


def repeater_register(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """Add requests: 'created' with a new version when the key is new, else the failing rule or 'conflict'."""
    adds = requests.filter(F.col("route") == "repeater_add")
    j = _outcomes(_judged(adds, repeaters))
    created = F.col("outcome") == "created"

    def keep(c):
        return F.when(created, c)

    return j.select("seq", "outcome", "id", keep(F.col("_name")).alias("name"),
                    keep(F.col("_key")).alias("public_key"),
                    keep(F.coalesce("password", F.lit(""))).alias("password"),
                    keep(F.lit(True)).alias("enabled"), keep(F.col("requested_at")).alias("created_at"),
                    F.col("gateway_id"))


def repeater_patch(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """Patch requests: 'updated' rows show the repeater version after that patch."""
    patches = requests.filter(F.col("route") == "repeater_patch")
    j = _outcomes(_judged(patches, repeaters))
    versions = _folded_versions(j.filter(F.col("outcome") == "updated"))
    cols = ["name", "public_key", "password", "enabled", "created_at", "gateway_id"]
    return (j.select("seq", "outcome", "id")
             .join(versions.select("seq", *cols), "seq", "left"))


def repeater_set_enabled(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """Enable and disable requests: every 'done' request writes a new version.

    A version holds what the accepted patches before it in the batch made of the repeater.
    """
    j = judge_changes(requests, repeaters)
    versions = _folded_versions(j.filter(F.col("outcome").isin("updated", "done")))
    toggles = j.filter(F.col("route").isin("repeater_enable", "repeater_disable")).select("seq", "outcome", "id")
    cols = ["name", "enabled", "created_at", "gateway_id", "public_key", "password"]
    return toggles.join(versions.select("seq", *cols), "seq", "left")


def repeater_lookup(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """Current row of each id named by patch, delete, enable and disable requests."""
    req = repeater_requests(requests).filter(F.col("route") != "repeater_add")
    j = _with_current(req, repeaters_current(repeaters))
    outcome = F.when(F.col("_rid").isNull(), F.lit("invalid")) \
               .when(~F.col("_found"), F.lit("not_found")).otherwise(F.lit("found"))
    return j.select("seq", "repeater_id", outcome.alias("outcome"), F.col("_cur_name").alias("name"),
                    F.col("_cur_enabled").alias("enabled"))


def deleted_ids(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """Ids named by valid delete requests that exist in the log."""
    ids = (repeater_requests(requests).filter(F.col("route") == "repeater_delete")
           .select(F.col("_rid").alias("id")).filter(F.col("id").isNotNull()).distinct())
    return ids.join(repeaters.select("id").distinct(), "id", "left_semi")


def repeater_delete(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """The log without any version of deleted repeaters; their telemetry is untouched."""
    return repeaters.join(deleted_ids(requests, repeaters), "id", "left_anti").select(*REPEATER_COLUMNS)


def judge_changes(requests: DataFrame, repeaters: DataFrame) -> DataFrame:
    """Every repeater request of a batch with its outcome against the log before the batch."""
    return _outcomes(_judged(requests, repeaters))


def apply_judged(j: DataFrame, repeaters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From judged requests to (outcome per request, new log)."""
    outcomes = j.select("seq", "route", "outcome", "id")
    created = j.filter(F.col("outcome") == "created").select(
        "seq", "id", "gateway_id", F.col("_name").alias("name"), F.col("_key").alias("public_key"),
        F.coalesce("password", F.lit("")).alias("password"), F.lit(True).alias("enabled"),
        F.col("requested_at").alias("created_at"))
    changed = _folded_versions(j.filter(F.col("outcome").isin("updated", "done"))).select(*REPEATER_COLUMNS)
    base = repeaters.select(F.max("seq")).scalar()
    new_rows = created.unionByName(changed).withColumn("seq", F.coalesce(base, F.lit(0)) + F.col("seq"))
    log = repeaters.select(*REPEATER_COLUMNS).unionByName(new_rows)
    gone = j.filter(F.col("outcome") == "deleted").select("id").distinct()
    return outcomes, log.join(gone, "id", "left_anti").select(*REPEATER_COLUMNS)


def repeater_changes_apply(requests: DataFrame, repeaters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a whole batch; returns (outcome per request, new log).

    The new log is the old one plus the created, updated and toggled versions,
    without any row of deleted repeaters.  New versions get ``seq`` values
    above the log's highest.  Both results come from the judged batch; a
    caller that writes both can persist ``judge_changes`` once and use
    ``apply_judged``.
    """
    return apply_judged(judge_changes(requests, repeaters), repeaters)
