"""Near-duplicate documents: an exact Jaccard self-join of word n-gram sets.

Similar documents are put in groups. A token-group matrix says which n-grams each group
holds, so that the overlap of a document with every group is bounded by counting matrix
entries; only groups whose bound allows a link are opened and compared in full.

The matrix needs only a part of each set. Order all n-grams alike everywhere (those common
in the corpus last). If two sets of a and b n-grams are similar enough, the first m common
ones lie within the first ``a - needed(a) + m`` of one and ``b - needed(b) + m`` of the
other. So documents are compared on these prefixes, with m a twentieth of the set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.operators.components import connected_components
from meshlake.session import new_work_dir

#: Words in an n-gram, and the least similarity of a link in percent.
WORDS, PERCENT = 5, 80
#: An n-gram counts as common from this share of the documents of a block on.
COMMON_SHARE, COMMON_LEAST = 0.0005, 5
#: Most common n-grams sent to all tasks (12 bytes each). Rarer ones only cost speed.
COMMON_MOST = 200_000
#: N-grams of a block in memory, in the search for common ones and in a comparison.
BLOCK = 2_000_000
COMPARE_BLOCK = 130_000
#: Up to so many documents to compare, their ids are sent to the scan of the texts (16 bytes
#: each); beyond it, Spark picks the join.
SENT_IDS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are separated by ASCII white space and A-Z are lower-cased. A text of fewer words
    has one n-gram, its whole word sequence; null or blank text has none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = len(hashed) - words + 1
    mixed = hashed[:n] * _ODD
    for k in range(1, words):
        mixed += hashed[k : k + n]
        mixed *= _ODD
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def _needed(n: int) -> int:
    """Fewest n-grams that a similar set shares with a set of n."""
    return -(-PERCENT * n // 100)


def _matches(n: int) -> int:
    """Common n-grams asked for among the prefixes of a set of n."""
    return max(1, -(-n // 20))


def _set_ids(hashes: np.ndarray) -> tuple[int, int]:
    digest = xxhash.xxh3_128_digest(hashes.tobytes())
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


_PROFILE = "doc_id long, n_shingles long, set_id long, set_check long, token long, seen long"


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document, and one per n-gram that is common in a block of documents.

    An n-gram of more than a share s of all documents has more than s in some block, so none
    is missed however the documents are dealt.
    """
    held, size = [], 0

    def common() -> pd.DataFrame:
        tokens, seen = np.unique(np.concatenate(held), return_counts=True)
        keep = seen >= max(COMMON_LEAST, COMMON_SHARE * len(held))
        return pd.DataFrame({"token": tokens[keep].view(np.int64), "seen": seen[keep]}).reindex(
            columns=["doc_id", "n_shingles", "set_id", "set_check", "token", "seen"]
        )

    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            hashes = shingle_hashes(text)
            rows.append((doc_id, len(hashes), *_set_ids(hashes), None, None))
            held.append(hashes)
            size += len(hashes)
            if size > BLOCK:
                yield common()
                held, size = [], 0
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "set_check", "token", "seen"])
    if held:
        yield common()


def _prefixes(common: np.ndarray, seen: np.ndarray):
    """The first n-grams of each different set; ``common`` (sorted) come last in the order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()
        for batch in batches:
            parts = []
            for text in batch["text"]:
                hashes = shingle_hashes(text)
                if not len(hashes) or (set_id := _set_ids(hashes)[0]) in done:
                    continue
                done.add(set_id)
                n = len(hashes)
                at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                often = np.where(common[at] == hashes, seen[at], 0)
                order = np.concatenate((np.flatnonzero(often == 0), np.flatnonzero(often)))
                order = order[: n - _needed(n) + _matches(n)]
                parts.append((hashes[order].view(np.int64), often[order], set_id, n))
            if parts:
                sizes = [len(p[0]) for p in parts]
                yield pd.DataFrame({
                    "token": np.concatenate([p[0] for p in parts]),
                    "seen": np.concatenate([p[1] for p in parts]),
                    "set_id": np.repeat([p[2] for p in parts], sizes),
                    "n": np.repeat([p[3] for p in parts], sizes),
                })

    return run


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashes = [shingle_hashes(text) for text in batch["text"]]
        same = [_set_ids(h)[0] == s for h, s in zip(hashes, batch["set_id"])]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "copies": batch["copies"], "set_id": batch["set_id"],
            "tokens": [h.tobytes() for h in hashes],
        })[same]


def linked(query_ids, queries, member_ids, members) -> list[tuple[int, int]]:
    """Links between two lists of sorted hash arrays, as edges to each component's smallest id.

    First the matrix bound: a query that shares too little with the members' union is put
    aside. The rest are compared by counting common hashes, a slice of the union at a time.
    """
    n_q, n_m = np.array([len(x) for x in queries]), np.array([len(x) for x in members])
    all_q, all_m = np.concatenate(queries), np.concatenate(members)
    union = np.unique(all_m)
    at_q = np.minimum(np.searchsorted(union, all_q), len(union) - 1)
    held = union[at_q] == all_q
    of_q, of_m = np.repeat(np.arange(len(n_q)), n_q), np.repeat(np.arange(len(n_m)), n_m)
    opened = 100 * np.bincount(of_q, held, len(n_q)) >= PERCENT * n_q
    held &= opened[of_q]
    if not held.any():
        return []
    used, at_q = np.unique(at_q[held], return_inverse=True)
    of_q = of_q[held]
    at_m = np.minimum(np.searchsorted(union[used], all_m), len(used) - 1)
    kept = union[used][at_m] == all_m
    at_m, of_m = at_m[kept], of_m[kept]
    common, width = np.zeros((len(n_q), len(n_m)), np.float32), 8192
    by_q, by_m = np.argsort(at_q, kind="stable"), np.argsort(at_m, kind="stable")
    for low in range(0, len(used), width):
        sides = []
        for at, of, by, n in ((at_q, of_q, by_q, len(n_q)), (at_m, of_m, by_m, len(n_m))):
            cut = by[np.searchsorted(at, low, sorter=by) : np.searchsorted(at, low + width, sorter=by)]
            side = np.zeros((n, min(width, len(used) - low)), np.float32)
            side[of[cut], at[cut] - low] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    similar = 100 * common >= PERCENT * (n_q[:, None] + n_m[None, :] - common.astype(np.float64))
    q, m = np.array(query_ids, np.int64), np.array(member_ids, np.int64)
    similar &= q[:, None] != m[None, :]
    low_q, low_m, most = q.copy(), m.copy(), np.iinfo(np.int64).max
    while True:
        new_m = np.minimum(low_m, np.where(similar, low_q[:, None], most).min(0))
        new_q = np.minimum(low_q, np.where(similar, new_m[None, :], most).min(1))
        if (new_q == low_q).all() and (new_m == low_m).all():
            break
        low_q, low_m = new_q, new_m
    return [(a, b) for a, b in zip(np.append(q, m).tolist(), np.append(low_q, low_m).tolist()) if a != b]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def arrays(column) -> list[np.ndarray]:
        return [np.frombuffer(x, np.uint64) for x in column]

    for batch in batches:
        edges = []
        for q, qs, m, ms in zip(batch["query_ids"], batch["queries"], batch["member_ids"], batch["members"]):
            edges += linked(q, arrays(qs), m, arrays(ms))
        yield pd.DataFrame(edges, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more of their 5-word n-grams.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns a row for
    each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    reachable over links, itself included. Null or blank texts have no n-grams and are alone
    in their component; rows without a doc_id link nothing and have a null component. No link
    is lost: prefixes and bounds leave out only pairs that can't be similar enough.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", "text")
    texts.mapInPandas(_profiles, _PROFILE).write.parquet(f"{work}/profiles")
    profiles = spark.read.parquet(f"{work}/profiles")
    often = (
        profiles.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "token").limit(COMMON_MOST).toPandas()
    )
    common, seen = often["token"].to_numpy(np.int64).view(np.uint64), often["seen"].to_numpy(np.int64)
    if not len(common):
        common, seen = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    order = np.argsort(common)
    profiles = profiles.where("token is null").drop("token", "seen")
    # A set's class is the smallest doc_id that has it, here with the number of rows of that id.
    classes = (
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "set_check", "doc_id").count()
        .groupBy("set_id", "set_check").agg(F.min(F.struct("doc_id", "count")).alias("first"))
        .select("set_id", "set_check", F.col("first.doc_id").alias("class_id"), F.col("first.count").alias("copies"))
    )

    # N-grams that two different sets have in their prefixes. Very common ones are known to be
    # shared, so their rows needn't meet in one task.
    salt = F.when(F.col("seen") > 0, F.pmod("set_id", F.lit(256))).otherwise(0)
    count = F.count("*").over(Window.partitionBy("token", salt))
    prefixes = texts.select("text").mapInPandas(_prefixes(common[order], seen[order]), "token long, seen long, set_id long, n int")
    shared = prefixes.select("token", "set_id", "n", F.greatest("seen", count).alias("sets")).where("sets > 1")
    shared.dropDuplicates(["token", "set_id"]).write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")

    # Group of a set: its most widely shared n-gram and its size within a factor of 1.25.
    def matches(n):
        return F.greatest(F.lit(1), F.ceil(n / 20))

    grouped = (
        shared.groupBy("set_id").agg(
            F.max(F.struct("sets", "token"))["token"].alias("lead"), F.count("*").alias("hits"), F.first("n").alias("n")
        )
        .where(F.col("hits") >= matches(F.ceil(F.col("n") * PERCENT / 100)))
        .select("set_id", "n", "lead", F.floor(F.log(1.25, "n") + 1e-9).cast("int").alias("band"))
    )
    grouped.write.parquet(f"{work}/grouped")
    grouped = spark.read.parquet(f"{work}/grouped")
    groups = grouped.groupBy("lead", "band").agg(
        F.min("n").alias("least"), F.sum("n").alias("weight"), F.count("*").alias("members")
    )
    entries = shared.select("token", "set_id").join(grouped, "set_id")
    matrix = entries.groupBy("token", "lead", "band").agg(F.count("*").alias("of")).drop("of")
    q, g = entries.alias("q"), matrix.alias("g")
    overlaps = (
        q.join(g, F.col("q.token") == F.col("g.token"))
        .where("abs(q.band - g.band) <= 1 and (g.band > q.band or (g.band = q.band and g.lead >= q.lead))")
        .groupBy("q.set_id", "q.n", "g.lead", "g.band").agg(F.count("*").alias("overlap"))
    )
    opened = (
        overlaps.join(groups, ["lead", "band"])
        .where((F.col("overlap") >= F.least(matches(F.col("n")), matches(F.col("least")))))
        .join(grouped.select("set_id", F.col("lead").alias("own"), F.col("band").alias("own_band")), "set_id")
        .where("members > 1 or own <> lead or own_band <> band")
        .select("set_id", "n", "lead", "band", "weight")
    )
    opened.write.parquet(f"{work}/opened")
    opened = spark.read.parquet(f"{work}/opened")

    # Whole sets, only of queries and of members of opened groups.
    hot = opened.groupBy("lead", "band").agg(F.first("weight").alias("weight"), F.sum("n").alias("asked"))
    members = grouped.join(hot, ["lead", "band"])
    wanted = opened.select("set_id").union(members.select("set_id")).distinct()
    wanted = wanted.join(classes, "set_id").select(F.col("class_id").alias("doc_id"), "set_id", "copies")
    wanted.write.parquet(f"{work}/wanted")
    wanted = spark.read.parquet(f"{work}/wanted")
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    texts.join(wanted, "doc_id").mapInPandas(
        _sets, "doc_id long, copies long, set_id long, tokens binary"
    ).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    repeated = sets.where("copies > 1").dropDuplicates(["doc_id", "set_id"])
    sets = sets.where("copies = 1").union(repeated).drop("copies")

    # Each group gets each set once, whether member, query or both.
    asking = opened.select("set_id", "lead", "band").join(hot, ["lead", "band"])
    roles = members.select("set_id", "lead", "band", "weight", "asked", F.lit(True).alias("member"), F.lit(False).alias("asks"))
    roles = roles.union(asking.select("set_id", "lead", "band", "weight", "asked", F.lit(False), F.lit(True)))
    roles = roles.groupBy("set_id", "lead", "band").agg(
        *(F.max(name).alias(name) for name in ("weight", "asked", "member", "asks"))
    )
    roles.join(sets, "set_id").write.parquet(f"{work}/gathered")
    gathered = spark.read.parquet(f"{work}/gathered")

    one_block = f"weight <= {COMPARE_BLOCK} and asked <= {COMPARE_BLOCK}"
    small = gathered.where(one_block).groupBy("lead", "band").agg(
        F.collect_list(F.struct("doc_id", "tokens", "member", "asks")).alias("rows")
    )
    small = small.select(
        F.filter("rows", lambda row: row["member"]).alias("of"), F.filter("rows", lambda row: row["asks"]).alias("by")
    ).select(
        F.col("of.doc_id").alias("member_ids"), F.col("of.tokens").alias("members"),
        F.col("by.doc_id").alias("query_ids"), F.col("by.tokens").alias("queries"),
    )

    # Larger groups are cut into blocks, and every block of queries meets every block of members.
    def blocks(role: str, weight: str, ids: str, tokens: str) -> DataFrame:
        block = F.pmod(F.xxhash64("set_id"), F.ceil(F.col(weight) / COMPARE_BLOCK)).alias("block")
        rows = gathered.where(f"not ({one_block}) and {role}").select("lead", "band", block, "doc_id", "tokens")
        rows = rows.groupBy("lead", "band", "block").agg(F.collect_list(F.struct("doc_id", "tokens")).alias("rows"))
        return rows.select("lead", "band", F.col("rows.doc_id").alias(ids), F.col("rows.tokens").alias(tokens))

    large = blocks("member", "weight", "member_ids", "members").join(
        blocks("asks", "asked", "query_ids", "queries"), ["lead", "band"]
    )
    pairs = small.unionByName(large.drop("lead", "band"))
    pairs.mapInPandas(_compare, "a long, b long").write.parquet(f"{work}/links")
    roots = connected_components(spark.read.parquet(f"{work}/links"), f"{work}/components")
    return (
        profiles.join(classes.drop("copies"), ["set_id", "set_check"], "left")
        .join(roots, F.col("class_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.when(
            F.col("doc_id").isNotNull(), F.coalesce("root", "class_id", "doc_id")
        ).alias("component_id"))
    )
