"""Nearest vectors by inner product from an inverted multi-index.

Vectors are cut in two halves with a codebook each; a cell of the index is a pair of
centroids. For a query, the inner products with the centroids of both halves are sorted, and a
heap walks the pairs by falling sum until the cells passed hold enough vectors. Those are
scored in full. How many are enough is measured on the sample that the codebooks are fitted to.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.session import new_work_dir

#: Vectors that the codebooks are fitted to, and rounds of fitting.
SAMPLE_MOST, ROUNDS = 20_000, 12
#: Vectors in a cell on average; the codebooks grow with the table up to this many centroids.
PER_CELL, CENTROIDS_MOST = 32, 256
#: Share of the true neighbours to find, and queries of the sample that it is measured with. Vectors
#: without clusters need about half the table scored for it; clustered ones far less.
RECALL, MEASURED = 0.95, 200
#: Vectors of one part of the index in a task.
BLOCK = 8_192


def _codebook(half: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means centroids of the rows."""
    draw = np.random.default_rng(seed)
    centres = half[draw.choice(len(half), min(k, len(half)), replace=False)]
    for _ in range(ROUNDS):
        near = _nearest(half, centres)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, half)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * half @ centres.T, axis=1)


def share_to_visit(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> float:
    """Share of the vectors that the walk has to pass to find so many of the ``k`` nearest, measured on ``x``."""
    if recall >= 1 or len(x) <= k + 1:
        return 1.0
    asked = np.unique(np.linspace(0, len(x) - 1, MEASURED).astype(int))
    scores, cut = x[asked] @ x.T, books[0].shape[1]
    scores[np.arange(len(asked)), asked] = -np.inf
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    sums = (x[asked, :cut] @ books[0].T)[:, _nearest(x[:, :cut], books[0])]
    sums += (x[asked, cut:] @ books[1].T)[:, _nearest(x[:, cut:], books[1])]
    passed = [len(x) - np.searchsorted(np.sort(row), row[found]) for row, found in zip(sums, near)]
    return float(np.quantile(np.concatenate(passed) / len(x), recall))


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Pairs (i, j) by falling ``first[i] + second[j]`` until their ``sizes`` add up to ``enough``."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen, found, held = [(-(first[a[0]] + second[b[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if n := sizes[a[i], b[j]]:
            found.append((int(a[i]), int(b[j])))
            held += n
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(heap, (-(first[a[i]] + second[b[j]]), i, j))
    return found


def _assign(books: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"]).astype(np.float64)
                cut = books[0].shape[1]
                yield batch.assign(i=_nearest(x[:, :cut], books[0]), j=_nearest(x[:, cut:], books[1]))

    return run


def _probes(books: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, enough: int):
    """For each query, a row per first centroid with the second ones to visit."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query_id, vector in zip(batch["vec_id"], batch["vector"]):
                x = np.asarray(vector, np.float64)
                cut, cells = books[0].shape[1], {}
                for i, j in walk(books[0] @ x[:cut], books[1] @ x[cut:], sizes, enough):
                    cells.setdefault(i, []).append(j)
                rows += [(query_id, vector, i, js) for i, js in cells.items()]
            yield pd.DataFrame(rows, columns=["query_id", "query", "i", "cells"])

    return run


def best_of(ids, cells, x, query_ids, queries, visited, k: int) -> Iterator[pd.DataFrame]:
    """The k best rows of ``x`` in the visited cells for each query.

    A matrix product finds the rows that can be among them; those are scored one by one, so
    that equal vectors have equal scores.
    """
    for at in range(0, len(query_ids), 256):
        q = np.stack(queries[at : at + 256]).astype(np.float64)
        look = np.zeros((len(q), cells.max() + 1), bool)
        for row, js in zip(look, visited[at : at + 256]):
            row[js[js < len(row)]] = True
        rough = np.where(look[:, cells], q @ x.T, -np.inf)
        rough[np.asarray(query_ids[at : at + 256])[:, None] == ids[None, :]] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(q), -np.inf)
        margin = 1e-9 * (1 + np.abs(x).max() * np.abs(q).sum(1))
        found = []
        for query_id, query, row, low in zip(query_ids[at : at + 256], q, rough, least - margin):
            near = np.flatnonzero((row >= low) & (row > -np.inf))
            scores = (x[near] * query).sum(1)
            best = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _rank(k: int):
    """The k best of one part of the index for each of its queries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                x = np.stack(row.vectors).astype(np.float64)
                asked = (row.query_ids, row.queries, row.visited)
                yield pd.concat(best_of(np.asarray(row.vec_ids), np.asarray(row.js), x, *asked, k))

    return run


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL, per_cell: int = PER_CELL
) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query, its own id left out.

    Both frames have ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, equal scores by smaller id. The
    cells visited hold about ``recall`` of the true neighbours (all of them for 1, which scores every
    vector), and the scores are exact. Vectors that are null, zero, of
    another length than most, or hold null or non-finite numbers take no part. Of copies of a
    vector only the ``k + 1`` smallest ids can be in a result, so only they are compared.
    """
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-index")

    def usable(frame: DataFrame) -> DataFrame:
        value = F.col("embedding")
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        ok = F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)
        return frame.where(ok).select("vec_id", value.alias("vector"))

    rows = usable(vectors)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["n"])
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    rows.write.parquet(f"{work}/vectors")
    rows = spark.read.parquet(f"{work}/vectors")

    different = rows.where("copy = 1")
    n = different.count()
    sample = different.where(F.pmod(F.xxhash64("vec_id"), F.lit(n)) < SAMPLE_MOST).orderBy("vec_id").limit(SAMPLE_MOST)
    x = np.stack(sample.toPandas()["vector"]).astype(np.float64)
    centroids = int(min(CENTROIDS_MOST, max(1, (n / per_cell) ** 0.5)))
    cut = x.shape[1] // 2
    books = (_codebook(x[:, :cut], centroids, 1), _codebook(x[:, cut:], centroids, 2))
    enough = max(k + 1, int(np.ceil(share_to_visit(x, books, k, recall) * n)))
    index = rows.mapInPandas(_assign(books), "vec_id long, vector array<float>, copy int, i int, j int")
    index.write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")

    sizes = np.zeros((len(books[0]), len(books[1])), np.int64)
    for i, j, count in index.where("copy = 1").groupBy("i", "j").count().collect():
        sizes[i, j] = count
    parts = index.groupBy("i").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    index = index.join(F.broadcast(parts), "i").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    index = index.groupBy("i", "part").agg(F.collect_list(F.struct("vec_id", "j", "vector")).alias("rows"))
    probes = usable(queries).where(F.size("vector") == lengths["n"]).mapInPandas(
        _probes(books, sizes, enough), "query_id long, query array<float>, i int, cells array<int>"
    )
    # Queries of a part in groups of bounded size, so that no task holds all of them.
    group = F.pmod(F.xxhash64("query_id"), F.lit(max(1, n // BLOCK)))
    probes = probes.groupBy("i", group.alias("group")).agg(
        F.collect_list(F.struct("query_id", "query", "cells")).alias("asked")
    )
    # Each part of a first centroid's vectors meets its queries in a task of its own.
    probes = probes.join(F.broadcast(parts), "i").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = index.join(probes, ["i", "part"]).select(
        F.col("rows.vec_id").alias("vec_ids"), F.col("rows.j").alias("js"), F.col("rows.vector").alias("vectors"),
        F.col("asked.query_id").alias("query_ids"), F.col("asked.query").alias("queries"),
        F.col("asked.cells").alias("visited"),
    ).mapInPandas(_rank(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
