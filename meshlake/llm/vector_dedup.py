"""Near-duplicate vectors by cosine, from products of 8-bit tiles.

Every vector is scaled to length one and rounded to 8-bit numbers, and the length of what the
rounding took away is kept beside it. The rows of a label are cut into tiles, and each pair of
tiles is multiplied in 8-bit form. The lengths kept bound how far such a product can be from the
true cosine, so most pairs are decided at once; only those whose bounds enclose the threshold are
computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.operators.components import connected_components
from meshlake.session import new_work_dir

#: Numbers in a tile, and rows of a tile that are multiplied at once.
TILE_NUMBERS, ROWS = 2**18, 1_024
#: Pairs computed again at once.
PAIRS = 32_768
#: More than the rounding errors of a product in single precision.
SLACK = 1e-6
#: Dimensions whose 8-bit products add up exactly in single precision.
EXACT_DIMENSIONS = 1_024


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit rows, their 8-bit codes, the scale of each row and the length of its rounding error."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1) / 127
    code = np.rint(unit / scale[:, None]).astype(np.int8)
    return unit, code, scale, np.sqrt(((unit - code * scale[:, None]) ** 2).sum(axis=1))


def _usable(vector: np.ndarray | None) -> bool:
    if vector is None or not len(vector):
        return False
    x = np.asarray(vector, np.float64)
    return bool(np.isfinite(x).all() and x.any())


_CODED = ["size", "code", "exact", "scale", "error"]


def _coded(vectors: pd.Series) -> pd.DataFrame:
    """The codes of each vector, or nulls for one that takes no part."""
    found = [None] * len(vectors)
    part = np.flatnonzero([_usable(v) for v in vectors])
    sizes = np.array([len(vectors.iloc[k]) for k in part])
    for size in np.unique(sizes):
        rows = part[sizes == size]
        for k, x, code, scale, error in zip(rows, *quantise(np.stack(vectors.iloc[rows]).astype(np.float64))):
            found[k] = (size, code.tobytes(), x.tobytes(), scale, error)
    return pd.DataFrame([row or (None,) * len(_CODED) for row in found], columns=_CODED)


class Tile:
    """The rows of a tile as matrices."""

    def __init__(self, rows: list):
        self.row_numbers, self.ids, codes, exact, scale, error = (np.asarray(v) for v in rows)
        self.code = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
        self.exact = np.frombuffer(b"".join(exact), np.float64).reshape(len(exact), -1)
        self.scale, self.error = scale.astype(np.float64), error.astype(np.float64)


def linked(a: Tile, b: Tile, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the rows of two tiles whose cosine is at least the threshold.

    With unit rows u = p + d and v = q + e, where p and q are the rounded ones, u.v differs from
    p.q by at most |d| + |e| + |d||e|.
    """
    widest = b.error.max()
    for at in range(0, len(a.ids), ROWS):
        rows = slice(at, at + ROWS)
        near = np.zeros((len(a.ids[rows]), len(b.ids)), np.float32)
        for d in range(0, a.code.shape[1], EXACT_DIMENSIONS):
            dims = slice(d, d + EXACT_DIMENSIONS)
            near += a.code[rows, dims] @ b.code[:, dims].T
        near *= a.scale[rows, None].astype(np.float32)
        near *= b.scale.astype(np.float32)
        least = threshold - SLACK - (a.error[rows] + widest + a.error[rows] * widest)
        i, j = np.nonzero(near >= least[:, None])
        guess = near[i, j].astype(np.float64)
        i += at
        spread = a.error[i] + b.error[j] + a.error[i] * b.error[j] + SLACK
        found = guess - spread >= threshold
        open_pairs = np.flatnonzero(~found & (guess + spread >= threshold))
        for k in range(0, len(open_pairs), PAIRS):
            some = open_pairs[k : k + PAIRS]
            found[some] = (a.exact[i[some]] * b.exact[j[some]]).sum(1) >= threshold
        yield i[found], j[found]


class Groups:
    """Groups of linked rows, each named by its smallest row."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        """Join the groups of rows i and j, hanging the larger name on the smaller until all agree."""
        while len(i):
            i, j = self.parent[i], self.parent[j]
            apart = i != j
            i, j = i[apart], j[apart]
            self.parent[np.maximum(i, j)] = np.minimum(i, j)
            while (self.parent != (up := self.parent[self.parent])).any():
                self.parent = up


def _compare(threshold: float):
    """Links of each row within a pair of tiles, and the smallest id of its group there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                a, b = Tile(pair[1:7]), Tile(pair[7:13])
                ids = a.ids if pair.same else np.concatenate((a.ids, b.ids))
                numbers = a.row_numbers if pair.same else np.concatenate((a.row_numbers, b.row_numbers))
                by_id = np.argsort(ids, kind="stable")
                rank = np.argsort(by_id, kind="stable")
                shift = 0 if pair.same else len(a.ids)
                links, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
                for i, j in linked(a, b, threshold):
                    j = j + shift
                    i, j = i[i != j], j[i != j]
                    links += np.bincount(i, minlength=len(ids))
                    if not pair.same:
                        links += np.bincount(j, minlength=len(ids))
                    groups.link(rank[i], rank[j])
                with_links = np.flatnonzero(links)
                yield pd.DataFrame({
                    "row_number": numbers[with_links], "vec_id": ids[with_links], "links": links[with_links],
                    "root": ids[by_id[groups.parent[rank[with_links]]]],
                })

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, within: str = "label") -> DataFrame:
    """Links between vectors of equal ``within`` whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored. Returns for each row
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id reachable
    by links, itself included) and ``kept`` (whether it is that one). Rows take no part, and have no
    links, if their vec_id or ``within`` is null or their vector is null, empty, zero or holds null
    or non-finite numbers; vectors of different length aren't compared. Repeated rows are linked
    like any others, and rows that share a vec_id are in one component.

    All pairs of a label are decided, but no pair is ever a row: a pair of tiles gives each of its
    linked rows a count and a group, so a group of near copies costs rows in proportion to its size.
    """
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "near-vectors")
    coded = F.pandas_udf(_coded, "size int, code binary, exact binary, scale double, error double")
    # Written, so that every later read sees the same row numbers.
    vectors.select(
        "vec_id", F.col(within).cast("string").alias("label"), F.monotonically_increasing_id().alias("row_number"),
        coded("embedding").alias("coded"),
    ).select("vec_id", "label", "row_number", "coded.*").write.parquet(f"{work}/coded")
    coded = spark.read.parquet(f"{work}/coded")

    part = coded.where("vec_id is not null and label is not null and code is not null")
    labels = part.groupBy("label", "size").agg(F.ceil(F.count("*") * F.col("size") / TILE_NUMBERS).alias("tiles"))
    part = part.join(labels, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("row_number"), "tiles"))
    fields = ["row_number", "vec_id", "code", "exact", "scale", "error"]
    tiles = part.groupBy("label", "size", "tile", "tiles").agg(F.collect_list(F.struct(*fields)).alias("rows"))
    # Each tile meets itself and the half of the others that follow it in a circle, so that every
    # pair of tiles meets once and no tile meets more than the others.
    tiles.write.parquet(f"{work}/tiles")
    tiles = spark.read.parquet(f"{work}/tiles")
    step = F.expr("explode(sequence(0L, tiles div 2))").alias("step")
    first = tiles.select("label", "size", "tile", "tiles", step, F.col("rows").alias("a"))
    first = first.where("step = 0 or 2 * step < tiles or tile < step")
    first = first.withColumn("other", F.pmod(F.col("tile") + F.col("step"), "tiles"))
    second = tiles.select("label", "size", F.col("tile").alias("other"), F.col("rows").alias("b"))
    pairs = first.join(second, ["label", "size", "other"]).select(
        (F.col("step") == 0).alias("same"),
        *(F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in "ab" for field in fields),
    )
    pairs.mapInPandas(_compare(threshold), "row_number long, vec_id long, links long, root long").write.parquet(
        f"{work}/links"
    )

    links = spark.read.parquet(f"{work}/links")
    counts = links.groupBy("row_number").agg(F.sum("links").alias("n_links"))
    roots = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), f"{work}/components")
    component = F.coalesce("root", "vec_id")
    return (
        coded.select("row_number", "vec_id").join(counts, "row_number", "left")
        .join(roots, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                (F.col("vec_id") == component).alias("kept"))
    )
