"""Whitening of embeddings by shifted Cholesky QR.

Principal components of a tall matrix A of centred rows follow from the small factor R of
A = QR. Here R comes from the products AᵀA alone, which Spark adds up over all rows: their
Cholesky factor R1 makes the rows of A R1⁻¹ nearly orthonormal, the products of those rows give
R2, and so on. A small shift keeps the first factors defined when dimensions depend on each other,
and the passes after it take its effect out again, so that the result is as exact as from the rows
themselves. The singular values and vectors of the composed R are those of A.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshlake.session import new_work_dir

#: Products of the rows that are added up, the last ones without a shift.
PASSES = 3
#: Components reported.
COMPONENTS = 4
#: Steps of the grid for each unit of an entry.
STEPS = 256
#: Partial sums that are added in one task.
SLOTS = 64
_LONG_MOST = 2**63 - 1


def on_grid(embedding: Column, steps: int = STEPS) -> Column:
    """Entries as whole numbers of grid steps, rounded down."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * steps))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows).astype(np.int64)


def _total(rows: DataFrame, value: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum of ``value`` (a matrix for a block of rows) over all rows of the column ``x``.

    Each task adds up its own blocks. Lines of the partial sums are then added in two steps, so
    that no task and not the driver gets more than a share of them.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(value(_matrix(batch["x"])) for batch in batches if len(batch))
        if np.ndim(total):
            lines = [line.astype(kind).tobytes() for line in total]
            # Not drawn: a task that runs again must give the same rows.
            slot = TaskContext.get().partitionId() % SLOTS
            yield pd.DataFrame({"line": range(len(total)), "slot": slot, "sums": lines})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return part.iloc[:1].assign(sums=[sum(np.frombuffer(sums, kind) for sums in part["sums"]).tobytes()])

    schema = "line int, slot int, sums binary"
    slots = rows.mapInPandas(partial, schema).groupBy("line", "slot").applyInPandas(add, schema)
    lines = slots.groupBy("line").applyInPandas(add, schema).collect()
    return np.stack([np.frombuffer(line.sums, kind) for line in sorted(lines)])


def centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Rows without their mean ``sums / n``, of which the whole part is taken off exactly."""
    return (x - sums // n) - (sums % n) / n


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Rows times the inverse of an upper triangular factor, by forward substitution."""
    out = np.empty_like(rows)
    for k in range(rows.shape[1]):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def triangular_factor(products: Callable[[list[np.ndarray]], np.ndarray], n: int) -> np.ndarray:
    """R of n rows, where ``products`` gives the products of the rows divided by a list of factors.

    If dimensions depend on each other, the last factor is a root of the last products instead of
    a triangle; singular values and vectors are the same.
    """
    factors: list[np.ndarray] = []
    for turn in range(PASSES):
        gram = products(factors)
        d = len(gram)
        if turn < PASSES - 1:
            share = min(1e-3, 11 * d * (n + d + 1) * np.finfo(float).eps) if turn == 0 else 1e-12
            gram = gram + (share * np.linalg.norm(gram, 2) or 1) * np.eye(d)
        try:
            factors.append(np.linalg.cholesky(gram).T)
        except np.linalg.LinAlgError:
            values, vectors = np.linalg.eigh(gram)
            factors.append(np.sqrt(np.maximum(values, 0))[:, None] * vectors.T)
    return np.linalg.multi_dot(factors[::-1])


def _deviation(x: np.ndarray, sums: np.ndarray, n: int) -> list[int | None]:
    """Exact sums of (n x - S)² over the dimensions, null where they exceed a long."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
    if most * most * x.shape[1] <= _LONG_MOST:
        return ((n * x - sums) ** 2).sum(1).tolist()
    found = [sum((n * a - b) ** 2 for a, b in zip(row, sums.tolist())) for row in x.tolist()]
    return [value if value <= _LONG_MOST else None for value in found]


_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Each vector on the first principal components, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored. Entries are first
    rounded down to a grid of ``steps`` to the unit. Components are fitted to each different grid
    vector once, ``n`` in all. Returns a row for each vector and component, by falling variance:
    ``deviation`` (sum over the dimensions of the squared distance from the mean, times n²; null
    beyond a long), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how
    far the covariance of the whitened vectors is from the identity at most).

    Vectors that are null, empty or hold null or non-finite numbers are left out, and so are those
    of another length than most. Repeated rows and null ids stay. Vectors without any spread in a
    component have null in ``whitened`` and 0 in ``explained``. Only sums and matrices of the size
    dimensions x dimensions reach the driver.
    """
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(finite & (F.size("embedding") > 0))
    lengths = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return spark.createDataFrame([], _RESULT)
    rows = usable.where(F.size("embedding") == lengths.d).select("vec_id", on_grid(F.col("embedding"), steps).alias("x"))
    rows.select("x").distinct().write.parquet(f"{work}/fit")
    fit = spark.read.parquet(f"{work}/fit")
    n = fit.count()
    (sums,) = _total(fit, lambda x: x.sum(0, keepdims=True), np.int64)

    def products(factors: list[np.ndarray]) -> np.ndarray:
        def gram(x: np.ndarray) -> np.ndarray:
            q = centred(x, sums, n)
            for factor in factors:
                q = solve(q, factor)
            return q.T @ q

        return _total(fit, gram)

    _, spread, axes = np.linalg.svd(triangular_factor(products, n))
    variance = spread**2 / n
    shown = min(components, lengths.d)
    real = variance[:shown] > variance[0] * lengths.d * np.finfo(float).eps
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.where(real[:, None], axes[:shown] / np.sqrt(variance[:shown, None]), np.nan).T
    explained = np.where(real, variance[:shown], 0) / (variance.sum() or 1)

    def spread_of(x: np.ndarray) -> np.ndarray:
        w = centred(x, sums, n) @ np.nan_to_num(scaled)
        return np.vstack((w.sum(0), w.T @ w))

    means, *squares = _total(fit, spread_of) / n
    error = float(np.abs(np.array(squares) - np.outer(means, means) - np.diag(real.astype(float))).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        x = _matrix(vectors)
        deviation = pd.array(_deviation(x, sums, n), "Int64")
        return pd.DataFrame({"deviation": deviation, "whitened": list(centred(x, sums, n) @ scaled)})

    shares = F.array(*map(F.lit, explained.tolist()))
    found = rows.select("vec_id", project("x").alias("found")).select(
        "vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "value")
    )
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("value"), F.col("value")).alias("whitened"), F.get(shares, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
