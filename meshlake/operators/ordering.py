"""Top-1 per key and distributed ranking.

``latest_per_key`` is the merge-on-read of every versioned table: the row with
the greatest version per key.  It is written as ``row_number() == 1`` so that
Catalyst plans a partial ``WindowGroupLimit`` before the shuffle: each map task
keeps one row per key, so even a key that holds a third of all rows costs one
row per task in the exchange.

``with_rank`` numbers a whole DataFrame in a total order without moving it into
one partition: the rows are range-partitioned and sorted, each row's position
inside its partition comes from ``monotonically_increasing_id``, and a tiny
table of partition sizes (one row per partition, so its size is bounded by the
partition count) supplies each partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.session import shared_dir

def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the first row in ``order`` (give descending columns for "latest")."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order), as a long."""
    return ranked_partitions(df, order).withColumnRenamed("_g", name).drop("_pid")


def ranked_partitions(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows with ``_g``, their 1-based rank in ``order``, and ``_pid``, their range partition.

    Range partitions hold consecutive ranks and are balanced by sampling, so
    windows over ``_pid`` process an ordered scan in even pieces.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tagged = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id().cast("long"))
                .withColumn("_mid", F.monotonically_increasing_id()))
    # Pin the partition ids and positions: a recomputation after a lost
    # executor must see the same numbering, so the data is checkpointed to the
    # shared folder before the sizes are counted.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return ranked.withColumn("_g", (F.col("_off") + local + 1).cast("long")).drop("_mid", "_off")


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank a result already bounded by a limit (a page or a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
