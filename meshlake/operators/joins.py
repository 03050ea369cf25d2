"""How a join treats rows that take far more memory than Spark expects."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(df: DataFrame) -> DataFrame:
    """Rows that grow with a stored table, marked so that a join shuffles both sides.

    Spark takes rows for as small as their compressed files.  It would collect a table that
    compresses well on the driver and send it to every executor, however many rows it has.
    """
    return df.hint("merge")


def multiplied(df: DataFrame) -> DataFrame:
    """Rows made by ``explode``, which Spark takes to be no larger than the table they come from."""
    return shuffled(df)
