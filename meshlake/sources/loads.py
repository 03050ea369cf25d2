"""Loads of captures into a growing store: each capture once, whatever path it came by.

A load is named for the kind of its rows and for its source files' paths, sizes and change times,
so a later capture delivered through the same path is a load of its own.  Loading the same files
again rewrites that load only.  Rows that another load of the kind holds already are left out, so
a capture that is delivered twice, or a folder that has grown since, adds only what is new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.sources.tables import message_append, month_key, read_message_store, read_telemetry_store, telemetry_append

# What tells a row of a kind from all others, in every load.
MESSAGE_KEY = ["gateway_id", "received_at", "seq"]
READING_KEY = ["repeater_id", "recorded_at", "metric_key"]


def capture_id(spark: SparkSession, *paths: str) -> str:
    """A name for the present files below the paths, from their paths, sizes and change times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    mark = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    # Sums that don't depend on the order of the files, so any number of them can be named.
    found = files.select(mark.alias("mark")).agg(
        F.count("*"), F.bit_xor("mark"), F.sum(F.shiftrightunsigned("mark", 32))).first()
    return hashlib.sha256(repr(tuple(found)).encode()).hexdigest()[:16]


def _stored(read: Callable[[SparkSession, str], DataFrame], spark: SparkSession, store: str) -> DataFrame | None:
    """The rows of a store, or None before its first load."""
    try:
        return read(spark, store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _unknown(rows: DataFrame, stored: DataFrame | None, load_id: str, keys: list[str], times: DataFrame) -> DataFrame:
    """Rows that no other load of the kind holds; only the months of ``times`` are looked at."""
    if stored is None:
        return rows
    first, last = times.agg(*(month_key(f(times.columns[0])) for f in (F.min, F.max))).first()
    if first is None:
        return rows
    kind = load_id.split("-")[0]
    others = stored.filter(F.col("ym").between(first, last) & F.col("load_id").startswith(f"{kind}-")
                           & (F.col("load_id") != load_id))
    return rows.join(others.select(*keys), keys, "left_anti")


def load_messages(rows: DataFrame, store: str, kind: str, capture: str, times: DataFrame) -> DataFrame:
    """Add message rows made from a capture to the store; returns what the capture's load holds.

    ``times`` has one column, the capture's own times, which bound the months to compare.
    """
    spark, load_id = rows.sparkSession, f"{kind}-{capture}"
    message_append(_unknown(rows, _stored(read_message_store, spark, store), load_id, MESSAGE_KEY, times), store, load_id)
    return read_message_store(spark, store).filter(F.col("load_id") == load_id)


def load_readings(rows: DataFrame, store: str, kind: str, capture: str, times: DataFrame) -> DataFrame:
    """Add metric rows made from a capture to the telemetry store, like ``load_messages``."""
    spark, load_id = rows.sparkSession, f"{kind}-{capture}"
    telemetry_append(_unknown(rows, _stored(read_telemetry_store, spark, store), load_id, READING_KEY, times), store,
                     load_id)
    return read_telemetry_store(spark, store).filter(F.col("load_id") == load_id)
