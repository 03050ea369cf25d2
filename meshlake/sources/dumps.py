r"""Text dumps of a message database: one line per message, fields separated by tabs.

A dump has the columns of the message table but ``gateway_id``, which its folder's name gives
(``gateway_id=7``).  Within texts, backslash, tab, line feed, carriage return and the zero
character are written as ``\\``, ``\t``, ``\n``, ``\r`` and ``\0``; a field of ``\N`` is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshlake.sources.tables import SCHEMAS

DUMPED = [f for f in SCHEMAS["messages"].fields if f.name != "gateway_id"]
ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r", "\\0": "\0"}
NULL = "\\N"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _unescaped(field: Column) -> Column:
    # Between two escaped backslashes, a backslash always begins another escape.
    def replaced(part: Column) -> Column:
        for written, character in ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(character))
        return part
    return F.when(field.contains("\\"), F.array_join(F.transform(F.split(field, r"\\\\"), replaced), "\\")).otherwise(field)


def _value(field: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return _unescaped(field)
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(field, F.lit(TIME_FORMAT))
    return field.try_cast(kind)


def read_message_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the dumps: the message columns, ``line`` and ``ok``.

    A line with too few or too many fields, or with a value that isn't of its column's type,
    is not ok.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
             .select(F.regexp_extract("_metadata.file_path", r"gateway_id=(\d+)", 1).try_cast("long").alias("gateway_id"),
                     F.col("value").alias("line"), F.split("value", "\t").alias("_fields")))
    raw = {f.name: F.get("_fields", F.lit(k)) for k, f in enumerate(DUMPED)}
    rows = lines.withColumns({f.name: F.when(raw[f.name] != NULL, _value(raw[f.name], f.dataType)) for f in DUMPED})
    sound = F.col("gateway_id").isNotNull() & (F.size("_fields") == len(DUMPED))
    for f in DUMPED:
        # Any text is sound, so that damaged lines are found without reading texts.
        value = raw[f.name] if isinstance(f.dataType, T.StringType) else F.col(f.name)
        sound = sound & (value.isNotNull() | (raw[f.name] == NULL))
    return rows.withColumn("ok", F.coalesce(sound, F.lit(False))).drop("_fields")
