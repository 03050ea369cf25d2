"""Sensor responses captured as JSON documents, in both forms that devices deliver.

A document holds ``seq`` and ``payload``.  The payload is an object with the readings under
``lpp``, or the list of readings itself; a response without readings is an object without them.
A reading's type can be a text or an object with a name, and its value any JSON value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.sources.tables import LPP_TYPE


def read_sensor_captures(spark: SparkSession, folder: str) -> DataFrame:
    """``seq`` and ``lpp`` (as in the response table) of every JSON document, one a line, below a folder.

    Each document is read once as a variant, so both forms can lie in one folder and missing
    fields are null.  Lines that are no JSON object give a row of nulls.
    """
    docs = spark.read.option("singleVariantColumn", "doc").json(folder)

    entries = F.coalesce(*(F.try_variant_get("doc", path, "array<variant>") for path in ("$.payload.lpp", "$.payload")))
    lpp = F.transform(entries, lambda e: F.struct(
        F.try_variant_get(e, "$.channel", "int").alias("channel"),
        F.coalesce(F.try_variant_get(e, "$.type", "string"), F.to_json(F.try_variant_get(e, "$.type", "variant")))
         .alias("type"),
        # As JSON text, which tells the text "true" from the value true.
        F.to_json(F.try_variant_get(e, "$.value", "variant")).alias("value")))
    return docs.select(F.try_variant_get("doc", "$.seq", "long").alias("seq"), lpp.cast(LPP_TYPE).alias("lpp"))
