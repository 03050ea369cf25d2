"""How many rows at a time Python tasks are given."""

from pyspark.sql import SparkSession

#: Texts can be long, so few rows make a batch of several megabytes.
ROWS = 1_000


def use_text_batches(spark: SparkSession) -> SparkSession:
    """Hand texts to Python in small batches, which bounds a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS)
    return spark
