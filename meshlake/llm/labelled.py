"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents.

    Documents are picked by a hash of their id, the same ones on every run. Rows without a
    label are left out; of several labels the highest counts. Only ids are sent to the scan.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    marks = marks.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    n = max(marks.count(), 1)
    picked = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most).limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
