"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes what the one before kept, written as Parquet and read again, so a run holds
no more than a stage at a time and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.llm import decontaminate, ngram_join, piece_bpe, quality, toxicity
from meshlake.llm.batches import use_text_batches
from meshlake.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels of ``root``, scores below a half."""
    use_text_batches(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.toxicity("text", model)["score"] < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, learned from the labels of ``root``, scores a half or more."""
    use_text_batches(spark)
    weights = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(quality.quality("text", weights)["score"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates, one with the smallest doc_id.

    Every row counts for itself: of a repeated row one stays, and different texts under the
    same doc_id are judged apart. Rows without a doc_id or without words are in no group and stay.
    """
    use_text_batches(spark)
    row = "row_number"
    while row in docs.columns:
        row += "_"
    # Written, so that every read has the same numbers.
    numbered = f"{new_work_dir(spark, 'numbered')}/documents"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    known = rows.where("doc_id is not null")
    groups = ngram_join.near_duplicates(known.select(F.col(row).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(known.select(row, "doc_id"), row)
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", row))[row].alias("first"))
    dropped = members.join(first, "component_id").where(F.col(row) != F.col("first")).select(row)
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without those that consist of benchmark passages to a twentieth or more."""
    use_text_batches(spark)
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with their number and the digests of a round trip."""
    use_text_batches(spark)
    ranks = piece_bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    return piece_bpe.round_trip(docs, ranks, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root`` and return the last one's result."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/stage-{k}")
        docs = spark.read.parquet(f"{work}/stage-{k}")
    return docs
