"""Jobs over a corpus folder: each reads its whole tables and returns its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.llm import (decontaminate, html_text, ngram_join, piece_bpe, quality, source_divergence, token_store,
                          toxicity, vector_dedup, vector_search, whitening)
from meshlake.llm.batches import use_text_batches
from meshlake.session import new_work_dir

#: Closes each document in the token files.
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return use_text_batches(spark).read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document under links of 80 % common 5-word shingles."""
    return ngram_join.near_duplicates(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document, and whether they contaminate it."""
    return decontaminate.contamination_report(
        _table(spark, root, "documents"), _table(spark, root, "benchmark")
    )


def token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids as token files, and index them from the files."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = spark.read.text(path, wholetext=True).first().value
    files = new_work_dir(spark, "token-files")
    token_store.write_tokens(_table(spark, root, "documents"), tokenizer, files, END_ID)
    return token_store.token_index(spark, files)


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by the multilingual ranks, decode it again, and digest both."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return piece_bpe.round_trip(_table(spark, root, "documents"), piece_bpe.read_ranks(spark, path))


def _fold(folds: int) -> Column:
    """Fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("found"))
    return scored.select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs, labels = (_table(spark, root, t) for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(_fold(5) != 0))
    return _scored(docs, toxicity.toxicity("text", model), _fold(5) == 0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels."""
    docs, labels = (_table(spark, root, t) for t in ("documents", "labels"))
    weights = quality.train(docs, labels.where(_fold(3) != 1))
    return _scored(docs, quality.quality("text", weights), _fold(3) == 1)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    pages = _table(spark, root, "pages")
    texts = pages.select("page_id", "url", html_text.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th, by inner product."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the embeddings of a label with a cosine of 0.93 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, root, "embeddings"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four principal components of largest variance, scaled to variance one."""
    return whitening.whitened_vectors(_table(spark, root, "embeddings"))


def source_word_use(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words that mark each."""
    return source_divergence.source_divergence(_table(spark, root, "documents"))
