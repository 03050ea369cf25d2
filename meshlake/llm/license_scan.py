"""Whole-text licence lookup by the digest of a canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.llm.license_texts import LICENSES, variants

#: Spellings that licence texts use for each other, after punctuation became spaces.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("per cent", "percent"), ("copyright owner", "copyright holder"), ("favour", "favor"),
    ("acknowledgement", "acknowledgment"), ("merchantibility", "merchantability"), ("http ", "https "),
]

#: A line that only says who holds the copyright, and since when.
_NOTICE = r"(?m)^[ \t*#/;-]*(?:copyright[ \t]*(?:\(c\)|©|\d|by |<|\[|\{)|\(c\)|©|all rights reserved).*$"


def canonical(text: str | Column) -> Column:
    """A text without case, copyright lines, punctuation, line breaks and spelling variants."""
    text = F.regexp_replace(F.lower(text), _NOTICE, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for variant, usual in EQUIVALENT:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    return F.trim(text)


def license_digests(spark: SparkSession, licenses: dict[str, str] = LICENSES) -> DataFrame:
    """``license`` and ``digest`` of each known text and its variants."""
    rows = [(name, variant) for name, text in licenses.items() for variant in variants(text)]
    known = spark.createDataFrame(rows, "license string, text string")
    return known.select("license", F.sha2(canonical("text"), 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, licenses: dict[str, str] = LICENSES) -> DataFrame:
    """``doc_id``, ``license`` and ``digest`` of the documents that are a known licence text.

    ``docs`` has ``doc_id`` and ``text``. The whole text must be the licence; a mention or a
    part of one isn't. Null and empty texts match nothing, and each row is judged alone.
    """
    known = license_digests(docs.sparkSession, licenses)
    digests = docs.select("doc_id", F.sha2(canonical("text"), 256).alias("digest"))
    return digests.join(F.broadcast(known), "digest").select("doc_id", "license", "digest")
