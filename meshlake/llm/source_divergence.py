"""How the word use of each source differs from the other sources of its language.

Every source has a sorted list of (term id, share) for the terms it uses. Two sources are compared
by a merge of their lists: terms of both are priced together, a term of one against what the other
gives a term it never uses, and all remaining terms at once, for both sources alike. Sources are
dealt into blocks and terms into slices, and a task merges the sources of two blocks over a slice.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.session import new_work_dir

#: Documents of a language that a term needs, and terms reported for a source.
DOCS_LEAST, TERMS_MOST = 30, 50
#: A share of 1 in whole numbers, and what is added to every count.
WHOLE, ADDED = 1_000_000_000, 5
#: Terms in a slice, and sources in a block.
SLICE_TERMS, BLOCK_SOURCES = 65_536, 16
#: Counts that a task holds before it passes them on.
HELD_MOST = 1_000_000

#: Letters stay, A-Z in lower case, and so does every byte of a character beyond ASCII; the rest parts words.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and non-ASCII characters in order, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by group, and a row without a term for every group."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def passed_on() -> pd.DataFrame:
        rows = [
            (*group, term.decode(), n, docs[group][term])
            for group, terms in counts.items() for term, n in terms.items()
        ]
        counts.clear(), docs.clear()
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = terms_of(text)
            terms.append(b"")
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_MOST:
            yield passed_on()
    yield passed_on()


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(WHOLE * (count + ADDED) / (total + ADDED * terms)), in whole numbers throughout."""
    whole = F.lit(WHOLE).cast("decimal(10,0)") * (count + ADDED).cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", whole, (total + ADDED * terms).cast("decimal(19,0)"))


def distance(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> int:
    """Sum of the differences between two sources' shares over ``terms`` terms.

    A source is its sorted term ids, their shares and the share of a term it doesn't use. Ids of
    the shorter list are looked up in the longer one; as they ascend, each search starts from where
    the last one ended.
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (short, p, p0), (long, q, q0) = a, b
    at = np.searchsorted(long, short)
    both = at < len(long)
    both[both] = long[at[both]] == short[both]
    at = at[both]
    total = np.abs(p[both] - q[at]).sum() + np.abs(p[~both] - q0).sum()
    total += np.abs(q - p0).sum() - np.abs(q[at] - p0).sum()
    return int(total) + (terms - len(short) - len(long) + len(at)) * abs(p0 - q0)


def _merged(part: pd.DataFrame) -> pd.DataFrame:
    """Distances of the sources of one block from those of another over a slice of the terms."""
    first = part.iloc[0]
    rows = [(r.source, r.block, (r.ids, r.shares, int(r.unused))) for r in part.itertuples()]
    found = [
        (first.lang, x, y, distance(a, b, int(first.terms)))
        for (x, i, a), (y, j, b) in itertools.combinations(rows, 2) if first.low == first.high or i != j
    ]
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, docs_least: int = DOCS_LEAST, terms_most: int = TERMS_MOST) -> DataFrame:
    """The distance of each source from every other of its language, and the terms it uses more.

    ``docs`` has ``text``, ``lang`` and ``source``, where null counts as empty; further columns are
    ignored. Terms in fewer than ``docs_least`` documents of a language (repeated rows count each)
    don't count. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for part
    "pair" all other sources by falling distance, for part "term" the ``terms_most`` terms whose
    share exceeds that in the whole language most. Equal values are ordered by item.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "source-divergence")
    texts = docs.select("text", *(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")))
    counted = texts.mapInPandas(_counted, "lang string, source string, term string, n long, docs long")
    counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).write.parquet(
        f"{work}/counts"
    )
    counts = spark.read.parquet(f"{work}/counts")

    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    kept.where(F.col("docs") >= docs_least).select(
        "lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")
    ).write.parquet(f"{work}/terms")
    kept = spark.read.parquet(f"{work}/terms")

    used = counts.where("term <> ''").join(kept, ["lang", "term"]).drop("docs")
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    blocks = sources.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks"))
    sources = sources.join(blocks, "lang").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    sources = sources.withColumns({
        "block": F.pmod(F.xxhash64("source"), "blocks"), "slices": F.ceil(F.greatest("terms", F.lit(1)) / SLICE_TERMS),
        "unused": F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0),
    })
    sources.write.parquet(f"{work}/sources")
    sources = spark.read.parquet(f"{work}/sources")

    priced = used.join(sources.select("lang", "source", "total", "terms", "lang_total", "slices"), ["lang", "source"])
    priced = priced.select(
        "lang", "source", "term", "id", F.pmod(F.xxhash64("id"), "slices").alias("slice"),
        share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    priced.write.parquet(f"{work}/shares")
    priced = spark.read.parquet(f"{work}/shares")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(
            Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
        ))

    terms = ranked(priced.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value"),
    )).where(F.col("rank") <= terms_most)

    lists = priced.groupBy("lang", "source", "slice").agg(
        F.array_sort(F.collect_list(F.struct("id", "share"))).alias("list")
    )
    slices = kept.join(sources.select("lang", "slices").distinct(), "lang").groupBy(
        "lang", F.pmod(F.xxhash64("id"), "slices").alias("slice")
    ).agg(F.count("*").alias("slice_terms"))
    # Every source is in every slice, also where it uses none of the terms.
    places = sources.select("lang", "source", "block", "blocks", "unused", F.expr("explode(sequence(0L, slices - 1))").alias("slice"))
    places = places.join(slices, ["lang", "slice"], "left").join(lists, ["lang", "source", "slice"], "left")
    none = F.array().cast("array<bigint>")
    met = places.withColumn("other", F.expr("explode(sequence(0L, blocks - 1))")).select(
        "lang", "slice", "source", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.coalesce("slice_terms", F.lit(0)).alias("terms"), "unused",
        F.coalesce("list.id", none).alias("ids"), F.coalesce("list.share", none).alias("shares"),
    )
    distances = met.groupBy("lang", "slice", "low", "high").applyInPandas(
        _merged, "lang string, source string, item string, value long"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = distances.union(distances.select("lang", F.col("item"), F.col("source"), "value"))
    pairs = ranked(both.select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
