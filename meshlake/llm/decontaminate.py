"""Find benchmark passages in training documents, and remove the passages or the documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Consecutive words in a window.
WINDOW = 13
#: Benchmark text sent to every task at once. A larger benchmark is scanned for in several
#: passes over the documents, each with a part of the items of at most this size.
PART_BYTES = 32_000_000

#: Bytes that separate words become spaces, A-Z become lower-case.
WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters in lower case and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Windows:
    """The windows of a part of the benchmark: a hash filter, then the windows themselves."""

    def __init__(self, items: list[tuple[str, str]], width: int = WINDOW):
        self.items: dict[bytes, set[str]] = {}
        self.lengths: dict[int, set[int]] = {}
        self.codes: dict[bytes, int] = {}
        for item_id, text in items:
            found = words(text)
            for w in found:
                if w not in self.codes:
                    self.codes[w] = int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little") | 1
            for at in range(max(1, len(found) - width + 1) if found else 0):
                window = found[at : at + width]
                self.items.setdefault(b" ".join(window), set()).add(item_id)
                self.lengths.setdefault(len(window), set()).add(self._hash([self.codes[w] for w in window]))
        self.sorted = {n: np.sort(np.array(list(h), np.uint64)) for n, h in self.lengths.items()}

    @staticmethod
    def _hash(codes: list[int]) -> int:
        total = 0
        for code in codes:
            total = (total * 0x9E3779B97F4A7C15 + code) & 0xFFFFFFFFFFFFFFFF
        return total

    def hits(self, found: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """(start, end, item ids) of every window that occurs, in order of length and start."""
        codes = np.fromiter(map(self.codes.get, found, repeat(0)), np.uint64, len(found))
        unknown = np.concatenate(([0], np.cumsum(codes == 0)))
        out = []
        for n, hashes in self.sorted.items():
            starts = np.flatnonzero(unknown[n:] == unknown[:-n]) if len(found) >= n else ()
            if not len(starts):
                continue
            total = np.zeros(len(starts), np.uint64)
            for k in range(n):
                total = total * np.uint64(0x9E3779B97F4A7C15) + codes[starts + k]
            at = np.minimum(np.searchsorted(hashes, total), len(hashes) - 1)
            for start in starts[hashes[at] == total].tolist():
                if items := self.items.get(b" ".join(found[start : start + n])):
                    out.append((start, start + n, items))
        return out


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


_HITS = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def _scan(part: list[tuple[str, str]], width: int):
    @F.pandas_udf(_HITS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = Windows(part, width)
        for batch in texts:
            rows = []
            for text in batch:
                found = words(text)
                hits = windows.hits(found)
                spans = [{"start": a, "end": b} for a, b in _merged([h[:2] for h in hits])]
                rows.append((len(found), spans, sorted(set().union(*(h[2] for h in hits)))))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def _parts(benchmark: DataFrame, part_bytes: int) -> list[list[tuple[str, str]]]:
    """The items in parts of bounded size. The size is looked up first; each part is then
    fetched on its own, so that the driver holds no more than one part's text beyond the tasks'."""
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // part_bytes) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [[tuple(r) for r in items.where(part == k).collect()] for k in range(n)]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, part_bytes: int = PART_BYTES
) -> tuple[DataFrame, Column]:
    """``docs`` with what each text shares with ``benchmark`` (``item_id``, ``text``).

    Returns the documents with one more column, and that column: a struct of ``n_words``,
    ``spans`` (merged word ranges inside occurring windows) and ``items`` (ids of items with
    occurring windows, as sorted strings). A window is ``width`` consecutive words of an item,
    or all words of a shorter one. Items without id or words match nothing; null text has no
    words. All other columns stay as they are, whatever their names.
    """
    name = "benchmark_hits"
    while name in docs.columns:
        name += "_"
    found = [_scan(part, width)("text") for part in _parts(benchmark, part_bytes)]
    docs = docs.withColumns({f"{name}{k}": scan for k, scan in enumerate(found)})
    parts = [F.col(f"{name}{k}") for k in range(len(found))]
    if len(parts) == 1:
        return docs.withColumnRenamed(f"{name}0", name), F.col(name)
    spans = F.array_sort(F.flatten(F.array(*[p["spans"] for p in parts])))
    # Ranges of several parts may overlap: close one when the next starts behind it.
    joined = F.aggregate(
        spans,
        F.lit([]).cast("array<struct<start: bigint, end: bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(
                    F.element_at(done, -1)["start"].alias("start"),
                    F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
                )),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    items = F.array_sort(reduce(F.array_union, [p["items"] for p in parts]))
    merged = F.struct(parts[0]["n_words"].alias("n_words"), joined.alias("spans"), items.alias("items"))
    return docs.withColumn(name, merged).drop(*[f"{name}{k}" for k in range(len(found))]), F.col(name)


def hit_words(hits: Column) -> Column:
    """Number of words inside occurring windows."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(hits: Column) -> Column:
    """A twentieth of the words or more lies inside benchmark windows."""
    return (hit_words(hits) > 0) & (20 * hit_words(hits) >= hits["n_words"])


def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Cut word ranges out of texts, with the separators up to the next word."""
    out = []
    for text, cuts in zip(texts, spans):
        if text is None or not len(cuts):
            out.append(text)
            continue
        raw = text.encode("utf-8", "replace")
        inside = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 0x20
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        starts, kept, last = np.append(starts, len(raw)), [], 0
        for cut in cuts:
            kept.append(raw[last : starts[cut["start"]]])
            last = starts[cut["end"]]
        out.append(b"".join([*kept, raw[last:]]).decode())
    return pd.Series(out, dtype=object)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without contaminated documents, or with their benchmark passages cut out.

    ``remove`` is ``documents`` or ``passages``. Documents that aren't contaminated stay
    unchanged, chance hits included. The columns are those of ``docs``.
    """
    if remove not in ("documents", "passages"):
        raise ValueError("remove must be 'documents' or 'passages'")
    found, hits = benchmark_hits(docs, benchmark)
    if remove == "documents":
        return found.where(~is_contaminated(hits)).select(*docs.columns)
    text = F.when(is_contaminated(hits), F.pandas_udf(_without, "string")("text", hits["spans"])).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found, their ids' digest and the verdict."""
    found, hits = benchmark_hits(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )
