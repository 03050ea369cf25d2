"""Token files with random access: directly addressable codes in Parquet rows.

Each id is cut into chunks of eight bits, lowest first. Level k holds the k-th chunk of all
ids that have one, a bitmap telling which of them go on, and a rank directory that counts the
set bits before every 512th position. The place of an id in the next level is its rank among
the set bits, so any token is read without decoding those before it.
"""

from __future__ import annotations

import gc
import json
import os
import struct
import sys
import zlib
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meshlake.llm.chunks import LATIN, ChunkCodes
from meshlake.llm.piece_bpe import SPLIT_PATTERN

#: Positions between two entries of the rank directory.
STEP = 512
#: Tokens in a row of a file, except for longer documents.
SEGMENT = 1_000_000
#: Chunks of text that a worker remembers.
CHUNKS_MOST = 600_000

_BITS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids: the level sizes, then chunks, bitmap and ranks of each."""
    rest, sizes, parts = np.asarray(ids, np.uint32), [], []
    while len(rest) or not sizes:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        bits = np.concatenate(([0], np.cumsum(_BITS[bitmap], dtype=np.uint32)))
        ranks = bits[: -(-len(rest) // STEP) * (STEP // 8) : STEP // 8].astype("<u4")
        parts += [rest.astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.tobytes()]
        sizes.append(len(rest))
        rest = rest[more] >> np.uint32(8)
    return struct.pack(f"<{len(sizes) + 1}I", len(sizes), *sizes) + b"".join(parts)


class Codes:
    """Read packed ids in place."""

    def __init__(self, packed: bytes):
        (n,) = struct.unpack_from("<I", packed)
        self.levels, at = [], 4 + 4 * n
        for size in struct.unpack_from(f"<{n}I", packed, 4):
            marks = -(-size // 8)
            steps = -(-size // STEP)
            self.levels.append((
                np.frombuffer(packed, np.uint8, size, at),
                np.frombuffer(packed, np.uint8, marks, at + size),
                np.frombuffer(packed, "<u4", steps, at + size + marks),
            ))
            at += size + marks + 4 * steps

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        return int(self.slice(at, at + 1)[0])

    def slice(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` to before ``end``, touching only their own chunks."""
        out = np.zeros(end - start, np.uint32)
        where = np.arange(end - start)
        for shift, (chunks, bitmap, ranks) in enumerate(self.levels):
            if end <= start:
                break
            out[where] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * shift)
            first = start // 8
            bits = np.unpackbits(bitmap[first : -(-end // 8)], bitorder="little")
            more = bits[start - 8 * first : end - 8 * first].astype(bool)
            step = start // STEP
            before = int(ranks[step]) + int(_BITS[bitmap[step * STEP // 8 : first]].sum())
            start = before + int(bits[: start - 8 * first].sum())
            end, where = start + int(more.sum()), where[more]
        return out


class LibraryEncoder:
    """The tokenizers library with each different pre-token of a Latin text encoded once.

    The library spends most of its time on splitting. For the usual byte-level splitter, Latin
    texts are therefore split here, by the same pattern; all others are left to the library whole,
    as it may know other letters than Python's expressions do. Strings of special tokens are
    ordinary text.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.whole, self.parts = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        for library in (self.whole, self.parts):
            library.encode_special_tokens = True
        splitter = json.loads(tokenizer)["pre_tokenizer"] or {}
        self.usual = (splitter.get("type"), splitter.get("add_prefix_space"), splitter.get("use_regex")) == ("ByteLevel", False, True)
        self.parts.pre_tokenizer = None
        self.split = regex.compile(SPLIT_PATTERN)
        # Byte-level vocabularies write visible Latin-1 characters as they are and the other bytes in order from 256 on.
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = sorted(set(range(256)) - set(visible))
        self.written = {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        self.lengths = np.zeros(self.whole.get_vocab_size(), np.int64)
        for token, k in self.whole.get_vocab().items():
            self.lengths[k] = len(token)  # a character of the vocabulary is a byte

    def _latin(self, text: str) -> np.ndarray:
        found = self.split.findall(text)
        parts = list(set(found))
        sizes = np.cumsum([len(part) if part.isascii() else len(part.encode()) for part in parts])
        written = "".join(parts).encode().decode("latin-1").translate(self.written)
        cuts = [0, *sizes.tolist()]
        (codes,) = self.parts.encode_batch_fast(
            [[written[a:b] for a, b in zip(cuts, cuts[1:])]], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(codes.ids, "<i4")
        ends = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), sizes) + 1)
        packed = ids.tobytes()
        known = {part: packed[a:b] for part, a, b in zip(parts, [0, *ends.tolist()], ends.tolist())}
        return np.frombuffer(b"".join(map(known.__getitem__, found)), "<i4")

    def __call__(self, texts: list[str]) -> list:
        if len(texts) == 1 and texts[0] and self.usual and LATIN.fullmatch(texts[0]):
            return [self._latin(texts[0])]
        return [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]


def _worker_codes(tokenizer: str) -> ChunkCodes:
    """The tokenizer and its chunks, kept for all tasks that one Python worker runs in turn."""
    name = "meshlake_token_codes"
    kept = sys.modules.setdefault(name, ModuleType(name)).__dict__
    if kept.get("tokenizer") != tokenizer:
        encoder = LibraryEncoder(tokenizer)
        kept.update(tokenizer=tokenizer, codes=ChunkCodes(encoder, encoder.lengths, CHUNKS_MOST))
    return kept["codes"]


def _segments(tokenizer: str, end_id: int, segment: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _worker_codes(tokenizer)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def row() -> pd.DataFrame:
            ends = np.cumsum([len(x) for x in ids])
            return pd.DataFrame({
                "part": [part], "segment": [number], "n_tokens": [size],
                "doc_ids": [doc_ids], "ends": [ends], "codes": [pack(np.concatenate(ids))],
            })

        for batch in batches:
            gc.disable()  # Nothing here refers to itself, and looking through so many lists takes long.
            known = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            texts = codes.ids(batch["text"].tolist())
            gc.enable()
            for doc_id, found in zip(known, texts):
                doc_ids.append(doc_id)
                ids.append(np.append(found, end_id))
                size += len(ids[-1])
                if size >= segment:
                    yield row()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield row()

    return run


_SEGMENT = "part int, segment int, n_tokens long, doc_ids array<long>, ends array<long>, codes binary"


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str, end_id: int, segment: int = SEGMENT
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write token files in ascending doc_id order.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. ``end_id`` closes each
    document; null text is that id alone. Rows without a doc_id come first. Texts are dealt
    by ranges of doc_id, and encoded where they land.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(_segments(tokenizer, end_id, segment), _SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            codes, ends = Codes(row.codes), [0, *row.ends]
            ids = codes.slice(0, len(codes)).astype("<u4").data.cast("B")
            spans = list(zip(ends, ends[1:]))
            yield pd.DataFrame({
                "doc_id": pd.array(row.doc_ids, "Int64") if None in row.doc_ids else row.doc_ids,
                "start": [row.start + a for a, _ in spans],
                "n_tokens": [b - a for a, b in spans],
                "ids_crc32": [zlib.crc32(ids[4 * a : 4 * b]) for a, b in spans],
            })


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: where its ids start among all ids, how many, and their CRC-32."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for part, n in sizes:
        starts[part], total = total, total + n
    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    start = spark.createDataFrame(list(starts.items()), "part int, offset long")
    rows = rows.withColumn("before", before).join(F.broadcast(start), "part")
    rows = rows.select("doc_ids", "ends", "codes", (F.col("offset") + F.col("before")).alias("start"))
    return rows.mapInPandas(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
