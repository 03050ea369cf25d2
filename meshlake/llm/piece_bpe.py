"""Byte-level BPE by ranks, run as a sentencepiece model that is written from the vocabulary."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.llm.chunks import ChunkCodes

#: Contractions, then runs of letters, of numbers and of other signs, each with a space that
#: stands before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A visible character for each byte, so that pieces are valid text without spaces.
BYTE_CHARS = [chr(b) if 33 <= b <= 126 else chr(0x100 + b) for b in range(256)]
_MAPPED = {b: c for b, c in enumerate(BYTE_CHARS)}


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file (base64 token and rank on each line) from any file system Spark reads."""
    lines = (row.value.split() for row in spark.read.text(path).collect())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: varint, 32-bit float or length-prefixed bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        n &= 0xFFFFFFFFFFFFFFFF
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model of tokens in order of rank.

    Each token is a piece of byte characters scored by its negative rank, so that the library
    merges the pair of lowest rank first. Text isn't normalised. An unknown piece, which the
    format asks for, follows the last token.
    """
    out = bytearray()
    for rank, token in enumerate(tokens):
        piece = token.decode("latin-1").translate(_MAPPED).encode()
        out += _field(1, _field(1, piece) + _field(2, -float(rank)) + _field(3, 1))
    out += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    out += _field(2, trainer + b"".join(_field(n, -1) for n in (41, 42, 43)))
    return bytes(out + _field(3, _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))))


class ByteBpe:
    """Encode text to ranks and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.by_piece = [ranks[token] for token in tokens]
        self.tokens = {ranks[token]: token for token in tokens}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(tokens))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each match of the split pattern in each text. A match that is a token stays whole."""
        found = [[part.encode() for part in self.split.findall(text)] for text in texts]
        rest = list({part for parts in found for part in parts if part not in self.ranks})
        pieces = [part.decode("latin-1").translate(_MAPPED) for part in rest]
        ids = {part: [self.by_piece[k] for k in codes] for part, codes in zip(
            rest, self.model.encode(pieces, num_threads=1) if pieces else ()
        )}
        ids |= {part: [self.ranks[part]] for parts in found for part in parts if part in self.ranks}
        return [[k for part in parts for k in ids[part]] for parts in found]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _loaded(packed: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in packed.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _packed(ranks: dict[bytes, int]) -> bytes:
    return b"\n".join(base64.b64encode(token) + b" %d" % rank for token, rank in ranks.items())


def _encoded(packed: bytes, pattern: str, texts: Iterator[pa.Array]) -> Iterator[tuple[ByteBpe, list[np.ndarray]]]:
    """The token ids of each batch of texts, with the encoder."""
    bpe = ByteBpe(_loaded(packed), pattern)
    codes = ChunkCodes(bpe.encode, [len(bpe.tokens.get(k, b"")) for k in range(max(bpe.tokens) + 1)])
    for batch in texts:
        yield bpe, codes.ids(batch.to_pylist())


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32))


def encode_column(text: str | Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Array of the token ids of a text column; null and empty texts have none.

    The vocabulary travels with the task, so it must fit in memory; text of any length works.
    """
    packed = _packed(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, ids in _encoded(packed, pattern, batches):
            yield _lists(ids)

    return encode(text)


def decode_column(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """Bytes of a column of token ids; null for null. An id without a token is an error."""
    packed = _packed(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Decoding needs no model, only the token of each rank.
        token = {rank: token for token, rank in _loaded(packed).items()}.__getitem__
        for batch in batches:
            ids, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            rows = (b"".join(map(token, ids[a:b].tolist())) for a, b in zip(ends, ends[1:]))
            valid = batch.is_valid().to_pylist()
            yield pa.array([row if ok else None for row, ok in zip(rows, valid)], pa.binary())

    return decode(ids)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = False) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.

    ``keep_ids`` adds the ids themselves. One worker encodes and decodes, so that a task holds the
    vocabulary once.
    """
    packed = _packed(ranks)

    @F.arrow_udf("ids array<int>, decoded binary")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bpe, ids in _encoded(packed, SPLIT_PATTERN, batches):
            decoded = pa.array([bpe.decode(row.tolist()) for row in ids], pa.binary())
            yield pa.StructArray.from_arrays([_lists(ids), decoded], ["ids", "decoded"])

    coded = docs.select("doc_id", there_and_back("text").alias("coded"))
    ids = F.col("coded.ids")
    return coded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids, ","), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"),
        *([ids.alias("ids")] if keep_ids else []),
    )
