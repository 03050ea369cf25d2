"""Encode texts for byte-level BPE a chunk at a time, remembering chunks seen before."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

#: A space before a visible ASCII or Latin character. The usual byte-level split patterns start
#: a new pre-token there, whatever stands around it, so both sides can be encoded apart.
_CUT = re.compile(" (?=[!-~À-ɏ])")
#: A space that is no such place.
_UNCUT = re.compile(" (?![!-~À-ɏ])")
#: Text of ASCII and Latin characters only.
LATIN = re.compile(r"[\x00-ɏ]*")
#: Unseen chunks that are encoded as one text.
_JOINED = 20_000


def _missing(found: list[bytes | None]) -> list[int]:
    """Places that hold None."""
    places, at = [], -1
    for _ in range(found.count(None)):
        at = found.index(None, at + 1)
        places.append(at)
    return places


class ChunkCodes:
    """Token ids of texts, where only chunks that weren't seen before are encoded.

    ``encode`` gives the ids of each text of a list, and ``lengths`` the bytes that each id
    stands for. Unseen chunks are encoded as one text, whose ids the byte lengths then divide;
    those of Latin characters only are kept apart from the rest, as an encoder may be faster for
    them. When the memory would hold more than ``most`` chunks, it forgets all that the present
    texts don't use, which bounds it on any input and keeps the common ones.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], lengths: Iterable[int], most: int = 300_000
    ):
        self.encode, self.most = encode, most
        self.lengths = np.asarray(lengths, np.int64)
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        latin, others = [], []
        for chunk in chunks:
            (latin if chunk.isascii() or LATIN.fullmatch(chunk) else others).append(chunk)
        for part in (kind[at : at + _JOINED] for kind in (latin, others) for at in range(0, len(kind), _JOINED)):
            (found,) = self.encode([" " + " ".join(part)])
            ids = np.asarray(found, "<i4")
            sizes = [1 + (len(c) if c.isascii() else len(c.encode())) for c in part]
            ends = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes)) + 1)
            packed, start = ids.tobytes(), 0
            for chunk, end in zip(part, ends.tolist()):
                self.known[chunk] = packed[start:end]
                start = end

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text; none for null."""
        texts = [text or "" for text in texts]
        rows = [_CUT.split(text) if _UNCUT.search(text) else text.split(" ") for text in texts]
        # What stands before the first cut has no space of its own; a text may start with a cut.
        firsts = [row.pop(0) for row in rows]
        distinct = list(set(firsts))
        starts = {f: np.asarray(ids, "<i4").tobytes() for f, ids in zip(distinct, self.encode(distinct))}
        codes = [list(map(self.known.get, row)) for row in rows]
        unseen = [_missing(found) for found in codes]
        new = {row[at] for row, places in zip(rows, unseen) for at in places}
        if len(self.known) + len(new) > self.most:
            self.known = {chunk: code for row, found in zip(rows, codes) for chunk, code in zip(row, found) if code}
        self._learn(list(new))
        for row, found, places in zip(rows, codes, unseen):
            for at in places:
                found[at] = self.known[row[at]]
        return [np.frombuffer(starts[first] + b"".join(found), "<i4") for first, found in zip(firsts, codes)]
