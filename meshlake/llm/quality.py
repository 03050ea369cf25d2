"""Text quality by attention over passages, learned from labels of whole documents.

Every passage is encoded from its byte frequencies and from how far it compresses, which
tells repetition. A gated attention network weighs the
passages of a document, and the weighted sum of their codes gives the document's score, so
that a few telling passages can decide without labels of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshlake.llm.labelled import training_texts

#: Labelled documents to learn from; bytes of a passage; widths of a code and of the attention.
TRAINING_MOST, PASSAGE, CODE, ATTENTION = 6_000, 512, 24, 12
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.01, 1e-4

Weights = dict[str, np.ndarray]


def passages(text: str | None) -> np.ndarray:
    """Root of the byte frequencies and compressed share of each passage; zeros for an empty text."""
    data = (text or "").encode("utf-8", "replace")
    raw = np.frombuffer(data, np.uint8)
    n = max(1, -(-len(raw) // PASSAGE))
    counts = np.bincount(raw + 256 * (np.arange(len(raw)) // PASSAGE), minlength=256 * n).reshape(n, 256)
    found = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    parts = (data[at : at + PASSAGE] for at in range(0, len(data), PASSAGE))
    packed = [min(1.0, len(zlib.compress(part, 1)) / len(part)) for part in parts] or [0.0]
    return np.column_stack((found, packed)).astype(np.float32)


def _forward(w: Weights, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of documents whose passages lie one after another in ``x``."""
    of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    code = np.tanh(x @ w["encode"] + w["bias"])
    value, gate = np.tanh(code @ w["value"]), 1 / (1 + np.exp(-(code @ w["gate"])))
    raw = (value * gate) @ w["attend"]
    raw = np.exp(raw - np.maximum.reduceat(raw, starts)[of])
    share = raw / np.add.reduceat(raw, starts)[of]
    whole = np.add.reduceat(code * share[:, None], starts)
    logit = np.clip(whole @ w["out"] + w["shift"], -30, 30)
    return {
        "of": of, "code": code, "value": value, "gate": gate, "share": share, "whole": whole,
        "score": 1 / (1 + np.exp(-logit)),
    }


def _gradient(w: Weights, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> Weights:
    f = _forward(w, x, starts)
    of, code, value, gate, share = (f[k] for k in ("of", "code", "value", "gate", "share"))
    miss = (f["score"] - y) / len(y)
    pull = miss[of, None] * w["out"]  # of the loss by the weighted code, per passage
    along = (code * pull).sum(1)
    d_raw = share * (along - np.add.reduceat(share * along, starts)[of])
    d_value = d_raw[:, None] * w["attend"] * gate * (1 - value**2)
    d_gate = d_raw[:, None] * w["attend"] * value * gate * (1 - gate)
    d_code = (share[:, None] * pull + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - code**2)
    return {
        "encode": x.T @ d_code, "bias": d_code.sum(0), "value": code.T @ d_value, "gate": code.T @ d_gate,
        "attend": (value * gate).T @ d_raw, "out": f["whole"].T @ miss, "shift": np.array([miss.sum()]),
    }


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Weights:
    """Weights learned from the passages of labelled documents, alike on every run."""
    draw = np.random.default_rng(seed)
    shapes = {
        "encode": (257, CODE), "bias": (CODE,), "value": (CODE, ATTENTION), "gate": (CODE, ATTENTION),
        "attend": (ATTENTION,), "out": (CODE,), "shift": (1,),
    }
    w = {k: (draw.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    mean, square, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            part = order[at : at + BATCH]
            starts = np.cumsum([0, *(len(bags[k]) for k in part[:-1])])
            slopes, step = _gradient(w, np.concatenate([bags[k] for k in part]), starts, labels[part]), step + 1
            for k, slope in slopes.items():
                slope = slope + DECAY * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                w[k] = (w[k] - RATE * change).astype(np.float32)
    return w


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [passages(text).astype(np.float16).tobytes() for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "passages": rows})


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_MOST) -> Weights:
    """Learn from ``labels`` (``doc_id``, ``quality``) on at most ``most`` documents.

    The passages' codes of that sample are gathered and fitted in one place. Without labels
    the weights are those before training.
    """
    sample = training_texts(docs, labels, "quality", most)
    rows = sample.mapInPandas(_encoded, "doc_id long, label int, passages binary").toPandas()
    rows = rows.sort_values(["doc_id", "passages"])
    bags = [np.frombuffer(p, np.float16).reshape(-1, 257).astype(np.float32) for p in rows["passages"]]
    return fit(bags, rows["label"].to_numpy(np.float32))


def quality(text: str | Column, weights: Weights) -> Column:
    """Struct of a text column's ``score`` (0 to 1) and each passage's share of ``attention``.

    Null and empty texts are scored as one empty passage.
    """

    @F.pandas_udf("score double, attention array<float>")
    def score(batch: pd.Series) -> pd.DataFrame:
        scores, shares = [], []
        for text in batch:
            found = _forward(weights, passages(text), np.array([0]))
            scores.append(float(found["score"][0]))
            shares.append(found["share"].astype(np.float32))
        return pd.DataFrame({"score": scores, "attention": shares})

    return score(text)
