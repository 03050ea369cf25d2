"""Toxic passages as maximum-scoring segments of word log-odds.

Training counts the documents of each class that hold a word. A Dirichlet prior draws a rare
word's log-odds to those of its stem, and a rare stem's to zero. Less a constant, so that
ordinary text scores below zero, the log-odds of a text's words are scanned once for all
maximal segments. How high the best segment of clean text of a given length gets follows an
extreme-value distribution; its parameters turn a segment's score into the number of such
segments expected by chance. The chance of several high segments together follows from their
sum, and a logistic curve turns the least likely such set into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshlake.llm.decontaminate import words
from meshlake.llm.labelled import training_texts

#: Labelled documents to learn from, and words and stems kept from them.
TRAINING_MOST, TERMS_MOST = 20_000, 200_000
#: Bytes of a stem; documents' worth of prior for a word and for a stem; cost of each word.
STEM, WORD_PRIOR, STEM_PRIOR, COST = 5, 10.0, 5.0, 2.0
#: Segments expected by chance in a text of this length, from which on one isn't reported.
CHANCE = 0.01


class Scores(dict):
    """Log-odds of words; a word that isn't listed has its stem's, or none."""

    def __init__(self, terms: dict[bytes, float], stems: dict[bytes, float]):
        super().__init__(terms)
        self.stems = stems

    def __missing__(self, word: bytes) -> float:
        return self.stems.get(word[:STEM], 0.0)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) in one pass.

    Each is as high as can be: no part of it and no stretch around it that avoids the others
    scores more. Only positive scores can start or end one.
    """
    total = np.cumsum(scores, dtype=np.float64)
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, lower one before
    for at in np.flatnonzero(scores > 0).tolist():
        start, after = at, float(total[at])
        before = float(total[at - 1]) if at else 0.0
        near = len(found) - 1
        while near >= 0:
            if found[near][2] >= before:
                near = found[near][4]
            elif found[near][3] >= after:
                break
            else:
                start, _, before, _, lower = found[near]
                del found[near:]
                near = lower
        found.append((start, at + 1, before, after, near))
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    terms: dict[bytes, float]
    stems: dict[bytes, float]
    rate: float = 1.0  # of the extreme-value distribution
    place: float = 0.0  # its log constant
    slope: float = 1.0
    offset: float = -3.0

    def surprise(self, score: float, n: int) -> float:
        """Minus the log of the number of such segments expected in n clean words."""
        return self.rate * score - self.place - math.log(max(n, 1))

    def evidence(self, scores: list[float], n: int) -> float:
        """Minus the log of the chance of a text's r best segments in clean text, for the best r.

        The tail of the sum t of r surprises is about e**-t * t**(r - 1) / (r! * (r - 1)!).
        """
        best = total = self.surprise(max(scores, default=0.0), n)
        for r, score in enumerate(sorted(scores, reverse=True)[1:], 2):
            if (more := self.surprise(score, n)) <= 0:
                break
            total = max(total, 0.0) + more
            best = max(best, total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r))
        return best

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * surprise + self.offset))))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(set(words(text)))
        yield pd.DataFrame(
            [(w, counts[0][w], counts[1][w]) for w in counts[0].keys() | counts[1].keys()],
            columns=["word", "clean", "toxic"],
        )


def _log_odds(toxic, clean, n_toxic: int, n_clean: int):
    return np.log(toxic / n_toxic) - np.log(clean / n_clean)


def _segment_scores(terms: dict, stems: dict):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Scores(terms, stems)
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                found = words(text)
                scores = np.fromiter(map(known.__getitem__, found), np.float32, len(found)) - COST
                best = [s for _, _, s in maximal_segments(scores)]
                # e**(rate * score) averaged over a grid of rates, to solve for the rate later
                mean = [float(np.exp(np.minimum(r * scores, 50)).sum()) for r in _RATES]
                rows.append((label, len(found), best, mean))
            yield pd.DataFrame(rows, columns=["label", "n", "best", "sums"])

    return run


_RATES = np.linspace(0.1, 3.0, 30)


def _calibrated(model: ToxicityModel, sample: pd.DataFrame) -> ToxicityModel:
    """Fit the extreme-value parameters to clean texts and the curve to all."""
    clean = sample[(sample["label"] == 0) & (sample["n"] > 0)]
    if len(clean):
        means = np.sum(clean["sums"].tolist(), axis=0) / clean["n"].sum()
        model.rate = float(max(_RATES[means <= 1], default=_RATES[0]))
        spread = model.rate * np.array([max(b, default=0.0) for b in clean["best"]]) - np.log(clean["n"])
        model.place = float(spread.mean() - np.euler_gamma)
    if sample["label"].nunique() == 2:
        x = np.array([model.evidence(list(b), n) for b, n in zip(sample["best"], sample["n"])])
        x, y, fit = np.column_stack((np.clip(x, -20, 20), np.ones(len(x)))), sample["label"].to_numpy(), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ fit))
            slope = x.T @ (y - p) - 0.01 * fit
            fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        model.slope, model.offset = max(float(fit[0]), 1e-3), float(fit[1])
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_MOST) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) on at most ``most`` documents.

    Three quarters of them give the word counts, the others the calibration. With no usable
    labels every text scores low.
    """
    sample = training_texts(docs, labels, "toxic", most)
    for_counts = F.pmod(F.xxhash64("doc_id", F.lit("split")), F.lit(4)) > 0
    sizes = {r["label"]: r["count"] for r in sample.where(for_counts).groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        return ToxicityModel({}, {})
    counts = (
        sample.where(for_counts).mapInPandas(_word_counts, "word binary, clean long, toxic long")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    share = n_toxic / (n_toxic + n_clean)
    stems = counts.groupBy(F.substring("word", 1, STEM).alias("stem")).agg(
        F.sum("clean").alias("c"), F.sum("toxic").alias("t")
    ).where("c + t > 2").withColumn("share", (F.col("t") + STEM_PRIOR * share) / (F.col("t") + F.col("c") + STEM_PRIOR))
    # Words and stems that matter: those clearly more toxic than most, and clean words of such stems.
    # Odds, not shares, are compared: twice the share of mostly toxic labels would be more than all.
    odds_above = F.col("share") * (1 - share) > 2 * share * (1 - F.col("share"))
    telling = stems.where(odds_above).orderBy(F.desc("share"), "stem").limit(TERMS_MOST)
    listed = counts.join(F.broadcast(telling), F.substring("word", 1, STEM) == F.col("stem")).where("clean + toxic > 1")
    stem_rows = telling.toPandas()
    rows = listed.orderBy(F.desc(F.col("clean") + F.col("toxic")), "word").limit(TERMS_MOST).toPandas()

    def odds(frame: pd.DataFrame, toxic, clean) -> dict[bytes, float]:
        keys = [bytes(k) for k in frame.iloc[:, 0]]
        return dict(zip(keys, _log_odds(toxic, clean, n_toxic, n_clean).tolist()))

    stem_odds = odds(stem_rows, stem_rows["share"], 1 - stem_rows["share"])
    terms = odds(
        rows, rows["toxic"] + WORD_PRIOR * rows["share"], rows["clean"] + WORD_PRIOR * (1 - rows["share"])
    )
    held = sample.where(~for_counts).mapInPandas(
        _segment_scores(terms, stem_odds), "label int, n long, best array<double>, sums array<double>"
    )
    return _calibrated(ToxicityModel(terms, stem_odds), held.toPandas())


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and the significant ``passages`` of a text column.

    A passage has its first word, the word after its last, its score and the number of such
    passages expected by chance. Null and empty texts have the score of no finding.
    """

    @F.pandas_udf(
        "score double, passages array<struct<start: long, end: long, score: double, expected: double>>"
    )
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Scores(model.terms, model.stems)
        for batch in batches:
            rows = []
            for text in batch:
                found = words(text)
                scores = np.fromiter(map(known.__getitem__, found), np.float32, len(found)) - COST
                segments = maximal_segments(scores)
                evidence = model.evidence([s for _, _, s in segments], len(found))
                passages = [
                    {"start": a, "end": b, "score": s, "expected": e}
                    for a, b, s in segments
                    if (e := math.exp(-max(-700.0, model.surprise(s, len(found))))) < CHANCE
                ]
                rows.append((model.probability(evidence), passages))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return score(text)
