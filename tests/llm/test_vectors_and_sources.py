"""Vector groups, whitening and source comparison against plain versions, on made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meshlake.llm import source_divergence, vector_dedup, whitening

VECTOR = "vec_id long, embedding array<double>, label int, n long, links string"


def near_vectors(spark, seed=5):
    """Chains of neighbours and copies of two lengths, with odd rows whose ids no double holds."""
    draw = np.random.default_rng(seed)
    rows = []
    for label in (1, 2, 2, None):
        x = draw.normal(size=12)
        for _ in range(60):
            x = x + draw.normal(size=12) * draw.choice([0.05, 0.15, 0.6])
            rows.append((x * draw.choice([1e-200, 1, 1e150]), label))
    rows += [(rows[3][0], 1), (rows[3][0][:5], 1), (rows[3][0][:5] * 2, 1), (np.zeros(12), 1), (np.array([]), 1)]
    rows += [(np.array([np.nan, *range(11)]), 1), (np.array([np.inf, *range(11)]), 1), (None, 1)]
    ids = [2**53 + 1 + k for k in range(len(rows))]
    made = [(i, None if x is None else x.tolist(), label, 1, "x") for i, (x, label) in zip(ids, rows)]
    made += [(None, made[0][1], 1, 1, "x"), (0, [None, 1.0], 1, 1, "x")]
    return spark.createDataFrame(made, VECTOR), made


def plain_groups(rows, threshold):
    """Links and smallest reachable id of every row with an id, pair by pair."""
    rows = [row[:3] for row in rows if row[0] is not None]
    links, root = Counter(), {i: i for i, *_ in rows}
    usable = [
        (i, x / np.abs(x).max(), label) for i, x, label in ((i, np.array(x or [], float), label) for i, x, label in rows)
        if label is not None and len(x) and np.isfinite(x).all() and x.any()
    ]
    pairs = [
        (i, j) for i, x, a in usable for j, y, b in usable
        if i != j and a == b and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold
    ]
    links.update(i for i, _ in pairs)
    for _ in rows:
        for i, j in pairs:
            root[i] = min(root[i], root[j])
    return {i: (links[i], root[i]) for i, *_ in rows}


@pytest.mark.parametrize("numbers", [vector_dedup.TILE_NUMBERS, 12 * 16], ids=["a tile a label", "many tiles"])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, numbers):
    monkeypatch.setattr(vector_dedup, "TILE_NUMBERS", numbers)
    monkeypatch.setattr(vector_dedup, "ROWS", 7)
    vectors, rows = near_vectors(spark)
    found = vector_dedup.near_duplicate_vectors(vectors, 0.93).collect()
    expected = plain_groups(rows, 0.93)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id is not None} == expected
    assert len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)
    assert [tuple(r)[1:] for r in found if r.vec_id is None] == [(0, None, None)]
    assert 20 < len({root for _, root in expected.values()}) < len(rows) - 100


def test_repeated_vectors_are_linked(spark):
    rows = [(1, [1.0, 0.0], 3, 1, "x"), (1, [0.0, 1.0], 3, 1, "x"), (2, [1.0, 0.1], 3, 1, "x"), (3, [0.0, 2.0], 3, 1, "x")]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTOR)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False)]


def test_rounding_errors_are_bounded():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 40)) ** 3
    unit, code, scale, error = vector_dedup.quantise(x)
    rounded = code * scale[:, None]
    wrong = np.abs(unit @ unit.T - rounded @ rounded.T)
    assert (wrong <= error[:, None] + error + np.outer(error, error) + 1e-15).all()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTOR)
    assert vector_dedup.near_duplicate_vectors(empty).isEmpty()
    assert whitening.whitened_vectors(empty).isEmpty()
    assert whitening.whitened_vectors(spark.createDataFrame([(1, None, 1, 1, "x"), (2, [], 1, 1, "x")], VECTOR)).isEmpty()


def whitened(spark, embeddings):
    rows = [(k, x, 1, 1, "x") for k, x in enumerate(embeddings)]
    found = defaultdict(dict)
    for r in whitening.whitened_vectors(spark.createDataFrame(rows, VECTOR)).collect():
        found[r.vec_id][r.component] = r
    return found


def test_whitening_equals_principal_components(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(500, 7)) @ draw.normal(size=(7, 7)) + 50
    x = np.vstack((x, x[:40]))
    found = whitened(spark, [*x.tolist(), None, [1.0], [float("nan")] * 7, [None, *[1.0] * 6]])
    grid = np.floor(256 * x).astype(np.int64)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    plain = (grid - sums / n) @ axes / np.sqrt(values)
    got = np.array([[found[k][c].whitened for c in (1, 2, 3, 4)] for k in range(len(x))])
    assert len(found) == len(x)
    assert np.allclose(np.abs(got), np.abs(plain), atol=1e-9)
    assert np.allclose(np.sign(got * plain).sum(0), np.sign(np.sign(got * plain).sum(0)) * len(x))
    first = found[0]
    assert np.allclose([first[c].explained for c in (1, 2, 3, 4)], values / np.trace(np.cov(fit.T, bias=True)))
    assert first[1].identity_error < 1e-9 and first[1].n == n
    assert [found[k][1].deviation for k in range(len(x))] == ((n * grid - sums) ** 2).sum(1).tolist()


def test_whitening_without_spread(spark):
    """Dimensions that depend on each other leave fewer components with spread."""
    found = whitened(spark, [[float(k % 5), 2.0 * (k % 5), 1.0, 3.0] for k in range(30)])
    assert len(found) == 30
    assert found[0][1].explained == pytest.approx(1) and abs(found[0][1].whitened) == pytest.approx(2**0.5)
    assert all(found[0][c].whitened is None and found[0][c].explained == 0 for c in (2, 3, 4))
    alone = whitened(spark, [[1.0, 2.0]] * 3)
    assert [(r.whitened, r.n, r.deviation) for r in alone[2].values()] == [(None, 1, 0)] * 2


def plain_divergence(docs, docs_least, terms_most):
    words, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        words[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in words}:
        kept = [t for t, n in seen[lang].items() if n >= docs_least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + (10**9 * (counts[t] + 5)) // (total + 5 * len(kept)) for t in kept}

        groups = {source: counts for (of, source), counts in words.items() if of == lang}
        whole, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, p in own.items():
            parts = {
                "pair": [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != source],
                "term": [(whole[t] - p[t], t) for t in kept if groups[source][t] and p[t] > whole[t]],
            }
            for part, items in parts.items():
                items.sort(key=lambda item: (item[0], item[1].encode()))
                items = items[:terms_most] if part == "term" else items
                out |= {(lang, source, part, item, -value, k) for k, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("small", [False, True], ids=["one slice", "many slices and blocks"])
def test_divergence_equals_plain_version(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(source_divergence, "SLICE_TERMS", 7)
        monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 2)
        monkeypatch.setattr(source_divergence, "HELD_MOST", 50)
    draw = np.random.default_rng(4)
    terms = ["Über", "it's", "a1b", "😀", "\x85", "tie", "Tie", *(chr(97 + k) * 2 for k in range(20))]
    docs = [
        (k, " ".join(draw.choice(terms, draw.integers(0, 30))), str(draw.choice(["en", "de"])), f"s{draw.integers(9)}")
        for k in range(300)
    ]
    docs += [(1, None, None, None), (1, "tie", "en", None), (2, "", "fr", "alone"), (3, "rare", "it", "a"), (4, "", "it", "b")]
    docs += [(None, "tie " * 50_000, "en", "long")] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    found = source_divergence.source_divergence(frame.selectExpr("*", "1 as term", "2 as n"), 8, 5).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_divergence(docs, 8, 5)


def test_divergence_of_nothing(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(empty).isEmpty()
