"""Ranked search, whitening and source mixing against brute-force versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from mentiongraph.llm import lexical_search, source_mixing, whitening
from mentiongraph.llm.contour_eigen import Inertia, leading_eigenvectors

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranked(documents, items, best=20):
    """Every document against every item."""
    terms = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    bags = [(i, terms(t)) for i, t in documents]
    total = sum(bool(b) for _, b in bags)
    length = sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 75 + 25 * bag.total() * total // max(1, length)
            score = sum(
                n * math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t, n in terms(text).items() if t in bag
            )
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    found = lexical_search.search(read("documents"), read("benchmark"))
    rows = lambda name, key: [(r[key], r.text) for r in read(name).collect()]
    assert sorted(map(tuple, found.collect()), key=str) == ranked(rows("documents", "doc_id"), rows("benchmark", "item_id"))


def test_search_of_odd_and_repeated_rows(spark):
    texts = ["One two", "one, TWO!", "ONE two three", None, "", " \n", "É é 一二 x1", "two " * 30_000, "three"]
    documents = [(i * 7 % 41, texts[i % len(texts)]) for i in range(40)] + [(None, "one two"), (3, "three"), (3, "three")]
    items = [(1, "two one one"), (2, "é x1"), (3, None), (4, "absent"), (5, ""), (1, "two one one"), (6, "three É")]
    frame = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int")
    for size in (1, 3, 20):
        found = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), size)
        assert sorted(map(tuple, found.collect()), key=str) == ranked(documents, sorted({*items}, key=str), size)
    assert lexical_search.search(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 2)
    documents = [(i, " ".join(f"w{k}" for k in range(i, i + 5))) for i in range(30)]
    items = [(i, f"w{3 * i} w{3 * i + 1}") for i in range(7)]
    found = lexical_search.search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(documents, items, 3)


@pytest.mark.parametrize("spread", ["even", "steep", "equal", "few", "far"])
def test_eigenvectors_equal_a_full_decomposition(spread):
    rng = np.random.default_rng(3)
    values = {
        "even": np.linspace(1, 2, 50), "steep": 10.0 ** -np.linspace(0, 7, 50), "equal": np.repeat([1.0, 2.0], 25),
        "few": np.r_[np.zeros(45), 1:6], "far": np.r_[np.ones(49), 1e6],
    }[spread]
    turn = np.linalg.qr(rng.normal(size=(50, 50)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    expected = np.sort(values[values > 0])[::-1][:20]
    found, vectors = leading_eigenvectors(matrix, 20)
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-13 * values.max())
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-10
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * values.max()
    middle = (np.sort(values)[:-1] + np.sort(values)[1:]) / 2
    assert all(Inertia(matrix).above(m) == (values > m).sum() for m in middle if np.abs(values - m).min() > 1e-9)


def test_whitened_vectors_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 40)) * np.linspace(0.2, 2, 40)).astype(np.float32)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    rows.append(rows[7])
    odd = [None, [], [float("nan")] * 40, [None] * 40, [float("inf")] + [0.0] * 39, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(1000 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n int")
    found = whitening.whiten(frame).collect()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    assert len(found) == 32 * n and {r.vec_id for r in found} == set(range(300))
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    expected = centred @ axes / np.sqrt(values)
    by_component = np.zeros((300, 32))
    for r in found:
        by_component[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / (centred**2).sum() * n, rel_tol=1e-9)
    signs = np.sign((by_component * expected[:300]).sum(axis=0))
    assert np.abs(by_component * signs - expected[:300]).max() < 1e-7
    for few in (0, 1):
        assert whitening.whiten(frame.limit(few)).count() == 0


def filled(sizes, shares=(5, 2, 1), most=3):
    """Targets by handing out what is left until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: shares[i % len(shares)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


def test_mix_reaches_every_target(spark):
    texts = ["one two three", "", None, " \t\n", "a b\nc\x0bd", "word " * 30_000, "x"]
    sources = ["b", "a", "é", None, "", "z", "zz", "B"]
    rows = [(i, sources[i % 8], texts[i * i % 61 % 7], -1) for i in range(2400)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, taken int")
    sizes = [len(re.findall("[^\x20\x09-\x0d]+", t or "")) for _, _, t, _ in rows]
    by_source = Counter()
    for (_, source, _, _), size in zip(rows, sizes, strict=True):
        by_source[source] += size
    found = source_mixing.mix(frame).orderBy("doc_id").collect()
    targets, taken = filled(by_source), Counter()
    assert len(found) == len(rows)
    for r, (_, source, _, _), size in zip(found, rows, sizes, strict=True):
        assert (r["size"], r.source_size) == (size, by_source[source]) and 0 <= r.taken <= 3 * size
        assert math.isclose(r.target, targets[source], rel_tol=1e-12)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in by_source)
    again = source_mixing.mix(frame.repartition(5).unionByName(frame.limit(0))).orderBy("doc_id").collect()
    assert again == found


def test_mix_of_odd_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a", "one two")] * 5 + [(None, None, "x"), (None, None, None)], "doc_id long, source string, text string")
    assert sum(r.taken for r in source_mixing.mix(frame).collect()) == 11
    assert source_mixing.mix(frame.limit(0)).count() == 0
    assert [tuple(r) for r in source_mixing.mix(frame.where("text is null")).collect()] == [(None, 0, 0, 0.0, 0)]


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "a" if i % 4 else "b", ("word " * 20) if i % 2 else ("1 # " * 10)) for i in range(8000)]
    found = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), shares=(1, 6)).where("doc_id % 4 != 0")
    good, bad = ([r.taken for r in found.where(f"doc_id % 2 = {k}").collect()] for k in (1, 0))
    assert np.mean(good) > 1.5 * np.mean(bad) > 0
