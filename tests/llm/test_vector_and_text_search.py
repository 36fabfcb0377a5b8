"""Whitening, ranked text search and inner-product search against brute force, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sirocco.llm import lexical_search, metric_tree, whitening

UNUSABLE = [(901, None), (902, []), (903, [1.0, None] * 4), (904, [float("nan")] * 8), (905, [float("inf")] * 8), (906, [1.0])]


@pytest.mark.parametrize("spectrum", [[9, 4, 1, 0.1], [5, 5, 5, 1], [3, 3 * (1 + 1e-9), 2, 0], [7, 0, 0, 0], [1e6, 1, 1e-3, 1e-4]])
def test_leading_eigenpairs(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))
    matrix = q @ np.diag(spectrum) @ q.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 3)
    expected = np.linalg.eigvalsh(matrix)[::-1][:3]
    expected = expected[expected > 1e-11 * sum(spectrum)]
    # Double precision leaves an error in proportion to the largest eigenvalue.
    assert values == pytest.approx(expected, rel=1e-9, abs=1e-15 * sum(spectrum))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(spectrum))


def test_eigenvalues_are_counted_by_their_side_of_a_shift():
    assert whitening.count_above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0.0) == 1
    assert whitening.count_above(np.diag([3.0, 2.0, 1.0]), 2.0) == 1
    assert whitening.count_above(np.zeros((3, 3)), 0.0) == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, (rng.normal(size=8) * np.arange(1, 9)).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 600)]
    table = spark.createDataFrame(vectors + UNUSABLE, "vec_id long, embedding array<double>").repartition(5)
    found = whitening.whitened_vectors(table.withColumnRenamed("vec_id", "n"), key="n", components=5).collect()
    x = np.floor(64 * np.array([v for _, v in vectors])).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, values = len(fitted), np.linalg.eigvalsh(np.cov(fitted.T, bias=True))[::-1]
    assert len(found) == 5 * len(x) and {r.n for r in found} == {n}
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, fitted.sum(axis=0))) for i, row in enumerate(x)}
    assert all(r.deviation == deviation[r.id] for r in found)
    assert all(r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) for r in found)
    whitened = np.zeros((len(x), 5))
    for r in found:
        whitened[r.id, r.component - 1] = r.whitened
    assert np.allclose(np.cov(whitened[:300].T, bias=True), np.eye(5), atol=1e-9) and found[0].identity_error < 1e-9
    same = table.where("vec_id >= 300 and vec_id < 600")
    assert whitening.whitened_vectors(same).collect() == whitening.whitened_vectors(table.where("vec_id > 900 and vec_id < 904")).collect() == []


def brute_force_ranking(docs, items, k):
    terms = lambda t: [w.translate({i: i + 32 for i in range(65, 91)}) for w in
                       re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = {i: Counter(terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in held.items() if c}
    n, total = len(sizes), sum(sizes.values())
    df = Counter(w for c in held.values() for w in c)
    for item, text in items:
        scores = Counter()
        for w in terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
            for i, c in held.items():
                if c[w]:
                    scores[i] += weight * (10 ** 9 * c[w] // (1000 * c[w] + 12 * (75 + 25 * sizes[i] * n // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


@pytest.mark.parametrize("query_chars", [10 ** 6, 700])
def test_ranked_documents(spark, monkeypatch, query_chars):
    monkeypatch.setattr(lexical_search, "POSTINGS", 3000)
    rng = random.Random(5)
    vocabulary = [rng.choice(["w", "É", "x_", "Q-"]) + str(i) for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 80, 400]))) for i in range(900)]
    docs += [(i, docs[7][1]) for i in range(900, 950)] + [(950, None), (951, ""), (952, "!? \x7f"), (953, text(30_000))]
    items = [(i, text(rng.choice([1, 4, 30]))) for i in range(30)] + [(30, docs[7][1]), (31, "absent"), (32, ""), (33, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "rank").repartition(3)
    found = lexical_search.ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"), key="rank",
                                            query_chars=query_chars)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force_ranking(docs, items, 20))


def test_ranking_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(empty, items).collect() == []
    assert lexical_search.ranked_documents(empty, items.limit(0)).collect() == []


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_largest_inner_products(spark, monkeypatch, spread):
    """Vectors in tight groups and without structure, with a large group of copies; several trees and blocks."""
    monkeypatch.setattr(metric_tree, "TREE_NUMBERS", 8 * 200)
    monkeypatch.setattr(metric_tree, "QUERY_NUMBERS", 8 * 5)
    monkeypatch.setattr(metric_tree, "SAMPLE", 100)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(20, 8))[rng.integers(0, 20, 1500)] + spread * rng.normal(size=(1500, 8))
    x[500:900], x[900] = x[500], 0
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(vectors + [(i + 1000, v) for i, v in UNUSABLE], "vec_id long, embedding array<double>").repartition(4)
    found = metric_tree.largest_products(table, table.where("vec_id % 100 = 0"), k=7).collect()
    whole, ids = np.floor(x * 1024).astype(np.int64), np.arange(1500)
    expected = []
    for q in range(0, 1500, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_inner_products_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.5, -1.0]), (3, None)], "vec_id long, embedding array<double>")
    found = metric_tree.largest_products(table, table).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, -1536 * 1024), (2, 1, 1, -1536 * 1024)]
    assert metric_tree.largest_products(table.where("vec_id = 3"), table).collect() == []


def test_search_leaves_out_most_of_well_grouped_vectors():
    rng = np.random.default_rng(4)
    x = (1024 * (rng.normal(size=(60, 16))[rng.integers(0, 60, 4000)] + 0.01 * rng.normal(size=(4000, 16)))).astype(np.int64)
    lengths = (x.astype(float) ** 2).sum(axis=1)
    tree = metric_tree.MetricTree(x, np.sqrt(lengths.max() - lengths))
    calls, plain = [], metric_tree.distances
    try:
        metric_tree.distances = lambda rows, *rest: calls.append(len(rows)) or plain(rows, *rest)
        best = tree.search(np.arange(4000), x[0], 0, 10, -10 ** 12)
    finally:
        metric_tree.distances = plain
    assert sorted((s for s, _ in best), reverse=True) == sorted(x[1:] @ x[0], reverse=True)[:10]
    assert sum(calls) < 1000
