"""The similarity join against a brute-force definition."""

from __future__ import annotations

import random

import pytest

from sirocco.llm.ngram_join import similar_texts


def grams(text, n):
    words = text.encode().lower().split() if text else []
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = [grams(t, n) for _, t in rows]
    group = {key: key for key, _ in rows}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, (a, _) in enumerate(rows):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                x, y = sorted((top(a), top(rows[j][0])))
                group[y] = x
    return {key: (len(s), top(key)) for (key, _), s in zip(rows, sets)}


def family(rng, size, words, edits, vocabulary):
    base = [rng.choice(vocabulary) for _ in range(words)]
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(words)] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            del copy[rng.randrange(words):][:rng.randint(1, 5)]
        yield " ".join(copy)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_links_equal_brute_force(spark, n, percent):
    """Made-up families of near copies, some of which lie just at the threshold."""
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [t for size, words, edits in ((150, 140, 9), (60, 60, 5), (60, 12, 2), (40, 6, 1), (30, 3, 1))
             for t in family(rng, size, words, edits, vocabulary)]
    texts += ["", None, "  \t\n", "One", "one", "ONE two", "a b c d e", "A b c\nd e", "É b c d e f", "é b c d e f"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), n=n, percent=percent)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == brute_force(sorted(rows), n, percent)


def test_empty_table_repeated_rows_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(empty).collect() == []
    rows = [(1, "a b c d e f", 5), (1, "a b c d e f", 5), (2, "a b c d e f", 6), (None, "a b c d e f", 7)]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string, component long"))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (2, 2, 1)]
