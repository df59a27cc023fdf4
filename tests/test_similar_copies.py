"""The most similar pairs when many items have equal sets, against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from scalework.operators.similarity import top_jaccard


def plain_top(rows, k):
    pairs = []
    for (a, s), (b, t) in combinations(sorted(rows), 2):
        shared = len(set(s) & set(t))
        if shared:
            pairs.append((a, b, shared, shared / len(set(s) | set(t))))
    return sorted(pairs, key=lambda p: (-p[3], p[0], p[1]))[:k]


@pytest.mark.parametrize("copies,k", [(1, 10), (2, 10), (4, 10), (3, 40), (30, 5)])
def test_pairs_of_copies_and_of_different_sets(spark, copies, k):
    rng = random.Random(copies)
    sets = [[rng.choice("abcdefghij") for _ in range(rng.randint(0, 8))] for _ in range(12)]
    rows = [(f"{rng.random():.9f}", rng.sample(s, len(s))) for i, s in enumerate(sets) for _ in range(copies if i < 3 else 1)]
    got = top_jaccard(spark.createDataFrame(rows, "id string, words array<string>"), "id", "words", k=k).collect()
    assert [tuple(r) for r in got] == [(a, b, n, pytest.approx(j)) for a, b, n, j in plain_top(rows, k)]


def test_thousands_of_copies_make_no_pairs_of_all(spark):
    rows = spark.range(20_000).selectExpr("format_string('%05d', id) AS id", "split('the same words in every mail', ' ') AS words")
    got = top_jaccard(rows, "id", "words", k=3).collect()
    assert [tuple(r) for r in got] == [("00000", f"0000{i}", 6, 1.0) for i in (1, 2, 3)]
