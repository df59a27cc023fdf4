"""Periodic runs, spelling variants and similar vectors against brute force, on small and odd rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scalework.llm import periodic_runs, similar_vectors, spelling_variants


def plain_runs(words, least=12):
    """Every maximal stretch with its smallest period, tried one period at a time."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


pieces = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 6)), max_size=8)


@settings(max_examples=300, deadline=None)
@given(pieces)
def test_runs_equal_brute_force(parts):
    words = [w for part, times in parts for w in part * times]
    assert (periodic_runs.runs(np.array(words, np.int64)) if words else []) == plain_runs(words)


def test_runs_of_texts_and_what_is_kept(spark):
    long_text = " ".join(f"w{i % 1000}" for i in range(50_000))
    texts = [(1, "a b c " * 5 + "end"), (2, None), (3, ""), (4, " \t\n"), (None, "ü x " * 6), (1, "no repeats here"), (7, long_text), (8, "x" * 100_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, runs int")
    got = {(r["doc_id"], r["collapsed"][:20]): [tuple(x) for x in r["runs"]] for r in periodic_runs.find_runs(docs).collect()}
    assert got == {(1, "a b c end"): [(0, 15, 3)], (2, ""): [], (3, ""): [], (4, ""): [], (None, "ü x"): [(0, 12, 2)],
                   (1, "no repeats here"): [], (7, long_text[:20]): [(0, 50_000, 1000)], (8, "x" * 20): []}
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(docs, least=5)


def near(a, b):
    """Whether two words differ by exactly one edit."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(7, 11))) for _ in range(25)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([3, 40, 400])
        for _ in range(12):
            i = rng.randrange(len(stem))
            edited = rng.choice([stem[:i] + stem[i + 1 :], stem[:i] + rng.choice("abß😀") + stem[i:], stem[:i] + "x" + stem[i + 1 :]])
            words += [edited] * rng.choice([1, 2, 4, 30])
    words += [None, "", "short", "short"] + ["y" * 30_000] * 40 + ["y" * 29_999] * 2
    words += ["chainword"] * 400 + ["chainwor"] * 20 + ["chainwo"] * 2  # a variant of a variant
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    expected, forms = {}, {}
    for word, n in counts.items():
        close = [w for w in counts if near(w, word)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
        expected[word] = [forms.get(word), None, n, len(close), counts[best] if word in forms else None]
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        expected[word][1] = root
    assert expected["chainwo"][:2] == ["chainwor", "chainword"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = {r["word"]: [r["form"], r["root"], r["n"], r["n_near"], r["form_n"]] for r in spelling_variants.spelling_variants(table).collect()}
    assert got == expected
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    row = spark.createDataFrame([("Don't École-X 12Straße", None)], "text string, other string").select(
        spelling_variants.runs_of_letters(F.col("text")).alias("a"), spelling_variants.runs_of_letters(F.col("text"), 5).alias("b"),
        spelling_variants.runs_of_letters(F.col("other")).alias("c")).first()
    assert tuple(row) == (["don", "t", "École", "x", "straße"], ["École", "straße"], None)


def plain_links(rows, cosine):
    """Links and components by comparing all rows."""
    proper = [k for k, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, group = [0] * len(rows), list(range(len(rows)))
    for a in proper:
        for b in proper:
            u, v = np.array(rows[a][1]), np.array(rows[b][1])
            if a < b and rows[a][2] == rows[b][2] and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= cosine:
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {}
    for (i, _, _), g in zip(rows, group):
        ids[g] = min((x for x in (ids.get(g), i) if x is not None), default=None)
    return sorted(((i, n, ids[g], i is not None and i == ids[g]) for (i, _, _), n, g in zip(rows, links, group)), key=str)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    # Small cells and parts, so that vectors are sent to several tasks.
    monkeypatch.setattr(similar_vectors, "_CELL_ROWS", 30)
    monkeypatch.setattr(similar_vectors, "_PART_ROWS", 25)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 40))
    rows = [(i, (centres[rng.integers(6 if i % 2 else 20)] + rng.normal(size=40) * rng.choice([0, 0.1, 0.2, 0.3])).tolist(), int(rng.integers(2)))
            for i in range(400)]
    one = rows[3]
    rows += [(900, None, 1), (901, [0.0] * 40, 1), (902, [None] + [1.0] * 39, 1), (903, [float("nan")] * 40, 1), (904, one[1], None), (905, [1.0, 2.0], 1),
             (906, [2.0, 4.0], 1), (907, [], 1), (None, one[1], one[2]), (3, one[1], one[2]), (908, [x * 3 for x in one[1]], one[2]),
             (909, [float("inf")] * 40, 1), (910, [1e-200, 2e-200], 1)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, label int, id int")
    expected = plain_links([(i, v if i != 910 else [1.0, 2.0], label) for i, v, label in rows], 0.98)
    assert sorted(map(tuple, similar_vectors.near_vectors(table).collect()), key=str) == expected
    assert similar_vectors.near_vectors(table.limit(0)).count() == 0
