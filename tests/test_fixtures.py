"""Known-answer tests on small tables built here (published or hand-derived values)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scalework.functions.text import join_text, regex_tokens, space_tokens
from scalework.operators import bayes, graph as g, linear as lin, similarity as sim
from scalework.operators.ranking import rank_statistics
from scalework.operators.tables import unpivot_columns
from scalework.operators.text import weighted_word_count, word_count
from scalework.session import run_dir


def test_word_count_two_lines(spark):
    df = spark.createDataFrame([("This is a small test file. This file is for a test.",),
                                ("This small test file has two small lines.",)], "text string")
    counts = {r["word"]: r["count"] for r in word_count(df, regex_tokens("text")).collect()}
    assert counts == {"this": 3, "is": 2, "a": 2, "small": 3, "test": 3, "file": 3, "for": 1, "has": 1,
                      "two": 1, "lines": 1}
    assert sum(counts.values()) == 20


def test_regex_tokens_split_punctuation(spark):
    df = spark.createDataFrame([("By-the-bye, what became of Alice's 12 hats?!",)], "text string")
    toks = df.select(regex_tokens("text").alias("t")).first()["t"]
    assert toks == ["by", "the", "bye", "what", "became", "of", "alice", "s", "hats"]


def test_space_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([(" a  b ",)], "text string")
    assert df.select(space_tokens("text").alias("t")).first()["t"] == ["", "a", "", "b", ""]


CHINESE_TRAIN = [("D1", 1, "Chinese Beijing Chinese"), ("D2", 1, "Chinese Chinese Shanghai"),
                 ("D3", 1, "Chinese Macao"), ("D4", 0, "Tokyo Japan Chinese")]
CHINESE_TEST = [("D5", 1, "Chinese Chinese Chinese Tokyo Japan"), ("D6", 1, "Beijing Shanghai Trade"),
                ("D7", 0, "Japan Macao Tokyo"), ("D8", 0, "Tokyo Japan Trade")]


def _docs(spark, rows):
    return spark.createDataFrame([(d, y, None, b) for d, y, b in rows],
                                 "doc_id string, label int, subject string, body string")


def test_naive_bayes_smoothed_scores(spark):
    train, test = _docs(spark, CHINESE_TRAIN), _docs(spark, CHINESE_TEST)
    tokens = regex_tokens(join_text("subject", "body"))
    model = bayes.fit_naive_bayes(train, tokens, smoothing=1.0)
    probs = {(r["word"], r["label"]): r["prob"] for r in model.words.collect()}
    assert probs[("chinese", 0)] == pytest.approx(2 / 9) and probs[("chinese", 1)] == pytest.approx(3 / 7)
    assert probs[("tokyo", 1)] == pytest.approx(1 / 14) and probs[("beijing", 0)] == pytest.approx(1 / 9)
    priors = {r["label"]: r["prior"] for r in model.priors.collect()}
    assert priors == {0: 0.25, 1: 0.75}
    scored = {r["doc_id"]: r for r in bayes.predict(model, test, tokens).collect()}
    expected = {"D5": (-8.9066813450, -8.1076903128, 1), "D6": (-5.7807435158, -4.1795023706, 1),
                "D7": (-6.5916737320, -7.5117068807, 0), "D8": (-4.3944491547, -5.5657967317, 0)}
    for d, (s0, s1, p) in expected.items():
        assert scored[d]["score_0"] == pytest.approx(s0, abs=1e-9)
        assert scored[d]["score_1"] == pytest.approx(s1, abs=1e-9)
        assert scored[d]["prediction"] == p
    sums = model.words.groupBy("label").agg(F.sum("prob").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_naive_bayes_unsmoothed_minus_infinity_tie(spark):
    train, test = _docs(spark, CHINESE_TRAIN), _docs(spark, CHINESE_TEST)
    tokens = regex_tokens(join_text("subject", "body"))
    model = bayes.fit_naive_bayes(train, tokens, smoothing=0.0)
    probs = {(r["word"], r["label"]): r["prob"] for r in model.words.collect()}
    assert probs[("chinese", 0)] == pytest.approx(1 / 3) and probs[("chinese", 1)] == pytest.approx(5 / 8)
    assert probs[("japan", 1)] == 0.0
    scored = {r["doc_id"]: r for r in bayes.predict(model, test, tokens).collect()}
    assert [scored[d]["prediction"] for d in ("D5", "D6", "D7", "D8")] == [0, 1, 0, 0]
    assert scored["D7"]["score_0"] == float("-inf") and scored["D7"]["score_1"] == float("-inf")


def _predictions(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(rows, "label int, prediction int")


def test_document_jaccard_small(spark):
    docs = spark.createDataFrame([
        ("A", "bright blue butterfly forget"), ("B", "best forget bright sky"), ("C", "blue sky bright sun"),
        ("D", "under butterfly sky hangs"), ("E", "forget blue butterfly")], "doc_id string, text string")
    sets = docs.select("doc_id", space_tokens("text").alias("t"))
    top = {(r["a"], r["b"]): r["jaccard"] for r in sim.top_jaccard(sets, "doc_id", "t", k=10).collect()}
    expected = {("A", "E"): 3 / 4, ("A", "B"): 1 / 3, ("A", "C"): 1 / 3, ("B", "C"): 1 / 3,
                ("B", "E"): 1 / 6, ("C", "E"): 1 / 6, ("D", "E"): 1 / 6,
                ("A", "D"): 1 / 7, ("B", "D"): 1 / 7, ("C", "D"): 1 / 7}
    assert top.keys() == expected.keys()
    for k, v in expected.items():
        assert top[k] == pytest.approx(v)
    best = sim.top_jaccard(sets, "doc_id", "t", k=1).collect()
    assert [(r["a"], r["b"]) for r in best] == [("A", "E")]


def test_set_similarity_cosine(spark):
    rows = [("A", "the flight of a bumblebee"), ("B", "the length of a flight"), ("C", "buzzing bumblebee flight")]
    df = spark.createDataFrame(rows, "item string, text string").select("item", space_tokens("text").alias("features"))
    scores = {(r["a"], r["b"]): r["cosine"] for r in sim.set_similarity(df, "item", "features").collect()}
    assert scores[("A", "B")] == pytest.approx(4 / 5)
    assert scores[("A", "C")] == pytest.approx(2 / math.sqrt(15))
    assert scores[("B", "C")] == pytest.approx(1 / math.sqrt(15))


def test_shared_pairs_blocked_equals_unblocked(spark):
    rows = [(f"d{i}", f"w{j}") for i in range(40) for j in range(i % 7, 12, 1 + i % 3)]
    postings = spark.createDataFrame(rows, "item string, feature string")
    small = {tuple(r) for r in sim.shared_feature_pairs(postings, block_size=3).collect()}
    big = {tuple(r) for r in sim.shared_feature_pairs(postings, block_size=10_000).collect()}
    assert small == big and len(small) > 0


DICKENS = ("it was the best of times it was the worst of times it was the age of wisdom "
           "it was the age of foolishness").split()


def _dickens_ngrams(spark):
    windows = [" ".join(DICKENS[i:i + 5]) for i in range(len(DICKENS) - 4)]
    counts = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    return spark.createDataFrame([(w, c, 1, 1) for w, c in counts.items()],
                                 "ngram string, count long, pages_count long, books_count long")


def test_ngram_weighted_counts_and_neighbours(spark):
    grams = _dickens_ngrams(spark)
    assert grams.count() == 18
    tokens = space_tokens("ngram", lower=True)
    counts = {r["word"]: r["count"] for r in weighted_word_count(grams, tokens, "count").collect()}
    assert counts == {"was": 17, "of": 17, "the": 17, "it": 16, "times": 10, "age": 8, "worst": 5,
                      "wisdom": 5, "best": 4, "foolishness": 1}
    nb = {r["word"]: r["neighbors"] for r in sim.neighbor_counts(sim.cooccurrence_pairs(grams, tokens)).collect()}
    assert nb == {"was": 9, "of": 9, "the": 9, "it": 8, "times": 7, "age": 7, "worst": 5, "wisdom": 5,
                  "best": 5, "foolishness": 4}


def test_ngram_stripes_and_synonyms(spark):
    grams = _dickens_ngrams(spark)
    tokens = space_tokens("ngram", lower=True)
    counts = weighted_word_count(grams, tokens, "count")
    vocab = sim.select_vocabulary(counts, ["it", "was", "the", "of"], n_total=10, n_basis=10)
    stripes = {r["word"]: r["features"] for r in sim.build_stripes(grams, tokens, vocab).collect()}
    assert stripes == {"age": ["foolishness", "times", "wisdom"], "times": ["age", "best", "worst"],
                       "best": ["times"], "worst": ["times"], "wisdom": ["age"], "foolishness": ["age"]}
    st = spark.createDataFrame(list(stripes.items()), "word string, features array<string>")
    pairs = {(r["a"], r["b"]): r for r in sim.set_similarity(st).collect()}
    assert len(pairs) == 6
    for k in [("best", "worst"), ("foolishness", "wisdom")]:
        assert all(pairs[k][m] == pytest.approx(1.0) for m in ("cosine", "jaccard", "overlap", "dice"))
    for k in [("age", "best"), ("age", "worst"), ("foolishness", "times"), ("times", "wisdom")]:
        r = pairs[k]
        assert (r["cosine"], r["jaccard"], r["overlap"], r["dice"]) == pytest.approx((1 / math.sqrt(3), 1 / 3, 1.0, 0.5))
    for r in pairs.values():
        assert r["jaccard"] <= r["dice"] + 1e-12 <= r["cosine"] + 2e-12 <= r["overlap"] + 3e-12


def test_rank_statistics_strings_and_numbers(spark):
    df = spark.createDataFrame([
        ("Mama Panda", 15.0, 0.25, 2467.0, 0.0), ("Papa Panda", 2.0, 1000.0, 35.4, 0.0),
        ("Baby Panda", 10.0, 2.0, 50.0, 0.0), ("Baby Panda's toy Panda", 3.0, 8.5, 0.2, 98.0)],
        "panda_name string, happiness double, niceness double, softness double, sweetness double")
    nums = rank_statistics(unpivot_columns(df, ["happiness", "niceness", "softness", "sweetness"], "double"), [2, 4])
    got = {(r["column_name"], r["k"]): r["value"] for r in nums.collect()}
    assert got == {("happiness", 2): 3.0, ("happiness", 4): 15.0, ("niceness", 2): 2.0, ("niceness", 4): 1000.0,
                   ("softness", 2): 35.4, ("softness", 4): 2467.0, ("sweetness", 2): 0.0, ("sweetness", 4): 98.0}
    names = rank_statistics(unpivot_columns(df, ["panda_name"], "string"), [2, 4, 5])
    got = {r["k"]: r["value"] for r in names.collect()}
    assert got == {2: "Baby Panda's toy Panda", 4: "Papa Panda"}


def _edges(spark, pairs):
    rows = [(s, d, w) for s, d, w in pairs]
    return spark.createDataFrame(rows, "src long, dst long, weight long")


ELEVEN = [(2, 3, 1), (3, 2, 1), (4, 1, 1), (4, 2, 1), (5, 2, 1), (5, 4, 3), (5, 6, 1), (6, 2, 1), (6, 5, 2),
          (7, 2, 1), (7, 5, 1), (8, 2, 1), (8, 5, 1), (9, 2, 1), (9, 5, 1), (10, 5, 1), (11, 5, 1)]


def test_pagerank_eleven_nodes(spark):
    edges = _edges(spark, ELEVEN)
    lines = spark.createDataFrame([(i,) for i in range(1, 12)], "node_id long")
    nodes = g.node_table(lines, edges)
    run = g.pagerank(spark, nodes, g.transition_probabilities(edges), run_dir(spark, "test_pagerank"),
                     alpha=0.15, max_steps=20)
    ranks = {r["node_id"]: r["rank"] for r in run.ranks.collect()}
    expected = {1: 0.042557408098, 2: 0.362064049598, 3: 0.333992700474, 4: 0.060309635085,
                5: 0.085063994296, 6: 0.031386623548, 7: 0.016925117780, 8: 0.016925117780,
                9: 0.016925117780, 10: 0.016925117780, 11: 0.016925117780}
    for k, v in expected.items():
        assert ranks[k] == pytest.approx(v, abs=1e-10)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)
    assert all(total == pytest.approx(1.0, abs=1e-9) for _, _, total in run.trace)


def test_pagerank_resumes_from_stored_steps(spark):
    edges = _edges(spark, ELEVEN)
    nodes = g.node_table(spark.createDataFrame([(i,) for i in range(1, 12)], "node_id long"), edges)
    trans = g.transition_probabilities(edges)
    state = run_dir(spark, "test_pagerank_resume")
    g.pagerank(spark, nodes, trans, state, max_steps=4)
    resumed = g.pagerank(spark, nodes, trans, state, max_steps=20)
    fresh = g.pagerank(spark, nodes, trans, run_dir(spark, "test_pagerank_fresh"), max_steps=20)
    a = {r["node_id"]: r["rank"] for r in resumed.ranks.collect()}
    b = {r["node_id"]: r["rank"] for r in fresh.ranks.collect()}
    assert a == pytest.approx(b, abs=1e-15)


def test_power_iteration_steady_state(spark):
    names = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}
    pairs = ["AB", "AD", "BC", "BE", "CD", "DE", "EA", "EB", "EC"]
    edges = _edges(spark, [(names[p[0]], names[p[1]], 1) for p in pairs])
    nodes = g.node_table(spark.createDataFrame([(i,) for i in names.values()], "node_id long"), edges)
    run = g.power_iteration(spark, nodes, g.transition_probabilities(edges), run_dir(spark, "test_power"))
    got = {r["node_id"]: r["rank"] for r in run.ranks.collect()}
    for k, v in zip(range(1, 6), [4, 6, 7, 9, 12]):
        assert got[k] == pytest.approx(v / 38, rel=1e-4)


def test_power_iteration_leaks_dangling_mass(spark):
    names = {c: i + 1 for i, c in enumerate("ABCDE")}
    pairs = ["AB", "AC", "AD", "BD", "BE", "CA", "CE", "DB"]
    edges = _edges(spark, [(names[p[0]], names[p[1]], 1) for p in pairs])
    nodes = g.node_table(spark.createDataFrame([(i,) for i in names.values()], "node_id long"), edges)
    trans = g.transition_probabilities(edges)
    leak = g.power_iteration(spark, nodes, trans, run_dir(spark, "test_leak"), max_steps=5)
    assert sum(r["rank"] for r in leak.ranks.collect()) < 1.0
    kept = g.pagerank(spark, nodes, trans, run_dir(spark, "test_keep"), max_steps=5)
    assert sum(r["rank"] for r in kept.ranks.collect()) == pytest.approx(1.0, abs=1e-12)


def test_regression_small_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0), (5.0, 5.0), (4.0, 3.0), (2.0, 3.0)], "x double, y double")
    m = lin.moments(df, [F.col("x")], F.col("y"))
    w0 = lin.baseline_weights(m)
    assert list(w0) == pytest.approx([3.4, 0.0]) and m.mse(w0) == pytest.approx(1.04)
    for penalty in (None, "ridge", "lasso"):
        w1 = lin.descend(m, w0, 1, 0.1, penalty=penalty, lam=0.1)[0]["weights"]
        assert list(w1) == pytest.approx([3.4, 0.24])
    direct = lin.gradient_step(df, [F.col("x")], F.col("y"), w0, 0.1)
    assert list(direct) == pytest.approx([3.4, 0.24])


def test_moment_descent_matches_repeated_scans(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([0.5, -1.0, 2.0]) + 1.0 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    feats = [F.col("a"), F.col("b"), F.col("c")]
    m = lin.moments(df, feats, F.col("y"))
    w = lin.baseline_weights(m)
    hist = lin.descend(m, w, 3, 0.1)
    for h in hist:
        w = lin.gradient_step(df, feats, F.col("y"), w, 0.1)
        assert list(h["weights"]) == pytest.approx(list(w), abs=1e-10)


@pytest.mark.parametrize("k", [1, 7, 40])
def test_top_jaccard_equals_brute_force(spark, k):
    rng = np.random.default_rng(11)
    vocab = [f"w{i}" for i in range(60)]
    docs = []
    for i in range(80):
        size = int(rng.integers(1, 25))
        docs.append((f"d{i:03d}", " ".join(rng.choice(vocab, size=size))))
    docs.append(("d900", docs[3][1]))
    docs.append(("d901", docs[3][1] + " w59"))
    sets = spark.createDataFrame(docs, "doc_id string, text string").select("doc_id", space_tokens("text").alias("t"))
    words = {d: set(t.split(" ")) for d, t in docs}
    scored = []
    ids = sorted(words)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(words[a] & words[b])
            if shared:
                scored.append((-shared / len(words[a] | words[b]), a, b))
    expected = [(a, b) for _, a, b in sorted(scored)[:k]]
    got = [(r["a"], r["b"]) for r in sim.top_jaccard(sets, "doc_id", "t", k=k).orderBy(
        F.col("jaccard").desc(), "a", "b").collect()]
    assert got == expected


def test_weighted_edges_and_adjacency_lists(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (1, 2)], "src long, dst long")
    edges = g.weighted_edges(pairs)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2, 3), (1, 3, 1), (2, 1, 1), (3, 3, 1)]
    lines = spark.createDataFrame([(1,), (2,), (3,), (4,)], "node_id long")
    nodes = g.node_table(lines, edges)
    lists = {r["node_id"]: [(n["dst"], n["weight"]) for n in r["neighbors"]]
             for r in g.adjacency_lists(nodes, edges).collect()}
    assert lists == {1: [(2, 3), (3, 1)], 2: [(1, 1)], 3: [(3, 1)], 4: []}
