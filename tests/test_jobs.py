"""Jobs without reference SQL, checked against independent NumPy or pandas
calculations, exact round trips, laws of their outputs and held-out quality."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scalework.operators import features as feat
from scalework.plans import click, graph, ngram, wine
from scalework.sources.click import FEATURE_COLS, INT_COLS, CAT_COLS, RAW_COLS, ingest_click_log, read_click_log
from scalework.sources.tables import read_table
from scalework.streaming.ingest import IngestFolders, ingest_incrementally, read_ingested


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


# -- click models --------------------------------------------------------------

def _constant_log_loss(spark, root):
    split = click.split_log(spark, root)
    rate = split.where("split = 'train'").agg(F.avg("label")).first()[0]
    y = np.array([r[0] for r in split.where("split = 'valid'").select("label").collect()], dtype=float)
    return float(np.mean(-(y * np.log(rate) + (1 - y) * np.log(1 - rate))))


@pytest.mark.parametrize("name,bar", [("click_tree_train_eval", 0.60), ("click_forest_train_eval", 0.65),
                                      ("click_boosted_train_eval", 0.65)])
def test_models_beat_the_constant(spark, sf001, name, bar):
    row = getattr(click, name)(spark, sf001).first()
    assert row["auroc"] > bar
    assert row["log_loss"] < _constant_log_loss(spark, sf001)
    assert 0 <= row["accuracy"] <= 1 and 0 < row["auprc"] <= 1


def test_integer_forest(spark, sf001):
    row = click.click_forest_integer_features(spark, sf001).first()
    assert row["model"] == "forest_int" and row["auroc"] > 0.60


def test_integer_forest_sweep(spark, sf001):
    rows = click.click_forest_size_sweep_integer(spark, sf001).collect()
    assert [r["setting"] for r in rows] == [25, 50, 100, 200, 300]
    assert all(r["model"] == "forest_int" and r["auroc"] > 0.60 and r["seconds"] > 0 for r in rows)


def test_integer_boosted(spark, sf001):
    row = click.click_boosted_integer_features(spark, sf001).first()
    assert row["model"] == "boosted_int" and row["auroc"] > 0.60
    assert row["log_loss"] < _constant_log_loss(spark, sf001)


def test_depth_sweep(spark, sf001):
    rows = click.click_tree_depth_sweep(spark, sf001).collect()
    assert [r["setting"] for r in rows] == list(range(1, 16))
    assert max(r["auroc"] for r in rows) > 0.60 and all(r["seconds"] > 0 for r in rows)


def test_predict_export_ids_and_rate(spark, sf001):
    out = click.click_predict_export(spark, sf001).toPandas()
    n_test = read_table(spark, sf001, "click_test").count()
    assert len(out) == n_test
    assert sorted(out["Id"]) == list(range(60_000_000, 60_000_000 + n_test))
    rate = click.typed_log(spark, sf001).agg(F.avg("label")).first()[0]
    assert abs(out["Predicted"].mean() - rate) <= 0.05
    assert out["Predicted"].between(0, 1).all()


def test_feature_table_ignores_test_and_labels_only_move_categories(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    flipped = os.path.join(base, "flipped")
    raw = read_table(spark, src, "click_train")
    raw.withColumn("label", F.when(F.col("label") == "1", "0").otherwise("1")).write.parquet(
        f"{flipped}/click_train.parquet")
    read_table(spark, src, "click_test").write.parquet(f"{flipped}/click_test.parquet")
    a = click.click_feature_table(spark, src).toPandas()
    b = click.click_feature_table(spark, flipped).toPandas()
    key = INT_COLS
    a, b = a.sort_values(key + CAT_COLS).reset_index(drop=True), b.sort_values(key + CAT_COLS).reset_index(drop=True)
    assert len(a) == read_table(spark, src, "click_test").count()
    ai = a[INT_COLS].sort_values(INT_COLS).to_numpy()
    bi = b[INT_COLS].sort_values(INT_COLS).to_numpy()
    assert np.allclose(ai, bi)
    assert not np.allclose(np.sort(a[CAT_COLS].to_numpy(), axis=0), np.sort(b[CAT_COLS].to_numpy(), axis=0))


def test_frequency_index_caps_buckets(spark, sf001):
    idx = click.click_frequency_index(spark, sf001)
    per_col = idx.groupBy("column_name").agg(F.countDistinct("capped_index").alias("b"), F.max("idx").alias("m")).collect()
    assert all(r["b"] <= 102 for r in per_col)
    assert idx.where("idx <= 100 AND capped_index != idx").count() == 0
    assert idx.where("idx > 100 AND capped_index != 999").count() == 0


def test_profile_approx_within_error(spark, sf001):
    approx = {r["column_name"]: r for r in click.click_profile_approx(spark, sf001).collect()}
    exact = {r["column_name"]: r for r in click.click_profile(spark, sf001).collect()}
    typed = click.typed_log(spark, sf001).toPandas()
    for c, r in approx.items():
        d = exact[c]["distinct_values"] - (1 if exact[c]["missing"] > 0 else 0)
        assert r["present"] == exact[c]["present"] and r["missing"] == exact[c]["missing"]
        if d < 100:
            assert r["distinct_approx"] == d
        else:
            assert abs(r["distinct_approx"] - d) <= 0.05 * d
        if c in INT_COLS and r["median_approx"] is not None:
            vals = np.sort(typed[c].dropna().to_numpy(dtype=float))
            n = len(vals)
            lo, hi = np.searchsorted(vals, r["median_approx"], "left"), np.searchsorted(vals, r["median_approx"], "right")
            assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_train_valid_split_laws(spark, sf01):
    a = click.split_log(spark, sf01).groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("r")).collect()
    got = {r["split"]: r for r in a}
    total = sum(r["n"] for r in a)
    assert total == click.typed_log(spark, sf01).count() and total >= 10_000
    assert abs(got["train"]["n"] / total - 0.8) <= 0.01
    assert abs(got["train"]["r"] - got["valid"]["r"]) <= 0.01
    again = click.split_log(spark, sf01).where("split = 'valid'")
    first = click.split_log(spark, sf01).where("split = 'valid'")
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


# -- ingestion -----------------------------------------------------------------

def _raw_row(label="0", **fields):
    row = {c: "" for c in FEATURE_COLS}
    row.update(fields)
    return tuple([label] + [row[c] for c in FEATURE_COLS])


def test_ingest_quarantines_bad_lines(spark):
    # Made-up raw lines for the test, some deliberately malformed.
    rows = [
        _raw_row("1", i1="5", i2="-3", c1="abc"),
        _raw_row("0", i1="", c3="ffffffff"),
        _raw_row("2", i1="1"),
        _raw_row("1", i1="x"),
        _raw_row("0", i2="99999999999999999999"),
        _raw_row("0", i3=" 7"),
        _raw_row("1", i4="+4"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLS))
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    typed, bad = ingest_click_log(raw, dst)
    assert typed.count() == 2 and bad.count() == 5
    assert typed.count() + bad.count() == raw.count()
    good = {r["label"]: r for r in typed.collect()}
    assert good[1]["i1"] == 5 and good[1]["i2"] == -3 and good[1]["c1"] == "abc"
    assert good[0]["i1"] is None and good[0]["c1"] is None
    assert all(r["reason"] for r in bad.collect())


def test_incremental_ingest_resumes_without_loss_or_doubling(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{base}/landing"
    raw = read_table(spark, src, "click_train")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    folders = IngestFolders.under(f"{base}/out")
    parts[0].write.parquet(f"{landing}/part0")
    ingest_incrementally(spark, f"{landing}/*", folders, files_per_batch=1)
    first, _ = read_ingested(spark, folders)
    n_first = first.count()
    for i in (1, 2):
        parts[i].write.parquet(f"{landing}/part{i}")
    ingest_incrementally(spark, f"{landing}/*", folders, files_per_batch=1)
    ingest_incrementally(spark, f"{landing}/*", folders, files_per_batch=1)
    typed, _ = read_ingested(spark, folders)
    expected = click.typed_log(spark, src)
    assert 0 < n_first < typed.count()
    assert typed.count() == expected.count()
    assert typed.exceptAll(expected).count() == 0 and expected.exceptAll(typed).count() == 0


def test_graph_quarantine(spark):
    from scalework.operators.graph import parse_adjacency

    # Made-up adjacency lines for the test, two of them malformed.
    lines = spark.createDataFrame([(1, "{'2': 1, \"3\": 4}"), (2, "{}"), (3, "{'1': 0}"), (4, "[1, 2]"),
                                   (1, "{'2': 1, \"3\": 4}"), (5, " { '5' : 2 } ")], "node_id long, links string")
    edges, bad = parse_adjacency(lines)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2, 1), (1, 3, 4), (5, 5, 2)]
    assert sorted(r["node_id"] for r in bad.collect()) == [3, 4]


# -- sampling -------------------------------------------------------------------

def test_sample_fraction_laws(spark, sf01):
    n = ngram.ngrams(spark, sf01).count()
    a = ngram.ngram_sample_fraction(spark, sf01, seed=11)
    k = a.count()
    assert abs(k - n / 100) <= 4 * np.sqrt(n / 100) + 2
    assert a.exceptAll(ngram.ngrams(spark, sf01)).count() == 0
    b = ngram.ngram_sample_fraction(spark, sf01, seed=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sample_n_laws(spark, sf001, data_root):
    s = ngram.ngram_sample_n(spark, sf001, seed=5)
    assert s.count() == 1000
    assert s.exceptAll(ngram.ngrams(spark, sf001)).count() == 0
    small = os.path.join(data_root, "sf0.001")
    assert ngram.ngram_sample_n(spark, small, seed=5).count() == min(1000, ngram.ngrams(spark, small).count())


# -- regression -------------------------------------------------------------------

def _wine_numpy(spark, root):
    pdf = wine.regression_rows(spark, root).toPandas()
    x = pdf[wine.FEATURES].to_numpy(dtype=float)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    X = np.hstack([np.ones((len(z), 1)), z])
    return X, pdf["quality"].to_numpy(dtype=float), pdf


def _numpy_history(X, y, penalty=None, lam=0.05, steps=50):
    w = np.zeros(X.shape[1]); w[0] = y.mean()
    out = []
    for _ in range(steps):
        e = X @ w - y
        g = 2 * (X * e[:, None]).mean(axis=0)
        if penalty == "ridge":
            g[1:] += 2 * lam * w[1:]
        if penalty == "lasso":
            g[1:] += lam * np.sign(w[1:])
        w = w - 0.1 * g
        out.append((w.copy(), np.mean((X @ w - y) ** 2)))
    return out


@pytest.mark.parametrize("name,penalty", [("wine_gd_history", None), ("wine_ridge_history", "ridge"),
                                          ("wine_lasso_history", "lasso")])
def test_histories_match_row_level_numpy(spark, sf001, name, penalty):
    X, y, _ = _wine_numpy(spark, sf001)
    ref = _numpy_history(X, y, penalty)
    got = sorted(getattr(wine, name)(spark, sf001).collect(), key=lambda r: r["step"])
    assert [r["step"] for r in got] == list(range(1, 51))
    for r, (w, mse) in zip(got, ref):
        assert np.allclose(r["weights"], w, atol=1e-9) and r["mse"] == pytest.approx(mse, abs=1e-9)
    step = {r["term"]: r["weight"] for r in wine.wine_gradient_step(spark, sf001).collect()}
    if penalty is None:
        assert np.allclose([step[t] for t in ["bias"] + wine.FEATURES], ref[0][0], atol=1e-12)


def test_residual_summary_matches_pandas(spark, sf001):
    X, y, pdf = _wine_numpy(spark, sf001)
    w = _numpy_history(X, y)[-1][0]
    pdf = pdf.assign(res=y - X @ w)
    got = {r["color"]: r for r in wine.wine_residual_summary(spark, sf001).collect()}
    for color, grp in pdf.groupby("color"):
        v = grp["res"].to_numpy()
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        iqr = q3 - q1
        r = got[color]
        assert r["rows"] == len(v) and r["mean"] == pytest.approx(v.mean(), abs=1e-9)
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3), abs=1e-9)
        assert r["outliers"] == int(((v < q1 - 1.5 * iqr) | (v > q3 + 1.5 * iqr)).sum())
        assert r["low"] == pytest.approx(v[v >= q1 - 1.5 * iqr].min(), abs=1e-9)


def test_cv_history_trains_each_fold_on_the_others(spark, sf001):
    rows = wine.wine_cv_history(spark, sf001).collect()
    folds = sorted({r["fold"] for r in rows})
    assert folds == list(range(wine.CV_FOLDS))
    for k in folds:
        steps = sorted(r["step"] for r in rows if r["fold"] == k)
        assert steps == list(range(wine.CV_STEPS + 1))
    losses = wine.wine_cv_loss(spark, sf001).collect()
    assert {r["fold"] for r in losses} == {str(k) for k in folds} | {"pooled"}
    cmp = {r["model"]: r for r in wine.wine_compare_models(spark, sf001).collect()}
    assert cmp["plain"]["test_mse"] < cmp["baseline"]["test_mse"]


# -- graphs ---------------------------------------------------------------------------

def _numpy_graph(spark, root):
    lines, edges, _ = graph._graph(spark, root)
    e = edges.toPandas()
    nodes = sorted(set(lines.toPandas()["node_id"]) | set(e["dst"]))
    ix = {n: i for i, n in enumerate(nodes)}
    P = np.zeros((len(nodes), len(nodes)))
    w = e.groupby("src")["weight"].transform("sum")
    for s, d, p in zip(e["src"], e["dst"], e["weight"] / w):
        P[ix[s], ix[d]] += p
    dangling = P.sum(axis=1) == 0
    return nodes, P, dangling


def test_pagerank_converged_is_the_fixed_point(spark, sf001):
    nodes, P, dangling = _numpy_graph(spark, sf001)
    n = len(nodes)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (r[dangling].sum() / n + P.T @ r)
    got = {row["node_id"]: row for row in graph.pagerank_converged(spark, sf001).collect()}
    assert len({row["steps"] for row in got.values()}) == 1 and next(iter(got.values()))["steps"] <= 100
    assert np.allclose([got[v]["rank"] for v in nodes], r, atol=1e-8)


def test_power_iteration_matches_numpy(spark, sf001):
    nodes, P, _ = _numpy_graph(spark, sf001)
    n = len(nodes)
    x = np.full(n, 1 / n)
    steps = 100
    for t in range(1, 101):
        nx = P.T @ x
        if np.all(np.abs(nx - x) <= 1e-8 + 1e-5 * np.abs(x)):
            steps = t
            break
        x = nx
    got = {row["node_id"]: row for row in graph.graph_power_iteration(spark, sf001).collect()}
    assert next(iter(got.values()))["steps"] == steps
    assert np.allclose([got[v]["value"] for v in nodes], x, atol=1e-12)


def test_feature_model_round_trip(spark, data_root):
    odd = os.path.join(data_root, "odd")
    typed = click.typed_log(spark, odd)
    model = feat.fit_features(typed, INT_COLS, CAT_COLS, "label")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "features")
    model.save(path)
    loaded = feat.FeatureModel.load(spark, path, INT_COLS, CAT_COLS)
    test = read_click_log(spark, odd, "click_test")
    a = model.transform(test).toPandas()
    b = loaded.transform(test).toPandas()
    assert list(a.columns) == list(b.columns) == INT_COLS + CAT_COLS
    pd.testing.assert_frame_equal(a, b)
