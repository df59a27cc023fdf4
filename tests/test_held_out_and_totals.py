"""Models that never saw what they score, running totals, percentiles and curve areas, against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scalework.operators import bayes
from scalework.operators.profile import distribution_drift
from scalework.operators.ranking import exact_percentiles, running_totals
from scalework.plans import spam


def by_separate_models(docs, part, earlier):
    """Scores of each part under a model fitted on its training parts alone."""
    found = {}
    for (value,) in docs.select(part).distinct().collect():
        train = docs.where(F.col(part) < value if earlier else F.col(part) != value)
        if train.isEmpty():
            continue
        model = bayes.fit_naive_bayes(train, spam.doc_tokens(), "label", smoothing=1.0)
        scored = bayes.predict(model, docs.where(F.col(part) == value), spam.doc_tokens())
        found |= {r["doc_id"]: (r["label"], value, r["score_0"], r["score_1"], r["prediction"]) for r in scored.collect()}
    return found


def assert_same_scores(got, expected):
    assert got.keys() == expected.keys()
    for key, (label, part, *scores, prediction) in expected.items():
        assert got[key][:2] == (label, part) and got[key][4] == prediction
        assert got[key][2:4] == pytest.approx(scores)


def test_cross_validation_equals_separate_fits(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = spam.spam_nb_cross_validate(spark, folder).collect()
    docs = spam.documents(spark, folder).join(spark.createDataFrame([(r["doc_id"], r["fold"]) for r in rows], "doc_id string, fold int"), "doc_id")
    got = {r["doc_id"]: (r["label"], r["fold"], r["score_0"], r["score_1"], r["prediction"]) for r in rows}
    assert_same_scores(got, by_separate_models(docs.cache(), "fold", False))
    assert len(rows) == spam.documents(spark, folder).count()
    for fold in range(5):
        assert abs(sum(r["fold"] == fold for r in rows) - len(rows) / 5) <= 2 * len(rows) ** 0.5 + 2


def test_backtest_equals_separate_fits_and_sets_undated_mail_aside(spark, tmp_path_factory):
    # Messages made up for the test.
    rng = random.Random(4)
    words = ["offer", "win", "meeting", "report", "hello"]
    rows = [(f"{i:04}.200{1 + i % 2}-0{1 + i % 7}-11.box", i % 2, "NA", " ".join(rng.choices(words[i % 2 : 4 + i % 2], k=rng.randint(0, 6))))
            for i in range(60)] + [("x.2001-13-01.box", 1, "win", ""), ("nodate", 0, None, None), ("y.2001-02-30.box", 1, "win", "")]
    folder = f"file://{tmp_path_factory.mktemp('mail')}"
    spark.createDataFrame(rows, spam.EMAIL_SCHEMA).write.parquet(f"{folder}/emails.parquet")
    docs = spam.documents(spark, folder).where("length(doc_id) = 19").withColumn("month", F.substring("doc_id", 6, 7)).cache()
    result = spam.spam_nb_backtest(spark, folder).collect()
    assert_same_scores({r["doc_id"]: (r["label"], r["month"], r["score_0"], r["score_1"], r["prediction"]) for r in result},
                       by_separate_models(docs, "month", True))
    months = sorted(r["month"] for r in docs.select("month").collect())
    assert all(r["trained_on"] == sum(m < r["month"] for m in months) for r in result)


def test_running_totals_within_groups(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), i, rng.randint(0, 9)) for i in range(3000)]
    found = running_totals(spark.createDataFrame(rows, "g string, k int, n int").repartition(7), ["g"], [F.col("k").desc()], {"n": "upto"})
    expected, total = {}, {}
    for g, k, n in sorted(rows, key=lambda r: -r[1]):
        total[g] = total.get(g, 0) + n
        expected[k] = total[g]
    assert {r["k"]: r["upto"] for r in found.collect()} == expected


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {"many": rng.normal(size=5001), "ties": rng.integers(0, 3, 400).astype(float), "one": np.array([7.0]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("many", None), ("none", None), (None, 1.0)]
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = exact_percentiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", shares).collect()
    assert {r["g"]: r["rows"] for r in found} == {g: len(v) for g, v in groups.items()}
    for r in found:
        assert r["percentiles"] == pytest.approx(np.quantile(groups[r["g"]], shares).tolist())


def test_drift_without_rows_to_divide_by(spark):
    old = spark.createDataFrame([(1, "a"), (3, None), (None, "A")], "i long, c string")
    rows = {r["column_name"]: tuple(r)[1:] for r in distribution_drift(old, old.limit(0), ["i"], ["c"]).collect()}
    assert rows == {"i": (pytest.approx(1 / 3), None, None, None), "c": (pytest.approx(1 / 3), None, None, None)}
    new = spark.createDataFrame([(9, "a"), (9, "b")], "i long, c string")
    rows = {r["column_name"]: tuple(r)[1:] for r in distribution_drift(old, new, ["i"], ["c"]).collect()}
    assert rows == {"i": (pytest.approx(1 / 3), 0.0, 1.0, 1.0), "c": (pytest.approx(1 / 3), 0.0, 0.5, 0.5)}
    empty = distribution_drift(old.limit(0), old.limit(0), ["i"], ["c"]).collect()
    assert sorted(tuple(r) for r in empty) == [("c", None, None, None, None), ("i", None, None, None, None)]
