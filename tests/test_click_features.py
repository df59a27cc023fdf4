"""Category encoding against a plain count, on rows made up for the test."""

from __future__ import annotations

from collections import Counter

from scalework.operators import features
from scalework.operators.features import RARE, fit_target_encoder


def test_encoding_of_kept_rare_and_missing_values(spark):
    values = ["a"] * 5 + ["b"] * 4 + [None] * 3 + ["c", "d", "d", "e"]
    labels = [n % 3 == 0 for n in range(len(values))]
    rows = [(int(y), v, "same") for y, v in zip(labels, values)]
    kept, encoding = fit_target_encoder(spark.createDataFrame(rows, "label int, x string, y string"), ["x", "y"], max_index=2)
    assert {(r["column_name"], r["value"], r["capped_index"]) for r in kept.collect()} == {
        ("x", "a", 0), ("x", "b", 1), ("x", None, 2), ("y", "same", 0)}
    bucket = {"a": 0, "b": 1, None: 2}
    count, ones = Counter(), Counter()
    for y, v, _ in rows:
        for key in (("x", bucket.get(v, RARE)), ("y", 0)):
            count[key] += 1
            ones[key] += y
    assert {tuple(r) for r in encoding.collect()} == {(*k, n, ones[k] / n) for k, n in count.items()}


def test_counts_of_values_are_passed_on_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(features, "_COUNTED_AT_ONCE", 10)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        rows = spark.range(0, 100, 1, 1).selectExpr("CAST(id % 2 AS INT) AS label", "IF(id % 4 = 0, NULL, CAST(id % 4 AS STRING)) AS x")
        kept = features.fit_kept_buckets(rows, ["x"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r["value"], r["rows"], r["labelled"], r["total"]) for r in kept} == {
        (None, 25, 25, 0.0), ("1", 25, 25, 25.0), ("2", 25, 25, 0.0), ("3", 25, 25, 25.0)}


def test_vectors_hold_the_same_features_as_columns(spark):
    texts = ["a", "a", "it's", "it's", None, None, "b\\", "rare", "é"]
    rows = spark.createDataFrame([(n % 2, n if n % 3 else None, v) for n, v in enumerate(texts)], "label int, n bigint, x string")
    model = features.fit_features(rows, ["n"], ["x"], max_index=2)
    unseen = spark.createDataFrame([(0, None, "never seen"), (1, 2**62, None)], rows.schema)
    both = rows.unionByName(unseen)
    plain = [(r["label"], [r["n"], r["x"]]) for r in model.transform(both, keep=["label"]).collect()]
    assert [(r["label"], r["features"].toArray().tolist()) for r in model.vectors(both, keep=["label"]).collect()] == plain
