"""Correlations of columns, and what they read to find them."""

import pytest

from scalework.operators import profile
from scalework.operators.profile import correlation_matrix
from scalework.plans import click
from scalework.sources.click import RAW_COLS


def found(df, cols):
    return {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in correlation_matrix(df, cols).collect()}


def test_large_values_close_together_keep_their_digits(spark):
    zeros = [f"z{k}" for k in range(8)]
    rows = [(1e9 + k, float(k), *[float(k % 3 == 1)] * 8) for k in range(100)]  # the first row is nearly all zeros
    got = found(spark.createDataFrame(rows, ["high", "low", *zeros]), ["high", "low", *zeros])
    assert got["high", "low"] == (100, pytest.approx(1.0, abs=1e-9))
    assert got["high", "z0"][1] == pytest.approx(got["low", "z0"][1], abs=1e-9)


def test_constant_missing_and_repeated_rows(spark):
    rows = [(1.0, 7.1, 2.0, 5.0), (2.0, 7.1, None, 3.0), (2.0, 7.1, 4.0, 3.0), (4.0, 7.1, 1.0, 2.0)]
    got = found(spark.createDataFrame(rows, "a double, same double, gap double, b double"), ["a", "same", "gap", "b"])
    assert got.pop(("a", "b")) == (4, pytest.approx(-17 / 19))
    assert set(got.values()) == {(4, None)}


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0)]])
def test_too_few_rows_have_no_correlation(spark, rows):
    assert found(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]) == {("a", "b"): (len(rows), None)}


def test_rows_are_read_without_being_stored(spark, monkeypatch):
    rows = spark.range(100).selectExpr("id AS a", "id * id AS b")
    for name in ("cache", "persist", "checkpoint", "localCheckpoint"):
        monkeypatch.setattr(type(rows), name, lambda *a, name=name, **b: pytest.fail(f"{name} stores the input"))
    assert found(rows, ["a", "b"])["a", "b"] == (100, pytest.approx(0.9676445, abs=1e-3))


def test_lines_of_correlated_pairs_read_the_log_once(spark, monkeypatch, tmp_path):
    # The log is made up for the test: i2 = 3 * i1 + 5, with one line that comes twice and one without values.
    lines = [{"label": str(k % 2), "i1": str(k), "i2": str(3 * k + 5), "i3": str(k * k % 7)} for k in [*range(1, 40), 39]]
    rows = [tuple(line.get(c, "") for c in RAW_COLS) for line in [*lines, {"label": "0"}]]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLS)).write.parquet(f"{tmp_path}/click_train.parquet")
    numbers = click.numeric_reading(click.typed_log(spark, str(tmp_path)))
    wanted = profile.pair_trends(numbers, [("i1", "i2")]).first()

    passes = []
    monkeypatch.setattr(profile, "joint_moments", lambda *a, found=profile.joint_moments: passes.append(a) or found(*a))
    lines = click.click_pair_trends(spark, str(tmp_path))
    assert [(r["col_a"], r["col_b"]) for r in lines.collect()] == [("i1", "i2")]
    assert lines.first()[2:] == pytest.approx(wanted[2:])
    assert len(passes) == 1 and not lines.inputFiles()


def test_a_constant_column_has_no_line(spark):
    rows = spark.createDataFrame([(7.1, 1.0), (7.1, 2.0), (7.1, 2.0)], "a double, b double")
    known = profile.joint_moments(rows, ["a", "b"])
    assert profile.pair_trends(rows, [("a", "b")], known).collect() == profile.pair_trends(rows, [("a", "b")]).collect()
    assert profile.pair_trends(rows, [("b", "a")], known).first()[2:] == pytest.approx((0.0, 7.1))
