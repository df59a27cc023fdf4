"""Wide rows run in methods that the JVM compiles; the row is made up for the test."""

from __future__ import annotations

from scalework.sources.click import RAW_COLS, type_click_log


def test_wide_rows_are_compiled_unless_the_session_says_otherwise(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    raw = spark.createDataFrame([("1",) * len(RAW_COLS)], ", ".join(f"{c} string" for c in RAW_COLS))
    try:
        spark.conf.unset(limit)
        type_click_log(raw)
        assert spark.conf.get(limit) == "8000"
        spark.conf.set(limit, "9000")
        type_click_log(raw)
        assert spark.conf.get(limit) == "9000"
    finally:
        spark.conf.set(limit, before)


def test_only_plain_integers_pass(spark):
    good = ["", None, "0", "-0", "007", "-12", "9223372036854775807", "-9223372036854775808"]
    bad = [" 5", "5 ", "+5", "1.5", "5.", ".5", "-", "--5", "5-", "5\n", "\t5", "5\x7f", "5\u0085", "٣", "1e3", "5L", "0x1", "9223372036854775808", "-.5", "- 5"]
    raw = spark.createDataFrame([("1", v, *["1"] * (len(RAW_COLS) - 2)) for v in good + bad], ", ".join(f"{c} string" for c in RAW_COLS))
    assert [r["i1"] for r in type_click_log(raw).collect()] == [int(v) if v else None for v in good]
