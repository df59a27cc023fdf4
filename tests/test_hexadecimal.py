"""Hexadecimal text read as numbers; the odd texts are made up for the test."""

from scalework.functions.maths import hex_to_long


def test_digits_of_any_width_and_case(spark):
    texts = {
        "0": 0, "a": 10, "00ff": 255, "FFffFFff": 2**32 - 1, "100000000": 2**32, "123456789abcdef": 0x123456789ABCDEF,
        "7fffffffffffffff": 2**63 - 1, "8000000000000000": 2**63, "f" * 16: 2**64 - 1, "  Eb35854f ": 0xEB35854F, "ff\n": 255,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", hex_to_long("t").alias("number")).collect()
    assert {r["t"]: r["number"] for r in rows} == {t: float(n) for t, n in texts.items()}


def test_other_text_has_no_number(spark):
    texts = [None, "", " ", "g", "12g", "-1", "+1", "0x1f", "f f", "1.5", "\tff", "0" * 17, "١"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(hex_to_long("t").alias("number")).collect()
    assert [r["number"] for r in rows] == [None] * len(texts)
