"""The ad-display click log: validation, typing and quarantine.

The raw log arrives as 40 text fields (``label``, ``i1..i13``, ``c1..c26``)
with ``''`` for a missing value. Typing is a narrow per-row projection, so it
runs inside the scan stage with no shuffle at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalework.session import compile_wide_rows
from scalework.sources.tables import read_table, write_table

INT_COLS = [f"i{j}" for j in range(1, 14)]
CAT_COLS = [f"c{j}" for j in range(1, 27)]
FEATURE_COLS = INT_COLS + CAT_COLS
RAW_COLS = ["label"] + FEATURE_COLS


def _empty(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _int_ok(c: str) -> Column:
    """Empty, or a base-10 integer that fits in 64 bits.

    The cast alone would also take a plus sign, white space around the number and
    decimals; looking at both ends and for a point is much quicker than a pattern.
    """
    text = F.col(c)
    plain = (text >= "-") & (text < ":") & F.substring(text, -1, 1).between("0", "9") & ~text.contains(".")
    return _empty(c) | (plain & text.try_cast("bigint").isNotNull())


def rejection_reason(df: DataFrame) -> Column:
    """The first failed rule of a raw line, or NULL when it passes."""
    label_ok = F.coalesce(F.col("label").isin("0", "1"), F.lit(False)) if "label" in df.columns else None
    checks = []
    if label_ok is not None:
        checks.append((~label_ok, F.lit("label is not 0 or 1")))
    for c in INT_COLS:
        checks.append((~_int_ok(c), F.lit(f"{c} is not a 64-bit integer")))
    expr = None
    for cond, reason in reversed(checks):
        expr = F.when(cond, reason) if expr is None else F.when(cond, reason).otherwise(expr)
    return expr


def typed_columns(df: DataFrame) -> list[Column]:
    """Typed projection: label int, i bigint, c text, with '' as NULL."""
    cols = []
    if "label" in df.columns:
        cols.append(F.col("label").try_cast("int").alias("label"))
    for c in INT_COLS:
        cols.append(F.when(~_empty(c), F.col(c).try_cast("bigint")).alias(c))
    for c in CAT_COLS:
        cols.append(F.when(~_empty(c), F.col(c)).alias(c))
    return cols


def type_click_log(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the lines that pass validation, and further columns to ``keep``; failing lines are left out."""
    compile_wide_rows(raw.sparkSession)
    return raw.where(rejection_reason(raw).isNull()).select(*typed_columns(raw), *keep)


def quarantine(raw: DataFrame) -> DataFrame:
    """Failing lines unchanged, with the reason they were set aside."""
    reason = rejection_reason(raw)
    return raw.select(*raw.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def read_click_log(spark: SparkSession, root: str, name: str = "click_train") -> DataFrame:
    """Typed click log read from the raw text table ``name``."""
    return type_click_log(read_table(spark, root, name))


def read_click_tsv(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Raw click log from headerless tab-separated text, every field a string.

    Empty fields are read as ``''`` (not NULL) so validation sees the raw
    line exactly as written.
    """
    cols = RAW_COLS if labelled else FEATURE_COLS
    schema = ", ".join(f"{c} string" for c in cols)
    return (
        spark.read.option("sep", "\t").option("quote", "").option("emptyValue", "")
        .option("nullValue", "\u0000").schema(schema).csv(path)
    )


def ingest_click_log(raw: DataFrame, dst: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table and the quarantine as Parquet; return both read back.

    The raw input is scanned twice (typed rows and rejects), each a narrow
    filter, rather than cached, so memory use does not grow with the input.
    """
    typed = write_table(type_click_log(raw), f"{dst}/typed")
    rejects = write_table(quarantine(raw), f"{dst}/quarantine")
    return typed, rejects
