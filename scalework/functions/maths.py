"""Numeric expressions that stay defined under ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def hex_to_long(col: str | Column) -> Column:
    """Unsigned hexadecimal text (up to 16 digits, any case) to a double.

    Up to 8 digits are converted at once. Longer values may not fit a signed long,
    so they are put together as a double from two 8-digit halves. Invalid text
    gives NULL.
    """
    c = F.trim(_col(col))

    def number(digits: Column) -> Column:
        return F.conv(digits, 16, 10).try_cast("bigint")

    padded = F.lpad(c, 16, "0")
    halves = number(F.substring(padded, 1, 8)) * F.lit(4294967296.0) + number(F.substring(padded, 9, 8))
    value = F.when(F.length(c) <= 8, number(c).cast("double")).otherwise(halves)
    return F.when(c.rlike("^[0-9a-fA-F]{1,16}$"), value)


def log_prob(col: str | Column) -> Column:
    """Natural log where log 0 is minus infinity (Spark's ``ln(0)`` is NULL)."""
    c = _col(col).cast("double")
    return F.when(c == 0, F.lit(float("-inf"))).otherwise(F.ln(c))


def clamp(col: str | Column, eps: float = 1e-15) -> Column:
    """Bound a probability to [eps, 1 - eps]; NULL stays NULL."""
    c = _col(col).cast("double")
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(eps)), F.lit(1.0 - eps)))


def linear_score(features: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """Bias plus dot product: ``weights[0] + sum(weights[j+1] * features[j])``."""
    if len(weights) != len(features) + 1:
        raise ValueError("weights must hold the bias and one weight per feature")
    expr = F.lit(float(weights[0]))
    for w, f in zip(weights[1:], features):
        expr = expr + F.lit(float(w)) * _col(f).cast("double")
    return expr
