"""Find, locate and rewrite pattern matches in text with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 128


def gaps(text: Column, pattern: str) -> Column:
    """The text around the matches of a pattern: one more string than there are matches."""
    return F.split(text, pattern, -1)


def found(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once, also where it is needed for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(lengths: Column, first: Column | int, n: Column | int) -> Column:
    """Sum of up to ``n`` lengths from a 0-based place on."""
    return F.aggregate(F.slice(lengths, F.lit(first) + 1, F.lit(n)), F.lit(0), lambda total, x: total + x)


def positions(between: Column, matches: Column) -> Column:
    """Start (code points from 0) and text of each match, from the two arrays above.

    The lengths in front of a match are added up from the last multiple of
    ``_BLOCK`` matches on, whose own start is known, so that thousands of
    matches in one text take little longer each than a few.
    """
    steps = F.zip_with(matches, F.slice(between, F.lit(1), F.size(matches)), lambda match, gap: F.length(match) + F.length(gap))
    blocks = lambda steps: F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int")), lambda b: _total(steps, b * _BLOCK, _BLOCK))
    starts = lambda sums: F.transform(sums, lambda _, b: _total(sums, 0, b))
    start = lambda known, i: (F.get(known["starts"], F.floor(i / _BLOCK).cast("int")) + _total(known["steps"], i - i % _BLOCK, i % _BLOCK)
                              + F.length(F.get(between, i)))
    return _with(steps, lambda steps: _with(blocks(steps), lambda sums: _with(
        F.struct(steps.alias("steps"), starts(sums).alias("starts")),
        lambda known: F.transform(matches, lambda match, i: F.struct(start(known, i).alias("start"), match.alias("match"))))))


def rewritten(between: Column, matches: Column, replace: Callable[[Column], Column]) -> Column:
    """The text again, with each match replaced by what ``replace`` makes of it."""
    return F.array_join(F.zip_with(between, matches, lambda gap, match: F.concat(gap, F.coalesce(replace(match), F.lit("")))), "")
