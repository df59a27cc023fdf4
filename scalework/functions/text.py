"""String and array expressions for tokenising text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WORD = "[a-z]+"
UNICODE_WORD = r"\p{L}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_tokens(col: str | Column, pattern: str = ASCII_WORD, lower: bool = True) -> Column:
    """Array of the maximal matches of ``pattern``; NULL text gives an empty array.

    The default keeps runs of ASCII letters of the lower-cased text, so an
    accented letter splits a word ("für" gives "f" and "r"). Pass
    ``UNICODE_WORD`` for other languages.
    """
    text = _col(col)
    if lower:
        text = F.lower(text)
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array().cast("array<string>"))


def space_tokens(col: str | Column, lower: bool = False) -> Column:
    """Split on every single space; empty pieces and punctuation are kept."""
    text = _col(col)
    if lower:
        text = F.lower(text)
    return F.split(text, " ", -1)


def join_text(*cols: str | Column, sep: str = " ") -> Column:
    """Join the given columns with ``sep``, skipping NULL parts."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def token_set(tokens: str | Column) -> Column:
    """Distinct tokens in ascending (code point) order."""
    return F.array_sort(F.array_distinct(_col(tokens)))
