"""Parsing of dict-style link text into Spark maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dict of quoted decimal ids to positive integers, white space ignored,
# e.g. {'2': 1, "5": 3}. An empty dict is valid. The repeated group is possessive:
# without backtracking, lines of any length match in constant stack space.
_ENTRY = r"""\s*(?:'[0-9]+'|"[0-9]+")\s*:\s*[0-9]+\s*"""
WEIGHT_DICT = rf"^\s*\{{(?:{_ENTRY}(?:,{_ENTRY})*+)?\}}\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weight_map(col: str | Column) -> Column:
    """True when the text is a well-formed dict of quoted ids to integers."""
    return F.coalesce(_col(col).rlike(WEIGHT_DICT), F.lit(False))


def weight_map(col: str | Column) -> Column:
    """``{'dst': weight, ...}`` text to ``map<string,bigint>``; NULL if malformed.

    Single quotes become double quotes so the JSON reader accepts the text.
    """
    text = _col(col)
    as_json = F.regexp_replace(text, "'", '"')
    return F.when(is_weight_map(text), F.from_json(as_json, "map<string,bigint>"))
