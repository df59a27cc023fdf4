"""Projections, filters, set operations and simple reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns with ``try_cast``; text that does not parse becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns in one projection."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true; Catalyst pushes it to the scan."""
    return df.where(predicate)


def fill_constant(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace NULL in the given columns by ``value``; other columns untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in cols})


def complete_cases(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``cols`` (all columns by default)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def union_tagged(frames: Mapping[object, DataFrame], tag: str, tag_type: str = "double") -> DataFrame:
    """Union keeping duplicates, with column ``tag`` naming each row's origin."""
    out = None
    for value, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(value).cast(tag_type))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated rows, comparing ``cols`` (all columns by default)."""
    return df.dropDuplicates(list(cols)) if cols else df.distinct()


def unpivot_columns(df: DataFrame, cols: Sequence[str], value_type: str,
                    ids: Sequence[str] = (), name: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Long form ``(ids..., column_name, value)``, one row per input cell.

    A single ``stack`` projection: no shuffle, and the cells of one row stay
    in the same task.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in cols)
    return df.select(*ids, F.expr(f"stack({len(cols)}, {pairs}) AS ({name}, {value})"))
