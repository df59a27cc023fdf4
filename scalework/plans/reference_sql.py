"""Collects the reference SQL of every job that has one, by job name."""

from __future__ import annotations

from scalework.plans import click_sql, numeric_sql, text_sql


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (click_sql, text_sql, numeric_sql):
        out.update(module.REFERENCE)
    return out
