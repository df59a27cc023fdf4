"""Lookup of a job function by name across the plan modules."""

from __future__ import annotations

from scalework.plans import click, email, graph, ngram, spam, wine

MODULES = (click, spam, email, ngram, wine, graph)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)
