"""Every job that has reference SQL returns exactly what the SQL returns.

The SQL runs on DuckDB over the same Parquet tables, registered as views
under their own names; rows are compared as multisets.
"""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_result
from jobs import job
from scalework.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, folder, name):
    result = job(name)(spark, folder).toPandas()
    expected = duckdb_result(folder, SQL[name])
    diff = compare(result, expected)
    assert diff is None, diff


@pytest.mark.parametrize("name", ["ngram_stripes", "ngram_synonyms", "ngram_synonym_extremes", "ngram_vocabulary"])
def test_synonyms_at_larger_scale(spark, data_root, name):
    # The basis is empty below 9,000 words, so the synonym stages are also checked where it is not.
    folder = os.path.join(data_root, "sf0.1")
    result = job(name)(spark, folder).toPandas()
    assert len(result) > 0
    assert compare(result, duckdb_result(folder, SQL[name])) is None


@pytest.mark.parametrize("name", ["click_ingest", "click_profile", "graph_edges", "spam_nb_classify",
                                  "wine_moments", "ngram_distinct_rows", "ngram_next_words", "email_document_similarity"])
def test_matches_reference_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    result = job(name)(spark, folder).toPandas()
    assert compare(result, duckdb_result(folder, SQL[name])) is None
