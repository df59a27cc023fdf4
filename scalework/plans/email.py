"""Similarity and context jobs over the ``emails`` text.

Documents and tokens are as in the spam jobs: one row per distinct doc_id,
subject and body joined, lower-cased ASCII word runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalework.operators import similarity as sim
from scalework.operators.text import ngram_counts, window_pairs
from scalework.plans.spam import doc_tokens, documents
from scalework.session import run_dir
from scalework.sources.tables import write_table


def email_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """(word, doc_id, doc_words) for every word of every document's word set; stored."""
    docs = documents(spark, root).select("doc_id", doc_tokens().alias("tokens"))
    index = sim.inverted_index(docs, "doc_id", "tokens").select(
        F.col("feature").alias("word"), "doc_id", F.col("size").cast("int").alias("doc_words"))
    return write_table(index, f"{run_dir(spark, 'email_inverted_index')}/index")


def email_document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Ten most similar document pairs by Jaccard of their word sets (exact top-k)."""
    docs = documents(spark, root).select("doc_id", doc_tokens().alias("tokens"))
    top = sim.top_jaccard(docs, "doc_id", "tokens", k=10)
    return top.select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"), "shared", "jaccard")


def email_window_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often two different words occur within two positions, both directions."""
    return window_pairs(documents(spark, root), doc_tokens(), radius=2)


def email_ngram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the five-token runs within documents."""
    return ngram_counts(documents(spark, root), doc_tokens(), n=5)
