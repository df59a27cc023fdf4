"""Jobs over the tables of a data folder: each takes (spark, folder) and returns a DataFrame.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalework.llm import (byte_bpe, decontamination, fingerprints, main_text, near_duplicates, pseudonyms, secrets, similar_vectors,
                           token_counts, token_files, toxicity)
from scalework.session import run_dir
from scalework.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of how many items."""
    found = decontamination.find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and read them back: place, length and check sum of each."""
    files = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), files)
    return token_files.read_documents(spark, files)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced, and how many values of each kind were looked at.

    The key is read from PSEUDONYM_KEY. Without one a fixed key is used, which
    links equal values but protects nothing from a reader of this code.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(), counts=True)


def pseudonym_key() -> str:
    return os.environ.get("PSEUDONYM_KEY", "not a secret")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fixed quarter is held out from the labels that are learnt from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score(docs, toxicity.training_rows(docs, labels.filter(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    page = F.struct("page_id", "url").alias("page")
    return main_text.extract(pages.select(page, "html"), "page").select("page.page_id", "page.url", "text", "n_chars")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of their spans, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.listed(basic), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document's are."""
    return fingerprints.edit_check(read_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, by runs of four words and a similarity of at least 0.8."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the vectors of each label with a cosine of at least 0.98."""
    return similar_vectors.near_vectors(read_table(spark, folder, "embeddings"))
