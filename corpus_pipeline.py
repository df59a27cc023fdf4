"""Clean a corpus and encode it for training: each stage reads what the one before it wrote.

Documents that are toxic, near copies or benchmark passages go, personal data
is replaced, and the rest is encoded. Stages are functions of (spark,
documents, folder of the other tables) and can be run one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalework.llm import byte_bpe, decontamination, near_duplicates, pseudonyms, toxicity
from scalework.llm.queries import pseudonym_key, tokenizer_file
from scalework.operators.ranking import with_position
from scalework.session import run_dir
from scalework.sources.tables import read_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose calibrated toxicity is below ``toxicity.TOXIC_FROM``."""
    labelled = toxicity.training_rows(docs, read_table(spark, folder, "labels"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    return toxicity.score(rows, labelled, "row").filter(F.col("score") < toxicity.TOXIC_FROM).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies; ids may be null or repeated."""
    # The second sort key spreads rows with equal ids over the tasks.
    rows = with_position(docs.withColumn("_read", F.monotonically_increasing_id()), [F.col("doc_id").asc_nulls_last(), F.col("_read")], "_row")
    found = near_duplicates.near_duplicates(rows, id_column="_row")
    return rows.join(found.filter(~F.col("kept")).select("_row"), "_row", "left_anti").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the benchmark passages in them; ``n_chars`` follows the text."""
    clean = decontamination.remove_overlaps(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with pseudonyms in place of personal data; ``n_chars`` follows the text."""
    clean = pseudonyms.pseudonymise(docs, pseudonym_key())
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level token ids of every document."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("benchmark", remove_benchmark),
    ("personal_data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each stage's result to the shared folder."""
    docs, written = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), f"{written}/{name}")
    return docs
