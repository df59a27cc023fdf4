"""Readers for the plain-text forms of the inputs.

Each reader declares its schema, so no pass over the data is spent on
inference, and each is a splittable scan: the files are cut into tasks by
size (``spark.sql.files.maxPartitionBytes``) however large they grow. None
of the text formats quotes its fields, so quoting is switched off and a
stray quote character stays part of the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scalework.operators.tables import unpivot_columns
from scalework.sources.tables import table_path, write_table

# Column layouts of the tab-separated inputs.
DOCUMENT_SCHEMA = "doc_id string, label int, subject string, body string"
UNLABELLED_DOCUMENT_SCHEMA = "doc_id string, text string"
NGRAM_SCHEMA = "ngram string, count bigint, pages_count bigint, books_count bigint"
NODE_INDEX_SCHEMA = "title string, page_id bigint, in_degree bigint, out_degree bigint"


def _tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).option("sep", "\t").option("quote", "")
            .option("escape", "").option("mode", "PERMISSIVE").csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of a file or of every file in a folder."""
    return spark.read.text(path)


def read_documents(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Tab-separated documents: (doc_id, label, subject, body) or (doc_id, text).

    An empty field, such as a missing subject, reads as NULL; a label that is
    not an integer reads as NULL rather than failing the scan.
    """
    return _tsv(spark, path, DOCUMENT_SCHEMA if labelled else UNLABELLED_DOCUMENT_SCHEMA)


def read_ngrams(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated n-grams with their total, page and book counts."""
    return _tsv(spark, path, NGRAM_SCHEMA)


def read_numeric_csv(spark: SparkSession, path: str, columns: list[str], sep: str = ";") -> DataFrame:
    """A headed table of numbers, every column read as double in the order given.

    The header line is skipped, not used for names, so headers written with
    spaces or quotes still give clean column names.
    """
    schema = ", ".join(f"`{c}` double" for c in columns)
    return spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)


def read_node_index(spark: SparkSession, path: str) -> DataFrame:
    """Page index lines (title, id, in-degree, out-degree), kept as (page_id, title)."""
    return _tsv(spark, path, NODE_INDEX_SCHEMA).select("page_id", "title")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a look at a table; no order is implied."""
    return df.limit(n)


def lines_to_columns(lines: DataFrame, names: list[str], sep: str = "\t") -> DataFrame:
    """Split each text line into named string fields; missing fields are NULL."""
    parts = F.split(F.col("value"), sep, -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


# -- checked loading -----------------------------------------------------------

def _is_header(line: Column, names: Sequence[str], sep: str) -> Column:
    """Whether a line names the columns; quotes, case and spaces in the names don't matter."""
    return F.translate(F.lower(line), ' "', "_") == sep.join(names)


def parse_lines(lines: DataFrame, schema: str, sep: str = "\t", header: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed rows, lines set aside with a reason) of delimited text without quoting.

    ``lines`` has a column ``value``, and ``schema`` names and types the fields
    in order. An empty field is NULL. A line is set aside when it has another
    number of fields, or a number field that is no number of its type.
    """
    fields = T.StructType.fromDDL(schema).fields
    if header:
        lines = lines.where(~_is_header(F.col("value"), [f.name for f in fields], sep))
    parts = F.split("value", f"\\Q{sep}\\E", -1)
    given = [F.nullif(F.get("_parts", F.lit(i)), F.lit("")) for i in range(len(fields))]
    typed = [text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType) for text, f in zip(given, fields)]
    reason = F.when(F.size("_parts") != len(fields), F.lit(f"not {len(fields)} fields"))
    for text, value, f in zip(given, typed, fields):
        if not isinstance(f.dataType, T.StringType):
            reason = reason.when(text.isNotNull() & value.isNull(), F.lit(f"{f.name} is not a {f.dataType.simpleString()}"))
    tagged = lines.select("value", parts.alias("_parts")).withColumn("reason", reason)
    good = tagged.where("reason is null").select(*[value.alias(f.name) for value, f in zip(typed, fields)])
    return good, tagged.where("reason is not null").select("value", "reason")


def control_totals(df: DataFrame) -> DataFrame:
    """rows, missing, distinct_values and control_total of every column of a table.

    The control total is the sum of a number column or the number of characters
    of a text column, 0 without values. Cells are counted by value first, so a
    heavy value costs one row per task.
    """
    names = {text: [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) == text] for text in (True, False)}
    counts = unpivot_columns(df, df.columns, "string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    size = F.when(F.col("column_name").isin(names[True]), F.char_length("value")).otherwise(F.col("value").try_cast("double"))
    found = counts.groupBy("column_name").agg(
        F.sum("_n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"), F.coalesce(F.sum(F.col("_n") * size), F.lit(0.0)).alias("control_total"))
    none = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string").join(found, "column_name", "left")
    return none.fillna(0).select("column_name", "rows", "missing", "distinct_values", "control_total")


@dataclass(frozen=True)
class TextSource:
    """A folder of delimited text: where it lies, its fields, and which of them to load (all by default)."""

    path: str
    schema: str
    sep: str = "\t"
    header: bool = False
    keep: tuple[str, ...] = ()


def load_text_files(spark: SparkSession, sources: Mapping[str, TextSource], dst: str) -> DataFrame:
    """Load text files into typed tables and report control totals for every column (``source``, ``column_name``...).

    Each source becomes the Parquet table ``<dst>/<name>.parquet``. Lines that do
    not parse are written to ``<dst>/rejected/<name>`` with the reason.
    """
    reports = []
    for name, source in sources.items():
        # Only line feeds end a line.
        lines = spark.read.option("lineSep", "\n").text(source.path)
        good, bad = parse_lines(lines, source.schema, source.sep, source.header)
        bad.write.parquet(f"{dst}/rejected/{name}")
        table = write_table(good.select(*source.keep) if source.keep else good, table_path(dst, name))
        reports.append(control_totals(table).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionAll, reports)
