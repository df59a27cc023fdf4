"""Parquet tables by name inside a data folder, and plain writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a Parquet table; filters and column selection reach the scan."""
    return spark.read.parquet(table_path(root, name))


def with_row_id(df: DataFrame, name: str = "_row") -> DataFrame:
    """Number each row of a Parquet table just read by its file and its place there.

    Repeated rows get different numbers. A number doesn't depend on how the scan
    is cut into tasks, nor on the folder that the table lies in.
    """
    return df.withColumn(name, F.xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.row_index"))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small local list or pandas frame as a table with a declared schema."""
    return spark.createDataFrame(rows, schema=schema)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False,
                    header: bool = False, order_by: list | None = None) -> None:
    """Write text part files; ``single_file`` gathers the rows into one file.

    A single file is produced by one writer task, so use it only for outputs
    whose size is bounded (reports, small result tables). With ``order_by``
    the rows are globally sorted (range partitioned, so part files are in
    order too).
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", header).option("sep", sep).csv(path)
