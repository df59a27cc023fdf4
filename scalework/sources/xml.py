"""XML records with an inferred nested schema (Spark's built-in XML source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_xml(spark: SparkSession, path: str, row_tag: str, sampling_ratio: float = 1.0) -> DataFrame:
    """One row per ``row_tag`` element; nested elements become structs and arrays.

    Attributes are prefixed with ``_``. Schema inference scans the files
    once (``sampling_ratio`` of the records); pass an explicit schema via
    ``spark.read.schema(...)`` for repeated production reads.
    """
    return (spark.read.option("rowTag", row_tag).option("samplingRatio", sampling_ratio)
            .option("attributePrefix", "_").xml(path))


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str) -> None:
    """Write rows as XML part files under ``path``."""
    df.write.option("rowTag", row_tag).option("rootTag", root_tag).option("attributePrefix", "_").xml(path)
