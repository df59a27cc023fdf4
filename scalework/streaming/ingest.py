"""Incremental, restartable ingestion of the click log with Structured Streaming.

New files under the source path are picked up as they arrive. Typed rows
and quarantined lines go to two Parquet file sinks, each with its own
checkpoint: the sinks commit every micro-batch through their metadata log,
so a job stopped at any point and started again with the same folders
resumes after the last committed batch, and no line is lost or written
twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalework.sources.click import FEATURE_COLS, RAW_COLS, quarantine, type_click_log


@dataclass
class IngestFolders:
    typed: str
    rejects: str
    checkpoints: str

    @classmethod
    def under(cls, base: str) -> IngestFolders:
        return cls(f"{base}/typed", f"{base}/quarantine", f"{base}/_checkpoints")


def raw_schema(labelled: bool = True) -> str:
    cols = RAW_COLS if labelled else FEATURE_COLS
    return ", ".join(f"{c} string" for c in cols)


def ingest_incrementally(spark: SparkSession, source: str, folders: IngestFolders,
                         files_per_batch: int | None = None, labelled: bool = True) -> None:
    """Process every file now available under ``source`` in micro-batches, then stop.

    ``files_per_batch`` bounds each micro-batch. Files that arrive later are
    taken by the next start, which continues from the committed offsets.
    """
    reader = spark.readStream.schema(raw_schema(labelled))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source)
    queries = [
        type_click_log(raw).writeStream.format("parquet").option("path", folders.typed)
        .option("checkpointLocation", f"{folders.checkpoints}/typed").trigger(availableNow=True).start(),
        quarantine(raw).writeStream.format("parquet").option("path", folders.rejects)
        .option("checkpointLocation", f"{folders.checkpoints}/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def read_ingested(spark: SparkSession, folders: IngestFolders) -> tuple[DataFrame, DataFrame]:
    """The typed table and the quarantine committed so far (batch reads of the sinks)."""
    typed_schema = ("label int, " + ", ".join(f"{c} bigint" for c in FEATURE_COLS[:13]) + ", "
                    + ", ".join(f"{c} string" for c in FEATURE_COLS[13:]))
    typed = spark.read.schema(typed_schema).parquet(folders.typed)
    rejects = spark.read.parquet(folders.rejects) if _has_files(spark, folders.rejects) else \
        spark.createDataFrame([], raw_schema(True) + ", reason string")
    return typed.select(*[F.col(c) for c in ["label"] + FEATURE_COLS]), rejects


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
