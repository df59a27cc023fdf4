"""Shared-storage helpers: where jobs put checkpoints, state and outputs.

On a cluster every executor must see the same folder, so the library never
picks a machine-local path itself. It reads the folder named by the
``spark.checkpoint.dir`` setting (or the SparkContext checkpoint folder) and
refuses to guess one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for; none of them changes a result.
# Adaptive execution re-plans joins and shuffle partition counts from the
# sizes it measures and splits skewed join partitions. The method-size limit
# makes Spark give up whole-stage code generation for a stage whose fused
# method would be too large for the JVM's JIT (8000 bytes of bytecode):
# the wide feature projections of the click jobs otherwise run as
# uncompiled bytecode, several times slower.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def compile_wide_rows(spark: SparkSession) -> None:
    """Hold generated methods to the size that the JVM compiles, unless the session names its own limit.

    Rows of forty columns otherwise run as bytecode that is never compiled, at a
    small fraction of the speed. The setting changes no result.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, RECOMMENDED_SETTINGS[limit])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session, without a trailing slash.

    ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder) comes
    first. Without either, an error asks for the setting.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not base and sc_dir:
        base = sc_dir
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/scalework/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job that goes on where it stopped, one for each ``source``: the same in every run."""
    return f"{shared_dir(spark)}/scalework/{job}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one,
    and it also freezes nondeterministic steps such as range sampling.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
