"""Prepared training rows keep every core busy, also when the stored table is one row group."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from scalework.plans.click import prepared_split


def test_training_rows_of_one_small_file_are_shared_by_all_cores(spark, data_root):
    train, valid, _, split = prepared_split(spark, os.path.join(data_root, "sf0.001"), integer_only=True)
    try:
        sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) >= spark.sparkContext.defaultParallelism
        assert max(sizes) <= 2 * min(sizes)
        assert sum(sizes) + valid.count() == split.count()
    finally:
        split.unpersist()


def test_preparing_rows_keeps_no_table_in_memory(spark, data_root):
    kept = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = kept()
    train, valid, _, _ = prepared_split(spark, os.path.join(data_root, "sf0.001"))
    assert train.count() > valid.count() > 0
    assert kept() <= before
    assert train.inputFiles() and set(train.inputFiles()) == set(valid.inputFiles())
