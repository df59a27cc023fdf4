"""Rows of a very frequent value are shared by many tasks; the rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from scalework.operators.profile import with_group_mean


def test_group_means_with_a_frequent_value_and_missing_ones(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    value = F.when(F.col("id") % 10 < 6, "often").when(F.col("id") % 10 == 6, None).otherwise(F.concat(F.lit("v"), F.col("id") % 97))
    rows = spark.range(20_000).select("id", value.alias("k"), (F.col("id") % 3).alias("y"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = with_group_mean(rows, "y", "k", "mean", frequent_rows=5_000).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(out["id"]) == list(range(20_000))
    assert out["task"].value_counts().max() < 6_000
    wanted = out.groupby("k", dropna=False)["y"].transform("mean")
    assert (out["mean"] - wanted).abs().max() < 1e-12
