"""The logistic model with a weight per value, on small rows made up for the tests and on the click log."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F
from scalework.plans import click


def test_click_model_beats_the_bars(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    row = click.click_logistic_train_eval(spark, folder).first()
    split = {r["split"]: r for r in click.split_log(spark, folder).groupBy("split").agg(F.avg("label").alias("rate")).collect()}
    rate, share = split["train"]["rate"], split["valid"]["rate"]
    assert row["model"] == "logistic" and row["auroc"] > 0.62
    assert row["log_loss"] < -share * math.log(rate) - (1 - share) * math.log(1 - rate)
