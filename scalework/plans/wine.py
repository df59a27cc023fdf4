"""Wine-quality jobs: loading, descriptive statistics and linear regression.

The wine table is ``wine_red`` (color = 1) and ``wine_white`` (color = 0)
with every row kept. Regression rows have no NULL among the 11 measures,
color and quality; the 12 features (measures, then color) are standardised
with their mean and population deviation over those rows, and x carries a
leading 1 for the bias.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scalework.operators import features as feat
from scalework.operators import linear as lin
from scalework.operators import profile as prof
from scalework.operators.ranking import rank_statistics
from scalework.operators.sampling import assign_folds, random_split
from scalework.operators.tables import complete_cases, union_tagged, unpivot_columns
from scalework.session import run_dir
from scalework.sources.tables import table_path, with_row_id, write_table

MEASURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
FEATURES = MEASURES + ["color"]
TARGET = "quality"
WINE_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in MEASURES + [TARGET]])
STEPS = 50
LEARNING_RATE = 0.1
LAMBDA = 0.05
CV_FOLDS = 5
CV_STEPS = 5
SEED = 2018


def wine_table(spark: SparkSession, root: str, numbered: bool = False) -> DataFrame:
    """Red and white rows with a color tag, read with a declared schema; ``numbered`` rows have an id in ``_row``."""
    read = lambda name: spark.read.schema(WINE_SCHEMA).parquet(table_path(root, name))
    tables = {1.0: read("wine_red"), 0.0: read("wine_white")}
    return union_tagged({tag: with_row_id(table) if numbered else table for tag, table in tables.items()}, "color")


def regression_rows(spark: SparkSession, root: str, numbered: bool = False) -> DataFrame:
    return complete_cases(wine_table(spark, root, numbered), FEATURES + [TARGET])


def wine_load(spark: SparkSession, root: str) -> DataFrame:
    """The combined, colour-tagged table written as Parquet and read back."""
    return write_table(wine_table(spark, root), f"{run_dir(spark, 'wine_load')}/wine")


def wine_moments(spark: SparkSession, root: str) -> DataFrame:
    """present, mean and population variance of the 11 measures, quality and color."""
    return prof.moments(wine_table(spark, root), MEASURES + [TARGET, "color"])


def wine_rank_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Exact 2nd and 4th smallest value of every measure and of quality."""
    long = unpivot_columns(wine_table(spark, root), MEASURES + [TARGET], "double")
    return rank_statistics(long, [2, 4]).select("column_name", F.col("k").cast("int"), "value")


def wine_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of the 78 pairs of measures, quality and color over complete rows."""
    corr = prof.correlation_matrix(regression_rows(spark, root), MEASURES + [TARGET, "color"])
    return corr.select("col_a", "col_b", "r")


def wine_box_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of alcohol per quality score."""
    box = prof.box_stats(wine_table(spark, root), "alcohol", TARGET)
    return box.select(TARGET, "rows", "q1", "median", "q3", "iqr", "low", "high", "outliers")


def _standardized(spark: SparkSession, root: str):
    rows = regression_rows(spark, root)
    std = lin.fit_standardizer(rows, FEATURES, ddof=0)
    return rows, std


def wine_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each feature over regression rows; stored."""
    _, std = _standardized(spark, root)
    table = spark.createDataFrame([(c, std.mean[c], std.std[c]) for c in FEATURES],
                                  "column_name string, mean double, stddev double")
    return write_table(table, f"{run_dir(spark, 'wine_standardize')}/standardizer")


def wine_scaled_variants(spark: SparkSession, root: str) -> DataFrame:
    """Centre and deviation of each feature under the three scaling variants, side by side.

    ``population``: mean and population deviation; ``sample``: mean and
    sample deviation; ``sample_uncentred``: no centring (centre 0) and the
    sample deviation. Each variant is one aggregate over the regression rows.
    """
    rows = regression_rows(spark, root)
    variants = {
        "population": feat.fit_scaler(rows, FEATURES, ddof=0, impute=False),
        "sample": feat.fit_scaler(rows, FEATURES, ddof=1, impute=False),
        "sample_uncentred": feat.fit_scaler(rows, FEATURES, ddof=1, impute=False, center=False),
    }
    return union_tagged(variants, "variant", "string").select("variant", "column_name", "mean", "stddev")


def _fit_moments(spark: SparkSession, root: str):
    rows, std = _standardized(spark, root)
    return lin.moments(rows, std.columns(), F.col(TARGET)), rows, std


def wine_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Mean quality and its mean squared error (the population variance)."""
    m, _, _ = _fit_moments(spark, root)
    w = lin.baseline_weights(m)
    return spark.createDataFrame([(int(m.n), float(w[0]), m.mse(w))], "rows bigint, bias double, mse double")


def wine_gradient_step(spark: SparkSession, root: str) -> DataFrame:
    """One full-batch step from the baseline, one row per term, with the loss after it."""
    m, _, _ = _fit_moments(spark, root)
    hist = lin.descend(m, lin.baseline_weights(m), 1, LEARNING_RATE)
    w, mse = hist[0]["weights"], hist[0]["mse"]
    terms = ["bias"] + FEATURES
    return spark.createDataFrame([(t, float(v), mse) for t, v in zip(terms, w)],
                                 "term string, weight double, mse_after double")


def _history(spark: SparkSession, root: str, penalty: str | None, job: str) -> DataFrame:
    m, _, std = _fit_moments(spark, root)
    hist = lin.descend(m, lin.baseline_weights(m), STEPS, LEARNING_RATE, penalty=penalty, lam=LAMBDA)
    table = spark.createDataFrame([(h["step"], [float(v) for v in h["weights"]], h["mse"]) for h in hist],
                                  "step int, weights array<double>, mse double")
    dst = run_dir(spark, job)
    final = hist[-1]["weights"]
    spark.createDataFrame([(t, float(v)) for t, v in zip(["bias"] + FEATURES, final)],
                          "term string, weight double").write.parquet(f"{dst}/model")
    return write_table(table, f"{dst}/history")


def wine_gd_history(spark: SparkSession, root: str) -> DataFrame:
    """Weights and loss after each of 50 plain gradient steps; model and history stored."""
    return _history(spark, root, None, "wine_gd_history")


def wine_ridge_history(spark: SparkSession, root: str) -> DataFrame:
    """As the plain history with a ridge penalty of 0.05 (loss recorded without it)."""
    return _history(spark, root, "ridge", "wine_ridge_history")


def wine_lasso_history(spark: SparkSession, root: str) -> DataFrame:
    """As the plain history with a lasso subgradient of 0.05 (loss recorded without it)."""
    return _history(spark, root, "lasso", "wine_lasso_history")


def wine_residual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures and mean of the 50-step model's residuals, per colour."""
    m, rows, std = _fit_moments(spark, root)
    w = lin.descend(m, lin.baseline_weights(m), STEPS, LEARNING_RATE)[-1]["weights"]
    res = rows.select("color", lin.residuals(rows, std.columns(), F.col(TARGET), w))
    box = prof.box_stats(res, "residual", "color")
    means = res.groupBy("color").agg(F.avg("residual").alias("mean"))
    return box.join(means, "color").select("color", "rows", "mean", "q1", "median", "q3", "iqr", "low", "high",
                                           "outliers")


def _cv_setup(spark: SparkSession, root: str):
    _, std = _standardized(spark, root)
    folded = assign_folds(regression_rows(spark, root, numbered=True), CV_FOLDS, SEED, row_id="_row")
    per_fold = lin.fold_moments(folded, std.columns(), F.col(TARGET), "fold")
    total = None
    for fm in per_fold.values():
        total = fm if total is None else lin.Moments(total.n + fm.n, total.xtx + fm.xtx, total.xty + fm.xty,
                                                     total.yty + fm.yty)
    return per_fold, total


def cv_histories(per_fold: dict, total, steps: int = CV_STEPS) -> list[tuple]:
    """(fold, step, weights, train_mse, test_mse) for every fold's model, step 0 included.

    Each fold's model trains on the other folds' moments (totals minus its
    own) and is tested on its own fold; the step uses mean(e x) without the
    factor 2, so it is half as long as that of the plain fit.
    """
    out = []
    for k in sorted(per_fold):
        test = per_fold[k]
        train = total - test
        w = lin.baseline_weights(train)
        out.append((int(k), 0, [float(v) for v in w], train.mse(w), test.mse(w)))
        for h in lin.descend(train, w, steps, LEARNING_RATE, scale=1.0, test=test):
            out.append((int(k), h["step"], [float(v) for v in h["weights"]], h["mse"], h["test_mse"]))
    return out


def wine_cv_history(spark: SparkSession, root: str) -> DataFrame:
    """Every fold's weights and train/test loss per step, from one grouped pass."""
    per_fold, total = _cv_setup(spark, root)
    return spark.createDataFrame(cv_histories(per_fold, total),
                                 "fold int, step int, weights array<double>, train_mse double, test_mse double")


def wine_cv_loss(spark: SparkSession, root: str) -> DataFrame:
    """Loss of each fold's final model on its own fold (test) and on the rest (train).

    The pooled row averages squared errors over all rows, each row scored by
    the model of its own fold.
    """
    per_fold, total = _cv_setup(spark, root)
    hist = cv_histories(per_fold, total)
    final = {k: np.array(w) for k, s, w, _, _ in hist if s == CV_STEPS}
    rows = []
    pooled_test = 0.0
    for k in sorted(per_fold):
        test, train = per_fold[k], total - per_fold[k]
        w = final[k]
        rows.append((str(k), int(test.n), train.mse(w), test.mse(w)))
        pooled_test += test.mse(w) * test.n
    rows.append(("pooled", int(total.n), None, pooled_test / total.n if total.n else None))
    return spark.createDataFrame(rows, "fold string, test_rows bigint, train_mse double, test_mse double")


def wine_compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Held-out MSE of baseline, plain, ridge and lasso models on one random 80/20 split.

    Standardisation is fitted on the training part only; both parts'
    moments come from one grouped pass.
    """
    rows = random_split(regression_rows(spark, root, numbered=True), [0.8, 0.2], SEED, ["train", "test"], name="part", row_id="_row")
    std = lin.fit_standardizer(rows.where(F.col("part") == "train"), FEATURES, ddof=0)
    parts = lin.fold_moments(rows, std.columns(), F.col(TARGET), "part")
    train, test = parts["train"], parts["test"]
    w0 = lin.baseline_weights(train)
    out = [("baseline", int(train.n), int(test.n), train.mse(w0), test.mse(w0))]
    for name, penalty in (("plain", None), ("ridge", "ridge"), ("lasso", "lasso")):
        w = lin.descend(train, w0, STEPS, LEARNING_RATE, penalty=penalty, lam=LAMBDA)[-1]["weights"]
        out.append((name, int(train.n), int(test.n), train.mse(w), test.mse(w)))
    return spark.createDataFrame(out, "model string, train_rows bigint, test_rows bigint, train_mse double, "
                                      "test_mse double")
