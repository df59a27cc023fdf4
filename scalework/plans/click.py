"""Click-prediction jobs over the ad-display log (``click_train``, ``click_test``).

Every job starts from the typed log: ``label`` int, ``i1..i13`` bigint and
``c1..c26`` text, with '' read as NULL and lines that fail validation left
out. Jobs that must keep results write them under a fresh folder inside the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scalework.functions.maths import hex_to_long
from scalework.operators import features as feat
from scalework.operators import profile as prof
from scalework.functions.vectors import vector_item
from scalework.operators.forest import pack_rows
from scalework.operators.logistic import fit_value_weights, number_range
from scalework.operators.ranking import frequency_rank, with_position
from scalework.operators.sampling import random_split
from scalework.operators.tables import complete_cases, fill_constant
from scalework.operators.trees import assemble, click_probability, estimator, fit_model, save_model, spread, sweep
from scalework.operators.metrics import score_report
from scalework.session import job_dir, run_dir
from scalework.sources.click import CAT_COLS, FEATURE_COLS, INT_COLS, ingest_click_log, read_click_log, type_click_log
from scalework.sources.tables import read_table, table_path, with_row_id, write_table
from scalework.streaming.ingest import IngestFolders, ingest_incrementally, read_ingested

SPLIT_SEED = 2019
MODEL_SEED = 7
METRIC_COLUMNS = ["log_loss", "auroc", "auprc", "accuracy", "precision", "recall", "f1"]


def typed_log(spark: SparkSession, root: str) -> DataFrame:
    """The typed, validated click log."""
    return read_click_log(spark, root, "click_train")


# -- ingestion ---------------------------------------------------------------

def click_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate and type the raw log, write it and its quarantine, read it back by path."""
    dst = run_dir(spark, "click_ingest")
    typed, _ = ingest_click_log(read_table(spark, root, "click_train"), dst)
    return typed


def click_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Empty ('' or NULL) fields of each raw column, before any casting."""
    raw = read_table(spark, root, "click_train")
    return prof.missing_counts(raw, ["label"] + FEATURE_COLS)


# -- profiling ---------------------------------------------------------------

def click_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of each label: the click rate."""
    return prof.label_distribution(typed_log(spark, root), "label")


def click_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, missing share, exact distinct values and numeric summary per feature."""
    return prof.profile(typed_log(spark, root), INT_COLS, CAT_COLS)


def click_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """One-pass sketched profile: HLL distinct counts and approximate medians."""
    return prof.profile_approx(typed_log(spark, root), INT_COLS, CAT_COLS)


def click_prune_columns(spark: SparkSession, root: str) -> DataFrame:
    """Keep a feature unless over half missing or above a million distinct values."""
    return prof.prune_columns(click_profile(spark, root))


def click_stats_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Mean and exact median of each integer feature for clicked and unclicked rows."""
    return prof.stats_by_label(typed_log(spark, root), INT_COLS, "label")


def click_top_values(spark: SparkSession, root: str) -> DataFrame:
    """Five most frequent present values of every feature, with their share of rows."""
    return prof.top_values(typed_log(spark, root), INT_COLS, CAT_COLS, k=5)


def click_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of every integer feature."""
    return prof.histogram(typed_log(spark, root), INT_COLS, bins=10)


def numeric_reading(df: DataFrame) -> DataFrame:
    """label and i values as numbers, c values read as unsigned hex, missing as 0."""
    cols = [F.coalesce(F.col("label").cast("double"), F.lit(0.0)).alias("label")]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in INT_COLS]
    cols += [F.coalesce(hex_to_long(c), F.lit(0.0)).alias(c) for c in CAT_COLS]
    return df.select(*cols)


def click_correlation_matrix(spark: SparkSession, root: str, known: prof.JointMoments | None = None) -> DataFrame:
    """Pearson r of all 780 column pairs, categories read as hexadecimal numbers."""
    return prof.correlation_matrix(numeric_reading(typed_log(spark, root)), ["label"] + FEATURE_COLS, known)


def click_correlated_pairs(spark: SparkSession, root: str, known: prof.JointMoments | None = None) -> DataFrame:
    """Column pairs whose signed correlation is above 0.5."""
    return prof.correlated_pairs(click_correlation_matrix(spark, root, known), 0.5)


def click_pair_trends(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line (col_b on col_a) for each strongly correlated pair.

    The pairs and their lines come from the same moments, so the log is read once.
    """
    numbers = numeric_reading(typed_log(spark, root))
    moments = prof.joint_moments(numbers, ["label"] + FEATURE_COLS)
    pairs = [(r["col_a"], r["col_b"]) for r in click_correlated_pairs(spark, root, moments).collect()]
    return prof.pair_trends(numbers, pairs, moments)


def click_information_gain(spark: SparkSession, root: str) -> DataFrame:
    """Label entropy and the information gain of each category column."""
    return prof.information_gain(typed_log(spark, root), CAT_COLS, "label")


def click_with_group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Every typed row plus the mean label of the rows sharing its c3 value."""
    return prof.with_group_mean(typed_log(spark, root), "label", "c3", "c3_mean_label")


def click_frequency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each present category value by count, ties sharing their average rank."""
    counts = feat.category_counts(typed_log(spark, root), CAT_COLS).where(F.col("value").isNotNull())
    return frequency_rank(counts).select("column_name", "value", "rows", "rank")


# -- row-level preparation ---------------------------------------------------

def click_complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows without any missing field."""
    return complete_cases(typed_log(spark, root))


def click_fill_zero(spark: SparkSession, root: str) -> DataFrame:
    """Missing integer features set to 0; categories untouched."""
    return fill_constant(typed_log(spark, root), INT_COLS, 0)


def numbered_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Typed rows tagged 'train' (about 80%) or 'valid', repeatably for ``seed``, with their numbers as ``_row``."""
    rows = type_click_log(with_row_id(read_table(spark, root, "click_train")), keep=["_row"])
    return random_split(rows, [0.8, 0.2], seed, ["train", "valid"], name="split", row_id="_row")


def split_log(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Typed rows tagged 'train' (about 80%) or 'valid', repeatably for ``seed``."""
    return numbered_split(spark, root, seed).drop("_row")


def click_train_valid_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 split written as two tables; returns both parts read back."""
    dst = run_dir(spark, "click_train_valid_split")
    split = split_log(spark, root)
    split.write.partitionBy("split").parquet(dst)
    return spark.read.parquet(dst).select(*(["label"] + FEATURE_COLS), "split")


# -- fitted features ---------------------------------------------------------

def click_impute_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of present values per integer feature, stored for reuse."""
    fitted = feat.fit_imputer(typed_log(spark, root), INT_COLS)
    return write_table(fitted, f"{run_dir(spark, 'click_impute_means')}/imputer")


def click_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of each integer feature after mean imputation."""
    fitted = feat.fit_scaler(typed_log(spark, root), INT_COLS, ddof=1, impute=True)
    return write_table(fitted, f"{run_dir(spark, 'click_scaler')}/scaler")


def click_frequency_index(spark: SparkSession, root: str) -> DataFrame:
    """Index of every category value by descending count, past 100 capped to 999."""
    fitted = feat.fit_frequency_index(typed_log(spark, root), CAT_COLS, max_index=100)
    return write_table(fitted, f"{run_dir(spark, 'click_frequency_index')}/index")


def click_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Mean click rate of each capped category bucket, stored for reuse."""
    _, fitted = feat.fit_target_encoder(typed_log(spark, root), CAT_COLS, "label", max_index=100)
    return write_table(fitted, f"{run_dir(spark, 'click_target_encoding')}/encoding")


def click_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Fit the chain on the labelled log, store it, and write click_test's features."""
    dst = run_dir(spark, "click_feature_table")
    model = feat.fit_features(typed_log(spark, root), INT_COLS, CAT_COLS, "label")
    model.save(f"{dst}/model")
    test = read_click_log(spark, root, "click_test")
    return write_table(model.transform(test), f"{dst}/features")


# -- models ------------------------------------------------------------------

def stored_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` written to a fresh folder and read back.

    Fitting reads its rows several times. Stored by column they are quick to read,
    a pass over few columns reads no others, and no executor memory is taken from
    the fitting itself.
    """
    return write_table(rows, run_dir(spark, "click_rows"))


def prepared_split(spark: SparkSession, root: str, integer_only: bool = False):
    """(train, valid, model, split) from the 80/20 split; features fitted on train only.

    With all columns these are stored tables. The integers alone are small: then
    ``split`` is the persisted typed split, and callers unpersist it when done.
    """
    split = split_log(spark, root)
    parts = ("train", "valid")
    if integer_only:
        split = fill_constant(split.select("label", *INT_COLS, "split"), INT_COLS, 0).persist()
        numbers = split.select("split", "label", *[F.col(c).cast("double") for c in INT_COLS])
        train, valid = (spread(assemble(numbers.where(F.col("split") == part), INT_COLS)) for part in parts)
        return train, valid, None, split
    split = stored_rows(spark, spread(split))
    model = feat.fit_features(split.where(F.col("split") == "train"), INT_COLS, CAT_COLS, "label")
    rows = stored_rows(spark, model.vectors(split, keep=["split", "label"]))
    train, valid = (rows.where(F.col("split") == part).select(F.col("label").cast("double"), "features") for part in parts)
    return train, valid, model, split


def _metrics_row(spark: SparkSession, model_name: str, metrics: dict, cols=METRIC_COLUMNS) -> DataFrame:
    schema = T.StructType([T.StructField("model", T.StringType())] +
                          [T.StructField(c, T.DoubleType()) for c in cols])
    return spark.createDataFrame([(model_name, *[None if metrics[c] is None else float(metrics[c]) for c in cols])], schema)


def _train_eval(spark: SparkSession, root: str, kind: str, name: str, job: str, **params) -> DataFrame:
    dst = run_dir(spark, job)
    train, valid, chain, _ = prepared_split(spark, root)
    model = fit_model(kind, train, seed=MODEL_SEED, **params)
    save_model(model, f"{dst}/model")
    chain.save(f"{dst}/features")
    pred = click_probability(model, valid)
    if kind == "tree":
        pred = write_table(pred, f"{dst}/validation_predictions")
    return _metrics_row(spark, name, score_report(pred, "label", "p"))


def click_tree_train_eval(spark: SparkSession, root: str) -> DataFrame:
    """Depth-8 Gini decision tree, validation metrics."""
    return _train_eval(spark, root, "tree", "tree", "click_tree_train_eval", max_depth=8)


def click_forest_train_eval(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 50 depth-8 Gini trees, validation metrics."""
    return _train_eval(spark, root, "forest", "forest", "click_forest_train_eval", max_depth=8, num_trees=50)


def click_boosted_train_eval(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees: 20 rounds, depth 8, step 0.1; validation metrics."""
    return _train_eval(spark, root, "boosted", "boosted", "click_boosted_train_eval",
                       max_depth=8, max_iter=20, step_size=0.1)


def click_logistic_train_eval(spark: SparkSession, root: str) -> DataFrame:
    """Logistic model with a weight for every category value, rare ones included; validation metrics.

    The model and the validation predictions are written.
    """
    dst = run_dir(spark, "click_logistic_train_eval")
    log = numbered_split(spark, root)
    values = log.select("_row", "label", "split", *[number_range(c).alias(c) for c in INT_COLS], *CAT_COLS)
    model, scored = fit_value_weights(values, FEATURE_COLS, F.col("split") == "train", "_row")
    model.save(f"{dst}/model")
    predictions = write_table(scored.select("label", "p"), f"{dst}/validation_predictions")
    return _metrics_row(spark, "logistic", score_report(predictions, "label", "p"))


def click_forest_integer_features(spark: SparkSession, root: str) -> DataFrame:
    """Random forest on the integer features only (missing as 0)."""
    dst = run_dir(spark, "click_forest_integer_features")
    train, valid, _, split = prepared_split(spark, root, integer_only=True)
    train = train.cache()
    try:
        model = fit_model("forest", train, max_depth=8, num_trees=50, seed=MODEL_SEED)
        save_model(model, f"{dst}/model")
        metrics = score_report(click_probability(model, valid), "label", "p")
    finally:
        train.unpersist()
        split.unpersist()
    return _metrics_row(spark, "forest_int", metrics, ["log_loss", "auroc", "auprc", "accuracy"])


def click_boosted_integer_features(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds, depth 8, step 0.1) on the integer features only (missing as 0)."""
    dst = run_dir(spark, "click_boosted_integer_features")
    train, valid, _, split = prepared_split(spark, root, integer_only=True)
    train = train.cache()
    try:
        model = estimator("boosted", max_depth=8, max_iter=20, step_size=0.1, seed=MODEL_SEED).fit(train)
        model.write().save(f"{dst}/model")
        metrics = score_report(click_probability(model, valid), "label", "p")
    finally:
        train.unpersist()
        split.unpersist()
    return _metrics_row(spark, "boosted_int", metrics, ["log_loss", "auroc", "auprc", "accuracy"])


def _sweep_table(spark: SparkSession, kind: str, name: str, rows: list[dict]) -> DataFrame:
    schema = T.StructType([T.StructField("setting", T.IntegerType()), T.StructField("model", T.StringType())] +
                          [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS + ["seconds"]])
    data = [(r["setting"], name, *[None if r[c] is None else float(r[c]) for c in METRIC_COLUMNS + ["seconds"]])
            for r in rows]
    return spark.createDataFrame(data, schema)


def click_tree_depth_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Trees of depth 1 to 15 on one cached split: metrics and seconds per depth."""
    train, valid, _, _ = prepared_split(spark, root)
    train, valid = train.cache(), valid.cache()
    try:
        grid = [{"max_depth": d, "seed": MODEL_SEED} for d in range(1, 16)]
        rows = sweep("tree", grid, train, valid, "max_depth")
    finally:
        train.unpersist()
        valid.unpersist()
    return _sweep_table(spark, "tree", "tree", rows)


def click_forest_size_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Depth-8 forests of 25 to 300 trees on one cached split."""
    train, valid, _, _ = prepared_split(spark, root)
    train, valid = pack_rows(train), valid.cache()
    try:
        grid = [{"max_depth": 8, "num_trees": n, "seed": MODEL_SEED} for n in (25, 50, 100, 200, 300)]
        rows = sweep("forest", grid, train, valid, "num_trees")
    finally:
        train.unpersist()
        valid.unpersist()
    return _sweep_table(spark, "forest", "forest", rows)


def click_forest_size_sweep_integer(spark: SparkSession, root: str) -> DataFrame:
    """Depth-8 forests of 25 to 300 trees on the integer features only (missing as 0), one cached split."""
    train, valid, _, split = prepared_split(spark, root, integer_only=True)
    train, valid = pack_rows(train), valid.cache()
    try:
        grid = [{"max_depth": 8, "num_trees": n, "seed": MODEL_SEED} for n in (25, 50, 100, 200, 300)]
        rows = sweep("forest", grid, train, valid, "num_trees")
    finally:
        train.unpersist()
        valid.unpersist()
        split.unpersist()
    return _sweep_table(spark, "forest", "forest_int", rows)


def click_predict_export(spark: SparkSession, root: str) -> DataFrame:
    """Tree fitted on the whole log scores click_test; one headed CSV of Id, Predicted.

    Ids are 60,000,000 plus the row's 0-based position when click_test is
    ordered by all its fields; identical rows get identical predictions, so
    the order among them does not matter. Positions come from a
    distributed sort, and only the final file is written by one task.
    """
    dst = run_dir(spark, "click_predict_export")
    train_rows = stored_rows(spark, spread(typed_log(spark, root)))
    chain = feat.fit_features(train_rows, INT_COLS, CAT_COLS, "label")
    train = stored_rows(spark, chain.vectors(train_rows, keep=["label"]))
    model = estimator("tree", max_depth=8, seed=MODEL_SEED).fit(train)
    model.write().save(f"{dst}/model")
    chain.save(f"{dst}/features")
    test = read_click_log(spark, root, "click_test")
    ordered = with_position(test, [F.col(c).asc_nulls_first() for c in FEATURE_COLS], position="_pos")
    pred = model.transform(chain.vectors(ordered, keep=["_pos"])).select(
        (F.lit(60_000_000) + F.col("_pos") - 1).cast("bigint").alias("Id"),
        vector_item("probability", 1).alias("Predicted"),
    )
    out = f"{dst}/predictions_csv"
    pred.orderBy("Id").coalesce(1).write.option("header", True).csv(out)
    return spark.read.option("header", True).schema("Id bigint, Predicted double").csv(out)


def click_rate_score_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The c6 click rate used as a score: log loss and exact ROC / PR areas."""
    scored = prof.with_group_mean(typed_log(spark, root).select("label", "c6"), "label", "c6", "p")
    report = score_report(scored, "label", "p")
    return spark.createDataFrame([(report["log_loss"], report["auroc"], report["auprc"])], "log_loss double, auroc double, auprc double")


def click_log_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature of the unlabelled log is from the labelled one, before a model of one scores the other."""
    drift = prof.distribution_drift(typed_log(spark, root), read_click_log(spark, root, "click_test"), INT_COLS, CAT_COLS)
    return drift.select("column_name", F.col("old_missing").alias("train_missing"), F.col("new_missing").alias("test_missing"), "unseen", "distance")


def click_ingest_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw log into the typed table and quarantine; a rerun resumes.

    The stream watches ``click_train.parquet*`` in the data folder: the
    table itself, or its part files when it is a folder, and any part that
    lands beside it later. The output and checkpoint folders are named
    after the input, so a restarted job continues from its committed
    micro-batches instead of starting over.
    """
    source = table_path(root, "click_train")
    folders = IngestFolders.under(job_dir(spark, "click_ingest_incremental", source))
    ingest_incrementally(spark, source + "*", folders)
    typed, _ = read_ingested(spark, folders)
    return typed
