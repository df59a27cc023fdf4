"""Spam filtering jobs over the labelled ``emails`` table.

A document is one distinct ``doc_id`` (repeated ids are identical copies).
Its text is subject and body joined by a space, NULL parts skipped, and its
tokens are the runs of ASCII letters of the lower-cased text. Training
documents are the first 80% by id; the rest are test documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalework.functions.text import join_text, regex_tokens, space_tokens
from scalework.operators import bayes
from scalework.operators import metrics as met
from scalework.operators.ranking import partitioned_sort, top_k_per_group, with_position
from scalework.operators.sampling import fold_of, ordered_split
from scalework.operators.text import class_word_count, word_count
from scalework.session import job_dir, run_dir
from scalework.sources.tables import read_table, table_path, write_delimited, write_table
from scalework.streaming.counts import count_arrivals, read_counts

TRAIN_SHARE = 0.8
EMAIL_SCHEMA = "doc_id string, label int, subject string, body string"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct doc_id."""
    return read_table(spark, root, "emails").dropDuplicates(["doc_id"])


def email_documents(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated email corpus that every spam and email job starts from."""
    return documents(spark, root)


def doc_tokens() -> Column:
    """Lower-cased ASCII word runs of subject + ' ' + body."""
    return regex_tokens(join_text("subject", "body"))


def split_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with part = 'train' (first 80% by doc_id) or 'test'."""
    return ordered_split(documents(spark, root), "doc_id", TRAIN_SHARE, part="part")


def spam_ordered_split(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, label, part; both parts written as tables."""
    dst = run_dir(spark, "spam_ordered_split")
    split = split_documents(spark, root).select("doc_id", "label", "part")
    split.write.partitionBy("part").parquet(dst)
    return spark.read.parquet(dst).select("doc_id", "label", "part")


def spam_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count of every word; also written as one sorted tab-separated file."""
    counts = word_count(documents(spark, root), doc_tokens())
    write_delimited(counts, f"{run_dir(spark, 'spam_word_count')}/counts_tsv", sep="\t", single_file=True,
                    order_by=[F.col("count").desc(), F.col("word").asc()])
    return counts


def email_word_count_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Count of every word over the emails that have arrived; a rerun adds what arrived since.

    The stream watches ``emails.parquet*`` in the data folder: the table, and
    any part that lands beside it later.
    """
    source = table_path(root, "emails")
    state = job_dir(spark, "email_word_count_incremental", source)
    count_arrivals(spark.readStream.schema(EMAIL_SCHEMA).parquet(source + "*"), doc_tokens(), state)
    return read_counts(spark, state)


def spam_raw_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the bodies split on single spaces, exactly as written; written as text parts."""
    bodies = documents(spark, root).where(F.col("body").isNotNull())
    counts = word_count(bodies, space_tokens("body"), name="token")
    write_delimited(counts, f"{run_dir(spark, 'spam_raw_token_count')}/counts_tsv", sep="\t")
    return counts


def spam_corpus_counts(spark: SparkSession, root: str) -> DataFrame:
    """rows, documents, spam documents, tokens and vocabulary size."""
    raw = read_table(spark, root, "emails")
    docs = documents(spark, root)
    d = docs.agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("label") == 1).alias("spam_documents"),
                 F.sum(F.size(doc_tokens())).cast("bigint").alias("tokens")).first()
    vocab = docs.select(F.explode(doc_tokens()).alias("w")).distinct().count()
    return spark.createDataFrame(
        [(raw.count(), d["documents"], d["spam_documents"], d["tokens"] or 0, vocab)],
        "rows bigint, documents bigint, spam_documents bigint, tokens bigint, vocabulary bigint")


def spam_class_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """(word, label, count) with a zero row where a class never uses the word."""
    return class_word_count(documents(spark, root), doc_tokens(), "label")


def spam_class_sorted_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every word a class uses, numbered within its class by descending count (ties by word).

    Positions come from a distributed sort with per-partition offsets, so a
    class with millions of words is never numbered inside one task. The
    report is also written as tab-separated text partitioned by class, each
    part sorted by descending count: the secondary-sort layout.
    """
    counts = class_word_count(documents(spark, root), doc_tokens(), "label").where(F.col("count") > 0)
    ranked = with_position(counts, [F.col("label").asc(), F.col("count").desc(), F.col("word").asc()],
                           position="position", group=["label"])
    ranked = ranked.select("label", F.col("position").cast("int").alias("position"), "word", "count")
    dst = f"{run_dir(spark, 'spam_class_sorted_counts')}/by_class"
    (partitioned_sort(ranked, ["label"], [F.col("count").desc(), F.col("word").asc()])
     .select("word", "count", "label").write.partitionBy("label").option("sep", "\t").csv(dst))
    return ranked


def spam_top_words_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent words of each class, ties by word."""
    counts = class_word_count(documents(spark, root), doc_tokens(), "label").where(F.col("count") > 0)
    top = top_k_per_group(counts, ["label"], [F.col("count").desc(), F.col("word").asc()], 10)
    return top.select("label", F.col("position").cast("int"), "word", "count")


def _train_model(spark: SparkSession, root: str, smoothing: float, job: str):
    dst = run_dir(spark, job)
    split = split_documents(spark, root).cache()
    train = split.where(F.col("part") == "train")
    model = bayes.fit_naive_bayes(train, doc_tokens(), "label", smoothing=smoothing)
    model.save(f"{dst}/model")
    split.unpersist()
    return bayes.NaiveBayesModel.load(spark, f"{dst}/model"), dst


def spam_nb_train(spark: SparkSession, root: str) -> DataFrame:
    """Laplace-smoothed word table, stored with the priors and read back."""
    model, _ = _train_model(spark, root, 1.0, "spam_nb_train")
    return model.words.select("word", "label", "count", "prob")


def spam_nb_train_unsmoothed(spark: SparkSession, root: str) -> DataFrame:
    """Unsmoothed word table (zero counts included), stored with the priors."""
    model, _ = _train_model(spark, root, 0.0, "spam_nb_train_unsmoothed")
    return model.words.select("word", "label", "count", "prob")


def _classify(spark: SparkSession, root: str, smoothing: float, job: str) -> DataFrame:
    model, dst = _train_model(spark, root, smoothing, job)
    test = split_documents(spark, root).where(F.col("part") == "test")
    scored = bayes.predict(model, test, doc_tokens(), "doc_id", "label")
    return write_table(scored, f"{dst}/predictions")


def spam_nb_classify(spark: SparkSession, root: str) -> DataFrame:
    """Scores and prediction of each test document under the smoothed model."""
    return _classify(spark, root, 1.0, "spam_nb_classify")


def spam_nb_classify_unsmoothed(spark: SparkSession, root: str) -> DataFrame:
    """Scores under the unsmoothed model: an unseen class-word pair gives minus infinity."""
    return _classify(spark, root, 0.0, "spam_nb_classify_unsmoothed")


def spam_nb_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test documents by actual and predicted class, all four cells."""
    return met.confusion_matrix(spam_nb_classify(spark, root), "label", "prediction")


def spam_nb_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """tp, tn, fp, fn, accuracy, precision, recall, F1; also written as a text report."""
    report = met.binary_metrics(spam_nb_classify(spark, root), "label", "prediction")
    row = report.first()
    lines = [f"{k}\t{row[k]}" for k in report.columns]
    dst = f"{run_dir(spark, 'spam_nb_evaluate')}/report"
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(dst)
    return report


def spam_nb_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class, micro and weighted precision, recall, F1 and false-positive rate."""
    return met.class_report(spam_nb_classify(spark, root), "label", "prediction")


def spam_nb_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Ten most indicative words per class under the smoothed model."""
    model, _ = _train_model(spark, root, 1.0, "spam_nb_top_words")
    return bayes.top_words(model, 10, "label")


def spam_nb_cross_validate(spark: SparkSession, root: str, folds: int = 5, seed: int = 0) -> DataFrame:
    """Every email scored by a smoothed model of the other folds; metrics per fold and over all are written beside the scores."""
    dst = run_dir(spark, "spam_nb_cross_validate")
    docs = documents(spark, root).withColumn("fold", fold_of("doc_id", folds, seed))
    scores = write_table(bayes.held_out_scores(docs, doc_tokens(), "fold"), f"{dst}/scores")
    overall = met.binary_metrics(scores).select(F.lit(None).cast("int").alias("fold"), "*")
    met.binary_metrics(scores, by=["fold"]).unionByName(overall).write.parquet(f"{dst}/metrics")
    return scores.select("doc_id", "label", "fold", "score_0", "score_1", "prediction")


def spam_nb_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every month's emails scored by a smoothed model of all earlier months.

    The month is read from the message id. Messages without a valid date there
    are written aside, as are metrics per month.
    """
    dst = run_dir(spark, "spam_nb_backtest")
    date = F.get(F.split("doc_id", "[.]"), 1)
    valid = F.coalesce(date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & date.try_cast("date").isNotNull(), F.lit(False))
    docs = documents(spark, root).withColumn("month", F.when(valid, F.substring(date, 1, 7)))
    docs.where("month is null").drop("month").write.parquet(f"{dst}/undated")
    scores = write_table(bayes.held_out_scores(docs.where("month is not null"), doc_tokens(), "month", earlier=True), f"{dst}/scores")
    met.binary_metrics(scores, by=["month"]).write.parquet(f"{dst}/metrics")
    return scores.select("doc_id", "month", "label", "trained_on", "score_0", "score_1", "prediction")
