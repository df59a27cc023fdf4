"""Multinomial Naive Bayes over token tables.

The model is two tables: ``(word, label, count, prob)`` and
``(label, documents, prior)``. Training is grouped counting; scoring first
combines token occurrences per (document, word), joins the word table and
sums log probabilities per document, so a frequent word contributes one row
per document, never one per occurrence. Only the class totals (a few
numbers) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scalework.functions.maths import log_prob
from scalework.operators.ranking import top_k_per_group
from scalework.operators.text import class_word_count
from scalework.session import cut_lineage


@dataclass
class NaiveBayesModel:
    words: DataFrame   # word, label, count, prob
    priors: DataFrame  # label, documents, prior

    def save(self, path: str) -> None:
        self.words.write.mode("errorifexists").parquet(f"{path}/words")
        self.priors.write.mode("errorifexists").parquet(f"{path}/priors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesModel:
        return cls(spark.read.parquet(f"{path}/words"), spark.read.parquet(f"{path}/priors"))


def fit_naive_bayes(docs: DataFrame, tokens: Column, label: str = "label", smoothing: float = 0.0,
                    classes=(0, 1)) -> NaiveBayesModel:
    """Fit on one row per document.

    prob = (count + k) / (N_c + k V), with V the distinct training words and
    N_c the tokens of class c; k = 0 is the unsmoothed model, where a class
    without tokens gives 0. Priors are class documents / documents, never
    smoothed.
    """
    spark = docs.sparkSession
    counts = class_word_count(docs, tokens, label, classes)
    totals = {r[label]: r["n"] for r in counts.groupBy(label).agg(F.sum("count").alias("n")).collect()}
    vocab = counts.select("word").distinct().count()
    k = float(smoothing)
    prob = None
    for c in classes:
        den = float(totals.get(c, 0) or 0) + k * vocab
        val = (F.col("count") + F.lit(k)) / F.lit(den) if den > 0 else F.lit(0.0)
        prob = F.when(F.col(label) == c, val) if prob is None else prob.when(F.col(label) == c, val)
    words = counts.withColumn("prob", prob.cast("double"))
    doc_counts = {r[label]: r["n"] for r in docs.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_docs = sum(doc_counts.values())
    priors = spark.createDataFrame(
        [(int(c), int(doc_counts.get(c, 0)), (doc_counts.get(c, 0) / n_docs) if n_docs else None) for c in classes],
        f"{label} int, documents bigint, prior double",
    )
    return NaiveBayesModel(words, priors)


def predict(model: NaiveBayesModel, docs: DataFrame, tokens: Column, doc_id: str = "doc_id",
            label: str = "label", classes=(0, 1)) -> DataFrame:
    """(doc_id, label, score_c..., prediction): log prior plus the sum of log probs.

    Tokens outside the model are skipped; log 0 is minus infinity, so a
    sum containing it is minus infinity. The class with the larger score
    wins; ties go to the first class. Adaptive execution
    broadcasts a small word table and splits the partitions of very frequent
    words in the join with a large one.
    """
    lp = model.words.groupBy("word").agg(
        *[F.max(F.when(F.col(label) == c, log_prob("prob"))).alias(f"_lp{c}") for c in classes])
    occ = docs.select(doc_id, F.explode(tokens).alias("word")).groupBy(doc_id, "word").agg(
        F.count(F.lit(1)).cast("double").alias("_n"))
    sums = occ.join(lp, "word").groupBy(doc_id).agg(
        *[F.sum(F.col("_n") * F.col(f"_lp{c}")).alias(f"_s{c}") for c in classes])
    priors = {r[label]: r["prior"] for r in model.priors.collect()}
    scored = docs.select(doc_id, label).join(sums, doc_id, "left")
    cols = []
    for c in classes:
        p = priors.get(c)
        log_prior = math.log(p) if p else float("-inf")
        cols.append((F.lit(log_prior) + F.coalesce(F.col(f"_s{c}"), F.lit(0.0))).alias(f"score_{c}"))
    scored = scored.select(doc_id, label, *cols)
    a, b = classes
    return scored.withColumn("prediction", F.when(F.col(f"score_{b}") > F.col(f"score_{a}"), F.lit(b))
                             .otherwise(F.lit(a)).cast("int"))


def held_out_scores(docs: DataFrame, tokens: Column, part: str, earlier: bool = False, doc_id: str = "doc_id", label: str = "label",
                    smoothing: float = 1.0) -> DataFrame:
    """Score every document by a model that never saw its part of the documents.

    A part's model is trained on all other parts or, with ``earlier``, on those
    of smaller value only, so that no document is scored by later ones. All
    models come from one count of words by part and class: a model's
    counts are the sums over its parts. Returns (doc_id, part, label,
    trained_on, score_0, score_1, prediction), where ``trained_on`` is the
    number of training documents. Parts without any are left out with
    ``earlier``, and otherwise score minus infinity. Scores are those of
    ``predict`` under the model that ``fit_naive_bayes`` would fit.
    """
    occurrences = docs.select(doc_id, part, label, F.explode(tokens).alias("word")).groupBy(doc_id, part, label, "word").agg(F.count(F.lit(1)).alias("_n"))
    own = occurrences.groupBy("word", part).agg(*[F.sum(F.when(F.col(label) == c, F.col("_n")).otherwise(0)).alias(f"own{c}") for c in (0, 1)])
    # A word has at most one row per part here.
    word = Window.partitionBy("word")
    if earlier:
        before = word.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
        seen = [F.coalesce(F.sum(f"own{c}").over(before), F.lit(0)).alias(f"seen{c}") for c in (0, 1)]
    else:
        seen = [(F.sum(f"own{c}").over(word) - F.col(f"own{c}")).alias(f"seen{c}") for c in (0, 1)]
    words = cut_lineage(own.select("word", part, "own0", "own1", *seen))

    new = F.count_if(F.col("seen0") + F.col("seen1") == 0).alias("new")
    by_word = {r[part]: r for r in words.groupBy(part).agg(new, F.sum("own0").alias("n0"), F.sum("own1").alias("n1")).collect()}
    by_doc = {r[part]: r for r in docs.groupBy(part).agg(*[F.count_if(F.col(label) == c).alias(f"d{c}") for c in (0, 1)]).collect()}
    vocabulary = words.select("word").distinct().count() if not earlier else 0
    models = []
    for p in by_doc:
        others = [q for q in by_doc if (q < p if earlier else q != p)]
        total = lambda rows, key: sum(rows[q][key] for q in others if q in rows)
        size = total(by_word, "new") if earlier else vocabulary - (by_word[p]["new"] if p in by_word else 0)
        docs_of = [total(by_doc, "d0"), total(by_doc, "d1")]
        log = lambda n: math.log(n / sum(docs_of)) if n else float("-inf")
        models.append((p, sum(docs_of), *[float(total(by_word, f"n{c}") + smoothing * size) for c in (0, 1)], log(docs_of[0]), log(docs_of[1])))
    kind = docs.schema[part].dataType.simpleString()
    models = docs.sparkSession.createDataFrame(models, f"{part} {kind}, trained_on bigint, all0 double, all1 double, prior0 double, prior1 double")

    chance = lambda c: log_prob(F.coalesce(F.try_divide(F.col(f"seen{c}") + smoothing, F.col(f"all{c}")), F.lit(0.0))).alias(f"_lp{c}")
    known = words.where("seen0 + seen1 > 0").join(models, part).select("word", part, chance(0), chance(1))
    sums = occurrences.join(known, ["word", part]).groupBy(doc_id).agg(*[F.sum(F.col("_n") * F.col(f"_lp{c}")).alias(f"_s{c}") for c in (0, 1)])
    scored = docs.select(doc_id, part, label).join(models.where("trained_on > 0") if earlier else models, part).join(sums, doc_id, "left")
    score = lambda c: (F.col(f"prior{c}") + F.coalesce(F.col(f"_s{c}"), F.lit(0.0))).alias(f"score_{c}")
    return scored.select(doc_id, part, label, "trained_on", score(0), score(1)).withColumn(
        "prediction", (F.col("score_1") > F.col("score_0")).cast("int"))


def top_words(model: NaiveBayesModel, k: int = 10, label: str = "label", classes=(0, 1)) -> DataFrame:
    """Each word goes to its more probable class (ties to the first); top k per class by prob."""
    a, b = classes
    wide = model.words.groupBy("word").agg(
        *[F.max(F.when(F.col(label) == c, F.col("prob"))).alias(f"_p{c}") for c in classes])
    assigned = wide.select(
        "word",
        F.when(F.col(f"_p{b}") > F.col(f"_p{a}"), F.lit(b)).otherwise(F.lit(a)).cast("int").alias(label),
        F.when(F.col(f"_p{b}") > F.col(f"_p{a}"), F.col(f"_p{b}")).otherwise(F.col(f"_p{a}")).alias("prob"),
    )
    top = top_k_per_group(assigned, [label], [F.col("prob").desc(), F.col("word").asc()], k)
    return top.select(label, F.col("position").cast("int"), "word", "prob")
