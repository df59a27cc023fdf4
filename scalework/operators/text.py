"""Token counting over documents and n-grams.

Tokens are produced by array expressions and exploded inside the scan
stage; every count is a grouped sum that combines map-side, so a word as
frequent as "the" costs one partial row per task rather than one per
occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalework.operators.ranking import with_position


def tokens_table(df: DataFrame, tokens: Column, keep: Sequence[str] = (), name: str = "word") -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns."""
    return df.select(*keep, F.explode(tokens).alias(name))


def word_count(df: DataFrame, tokens: Column, name: str = "word") -> DataFrame:
    """(word, count) of every distinct token."""
    return tokens_table(df, tokens, name=name).groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def merge_counts(*partials: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """Sum partial counts by key: the reduce half of a sort-based count."""
    out = partials[0]
    for p in partials[1:]:
        out = out.unionByName(p)
    return out.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))


def class_word_count(df: DataFrame, tokens: Column, label: str = "label", classes=(0, 1)) -> DataFrame:
    """(word, label, count) for every word and every class, zero where a class never uses it.

    One grouped pass with a conditional sum per class; the zero rows come
    from exploding each word's per-class counts, with no join.
    """
    occ = tokens_table(df, tokens, keep=[label])
    wide = occ.groupBy("word").agg(*[F.count_if(F.col(label) == k).alias(f"n{k}") for k in classes])
    pairs = [F.struct(F.lit(k).cast("int").alias(label), F.col(f"n{k}").cast("bigint").alias("count")) for k in classes]
    return wide.select("word", F.explode(F.array(*pairs)).alias("_r")).select("word", f"_r.{label}", "_r.count")


def weighted_word_count(df: DataFrame, tokens: Column, weight: str = "count") -> DataFrame:
    """Each occurrence of a token adds its row's ``weight``."""
    occ = df.select(F.col(weight), F.explode(tokens).alias("word"))
    return occ.groupBy("word").agg(F.sum(weight).cast("bigint").alias("count"))


def ngram_counts(df: DataFrame, tokens: Column, n: int = 5) -> DataFrame:
    """(ngram, count) of every run of ``n`` consecutive tokens within a row.

    The runs are built with array slicing inside each row, guarded for rows
    shorter than ``n`` (``sequence(1, 0)`` would count down).
    """
    t = df.select(tokens.alias("_t"))
    size = F.size("_t")
    grams = F.when(size >= n, F.transform(F.sequence(F.lit(1), size - n + 1),
                                         lambda i: F.array_join(F.slice("_t", i, n), " "))).otherwise(
        F.array().cast("array<string>"))
    return t.select(F.explode(grams).alias("ngram")).groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))


def window_pairs(df: DataFrame, tokens: Column, radius: int = 2) -> DataFrame:
    """(word, neighbor, count) for differing tokens within ``radius`` positions, both directions.

    Each row's position pairs are built with array expressions inside the
    row, so no join is needed and pairs never cross rows.
    """
    t = df.select(tokens.alias("_t"))
    size = F.size("_t")

    def pair_at(d):
        return lambda i: F.struct(F.element_at("_t", i).alias("a"), F.element_at("_t", i + d).alias("b"))

    shifted = []
    for d in range(1, radius + 1):
        shifted.append(F.when(size > d, F.transform(F.sequence(F.lit(1), size - d), pair_at(d)))
                       .otherwise(F.array().cast("array<struct<a:string,b:string>>")))
    allpairs = F.flatten(F.array(*shifted)) if len(shifted) > 1 else shifted[0]
    occ = t.select(F.explode(allpairs).alias("_p")).select(F.col("_p.a").alias("a"), F.col("_p.b").alias("b"))
    occ = occ.where(F.col("a") != F.col("b"))
    both = occ.select(F.col("a").alias("word"), F.col("b").alias("neighbor")).unionAll(
        occ.select(F.col("b").alias("word"), F.col("a").alias("neighbor")))
    return both.groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("count"))


def next_word_counts(df: DataFrame, tokens: Column, weight: str = "count", most_context: int = 4) -> DataFrame:
    """(context, next_word, count): each row's last token after the one to ``most_context`` tokens before it.

    Each row adds its ``weight``. Rows of a single token have no context.
    """
    words = df.select(F.col(weight), tokens.alias("_t")).select(weight, "_t", F.size("_t").alias("_n")).filter(F.col("_n") > 1)
    lengths = F.sequence(F.lit(1), F.least(F.lit(most_context), F.col("_n") - 1))
    contexts = F.transform(lengths, lambda k: F.array_join(F.slice("_t", F.col("_n") - k, k), " "))
    pairs = words.select(F.explode(contexts).alias("context"), F.element_at("_t", -1).alias("next_word"), weight)
    return pairs.groupBy("context", "next_word").agg(F.sum(weight).cast("bigint").alias("count"))


def rank_next_words(counts: DataFrame) -> DataFrame:
    """The counts with each next word's ``position`` and ``probability`` within its context.

    Positions come from one distributed sort, so the many words that follow a
    frequent context such as "the" are shared by several tasks.
    """
    ranked = with_position(counts, [F.col("context"), F.col("count").desc(), F.col("next_word")], group=["context"])
    totals = ranked.groupBy("context").agg(F.sum("count").alias("_total"))
    return ranked.join(totals, "context").select("context", "next_word", F.col("position").cast("int").alias("position"), "count",
                                                 (F.col("count") / F.col("_total")).alias("probability"))
