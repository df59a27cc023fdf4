"""N-gram corpus jobs: weighted counts, co-occurrence, vocabulary, stripes and synonyms.

Each ``ngrams`` row is lower-cased and split on single spaces; punctuation
tokens are words too, and repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalework.functions.text import space_tokens
from scalework.operators import similarity as sim
from scalework.operators.ranking import extremes, top_k_per_group, with_position
from scalework.operators.sampling import sample_fraction, sample_n
from scalework.operators.tables import distinct_rows
from scalework.operators.text import next_word_counts, rank_next_words, weighted_word_count
from scalework.session import run_dir
from scalework.sources.tables import read_table, with_row_id, write_table

# Stopwords left out of the synonym vocabulary.
STOPWORDS = [
    "the", "of", "and", "a", "to", "in", "is", "was", "it", "for", "on", "that", "with", "as", "by",
    "at", "be", "this", "from", "or", "an", "are", "but", "not", "we",
]
VOCAB_SIZE = 10000
BASIS_SIZE = 1000
SAMPLE_SEED = 42


def ngrams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ngrams")


def ngram_rows(spark: SparkSession, root: str) -> DataFrame:
    """The n-gram table as stored, every row kept: the input of the n-gram jobs."""
    return ngrams(spark, root)


def ngram_tokens() -> Column:
    return space_tokens("ngram", lower=True)


def ngram_weighted_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each occurrence of a word adds its n-gram's count."""
    return weighted_word_count(ngrams(spark, root), ngram_tokens(), "count")


def ngram_word_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Ten most and ten least frequent words by weighted count, with the vocabulary size."""
    counts = ngram_weighted_word_counts(spark, root).cache()
    try:
        vocab = counts.count()
        top = extremes(counts, [F.col("count").desc(), F.col("word").asc()], 10).collect()
        bottom = extremes(counts, [F.col("count").asc(), F.col("word").asc()], 10).collect()
    finally:
        counts.unpersist()
    rows = [("top", i + 1, r["word"], r["count"], vocab) for i, r in enumerate(top)]
    rows += [("bottom", i + 1, r["word"], r["count"], vocab) for i, r in enumerate(bottom)]
    return spark.createDataFrame(rows, "end string, position int, word string, count bigint, vocabulary bigint")


def ngram_cooccurrence_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unordered pairs of different words sharing an n-gram."""
    return sim.cooccurrence_pairs(ngrams(spark, root), ngram_tokens())


def ngram_neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct co-occurring words of every word that has one."""
    return sim.neighbor_counts(ngram_cooccurrence_pairs(spark, root))


def ngram_neighbor_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The ten words with the most and the ten with the fewest distinct neighbours (ties by word).

    Each end is a take-ordered limit, which keeps ten rows per task before
    the final merge; no full sort of the words is made.
    """
    counts = ngram_neighbor_counts(spark, root).cache()
    try:
        top = extremes(counts, [F.col("neighbors").desc(), F.col("word").asc()], 10).collect()
        bottom = extremes(counts, [F.col("neighbors").asc(), F.col("word").asc()], 10).collect()
    finally:
        counts.unpersist()
    rows = [("top", i + 1, r["word"], r["neighbors"]) for i, r in enumerate(top)]
    rows += [("bottom", i + 1, r["word"], r["neighbors"]) for i, r in enumerate(bottom)]
    return spark.createDataFrame(rows, "end string, position int, word string, neighbors bigint")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    counts = ngram_weighted_word_counts(spark, root)
    return sim.select_vocabulary(counts, STOPWORDS, VOCAB_SIZE, BASIS_SIZE)


def ngram_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The 10,000-word vocabulary with its 1,000-word basis flag, stored."""
    return write_table(vocabulary(spark, root), f"{run_dir(spark, 'ngram_vocabulary')}/vocabulary")


def stripes(spark: SparkSession, root: str) -> DataFrame:
    vocab = vocabulary(spark, root)
    return sim.build_stripes(ngrams(spark, root), ngram_tokens(), vocab)


def ngram_stripes(spark: SparkSession, root: str) -> DataFrame:
    """For each vocabulary word, the sorted basis words it co-occurs with; stored."""
    return write_table(stripes(spark, root), f"{run_dir(spark, 'ngram_stripes')}/stripes")


def ngram_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every vocabulary pair whose stripes intersect, with four similarity scores; stored."""
    dst = run_dir(spark, "ngram_synonyms")
    st = write_table(stripes(spark, root), f"{dst}/stripes")
    scored = sim.set_similarity(st, "word", "features").select(
        F.col("a").alias("word_a"), F.col("b").alias("word_b"), "shared", "cosine", "jaccard", "overlap", "dice")
    return write_table(scored, f"{dst}/pairs")


def ngram_synonym_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most and twenty least similar pairs by cosine (rounded to 12 digits for ties)."""
    pairs = ngram_synonyms(spark, root)
    # Twelve significant digits: print in scientific notation and read back.
    keyed = pairs.withColumn("_key", F.format_string("%.11e", F.col("cosine")).cast("double"))
    top = extremes(keyed, [F.col("_key").desc(), F.col("word_a"), F.col("word_b")], 20).collect()
    bottom = extremes(keyed, [F.col("_key").asc(), F.col("word_a"), F.col("word_b")], 20).collect()
    cols = ["word_a", "word_b", "shared", "cosine", "jaccard", "overlap", "dice"]
    rows = [("top", i + 1, *[r[c] for c in cols]) for i, r in enumerate(top)]
    rows += [("bottom", i + 1, *[r[c] for c in cols]) for i, r in enumerate(bottom)]
    return spark.createDataFrame(rows, "end string, position int, word_a string, word_b string, shared bigint, "
                                       "cosine double, jaccard double, overlap double, dice double")


def ngram_ranking_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Percent of the top 1,000 words by weight that are also top 1,000 by row count."""
    grams = ngrams(spark, root)
    weighted = weighted_word_count(grams, ngram_tokens(), "count")
    by_rows = grams.select(F.array_distinct(ngram_tokens()).alias("_t")).select(F.explode("_t").alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("rows"))
    a = extremes(weighted, [F.col("count").desc(), F.col("word").asc()], 1000)
    b = extremes(by_rows, [F.col("rows").desc(), F.col("word").asc()], 1000)
    return sim.ranking_overlap(a, b, "word")


def ngram_next_words(spark: SparkSession, root: str) -> DataFrame:
    """Text completion table, stored: the words that follow every run of one to four words, most probable first.

    Only the last word of an n-gram counts as a next word, so that overlapping
    n-grams don't count one place in the text several times.
    """
    table = rank_next_words(next_word_counts(ngrams(spark, root), ngram_tokens()))
    return write_table(table, f"{run_dir(spark, 'ngram_next_words')}/completions")


def ngram_sample_fraction(spark: SparkSession, root: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Repeatable one-percent Bernoulli sample of the rows."""
    return sample_fraction(with_row_id(ngrams(spark, root)), 0.01, seed, row_id="_row").drop("_row")


def ngram_sample_n(spark: SparkSession, root: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(1000, N) rows drawn without replacement."""
    return sample_n(with_row_id(ngrams(spark, root)), 1000, seed, row_id="_row").drop("_row")


def ngram_global_positions(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive position of every row by count desc, ngram, pages_count desc, books_count desc."""
    order = [F.col("count").desc(), F.col("ngram").asc(), F.col("pages_count").desc(), F.col("books_count").desc()]
    ranked = with_position(ngrams(spark, root), order, position="position")
    return ranked.select("position", "ngram", "count", "pages_count", "books_count")


def ngram_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows removed."""
    return distinct_rows(ngrams(spark, root))
