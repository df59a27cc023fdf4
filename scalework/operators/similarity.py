"""Co-occurrence, inverted indexes and set similarity.

Pair generation is the expensive step: a feature shared by f items yields
f(f - 1)/2 pairs. ``shared_feature_pairs`` therefore splits every large
posting list into blocks and spreads the block pairs over separate tasks,
so a feature held by a third of all items still never lands in one task.
Top-k document similarity avoids generating most pairs at all with prefix
filtering and a falling threshold, and stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scalework.functions.text import token_set
from scalework.operators.ranking import top_k_per_group
from scalework.session import cut_lineage


# -- per-row pairs -----------------------------------------------------------

def row_pairs(tokens: Column) -> Column:
    """Distinct unordered pairs (a < b) of different tokens of one row."""
    s = token_set(tokens)
    idx = F.sequence(F.lit(1), F.size(s))
    nested = F.transform(
        F.when(F.size(s) >= 2, idx).otherwise(F.array().cast("array<int>")),
        lambda i: F.transform(F.slice(s, i + 1, F.size(s)), lambda b: F.struct(F.element_at(s, i).alias("a"), b.alias("b"))),
    )
    return F.flatten(nested)


def cooccurrence_pairs(df: DataFrame, tokens: Column) -> DataFrame:
    """Distinct (word_a, word_b), word_a < word_b, of words sharing at least one row."""
    occ = df.select(F.explode(row_pairs(tokens)).alias("_p"))
    return occ.select(F.col("_p.a").alias("word_a"), F.col("_p.b").alias("word_b")).distinct()


def neighbor_counts(pairs: DataFrame) -> DataFrame:
    """Distinct neighbours of every word that has one, from distinct unordered pairs."""
    both = pairs.select(F.col("word_a").alias("word")).unionAll(pairs.select(F.col("word_b").alias("word")))
    return both.groupBy("word").agg(F.count(F.lit(1)).alias("neighbors"))


# -- vocabulary and stripes ----------------------------------------------------

def select_vocabulary(counts: DataFrame, stopwords: Sequence[str], n_total: int = 10000,
                      n_basis: int = 1000) -> DataFrame:
    """Top ``n_total`` non-stopwords by count (ties by word); basis = rank > n_total - n_basis.

    The take-ordered limit keeps n_total rows per task; numbering then runs
    over at most n_total rows.
    """
    kept = counts.where(~F.col("word").isin(list(stopwords)))
    top = kept.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n_total)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())))
    return ranked.select("word", "count", F.col("rank").cast("int"),
                         (F.col("rank") > n_total - n_basis).alias("is_basis"))


def build_stripes(df: DataFrame, tokens: Column, vocab: DataFrame) -> DataFrame:
    """(word, features, size): sorted basis words co-occurring with each vocabulary word.

    The vocabulary has at most ``n_total`` rows, a fixed bound, so it is
    broadcast; pairs are filtered to vocabulary x basis before the shuffle.
    """
    v = F.broadcast(vocab.select(F.col("word").alias("_v")))
    basis = F.broadcast(vocab.where("is_basis").select(F.col("word").alias("_b")))
    pairs = df.select(F.explode(row_pairs(tokens)).alias("_p")).select(F.col("_p.a").alias("a"), F.col("_p.b").alias("b"))
    ordered = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    kept = (ordered.join(v, ordered["a"] == v["_v"], "left_semi")
            .join(basis, ordered["b"] == basis["_b"], "left_semi")
            .distinct())
    stripes = kept.groupBy(F.col("a").alias("word")).agg(F.array_sort(F.collect_list("b")).alias("features"))
    return stripes.withColumn("size", F.size("features"))


# -- inverted index and pair scoring ------------------------------------------

def inverted_index(df: DataFrame, item: str, features: str) -> DataFrame:
    """(feature, item, size): one row per distinct feature of each item's set."""
    sets = df.select(item, F.array_distinct(F.col(features)).alias("_s"))
    return sets.select(F.explode("_s").alias("feature"), item, F.size("_s").alias("size"))


def shared_feature_pairs(postings: DataFrame, item: str = "item", feature: str = "feature",
                         block_size: int = 2000) -> DataFrame:
    """(a, b, shared): item pairs a < b with the number of features they share.

    Each feature's posting list is cut into blocks of about ``block_size``
    items; a posting is copied to every block pair its block takes part in,
    and each (feature, block, block) cell forms its pairs in its own task.
    Small features have one block, so nothing is copied for them.
    """
    sizes = postings.groupBy(feature).agg(F.count(F.lit(1)).alias("_f"))
    blocked = postings.join(sizes, feature).withColumn(
        "_nb", F.greatest(F.lit(1), F.ceil(F.col("_f") / block_size)).cast("int"))
    blocked = blocked.withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_nb")).cast("int"))
    others = F.sequence(F.lit(0), F.col("_nb") - 1)
    left = blocked.select(feature, F.col(item).alias("a"), F.col("_blk").alias("_i"),
                          F.explode(others).alias("_j")).where(F.col("_i") <= F.col("_j"))
    right = blocked.select(feature, F.col(item).alias("b"), F.col("_blk").alias("_j"),
                           F.explode(others).alias("_i")).where(F.col("_i") <= F.col("_j"))
    # Cell (i, j) with i < j pairs every item of block i with every item of
    # block j once; a diagonal cell (i, i) keeps each unordered pair once.
    cells = left.join(right, [feature, "_i", "_j"]).where(
        (F.col("_i") < F.col("_j")) | (F.col("a") < F.col("b")))
    pairs = cells.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def score_pairs(pairs: DataFrame, sizes: DataFrame, item: str = "item") -> DataFrame:
    """cosine, jaccard, overlap and dice from shared counts and the two set sizes."""
    sa = sizes.select(F.col(item).alias("a"), F.col("size").alias("_m"))
    sb = sizes.select(F.col(item).alias("b"), F.col("size").alias("_n"))
    i = F.col("shared").cast("double")
    m, n = F.col("_m").cast("double"), F.col("_n").cast("double")
    scored = pairs.join(sa, "a").join(sb, "b")
    return scored.select(
        "a", "b", F.col("shared").cast("bigint").alias("shared"),
        (i / F.sqrt(m * n)).alias("cosine"),
        (i / (m + n - i)).alias("jaccard"),
        (i / F.least(m, n)).alias("overlap"),
        (2 * i / (m + n)).alias("dice"),
    )


def set_similarity(stripes: DataFrame, item: str = "word", features: str = "features") -> DataFrame:
    """All pairs of items whose feature sets intersect, with four similarity scores."""
    postings = inverted_index(stripes, item, features).withColumnRenamed(item, "item")
    pairs = shared_feature_pairs(postings, "item", "feature")
    sizes = postings.select("item", "size").distinct()
    return score_pairs(pairs, sizes, "item")


def ranking_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """a_rows, shared distinct keys and 100 * shared / a_rows (NULL when a is empty)."""
    a_rows = a.count()
    shared = a.select(key).intersect(b.select(key)).count()
    pct = 100.0 * shared / a_rows if a_rows else None
    return a.sparkSession.createDataFrame([(a_rows, shared, pct)], "a_rows bigint, shared bigint, overlap_pct double")


# -- exact top-k Jaccard -------------------------------------------------------

def _candidates(postings: DataFrame, t: float, block_size: int) -> DataFrame:
    """Pairs that can reach Jaccard >= t: they share a prefix token and pass the length filter.

    Tokens of each set are ordered by (document frequency, word); the
    prefix is the first m - ceil(t m) + 1 tokens, so two sets with
    Jaccard >= t always share a prefix token.
    """
    if t > 0:
        plen = F.col("size") - F.ceil(F.lit(t) * F.col("size") - F.lit(1e-9)) + 1
        prefix = postings.where(F.col("_pos") <= plen)
    else:
        prefix = postings
    pairs = shared_feature_pairs(prefix.select(F.col("item"), F.col("feature")), "item", "feature",
                                 block_size=block_size)
    return pairs.select("a", "b")


def top_jaccard(sets: DataFrame, item: str, tokens: str, k: int = 10, start: float = 0.9,
                block_size: int = 2000) -> DataFrame:
    """The k pairs with the highest Jaccard similarity, ties by (a, b); exact.

    Items with equal sets form a class, which is compared with other classes
    once, however many copies it has. Only a class's first k + 1 items can be
    in the result: any other item's pairs come after k pairs of those. If copies
    alone give k pairs, no sets are compared.

    Otherwise the search starts at threshold ``start``: with prefix filtering
    only pairs that can reach it are generated, then verified exactly. If fewer
    than k verified pairs reach the threshold it is halved and the search
    repeats; below 1/1000 the whole index is used, which covers every pair
    sharing a word. A high start keeps the prefixes short (a tenth of each set
    at 0.9), and corpora with near copies find their top pairs in that first round.
    """
    spark = sets.sparkSession
    given = sets.select(F.col(item).alias("item"), F.array_distinct(F.col(tokens)).alias("_s")).where(F.size("_s") > 0)
    content = F.sha2(F.array_join(F.array_sort("_s"), "\0"), 256)
    firsts = cut_lineage(top_k_per_group(given.select("item", content.alias("_class"), F.size("_s").alias("_size")), ["_class"],
                                         [F.col("item").asc()], k + 1, "_nth"))
    one, other = firsts.alias("x"), firsts.alias("y")
    copies = one.join(other, (F.col("x._class") == F.col("y._class")) & (F.col("x.item") < F.col("y.item"))).select(
        F.col("x.item").alias("a"), F.col("y.item").alias("b"), F.col("x._size").cast("bigint").alias("shared"), F.lit(1.0).alias("jaccard"))
    best = [tuple(r) for r in copies.orderBy("a", "b").limit(k).collect()]
    if len(best) < k:
        distinct = given.join(firsts.where("_nth = 1").select("item"), "item")
        best = _search(distinct, firsts, best, k, start, block_size)
    return spark.createDataFrame(best, "a string, b string, shared bigint, jaccard double")


def _expand(pairs: list[tuple], firsts: DataFrame) -> list[tuple]:
    """The pairs of items behind at most k pairs of classes, each class named by its first item."""
    named = firsts.where((F.col("_nth") == 1) & F.col("item").isin([x for pair in pairs for x in pair[:2]]))
    rows = firsts.join(named.select("_class", F.col("item").alias("name")), "_class").select("name", "item").collect()
    items: dict[str, list[str]] = {}
    for row in rows:
        items.setdefault(row["name"], []).append(row["item"])
    return [(min(x, y), max(x, y), shared, jaccard) for a, b, shared, jaccard in pairs for x in items[a] for y in items[b]]


def _search(distinct: DataFrame, firsts: DataFrame, copies: list[tuple], k: int, start: float, block_size: int) -> list[tuple]:
    """The k best pairs of items, from fewer than k pairs of copies and the best pairs of different sets."""
    base = distinct.cache()
    occ = base.select("item", F.explode("_s").alias("feature"), F.size("_s").alias("size"))
    df_ = occ.groupBy("feature").agg(F.count(F.lit(1)).alias("_df"))
    postings = occ.join(df_, "feature").withColumn(
        "_pos", F.row_number().over(Window.partitionBy("item").orderBy("_df", "feature"))).cache()
    try:
        t = start
        while True:
            cand = _candidates(postings, t, block_size)
            left = base.select(F.col("item").alias("a"), F.col("_s").alias("_sa"))
            right = base.select(F.col("item").alias("b"), F.col("_s").alias("_sb"))
            scored = cand.join(left, "a").join(right, "b").select(
                "a", "b", F.size(F.array_intersect("_sa", "_sb")).cast("bigint").alias("shared"),
                F.size("_sa").alias("_m"), F.size("_sb").alias("_n"))
            scored = scored.withColumn("jaccard", F.col("shared") / (F.col("_m") + F.col("_n") - F.col("shared")))
            scored = scored.where(F.col("shared") > 0)
            hits = scored.where(F.col("jaccard") >= t) if t > 0 else scored
            top = hits.orderBy(F.col("jaccard").desc(), F.col("a").asc(), F.col("b").asc()).limit(k)
            found = [tuple(r) for r in top.select("a", "b", "shared", "jaccard").collect()]
            best = copies + (_expand(found, firsts) if found else [])
            if len(best) >= k or t == 0:
                return sorted(best, key=lambda pair: (-pair[3], pair[0], pair[1]))[:k]
            t = t / 2 if t > 1e-3 else 0.0
    finally:
        postings.unpersist()
        base.unpersist()
