"""Repeatable sampling and splitting.

A row's draw is a hash of the seed and of what identifies the row: a column of
its own (``row_id``), such as its place in the stored table, or else its content
and, for repeated rows, the number of the copy. The first way needs no shuffle.
Either way the draw depends neither on the partitions nor on the number of
cores, and copies are drawn independently of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalework.operators.ranking import with_position


_COPIES_PER_TASK = 100_000


def _unit(*parts: Column) -> Column:
    """A number from [0, 1) that looks random but follows from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def with_draw(df: DataFrame, seed: int, name: str = "_u", row_id: str | None = None) -> DataFrame:
    """Add a uniform draw from [0, 1) to every row.

    Without ``row_id``, repeated rows are counted first and then dealt out
    again, in numbered blocks, so that no task holds all copies of a very
    frequent row.
    """
    if row_id:
        return df.withColumn(name, _unit(F.lit(seed), F.col(row_id)))
    columns = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    last = F.floor((F.col("_n") - 1) / _COPIES_PER_TASK)
    blocks = lambda rows: rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    dealt = blocks(counted.filter(last == 0)).unionByName(
        blocks(counted.filter(last > 0)).repartition("_block", F.xxhash64(*columns)))
    start = F.col("_block") * _COPIES_PER_TASK
    copies = dealt.withColumn("_copy", F.explode(F.sequence(start, F.least(start + _COPIES_PER_TASK, F.col("_n")) - 1)))
    return copies.select(*columns, _unit(F.lit(seed), F.col("_copy"), *columns).alias(name))


def sample_fraction(df: DataFrame, p: float, seed: int, row_id: str | None = None) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``p``."""
    return with_draw(df, seed, row_id=row_id).where(F.col("_u") < p).drop("_u")


def sample_n(df: DataFrame, n: int, seed: int, row_id: str | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each equally likely.

    The rows with the ``n`` smallest draws: a take-ordered limit keeps at most
    n rows per map task, so the table is never sorted whole.
    """
    return with_draw(df, seed, row_id=row_id).orderBy("_u").limit(n).drop("_u")


def random_split(df: DataFrame, weights: Sequence[float], seed: int, labels: Sequence[str],
                 name: str = "split", row_id: str | None = None) -> DataFrame:
    """Tag every row with one of ``labels``, drawn with probabilities ``weights``."""
    total = float(sum(weights))
    drawn = with_draw(df, seed, row_id=row_id)
    expr = None
    edge = 0.0
    for w, label in list(zip(weights, labels))[:-1]:
        edge += w / total
        cond = F.col("_u") < edge
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    expr = last if expr is None else expr.otherwise(last)
    return drawn.withColumn(name, expr).drop("_u")


def assign_folds(df: DataFrame, k: int, seed: int, name: str = "fold", row_id: str | None = None) -> DataFrame:
    """Tag every row with a fold 0..k-1, uniformly and repeatably."""
    return with_draw(df, seed, row_id=row_id).withColumn(name, F.least(F.floor(F.col("_u") * k).cast("int"), F.lit(k - 1))).drop("_u")


def fold_of(key: str, k: int, seed: int) -> Column:
    """A fold 0..k-1 for each value of ``key``, uniform and independent of all other rows."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(k)).cast("int")


def ordered_split(df: DataFrame, key: str, share: float, part: str = "part",
                  first: str = "train", rest: str = "test") -> DataFrame:
    """The first ``floor(share * n)`` rows by unique ``key`` are ``first``, the rest ``rest``.

    Only the keys are sorted, across all tasks, to find the last one of the
    first part; the rows themselves are never moved.
    """
    n = df.count()
    n_first = (n * round(share * 1_000_000)) // 1_000_000
    ranked = with_position(df.select(key), [F.col(key).asc()], position="_pos")
    boundary = ranked.filter(F.col("_pos") == n_first).first()
    in_first = F.col(key) <= boundary[key] if boundary else F.lit(False)
    return df.withColumn(part, F.when(in_first, F.lit(first)).otherwise(F.lit(rest)))
