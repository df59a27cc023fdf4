"""Ordering, positions, top-k and exact order statistics.

None of these runs an unpartitioned window over unbounded input: global
positions come from a range-partitioned sort plus per-partition offsets, and
top-k per group relies on Spark's group limit, which trims each map task to
k rows per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scalework.session import cut_lineage


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Total order by ``keys`` (range partitioned)."""
    return df.orderBy(*keys)


def extremes(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` without a full sort (take-ordered)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """First ``k`` rows of each group in ``order``, numbered from 1.

    Spark rewrites ``row_number() <= k`` into a partial group limit, so each
    map task forwards at most k rows per group and a heavy group never
    reaches one task whole.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def partitioned_sort(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Secondary sort: rows ordered within each value of ``by``, over as many tasks as the data needs.

    Tasks hold ranges of ``by`` and ``order`` together, so a few large groups
    are shared by many tasks; a group's parts follow each other.
    """
    return df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position",
                  group: Sequence[str] = ()) -> DataFrame:
    """Consecutive 1-based position of every row in ``order``.

    The rows are range partitioned by the sort, tagged with their partition
    and in-partition index, and checkpointed so that the sample-driven range
    boundaries cannot change between evaluations. Partition sizes (one row
    per partition) give each partition's offset. With ``group``, ``order``
    must start with the group columns and positions restart at 1 per group.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so one task and a broadcast are safe.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(position, F.col("_off") + local + 1)
    if group:
        starts = out.groupBy(*group).agg(F.min(position).alias("_start"))
        out = out.join(starts, list(group)).withColumn(position, F.col(position) - F.col("_start") + 1)
        out = out.drop("_start")
    return out.drop("_pid", "_mid", "_off")


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[Column], totals: dict[str, str]) -> DataFrame:
    """Add running sums in ``order`` within each group: ``totals`` names a new column for each column summed.

    Groups and their order are range partitioned together, so a large group is
    shared by many tasks. Each part is summed by itself and then raised by the
    sum of the group's earlier parts, of which there is one row per part and
    group. Rows that tie in ``order`` are summed one after another.
    """
    tagged = cut_lineage(df.orderBy(*group, *order).withColumn("_part", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id()))
    keys = ["_part", *group]
    sums = tagged.groupBy(*keys).agg(*[F.sum(c).alias(f"_sum_{c}") for c in totals])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals])
    within = Window.partitionBy(*keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.select("*", *[F.sum(c).over(within).alias(name) for c, name in totals.items()])
    raised = summed.join(before, keys).withColumns({name: F.col(name) + F.col(f"_before_{c}") for c, name in totals.items()})
    return raised.select(*df.columns, *totals.values())


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """(by..., rows, percentiles): exact percentiles of ``value`` per group, interpolated linearly.

    NULL values are ignored, and rows with a NULL in ``by`` are left out. Values
    are counted first, and ranks come from running totals of the counts, so
    no task holds a group's values, however many distinct ones there are.
    """
    present = df.dropna(subset=[*by, value])
    counts = running_totals(present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n")), by, [F.col(value).asc()], {"_n": "_upto"})
    all_rows = counts.groupBy(*by).agg(F.sum("_n").alias("rows"))
    picks = []
    for share in shares:
        place = F.lit(float(share)) * (F.col("rows") - 1)
        at = lambda rank: F.max(F.when((rank >= F.col("_upto") - F.col("_n")) & (rank < F.col("_upto")), F.col(value).cast("double")))
        low, high = F.floor(place), F.ceil(place)
        picks.append(F.struct(F.max(place - low).alias("part"), at(low).alias("low"), at(high).alias("high")))
    found = counts.join(all_rows, list(by)).groupBy(*by, "rows").agg(F.array(*picks).alias("_found"))
    between = lambda p: F.when(p["part"] == 0, p["low"]).otherwise((1 - p["part"]) * p["low"] + p["part"] * p["high"])
    return found.select(*by, "rows", F.transform("_found", between).alias("percentiles"))


def rank_statistics(long: DataFrame, ranks: Sequence[int], group: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Exact k-th smallest ``value`` per ``group`` for each k in ``ranks``.

    ``long`` has one row per cell; NULLs are ignored and repeated values
    count separately. Values are first counted per (group, value), which
    combines map-side. Only the ``max(ranks)`` smallest distinct values of a
    group can hold a wanted rank, so a group limit keeps at most that many
    per group before a running sum finds, for each k, the value whose
    cumulative count first reaches k. A k past the end gives no row.
    """
    kmax = max(ranks)
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    head = top_k_per_group(counts, [group], [F.col(value).asc()], kmax, position="_pos")
    w = Window.partitionBy(group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    cum = head.withColumn("_cum", F.sum("_n").over(w))
    ks = long.sparkSession.createDataFrame([(int(k),) for k in ranks], "k int")
    hit = cum.join(F.broadcast(ks), (F.col("_cum") - F.col("_n") < F.col("k")) & (F.col("k") <= F.col("_cum")))
    return hit.select(group, "k", value)


def frequency_rank(counts: DataFrame, group: str = "column_name", rows: str = "rows",
                   rank: str = "rank") -> DataFrame:
    """Average rank by descending count: 1 + (values with more rows) + (ties - 1) / 2.

    Works on count levels rather than values: the number of distinct counts
    in a group is at most about sqrt(2 * rows), so the window over levels is
    small even when a group has millions of values, and no tie group is
    ever ordered internally.
    """
    levels = counts.groupBy(group, rows).agg(F.count(F.lit(1)).alias("_ties"))
    above = Window.partitionBy(group).orderBy(F.col(rows).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn(
        rank,
        1.0 + F.coalesce(F.sum("_ties").over(above), F.lit(0)) + (F.col("_ties") - 1) / 2.0,
    ).drop("_ties")
    return counts.join(levels, [group, rows])
