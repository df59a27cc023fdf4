"""Column profiling and descriptive statistics.

Each operator computes all columns in one distributed aggregate (plus one
grouped pass where distinct values are needed), never one job per column.
Wide one-row results are turned into long ``column_name`` rows with a
single-row ``explode``, which costs nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scalework.functions.maths import safe_ratio
from scalework.operators.ranking import exact_percentiles, running_totals, top_k_per_group
from scalework.operators.tables import unpivot_columns
from scalework.session import cut_lineage


def _explode_wide(wide: DataFrame, cols: Sequence[str], fields: dict[str, callable]) -> DataFrame:
    """One row per column from a one-row aggregate: ``fields[name](c)`` per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[fn(c).alias(name) for name, fn in fields.items()])
        for c in cols
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def count_rows(df: DataFrame) -> int:
    """Exact row count."""
    return df.count()


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, distinct_present, has_missing)`` for each column.

    Cells are unpivoted to ``(column_name, value)`` text and deduplicated
    with a map-side combine, so a heavy value costs one row per task, and
    the per-column count is a partial aggregate as well.
    """
    long = unpivot_columns(df, cols, "string")
    pairs = long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    return pairs.groupBy("column_name").agg(
        F.count("value").alias("distinct_present"),
        (F.count(F.lit(1)) > F.count("value")).alias("has_missing"),
    )


def profile(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """present, missing, missing_share, distinct_values, min, max, mean, stddev per column.

    distinct_values counts the missing value as one more value when any is
    missing. The four summaries use present values only and are NULL for
    categorical columns; stddev is the sample deviation (NULL below two
    values).
    """
    cols = list(numeric) + list(categorical)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count(c).alias(f"{c}__present"))
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    num = set(numeric)

    def stat(name):
        return lambda c: F.col(f"{c}__{name}") if c in num else F.lit(None).cast("double")

    long = _explode_wide(wide, cols, {
        "rows": lambda c: F.col("_rows"),
        "present": lambda c: F.col(f"{c}__present"),
        "min": stat("min"), "max": stat("max"), "mean": stat("mean"), "stddev": stat("sd"),
    })
    distinct = distinct_counts(df, cols)
    out = long.join(F.broadcast(distinct), "column_name", "left")
    missing = F.col("rows") - F.col("present")
    return out.select(
        "column_name",
        "present",
        missing.alias("missing"),
        safe_ratio(missing, F.col("rows")).alias("missing_share"),
        (F.coalesce(F.col("distinct_present"), F.lit(0))
         + F.when(missing > 0, 1).otherwise(0)).cast("bigint").alias("distinct_values"),
        "min", "max", "mean", "stddev",
    )


def profile_approx(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                   lg_k: int = 14, accuracy: int = 10000) -> DataFrame:
    """Exact present/missing counts, sketched distinct counts and medians, one pass.

    Distinct counts use an HLL sketch (exact while a column has few values,
    about 0.8% error at ``lg_k=14``); medians use ``percentile_approx`` with
    rank error at most ``1 / accuracy`` of the values, and return a value
    that occurs in the data.
    """
    cols = list(numeric) + list(categorical)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count(c).alias(f"{c}__present"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)).alias(f"{c}__nd"))
    for c in numeric:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"{c}__med"))
    wide = df.agg(*aggs)
    num = set(numeric)
    long = _explode_wide(wide, cols, {
        "present": lambda c: F.col(f"{c}__present"),
        "missing": lambda c: F.col("_rows") - F.col(f"{c}__present"),
        "distinct_approx": lambda c: F.coalesce(F.col(f"{c}__nd"), F.lit(0)).cast("bigint"),
        "median_approx": lambda c: F.col(f"{c}__med") if c in num else F.lit(None).cast("double"),
    })
    return long


def prune_columns(prof: DataFrame, max_missing: float = 0.5, max_distinct: int = 10**6) -> DataFrame:
    """keep = missing_share <= max_missing and distinct_values <= max_distinct."""
    return prof.select(
        "column_name", "missing_share", "distinct_values",
        ((F.col("missing_share") <= max_missing) & (F.col("distinct_values") <= max_distinct)).alias("keep"),
    )


def missing_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: values that are NULL or '' (white space is not empty), of all rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull() | (F.col(c).cast("string") == "")).alias(f"{c}__e"))
    wide = df.agg(*aggs)
    long = _explode_wide(wide, cols, {"empty": lambda c: F.col(f"{c}__e"), "rows": lambda c: F.col("_rows")})
    return long.withColumn("empty_share", safe_ratio("empty", "rows"))


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """present, mean and population variance of each column's non-NULL values."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__m"), F.var_pop(x).alias(f"{c}__v")]
    wide = df.agg(*aggs)
    return _explode_wide(wide, cols, {
        "present": lambda c: F.col(f"{c}__n"),
        "mean": lambda c: F.col(f"{c}__m"),
        "var_pop": lambda c: F.col(f"{c}__v"),
    })


def label_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """rows and share of each label value; shares sum to 1.

    The total is a window over the grouped counts, one row per label value.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", safe_ratio(F.col("rows"), total).alias("share"))


def stats_by_label(df: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """present, mean and exact median of each column per label value.

    Rows without a label are left out. A label may hold nearly all rows: the
    medians come from counts spread over many tasks.
    """
    wide = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        *[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("present"), F.avg(F.col(c).cast("double")).alias("mean")).alias(c) for c in cols])
    means = wide.select(label, F.explode(F.array(*cols)).alias("_r")).select(label, "_r.*")
    medians = exact_percentiles(unpivot_columns(df, cols, "double", ids=[label]), [label, "column_name"], "value", [0.5])
    return means.join(medians, [label, "column_name"], "left").select(
        label, "column_name", "present", "mean", F.col("percentiles")[0].alias("median"))


def top_values(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], k: int = 5) -> DataFrame:
    """The k most frequent present values per column with their share of all rows.

    Ties go to the smaller value: numeric order for numeric columns, code
    point order for text. The group limit trims every map task to k values
    per column before the final ranking.
    """
    total = df.count()
    parts = []
    for cols, typ in ((numeric, "bigint"), (categorical, "string")):
        if not cols:
            continue
        long = unpivot_columns(df, cols, typ).where(F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        top = top_k_per_group(counts, ["column_name"], [F.col("rows").desc(), F.col("value").asc()], k)
        parts.append(top.select("column_name", "position", F.col("value").cast("string").alias("value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "column_name", F.col("position").cast("int").alias("position"), "value", "rows",
        safe_ratio(F.col("rows"), F.lit(total)).alias("share"),
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts; bin ``bins`` includes the maximum.

    One aggregate finds every column's range; a second pass bins each cell.
    The bin grid (columns x bins) is generated from the range rows, and a
    constant column puts every value in bin 1 with zero-width edges.
    """
    bounds = df.agg(*[x for c in cols for x in (
        F.min(F.col(c).cast("double")).alias(f"{c}__lo"), F.max(F.col(c).cast("double")).alias(f"{c}__hi"))])
    ranges = _explode_wide(bounds, cols, {"lo": lambda c: F.col(f"{c}__lo"), "hi": lambda c: F.col(f"{c}__hi")})
    ranges = ranges.where(F.col("lo").isNotNull()).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    long = unpivot_columns(df, cols, "double").where(F.col("value").isNotNull())
    binned = long.join(F.broadcast(ranges), "column_name").withColumn(
        "bin",
        F.when(F.col("w") > 0,
               F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)))
        .otherwise(F.lit(1)).cast("int"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 x IQR whiskers and outliers per group.

    The percentiles come from counts spread over many tasks; the whiskers and
    the outlier count need the fences, so a second pass joins each value to its
    group's (one row per group) fences. The number of groups is not bounded
    here, so the join strategy is left to adaptive execution, which
    broadcasts the fences once their measured size is small.
    """
    data = df.where(F.col(value).isNotNull() & F.col(by).isNotNull()).select(by, F.col(value).cast("double").alias("_v"))
    q = exact_percentiles(data, [by], "_v", [0.25, 0.5, 0.75])
    q = q.select(by, "rows", *[F.col("percentiles")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    fenced = data.join(q.select(by, lo_f.alias("_lo"), hi_f.alias("_hi")), by)
    whiskers = fenced.groupBy(by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("high"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outliers"),
    )
    return q.join(whiskers, by)


@dataclass
class JointMoments:
    """Row count, means and sample covariances of a table's columns: all that correlations and fitted lines need."""

    names: list[str]
    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    def line(self, a: str, b: str) -> tuple[float | None, float | None]:
        """Slope and intercept of the least-squares line that predicts ``b`` from ``a``; none if ``a`` is constant."""
        i, j = self.names.index(a), self.names.index(b)
        if not self.covariance[i, i] > 0:
            return None, None
        slope = float(self.covariance[i, j] / self.covariance[i, i])
        return slope, float(self.mean[j] - slope * self.mean[i])


def joint_moments(df: DataFrame, cols: Sequence[str]) -> JointMoments:
    """Row count, means and covariances of ``cols`` in one pass over the rows, of which nothing is stored.

    MLlib adds up the products of all columns and a column of ones as one Gramian
    matrix; only that matrix reaches the driver. The values of the first row are
    taken off beforehand, else columns with large values close to each other would
    lose their digits. A column with a NULL has no moments (NaN).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils

    cols = list(cols)
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    first = numbers.first()
    if first is None:
        return JointMoments(cols, 0, np.full(len(cols), np.nan), np.full((len(cols), len(cols)), np.nan))
    origin = [0.0 if x is None else x for x in first]
    shifted = numbers.select(F.lit(1.0).alias("_one"), *[(F.col(c) - F.lit(x)).alias(c) for c, x in zip(cols, origin)])
    vec = VectorAssembler(inputCols=["_one", *cols], outputCol="_v", handleInvalid="keep").transform(shifted).select("_v")
    products = RowMatrix(MLUtils.convertVectorColumnsFromML(vec, "_v"), numCols=len(cols) + 1).computeGramianMatrix().toArray()
    n, sums = products[0, 0], products[0, 1:]
    with np.errstate(invalid="ignore", divide="ignore"):
        covariance = (products[1:, 1:] - np.outer(sums, sums) / n) / (n - 1)
    return JointMoments(cols, int(n), np.array(origin) + sums / n, covariance)


def correlation_matrix(df: DataFrame, cols: Sequence[str], known: JointMoments | None = None) -> DataFrame:
    """Pearson r of every unordered column pair (col_a before col_b in ``cols`` order).

    All pairs come from one pass over the rows, or from none if the moments of
    ``cols`` are ``known``. A constant column (variance of at most 1e-12) has no
    defined r, which is returned as NULL. Callers fill or filter NULL inputs first.
    """
    found = known or joint_moments(df, cols)
    variance = np.diag(found.covariance)
    with np.errstate(invalid="ignore"):
        deviation = np.sqrt(np.where(np.abs(variance) <= 1e-12, np.nan, variance))
    rows = []
    for i, a in enumerate(found.names):
        for j in range(i + 1, len(found.names)):
            r = float(found.covariance[i, j] / (deviation[i] * deviation[j]))
            rows.append((a, found.names[j], found.rows, None if math.isnan(r) else r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def correlated_pairs(corr: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs whose signed r is strictly above ``threshold`` (NULL never qualifies)."""
    return corr.where(F.col("r") > threshold).select("col_a", "col_b", "r")


def pair_trends(df: DataFrame, pairs: Sequence[tuple[str, str]], known: JointMoments | None = None) -> DataFrame:
    """Least-squares line predicting ``b`` from ``a`` for each pair.

    The lines come from one aggregate, or without reading ``df`` if the moments of
    its columns are ``known``.
    """
    schema = "col_a string, col_b string, slope double, intercept double"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    if known:
        return df.sparkSession.createDataFrame([(a, b, *known.line(a, b)) for a, b in pairs], schema)
    aggs = []
    for k, (a, b) in enumerate(pairs):
        xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.covar_pop(xa, xb).alias(f"c{k}"), F.var_pop(xa).alias(f"v{k}"),
                 F.avg(xa).alias(f"ma{k}"), F.avg(xb).alias(f"mb{k}")]
    wide = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        slope = F.try_divide(F.col(f"c{k}"), F.col(f"v{k}"))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), slope.alias("slope"),
                                (F.col(f"mb{k}") - slope * F.col(f"ma{k}")).alias("intercept")))
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def entropy(df: DataFrame, label: str = "label") -> float:
    """Base-2 entropy of ``label`` (0 log 0 = 0).

    Only the per-class counts (one row per class) reach the driver.
    """
    counts = [r[1] for r in df.groupBy(label).agg(F.count(F.lit(1))).collect()]
    total = sum(counts)
    return -sum((n / total) * math.log2(n / total) for n in counts if n > 0) if total else 0.0


def information_gain(df: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """h_label, h_given = sum_v p(v) H(label | v), gain and distinct values per column.

    Missing is a value of its own. Counts per (column, value, label) are a
    combined aggregate; the later levels are grouped by column and value,
    so no group needs the raw rows.
    """
    long = unpivot_columns(df, cols, "string", ids=[label])
    cvl = long.groupBy("column_name", "value", label).agg(F.count(F.lit(1)).alias("_n"))
    cv = cvl.groupBy("column_name", "value").agg(
        F.sum("_n").alias("_nv"),
        F.collect_list(F.col("_n")).alias("_ns"),
    )
    # Labels per value are few (two for a binary label), so the list is small.
    h_v = F.aggregate(
        "_ns", F.lit(0.0),
        lambda acc, n: acc + F.when(n > 0, -(n / F.col("_nv")) * F.log2(n / F.col("_nv"))).otherwise(0.0),
    )
    per_col = cv.withColumn("_hv", h_v).groupBy("column_name").agg(
        F.sum("_nv").alias("_N"),
        F.sum(F.col("_nv") * F.col("_hv")).alias("_wh"),
        F.count(F.lit(1)).alias("values"),
    )
    h_label = F.lit(entropy(df, label))
    h_given = F.col("_wh") / F.col("_N")
    return per_col.select(
        "column_name", F.col("values").cast("bigint").alias("values"), h_label.alias("h_label"),
        h_given.alias("h_given"), (F.col("h_label") - h_given).alias("gain"),
    )


def with_group_mean(df: DataFrame, value: str, by: str, name: str, frequent_rows: int = 100_000) -> DataFrame:
    """Every row plus the mean of ``value`` over the rows sharing its ``by`` (NULL is a group).

    A group of ``frequent_rows`` or more never gathers in one task. There are few
    such groups, so their means are broadcast, and their rows are dealt over all
    tasks of the join that looks up the other means.
    """
    means = df.groupBy(F.col(by).alias("_k")).agg(F.avg(F.col(value).cast("double")).alias(name), F.count(F.lit(1)).alias("_n"))
    frequent = means.where(F.col("_n") >= frequent_rows).select(F.col("_k").alias("_f"), F.col(name).alias("_mean"), F.lit(True).alias("_found"))
    # The part is taken from the count: a constant would be dropped from the join's keys, and with it the dealing.
    others = means.select("_k", name, F.when(F.col("_n") < frequent_rows, 0).alias("_p"))
    known = df.join(F.broadcast(frequent), F.col(by).eqNullSafe(F.col("_f")), "left").withColumn(
        "_part", F.when(F.col("_found"), 1 + F.pmod(F.monotonically_increasing_id(), F.lit(10_000))).otherwise(F.lit(0)))
    out = known.join(others, F.col(by).eqNullSafe(F.col("_k")) & (F.col("_part") == F.col("_p")), "left")
    return out.select(*[F.col(f"`{c}`") for c in df.columns], F.when(F.col("_found"), F.col("_mean")).otherwise(F.col(name)).alias(name))


def distribution_drift(old: DataFrame, new: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """How far each column of ``new`` is from the same column of ``old``.

    One row per column: ``old_missing`` and ``new_missing`` (share of rows
    without a value), ``unseen`` (share of all new rows whose value never occurs
    in ``old``) and ``distance``, from 0 for equal distributions to 1 for no value
    in common. For numeric columns it is the largest gap between the two
    running distributions, for the others half the summed difference of the
    values' shares. A share or distance without rows to divide by is NULL.

    Both tables are counted by value first, so a heavy value costs one row per
    task, and the running distributions are spread over many tasks.
    """
    rows = {"old": old.count(), "new": new.count()}

    def counted(cols, kind):
        side = lambda df, is_new: unpivot_columns(df, cols, kind).select("column_name", "value", F.lit(is_new).alias("_new"))
        both = side(old, 0).unionAll(side(new, 1))
        return both.groupBy("column_name", "value").agg(F.count_if(F.col("_new") == 0).alias("old"), F.count_if(F.col("_new") == 1).alias("new"))

    share = lambda count, total: F.try_divide(count.cast("double"), total)
    total = lambda side: F.sum(F.when(F.col("value").isNotNull(), F.col(side)))
    empty = lambda side: F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(side))), F.lit(0))
    parts = []
    for cols, kind in ((numeric, "bigint"), (categorical, "string")):
        if not cols:
            continue
        counts = cut_lineage(counted(cols, kind))
        totals = counts.groupBy("column_name").agg(
            total("old").alias("_old"), total("new").alias("_new"), share(empty("old"), F.lit(rows["old"])).alias("old_missing"),
            share(empty("new"), F.lit(rows["new"])).alias("new_missing"),
            share(F.coalesce(F.sum(F.when(F.col("value").isNotNull() & (F.col("old") == 0), F.col("new"))), F.lit(0)), F.lit(rows["new"])).alias("unseen"))
        present = counts.where(F.col("value").isNotNull())
        gap = lambda a, b: F.abs(share(F.col(a), F.col("_old")) - share(F.col(b), F.col("_new")))
        if kind == "bigint":
            present = running_totals(present, ["column_name"], [F.col("value").asc()], {"old": "_old_upto", "new": "_new_upto"})
            distance = F.max(gap("_old_upto", "_new_upto"))
        else:
            distance = F.sum(gap("old", "new")) / 2
        apart = present.join(totals, "column_name").groupBy("column_name").agg(distance.alias("distance"))
        parts.append(totals.join(apart, "column_name", "left").select("column_name", "old_missing", "new_missing", "unseen", "distance"))
    names = old.sparkSession.createDataFrame([(c,) for c in [*numeric, *categorical]], "column_name string")
    found = parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])
    return names.join(found, "column_name", "left")  # tables without any row still have columns
