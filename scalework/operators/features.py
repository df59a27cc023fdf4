"""Feature preparation: imputation, scaling, frequency indexing, rare-value
capping and target encoding, fitted on training rows only.

Fitted state is small by construction (a mean and deviation per numeric
column; at most ``max_index + 2`` buckets per category column), so it is
collected to the driver as the model and applied as plain Column
expressions: literal maps looked up with ``element_at``. Applying a model
is therefore a narrow projection with no join and no shuffle, however large
the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scalework.operators.ranking import top_k_per_group, with_position
from scalework.operators.tables import unpivot_columns

RARE = 999
_COUNTED_AT_ONCE = 250_000  # rows


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_value(v, value_type: str) -> str:
    if value_type == "double":
        return f"CAST({float(v)!r} AS DOUBLE)" if v == v else "CAST('NaN' AS DOUBLE)"
    return str(int(v))


def _map_lit(pairs: dict, value_type: str) -> Column:
    """A literal ``map<string, value_type>``, parsed by the JVM from one SQL expression.

    Building it from one expression string avoids one driver-to-JVM call
    per entry, which dominates plan construction for wide models.
    """
    if not pairs:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = ", ".join(_sql_text(str(k)) for k in pairs)
    vals = ", ".join(_sql_value(v, value_type) for v in pairs.values())
    return F.expr(f"map_from_arrays(array({keys}), array({vals}))")


def lookup(col: Column, pairs: dict, missing, default, value_type: str) -> Column:
    """``pairs[col]``, ``missing`` when ``col`` is NULL, ``default`` for any other value.

    The column is read once: NULL is looked up as the key ``''`` when no
    real value is ``''``. Every extra reference to a column repeats its
    upstream expression in the generated code, and a wide projection of
    repeated references grows past the size the JIT compiles, which makes
    the whole scan stage several times slower.
    """
    if "" in pairs:
        found = F.element_at(_map_lit(pairs, value_type), col)
        return F.when(col.isNull(), F.lit(missing)).otherwise(F.coalesce(found, F.lit(default)))
    keyed = dict(pairs)
    keyed[""] = missing
    return F.coalesce(F.element_at(_map_lit(keyed, value_type), F.coalesce(col, F.lit(""))), F.lit(default))


# -- numeric columns ---------------------------------------------------------

def fit_imputer(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, present, mean): mean of each column's present values."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(F.col(c).cast("double")).alias(f"{c}__m")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("present"),
                        F.col(f"{c}__m").alias("mean")) for c in cols]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def apply_imputer(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Replace NULL in each column by its fitted mean (as double)."""
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in means.items()
    })


def fit_scaler(df: DataFrame, cols: Sequence[str], ddof: int = 1, impute: bool = True,
               center: bool = True) -> DataFrame:
    """(column_name, mean, stddev) of each column, after mean imputation if asked.

    Filling the missing values with the mean adds zero deviations, so the
    deviation of the filled column follows from the present values alone:
    var = p * var_pop(present) / (n - ddof). One aggregate, no second pass.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__p"), F.avg(x).alias(f"{c}__m"), F.var_pop(x).alias(f"{c}__v")]
    wide = df.agg(*aggs)
    structs = []
    for c in cols:
        n = F.col("_n") if impute else F.col(f"{c}__p")
        var = F.try_divide(F.col(f"{c}__p") * F.col(f"{c}__v"), (n - ddof).cast("double"))
        sd = F.when(n > ddof, F.sqrt(var))
        mean = F.col(f"{c}__m") if center else F.lit(0.0)
        structs.append(F.struct(F.lit(c).alias("column_name"), mean.alias("mean"), sd.alias("stddev")))
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def scaled(col: str, mean: float | None, stddev: float | None, fill: float | None = None) -> Column:
    """(x - mean) / stddev, missing x taken as ``fill``; 0 when stddev is 0 or NULL."""
    x = F.col(col).cast("double")
    if fill is not None:
        x = F.coalesce(x, F.lit(float(fill)))
    if stddev is None or stddev == 0 or mean is None:
        return F.lit(0.0)
    return (x - F.lit(float(mean))) / F.lit(float(stddev))


# -- category columns --------------------------------------------------------

def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) with missing as a value of its own (NULL)."""
    long = unpivot_columns(df, cols, "string")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def fit_frequency_index(df: DataFrame, cols: Sequence[str], max_index: int = 100) -> DataFrame:
    """Index 0, 1, ... per column by descending count, ties by value text.

    Missing is one value, ordered as ''. capped_index = index up to
    ``max_index``, else ``RARE``, leaving at most max_index + 2 buckets.
    Indexes of all values come from a distributed global sort, so a column
    with millions of values is never ordered inside one task.
    """
    counts = category_counts(df, cols)
    order = [F.col("column_name").asc(), F.col("rows").desc(), F.coalesce(F.col("value"), F.lit("")).asc()]
    ranked = with_position(counts, order, position="_pos", group=["column_name"])
    return ranked.select(
        "column_name", "value", "rows",
        (F.col("_pos") - 1).cast("int").alias("idx"),
        F.when(F.col("_pos") - 1 <= max_index, (F.col("_pos") - 1).cast("int")).otherwise(F.lit(RARE)).alias("capped_index"),
    )


def _label_figures(label: str) -> list[Column]:
    y = F.col(label).cast("double")
    return [F.count(F.lit(1)).alias("rows"), F.count(y).alias("labelled"), F.coalesce(F.sum(y), F.lit(0.0)).alias("total")]


def _labelled_counts(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(column_name, value, rows, labelled, total) of every value, missing included.

    A task counts ``_COUNTED_AT_ONCE`` rows at a time and passes the counts on. Its
    memory thus depends neither on the rows it reads nor on how many
    different values a column has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            for i, name in enumerate(cols, start=1):
                cells = pa.table({"value": table.column(i), "y": table.column(0)})
                found = cells.group_by("value", use_threads=False).aggregate([([], "count_all"), ("y", "count"), ("y", "sum")])
                parts = [found[c] for c in ("value", "count_all", "y_count", "y_sum")]
                yield from pa.table([pa.repeat(name, len(found)), *parts], ["column_name", "value", "rows", "labelled", "total"]).to_batches(50_000)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= _COUNTED_AT_ONCE:
                yield from counted(held)
                held, rows = [], 0
        if held:
            yield from counted(held)

    texts = [F.col(c).cast("string").alias(f"_{i}") for i, c in enumerate(cols)]
    parts = df.select(F.col(label).cast("double").alias("_y"), *texts).mapInArrow(
        count, "column_name string, value string, rows bigint, labelled bigint, total double")
    # Dealt out by value first: otherwise each task would gather all its counts in memory again.
    return parts.repartition("column_name", "value").groupBy("column_name", "value").agg(
        F.sum("rows").alias("rows"), F.sum("labelled").alias("labelled"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))


def fit_kept_buckets(df: DataFrame, cols: Sequence[str], label: str = "label", max_index: int = 100) -> DataFrame:
    """Only the kept part of the frequency index, with the labels of each value.

    Columns: column_name, value, rows, idx, capped_index, labelled, total. The
    ``max_index + 1`` most frequent values of each column are found with
    a group limit, which trims every map task to that many values per
    column before the shuffle, so fitting never orders a whole column.
    """
    counts = _labelled_counts(df, cols, label)
    order = [F.col("rows").desc(), F.coalesce(F.col("value"), F.lit("")).asc()]
    top = top_k_per_group(counts, ["column_name"], order, max_index + 1, position="_pos")
    idx = (F.col("_pos") - 1).cast("int")
    return top.select("column_name", "value", "rows", idx.alias("idx"), idx.alias("capped_index"), "labelled", "total")


@dataclass
class CategoryBuckets:
    """Kept values per column (at most max_index + 1 each); the rest is RARE."""

    kept: dict[str, dict[str, int]] = field(default_factory=dict)
    missing: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_index(cls, index: DataFrame) -> CategoryBuckets:
        out = cls()
        for r in index.where(F.col("capped_index") != RARE).select("column_name", "value", "capped_index").collect():
            if r["value"] is None:
                out.missing[r["column_name"]] = r["capped_index"]
            else:
                out.kept.setdefault(r["column_name"], {})[r["value"]] = r["capped_index"]
        return out

    def bucket(self, col: str) -> Column:
        """The capped bucket of each value of ``col``; unseen values go to RARE."""
        kept = self.kept.get(col, {})
        return lookup(F.col(col), kept, self.missing.get(col, RARE), RARE, "int").cast("int")


def fit_target_encoder(df: DataFrame, cols: Sequence[str], label: str = "label",
                       max_index: int = 100) -> tuple[DataFrame, DataFrame]:
    """(kept buckets, encoding), from one count of all values with their labels.

    The encoding holds (column_name, capped_index, rows, mean_label) of each
    non-empty bucket, unsmoothed. Every row has one value in each column,
    missing included, so the ``RARE`` bucket of a column is what the kept
    values leave of the whole table. Both tables have at most
    ``max_index + 2`` rows per column and pass through the driver.
    """
    spark = df.sparkSession
    whole = df.agg(*_label_figures(label)).first()
    buckets = fit_kept_buckets(df, cols, label, max_index)
    kept = buckets.collect()
    mean = lambda total, labelled: total / labelled if labelled else None
    encoding, rest = [], {c: tuple(whole) for c in cols}
    for r in kept:
        column, figures = r["column_name"], (r["rows"], r["labelled"], r["total"])
        encoding.append((column, r["capped_index"], r["rows"], mean(r["total"], r["labelled"])))
        rest[column] = tuple(a - b for a, b in zip(rest[column], figures))
    encoding += [(c, RARE, rows, mean(total, labelled)) for c, (rows, labelled, total) in rest.items() if rows]
    return (spark.createDataFrame(kept, buckets.schema).drop("labelled", "total"),
            spark.createDataFrame(encoding, "column_name string, capped_index int, rows bigint, mean_label double"))


@dataclass
class FeatureModel:
    """The fitted chain: impute and scale numbers, cap and target-encode categories."""

    numeric: list[str]
    categorical: list[str]
    means: dict[str, float | None]
    scale: dict[str, tuple[float | None, float | None]]
    buckets: CategoryBuckets
    encoding: dict[str, dict[int, float]]
    click_rate: float
    tables: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def _scaled_numbers(self) -> list[Column]:
        return [scaled(c, *self.scale[c], fill=self.means[c]).alias(c) for c in self.numeric]

    def _encoded(self, column: str) -> tuple[dict[str, float], float, float]:
        """Mean label of each kept value of a category column, of a missing one, and of all others.

        This composes the two lookups, value to bucket and bucket to mean label.
        """
        enc = self.encoding.get(column, {})
        rare = enc.get(RARE, self.click_rate)
        direct = {v: enc.get(b, rare) for v, b in self.buckets.kept.get(column, {}).items()}
        return direct, float(enc.get(self.buckets.missing.get(column, RARE), rare)), float(rare)

    def columns(self) -> list[Column]:
        """Feature expressions: scaled numbers, then encoded categories (doubles), each a single ``element_at``."""
        return self._scaled_numbers() + [lookup(F.col(c), *self._encoded(c), "double").alias(c) for c in self.categorical]

    def vectors(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` and the features of ``columns`` as one vector, ``features``: the form that models are fitted on.

        Categories are looked up by hash for a batch at a time. ``element_at`` compares
        a rare value with every kept one, which adds up over a whole training log.
        """
        width, numbers = len(self.numeric) + len(self.categorical), len(self.numeric)
        tables = []
        for c in self.categorical:
            direct, missing, rare = self._encoded(c)
            tables.append((pa.array([*direct, None], pa.string()), np.array([*direct.values(), missing, rare], float)))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n, first = batch.num_rows, len(keep)
                cells = np.empty((n, width))
                for i in range(numbers):
                    cells[:, i] = batch.column(first + i).to_numpy(zero_copy_only=False)
                for i, (values, means) in enumerate(tables, start=numbers):
                    place = pc.index_in(batch.column(first + i), value_set=values)
                    cells[:, i] = means[place.fill_null(len(values)).to_numpy(zero_copy_only=False)]
                starts = pa.array(np.arange(n + 1, dtype=np.int32) * width)
                yield pa.RecordBatch.from_arrays([*batch.columns[:first], pa.ListArray.from_arrays(starts, pa.array(cells.ravel()))], [*keep, "features"])

        schema = df.select(*keep).schema.add("features", T.ArrayType(T.DoubleType()))
        texts = [F.col(c).cast("string").alias(c) for c in self.categorical]
        return df.select(*keep, *self._scaled_numbers(), *texts).mapInArrow(encode, schema).select(
            *keep, array_to_vector("features").alias("features"))

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Apply the chain: one projection, no join."""
        return df.select(*keep, *self.columns())

    def save(self, path: str) -> None:
        """Store every fitted table as Parquet under ``path``."""
        for name, t in self.tables.items():
            t.write.mode("errorifexists").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, numeric: Sequence[str],
             categorical: Sequence[str]) -> FeatureModel:
        """The chain stored by ``save``, for the given feature columns in that order.

        Every stored table is model-sized (one row per numeric column, at
        most ``max_index + 2`` rows per category column), so it is read
        back to the driver whole.
        """
        tables = {name: spark.read.parquet(f"{path}/{name}")
                  for name in ("imputer", "scaler", "index", "encoding", "click_rate")}
        means = {r["column_name"]: r["mean"] for r in tables["imputer"].collect()}
        scale = {r["column_name"]: (r["mean"], r["stddev"]) for r in tables["scaler"].collect()}
        buckets = CategoryBuckets.from_index(tables["index"])
        encoding: dict[str, dict[int, float]] = {}
        for r in tables["encoding"].collect():
            encoding.setdefault(r["column_name"], {})[r["capped_index"]] = r["mean_label"]
        rate = tables["click_rate"].first()["click_rate"]
        return cls(list(numeric), list(categorical), {c: means.get(c) for c in numeric},
                   {c: scale.get(c, (None, None)) for c in numeric}, buckets, encoding,
                   float(rate) if rate is not None else 0.0, tables)


def fit_features(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                 label: str = "label", max_index: int = 100) -> FeatureModel:
    """Fit the whole chain on ``train``: the labels are read only by the encoder."""
    spark: SparkSession = train.sparkSession
    aggs = [F.count(F.lit(1)).alias("_n"), F.avg(F.col(label).cast("double")).alias("_rate")]
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__p"), F.avg(x).alias(f"{c}__m"), F.var_pop(x).alias(f"{c}__v")]
    row = train.agg(*aggs).first()
    n = row["_n"]
    means, scale = {}, {}
    for c in numeric:
        m, p, v = row[f"{c}__m"], row[f"{c}__p"], row[f"{c}__v"]
        sd = (p * v / (n - 1)) ** 0.5 if (n > 1 and v is not None) else None
        means[c] = m
        scale[c] = (m, sd)
    rate = row["_rate"]
    imputer = spark.createDataFrame([(c, row[f"{c}__p"], means[c]) for c in numeric],
                                    "column_name string, present bigint, mean double")
    scaler = spark.createDataFrame([(c, scale[c][0], scale[c][1]) for c in numeric],
                                   "column_name string, mean double, stddev double")
    index, encoder = fit_target_encoder(train, categorical, label, max_index)
    buckets = CategoryBuckets.from_index(index)
    encoding: dict[str, dict[int, float]] = {}
    for r in encoder.collect():
        encoding.setdefault(r["column_name"], {})[r["capped_index"]] = r["mean_label"]
    tables = {
        "imputer": imputer,
        "scaler": scaler,
        "index": index,
        "encoding": encoder,
        "click_rate": spark.createDataFrame([(float(rate) if rate is not None else None,)], "click_rate double"),
    }
    return FeatureModel(list(numeric), list(categorical), means, scale, buckets, encoding,
                        float(rate) if rate is not None else 0.0, tables)
