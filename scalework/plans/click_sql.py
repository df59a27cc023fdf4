"""Reference SQL (DuckDB dialect) for the click-log jobs, over the raw tables by name.

Each constant states what one job returns, written independently of the
Spark code as plain SQL. ``TYPED_CLICK`` is the shared typing and
validation step.
"""

from __future__ import annotations

INTS = [f"i{j}" for j in range(1, 14)]
CATS = [f"c{j}" for j in range(1, 27)]
ALL = ["label"] + INTS + CATS


def _typed(table: str, labelled: bool = True) -> str:
    cols = (["CAST(label AS INTEGER) AS label"] if labelled else [])
    cols += [f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE CAST({c} AS BIGINT) END AS {c}" for c in INTS]
    cols += [f"NULLIF({c}, '') AS {c}" for c in CATS]
    conds = (["label IN ('0', '1')"] if labelled else [])
    conds += [f"({c} IS NULL OR {c} = '' OR (regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL))"
              for c in INTS]
    return f"SELECT {', '.join(cols)} FROM {table} WHERE {' AND '.join(conds)}"


TYPED_CLICK = _typed("click_train")
TYPED_CLICK_TEST = _typed("click_test", labelled=False)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CLICK_INGEST = TYPED_CLICK

CLICK_MISSING_COUNTS = "WITH raw AS (SELECT * FROM click_train)\n" + _union([
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL OR {c} = '') AS BIGINT) AS empty, "
    f"CAST(count(*) AS BIGINT) AS rows, count_if({c} IS NULL OR {c} = '') / count(*) AS empty_share FROM raw"
    for c in ALL])

CLICK_LABEL_DISTRIBUTION = f"""
WITH t AS ({TYPED_CLICK})
SELECT label, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM t) AS share
FROM t GROUP BY label
"""


def _profile_part(c: str, numeric: bool) -> str:
    if numeric:
        stats = (f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
                 f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev")
    else:
        stats = "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, " \
                "CAST(NULL AS DOUBLE) AS stddev"
    return (f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS present, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS missing, (count(*) - count({c})) / count(*) AS missing_share, "
            f"CAST(count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS BIGINT) AS distinct_values, "
            f"{stats} FROM t")


CLICK_PROFILE = f"WITH t AS ({TYPED_CLICK})\n" + _union(
    [_profile_part(c, True) for c in INTS] + [_profile_part(c, False) for c in CATS])

CLICK_PRUNE_COLUMNS = f"""
WITH p AS ({CLICK_PROFILE})
SELECT column_name, missing_share, distinct_values,
       (missing_share <= 0.5 AND distinct_values <= 1000000) AS keep
FROM p
"""

CLICK_STATS_BY_LABEL = f"WITH t AS ({TYPED_CLICK})\n" + _union([
    f"SELECT label, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS present, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CAST(median(CAST({c} AS DOUBLE)) AS DOUBLE) AS median FROM t GROUP BY label" for c in INTS])


def _top_values_part(c: str, numeric: bool) -> str:
    return (f"SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC) AS INTEGER) AS position, "
            f"CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM t) AS share "
            f"FROM t WHERE {c} IS NOT NULL GROUP BY {c} QUALIFY position <= 5")


CLICK_TOP_VALUES = f"WITH t AS ({TYPED_CLICK})\n" + _union(
    [f"SELECT * FROM ({_top_values_part(c, True)})" for c in INTS]
    + [f"SELECT * FROM ({_top_values_part(c, False)})" for c in CATS])

CLICK_HISTOGRAMS = f"""
WITH t AS ({TYPED_CLICK}),
long AS ({_union([f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM t WHERE {c} IS NOT NULL" for c in INTS])}),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10 AS w FROM long GROUP BY column_name),
b AS (
  SELECT l.column_name,
         CAST(CASE WHEN r.w > 0 THEN least(floor((l.v - r.lo) / r.w) + 1, 10) ELSE 1 END AS INTEGER) AS bin
  FROM long l JOIN r USING (column_name)
),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT column_name, lo, w, CAST(g.bin AS INTEGER) AS bin FROM r, range(1, 11) g(bin))
SELECT grid.column_name, grid.bin, grid.lo + (grid.bin - 1) * grid.w AS lower, grid.lo + grid.bin * grid.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM grid LEFT JOIN c USING (column_name, bin)
"""


def _numeric_reading() -> str:
    cols = ["coalesce(CAST(label AS DOUBLE), 0) AS label"]
    cols += [f"coalesce(CAST({c} AS DOUBLE), 0) AS {c}" for c in INTS]
    cols += [f"coalesce(CAST(TRY_CAST('0x' || {c} AS UBIGINT) AS DOUBLE), 0) AS {c}" for c in CATS]
    return f"SELECT {', '.join(cols)} FROM ({TYPED_CLICK})"


def _corr_sql(cols: list[str], source: str) -> str:
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = ["count(*) AS n"] + [f"var_pop({c}) AS v_{c}" for c in cols] + [
        f"covar_pop({a}, {b}) AS c_{a}_{b}" for a, b in pairs]
    rows = [f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(n AS BIGINT) AS n, "
            f"CASE WHEN v_{a} = 0 OR v_{b} = 0 THEN NULL ELSE c_{a}_{b} / sqrt(v_{a} * v_{b}) END AS r FROM agg"
            for a, b in pairs]
    return f"WITH x AS ({source}), agg AS (SELECT {', '.join(aggs)} FROM x)\n" + _union(rows)


CLICK_CORRELATION_MATRIX = _corr_sql(ALL, _numeric_reading())

CLICK_CORRELATED_PAIRS = f"SELECT col_a, col_b, r FROM ({CLICK_CORRELATION_MATRIX}) WHERE r > 0.5"


def _trends_sql() -> str:
    pairs = [(a, b) for i, a in enumerate(ALL) for b in ALL[i + 1:]]
    aggs = [f"var_pop({c}) AS v_{c}, avg({c}) AS m_{c}" for c in ALL] + [f"covar_pop({a}, {b}) AS c_{a}_{b}" for a, b in pairs]
    rows = [f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN v_{a} = 0 THEN NULL ELSE c_{a}_{b} / v_{a} END AS slope, "
            f"m_{b} - (CASE WHEN v_{a} = 0 THEN NULL ELSE c_{a}_{b} / v_{a} END) * m_{a} AS intercept FROM agg"
            for a, b in pairs]
    return (f"WITH x AS ({_numeric_reading()}), agg AS (SELECT {', '.join(aggs)} FROM x),\n"
            f"lines AS ({_union(rows)})\n"
            f"SELECT l.col_a, l.col_b, l.slope, l.intercept FROM lines l "
            f"JOIN ({CLICK_CORRELATED_PAIRS}) p USING (col_a, col_b)")


CLICK_PAIR_TRENDS = _trends_sql()

CLICK_INFORMATION_GAIN = f"""
WITH t AS ({TYPED_CLICK}),
hl AS (
  SELECT sum(-p * log2(p)) AS h_label FROM (SELECT count(*) / (SELECT count(*) FROM t) AS p FROM t GROUP BY label)
),
long AS ({_union([f"SELECT '{c}' AS column_name, {c} AS value, label FROM t" for c in CATS])}),
cvl AS (SELECT column_name, value, label, count(*) AS n FROM long GROUP BY ALL),
cv AS (
  SELECT column_name, value, sum(n) AS nv,
         sum(-(n / nv_total) * log2(n / nv_total)) AS hv
  FROM (SELECT *, sum(n) OVER (PARTITION BY column_name, value) AS nv_total FROM cvl)
  GROUP BY column_name, value
),
pc AS (SELECT column_name, CAST(count(*) AS BIGINT) AS values, sum(nv * hv) / sum(nv) AS h_given FROM cv GROUP BY column_name)
SELECT column_name, values, h_label, h_given, h_label - h_given AS gain FROM pc, hl
"""

CLICK_WITH_GROUP_MEAN = f"""
WITH t AS ({TYPED_CLICK})
SELECT *, avg(CAST(label AS DOUBLE)) OVER (PARTITION BY c3) AS c3_mean_label FROM t
"""

_CAT_COUNTS = f"""
long AS ({_union([f"SELECT '{c}' AS column_name, {c} AS value FROM t" for c in CATS])}),
counts AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM long GROUP BY ALL)
"""

CLICK_FREQUENCY_RANK = f"""
WITH t AS ({TYPED_CLICK}), {_CAT_COUNTS}
SELECT column_name, value, rows,
       CAST(rank() OVER (PARTITION BY column_name ORDER BY rows DESC) AS DOUBLE)
         + (count(*) OVER (PARTITION BY column_name, rows) - 1) / 2.0 AS rank
FROM counts WHERE value IS NOT NULL
"""

CLICK_COMPLETE_CASES = f"SELECT * FROM ({TYPED_CLICK}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in ALL)

CLICK_FILL_ZERO = f"SELECT label, {', '.join(f'coalesce({c}, 0) AS {c}' for c in INTS)}, {', '.join(CATS)} FROM ({TYPED_CLICK})"

CLICK_IMPUTE_MEANS = f"WITH t AS ({TYPED_CLICK})\n" + _union([
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS present, avg(CAST({c} AS DOUBLE)) AS mean FROM t"
    for c in INTS])

CLICK_SCALER = f"WITH t AS ({TYPED_CLICK}), m AS (SELECT {', '.join(f'avg(CAST({c} AS DOUBLE)) AS {c}' for c in INTS)} FROM t)\n" + _union([
    f"SELECT '{c}' AS column_name, avg(coalesce(CAST(t.{c} AS DOUBLE), m.{c})) AS mean, "
    f"stddev_samp(coalesce(CAST(t.{c} AS DOUBLE), m.{c})) AS stddev FROM t, m" for c in INTS])

_INDEX = f"""
indexed AS (
  SELECT column_name, value, rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, coalesce(value, '') ASC) - 1 AS INTEGER) AS idx
  FROM counts
)
"""

CLICK_FREQUENCY_INDEX = f"""
WITH t AS ({TYPED_CLICK}), {_CAT_COUNTS}, {_INDEX}
SELECT column_name, value, rows, idx, CAST(CASE WHEN idx <= 100 THEN idx ELSE 999 END AS INTEGER) AS capped_index
FROM indexed
"""

CLICK_TARGET_ENCODING = f"""
WITH t AS ({TYPED_CLICK}), {_CAT_COUNTS}, {_INDEX},
labelled AS ({_union([f"SELECT '{c}' AS column_name, {c} AS value, label FROM t" for c in CATS])}),
bucketed AS (
  SELECT l.column_name, CAST(CASE WHEN i.idx <= 100 THEN i.idx ELSE 999 END AS INTEGER) AS capped_index, l.label
  FROM labelled l JOIN indexed i ON l.column_name = i.column_name AND l.value IS NOT DISTINCT FROM i.value
)
SELECT column_name, capped_index, CAST(count(*) AS BIGINT) AS rows, avg(CAST(label AS DOUBLE)) AS mean_label
FROM bucketed GROUP BY column_name, capped_index
"""

CLICK_RATE_SCORE_METRICS = f"""
WITH t AS ({TYPED_CLICK}),
s AS (SELECT CAST(label AS DOUBLE) AS y, avg(CAST(label AS DOUBLE)) OVER (PARTITION BY c6) AS p FROM t),
ll AS (SELECT avg(-(y * ln(greatest(least(p, 1 - 1e-15), 1e-15)) + (1 - y) * ln(1 - greatest(least(p, 1 - 1e-15), 1e-15)))) AS log_loss FROM s),
g AS (SELECT p, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY p),
tot AS (SELECT sum(pos) AS n_pos, sum(neg) AS n_neg FROM g),
cum AS (
  SELECT p, pos, neg,
         sum(pos) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(neg) OVER (ORDER BY p ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
  FROM g
),
roc AS (SELECT sum(pos * (coalesce(neg_below, 0) + neg / 2.0)) / (max(tot.n_pos) * max(tot.n_neg)) AS auroc FROM cum, tot),
pr AS (
  SELECT tp / tot.n_pos AS recall, tp / (tp + fp) AS precision, row_number() OVER (ORDER BY p DESC) AS k FROM cum, tot
),
pts AS (
  SELECT 0 AS k, 0.0 AS recall, (SELECT precision FROM pr WHERE k = 1) AS precision
  UNION ALL SELECT k, recall, precision FROM pr
),
prc AS (
  SELECT sum((recall - prev_r) * (precision + prev_p) / 2) AS auprc
  FROM (SELECT recall, precision, lag(recall) OVER (ORDER BY k) AS prev_r, lag(precision) OVER (ORDER BY k) AS prev_p FROM pts)
  WHERE prev_r IS NOT NULL
)
SELECT ll.log_loss, roc.auroc, prc.auprc FROM ll, roc, prc
"""


def _drift_part(c: str, numeric: bool) -> str:
    shares = (f"SELECT v, coalesce(a.n, 0) / (SELECT count({c}) FROM t) AS s, coalesce(b.n, 0) / (SELECT count({c}) FROM u) AS r "
              f"FROM (SELECT {c} AS v, count(*) AS n FROM t WHERE {c} IS NOT NULL GROUP BY {c}) a "
              f"FULL JOIN (SELECT {c} AS v, count(*) AS n FROM u WHERE {c} IS NOT NULL GROUP BY {c}) b USING (v)")
    distance = (f"SELECT max(abs(x)) FROM (SELECT sum(s - r) OVER (ORDER BY v) AS x FROM ({shares}))" if numeric
                else f"SELECT sum(abs(s - r)) / 2 FROM ({shares})")
    return (f"SELECT '{c}' AS column_name, (SELECT count(*) - count({c}) FROM t) / (SELECT count(*) FROM t) AS train_missing, "
            f"(SELECT count(*) - count({c}) FROM u) / (SELECT count(*) FROM u) AS test_missing, "
            f"(SELECT count(*) FROM u WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM t WHERE {c} IS NOT NULL)) "
            f"/ (SELECT count(*) FROM u) AS unseen, ({distance}) AS distance")


CLICK_LOG_DRIFT = f"WITH t AS MATERIALIZED ({TYPED_CLICK}), u AS MATERIALIZED ({TYPED_CLICK_TEST})\n" + _union(
    [_drift_part(c, True) for c in INTS] + [_drift_part(c, False) for c in CATS])

REFERENCE = {
    "click_ingest": CLICK_INGEST,
    "click_missing_counts": CLICK_MISSING_COUNTS,
    "click_label_distribution": CLICK_LABEL_DISTRIBUTION,
    "click_profile": CLICK_PROFILE,
    "click_prune_columns": CLICK_PRUNE_COLUMNS,
    "click_log_drift": CLICK_LOG_DRIFT,
    "click_stats_by_label": CLICK_STATS_BY_LABEL,
    "click_top_values": CLICK_TOP_VALUES,
    "click_histograms": CLICK_HISTOGRAMS,
    "click_correlation_matrix": CLICK_CORRELATION_MATRIX,
    "click_correlated_pairs": CLICK_CORRELATED_PAIRS,
    "click_pair_trends": CLICK_PAIR_TRENDS,
    "click_information_gain": CLICK_INFORMATION_GAIN,
    "click_with_group_mean": CLICK_WITH_GROUP_MEAN,
    "click_frequency_rank": CLICK_FREQUENCY_RANK,
    "click_complete_cases": CLICK_COMPLETE_CASES,
    "click_fill_zero": CLICK_FILL_ZERO,
    "click_impute_means": CLICK_IMPUTE_MEANS,
    "click_scaler": CLICK_SCALER,
    "click_frequency_index": CLICK_FREQUENCY_INDEX,
    "click_target_encoding": CLICK_TARGET_ENCODING,
    "click_rate_score_metrics": CLICK_RATE_SCORE_METRICS,
    "click_ingest_incremental": CLICK_INGEST,
}
