"""Reference SQL (DuckDB dialect) for the wine and link-graph jobs.

Iterative graph jobs with a fixed number of steps are written as one CTE
per step.
"""

from __future__ import annotations

MEASURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
FEATURES = MEASURES + ["color"]
ALL = MEASURES + ["quality"]

WINE = ("SELECT *, CAST(1.0 AS DOUBLE) AS color FROM wine_red UNION ALL "
        "SELECT *, CAST(0.0 AS DOUBLE) AS color FROM wine_white")
REG = f"SELECT * FROM ({WINE}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES + ["quality"])


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


WINE_LOAD = f"SELECT {', '.join(ALL + ['color'])} FROM ({WINE})"

WINE_MOMENTS = f"WITH w AS ({WINE})\n" + _union([
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS present, avg({c}) AS mean, var_pop({c}) AS var_pop FROM w"
    for c in ALL + ["color"]])

WINE_RANK_STATISTICS = f"WITH w AS ({WINE})\n" + _union([
    f"SELECT * FROM (SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY {c}) AS INTEGER) AS k, {c} AS value "
    f"FROM w WHERE {c} IS NOT NULL QUALIFY k IN (2, 4))" for c in ALL])

WINE_CORRELATION_MATRIX = f"WITH x AS ({REG})\n" + _union([
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL "
    f"ELSE covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})) END AS r FROM x"
    for i, a in enumerate(ALL + ["color"]) for b in (ALL + ["color"])[i + 1:]])

WINE_BOX_BY_QUALITY = f"""
WITH w AS (SELECT quality, alcohol AS v FROM ({WINE}) WHERE alcohol IS NOT NULL AND quality IS NOT NULL),
q AS (SELECT quality, count(*) AS rows, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM w GROUP BY quality),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.quality, CAST(f.rows AS BIGINT) AS rows, f.q1, f.median, f.q3, f.iqr,
       min(w.v) FILTER (WHERE w.v >= f.lo) AS low, max(w.v) FILTER (WHERE w.v <= f.hi) AS high,
       CAST(count_if(w.v < f.lo OR w.v > f.hi) AS BIGINT) AS outliers
FROM f JOIN w USING (quality) GROUP BY ALL
"""

WINE_STANDARDIZE = f"WITH r AS ({REG})\n" + _union([
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS stddev FROM r" for c in FEATURES])


WINE_SCALED_VARIANTS = f"WITH r AS ({REG})\n" + _union(
    [f"SELECT 'population' AS variant, '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS stddev FROM r"
     for c in FEATURES]
    + [f"SELECT 'sample', '{c}', avg({c}), stddev_samp({c}) FROM r" for c in FEATURES]
    + [f"SELECT 'sample_uncentred', '{c}', CAST(0.0 AS DOUBLE), stddev_samp({c}) FROM r" for c in FEATURES])


def _z() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)
    zs = ", ".join(f"CASE WHEN s.s_{c} = 0 THEN 0.0 ELSE (r.{c} - s.m_{c}) / s.s_{c} END AS {c}" for c in FEATURES)
    return f"r AS ({REG}), s AS (SELECT {stats} FROM r), z AS (SELECT {zs}, r.quality AS y, r.color AS tag FROM r, s)"


WINE_BASELINE = f"""
WITH {_z()}
SELECT CAST(count(*) AS BIGINT) AS rows, avg(y) AS bias, avg((y - (SELECT avg(y) FROM z)) ^ 2) AS mse FROM z
"""


def _gradient_step() -> str:
    grads = ", ".join([f"avg(e) AS g_bias"] + [f"avg(e * {c}) AS g_{c}" for c in FEATURES])
    w1 = ", ".join([f"b.w0 - 0.1 * 2 * g.g_bias AS w_bias"] + [f"-0.1 * 2 * g.g_{c} AS w_{c}" for c in FEATURES])
    pred = " + ".join(["w.w_bias"] + [f"w.w_{c} * z.{c}" for c in FEATURES])
    terms = _union([f"SELECT 'bias' AS term, w_bias AS weight, (SELECT mse FROM m) AS mse_after FROM w"] + [
        f"SELECT '{c}', w_{c}, (SELECT mse FROM m) FROM w" for c in FEATURES])
    return f"""
WITH {_z()},
b AS (SELECT avg(y) AS w0 FROM z),
e0 AS (SELECT z.*, b.w0 - z.y AS e FROM z, b),
g AS (SELECT {grads} FROM e0),
w AS (SELECT {w1} FROM g, b),
m AS (SELECT avg(({pred} - z.y) ^ 2) AS mse FROM z, w)
{terms}
"""


WINE_GRADIENT_STEP = _gradient_step()

# -- link graph -----------------------------------------------------------------

EDGES = r"""
lines AS (SELECT DISTINCT node_id, links FROM link_lists),
parsed AS (
  SELECT node_id, regexp_extract_all(links, '[''"]([0-9]+)[''"]\s*:\s*([0-9]+)', 1) AS k,
         regexp_extract_all(links, '[''"]([0-9]+)[''"]\s*:\s*([0-9]+)', 2) AS v
  FROM lines
),
edges AS (SELECT node_id AS src, CAST(unnest(k) AS BIGINT) AS dst, CAST(unnest(v) AS BIGINT) AS weight FROM parsed),
nodes AS (SELECT node_id FROM lines UNION SELECT dst FROM edges),
outw AS (SELECT src, sum(weight) AS w FROM edges GROUP BY src),
trans AS (SELECT e.src, e.dst, e.weight / o.w AS p FROM edges e JOIN outw o USING (src)),
dang AS (SELECT node_id FROM nodes WHERE node_id NOT IN (SELECT src FROM edges))
"""

GRAPH_EDGES = f"WITH {EDGES} SELECT src, dst, weight FROM edges"

GRAPH_NODE_SUMMARY = f"""
WITH {EDGES}
SELECT CAST((SELECT count(*) FROM nodes) AS BIGINT) AS nodes,
       CAST((SELECT count(DISTINCT node_id) FROM lines) AS BIGINT) AS listed,
       CAST((SELECT count(DISTINCT src) FROM edges) AS BIGINT) AS sources,
       CAST((SELECT count(*) FROM dang) AS BIGINT) AS dangling,
       CAST((SELECT count(*) FROM edges) AS BIGINT) AS edges,
       CAST((SELECT sum(weight) FROM edges) AS BIGINT) AS total_weight,
       (SELECT sum(weight) FROM edges) / (SELECT count(DISTINCT src) FROM edges) AS mean_out_degree
"""

GRAPH_OUT_DEGREES = f"""
WITH {EDGES}
SELECT src AS node_id, CAST(sum(weight) AS BIGINT) AS out_degree, CAST(count(DISTINCT dst) AS BIGINT) AS targets
FROM edges GROUP BY src
"""

GRAPH_IN_DEGREES = f"""
WITH {EDGES}
SELECT dst AS node_id, CAST(sum(weight) AS BIGINT) AS in_degree, CAST(count(DISTINCT src) AS BIGINT) AS sources
FROM edges GROUP BY dst
"""

GRAPH_ADJACENCY_LISTS = f"""
WITH {EDGES},
lists AS (SELECT src AS node_id, list(dst ORDER BY dst) AS targets, list(weight ORDER BY dst) AS weights
          FROM edges GROUP BY src)
SELECT n.node_id, coalesce(l.targets, []::BIGINT[]) AS targets, coalesce(l.weights, []::BIGINT[]) AS weights
FROM nodes n LEFT JOIN lists l USING (node_id)
"""

GRAPH_TOP_OUT_DEGREES = f"""
WITH d AS ({GRAPH_OUT_DEGREES})
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, node_id) AS INTEGER) AS position, node_id, out_degree
FROM d QUALIFY position <= 10
"""

GRAPH_TRANSITION_PROBABILITIES = f"WITH {EDGES} SELECT src, dst, p FROM trans"


def _pagerank_steps(steps: int) -> str:
    ctes = ["n AS (SELECT count(*) AS n FROM nodes)", "r0 AS (SELECT node_id, 1.0 / (SELECT n FROM n) AS rank FROM nodes)"]
    for t in range(1, steps + 1):
        p = f"r{t - 1}"
        ctes.append(f"m{t} AS (SELECT coalesce(sum(rank), 0) AS m FROM {p} WHERE node_id IN (SELECT node_id FROM dang))")
        ctes.append(
            f"c{t} AS (SELECT t.dst AS node_id, sum(r.rank * t.p) AS inc FROM trans t JOIN {p} r ON r.node_id = t.src GROUP BY t.dst)")
        ctes.append(
            f"r{t} AS (SELECT x.node_id, 0.15 / (SELECT n FROM n) + 0.85 * ((SELECT m FROM m{t}) / (SELECT n FROM n) "
            f"+ coalesce(c.inc, 0)) AS rank FROM nodes x LEFT JOIN c{t} c USING (node_id))")
    return ",\n".join(ctes)


PAGERANK_WEIGHTED = f"WITH {EDGES}, {_pagerank_steps(10)} SELECT node_id, rank FROM r10"

PAGERANK_TRACE = f"WITH {EDGES}, {_pagerank_steps(10)}\n" + _union([
    f"SELECT CAST({t} AS INTEGER) AS step, (SELECT m FROM m{t}) AS dangling_before, (SELECT sum(rank) FROM r{t}) AS total_after"
    for t in range(1, 11)])

PAGERANK_TOP_TITLES = f"""
WITH pr AS ({PAGERANK_WEIGHTED}),
top AS (SELECT CAST(row_number() OVER (ORDER BY rank DESC, node_id) AS INTEGER) AS position, node_id, rank FROM pr
        QUALIFY position <= 20)
SELECT top.position, top.node_id, t.title, top.rank FROM top JOIN page_titles t ON t.page_id = top.node_id
"""


def _unweighted_steps(steps: int) -> str:
    ctes = [
        "v AS (SELECT DISTINCT node_id FROM lines)",
        "ue AS (SELECT DISTINCT src, dst FROM edges WHERE dst IN (SELECT node_id FROM v))",
        "od AS (SELECT src, count(*) AS d FROM ue GROUP BY src)",
        "u0 AS (SELECT node_id, 1.0 AS rank FROM v)",
    ]
    for t in range(1, steps + 1):
        p = f"u{t - 1}"
        ctes.append(
            f"uc{t} AS (SELECT e.dst AS node_id, sum(r.rank / o.d) AS inc FROM ue e JOIN od o USING (src) "
            f"JOIN {p} r ON r.node_id = e.src GROUP BY e.dst)")
        ctes.append(f"u{t} AS (SELECT v.node_id, 0.15 + 0.85 * coalesce(c.inc, 0) AS rank FROM v LEFT JOIN uc{t} c USING (node_id))")
    return ",\n".join(ctes)


PAGERANK_UNWEIGHTED_SOURCES = f"""
WITH {EDGES}, {_unweighted_steps(10)}
SELECT node_id, rank * (SELECT count(*) FROM v) / (SELECT sum(rank) FROM u10) AS rank FROM u10
"""

REFERENCE = {
    "wine_load": WINE_LOAD,
    "wine_moments": WINE_MOMENTS,
    "wine_rank_statistics": WINE_RANK_STATISTICS,
    "wine_correlation_matrix": WINE_CORRELATION_MATRIX,
    "wine_box_by_quality": WINE_BOX_BY_QUALITY,
    "wine_standardize": WINE_STANDARDIZE,
    "wine_baseline": WINE_BASELINE,
    "wine_gradient_step": WINE_GRADIENT_STEP,
    "graph_edges": GRAPH_EDGES,
    "graph_node_summary": GRAPH_NODE_SUMMARY,
    "graph_out_degrees": GRAPH_OUT_DEGREES,
    "graph_in_degrees": GRAPH_IN_DEGREES,
    "wine_scaled_variants": WINE_SCALED_VARIANTS,
    "graph_adjacency_lists": GRAPH_ADJACENCY_LISTS,
    "graph_top_out_degrees": GRAPH_TOP_OUT_DEGREES,
    "graph_transition_probabilities": GRAPH_TRANSITION_PROBABILITIES,
    "pagerank_weighted": PAGERANK_WEIGHTED,
    "pagerank_trace": PAGERANK_TRACE,
    "pagerank_top_titles": PAGERANK_TOP_TITLES,
    "pagerank_unweighted_sources": PAGERANK_UNWEIGHTED_SOURCES,
}
