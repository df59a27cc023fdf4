"""Weighted directed graphs: parsing, degree statistics and iterative ranking.

The edge table ``(src, dst, p)`` is static: it is hash partitioned by
``src`` and persisted once, so each step of an iteration shuffles only the
rank table and the per-target contributions (combined map-side), never the
edges. Every step's ranks are written to a step folder in the shared
store, which cuts the lineage (the plan does not grow with the step count)
and lets a stopped run resume from its last finished step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalework.session import cut_lineage

_ID = r"""['"]([0-9]+)['"]"""
_ENTRY_RE = rf"""{_ID}\s*:\s*([0-9]+)"""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _kept_by(table: DataFrame, *keys: str) -> DataFrame:
    """``table`` persisted in partitions by ``keys`` and sorted there, so that joins on them neither move nor sort it again."""
    spark = table.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return table.repartition(parts, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)


# -- parsing -------------------------------------------------------------------

def parse_adjacency(lines: DataFrame, node: str = "node_id", links: str = "links") -> tuple[DataFrame, DataFrame]:
    """(edges(src, dst, weight), quarantine(node_id, links, reason)).

    A line is valid when ``links`` is a dict of single- or double-quoted
    decimal ids to positive integers (white space ignored) with no id
    twice. Parsing is a per-row regular-expression projection; repeated
    lines for the same node are identical copies and count once.
    """
    from scalework.functions.maps import is_weight_map

    uniq = lines.dropDuplicates([node])
    keys = F.regexp_extract_all(F.col(links), F.lit(_ENTRY_RE), 1)
    vals = F.regexp_extract_all(F.col(links), F.lit(_ENTRY_RE), 2)
    parsed = uniq.select(node, links, keys.alias("_k"), vals.alias("_v"))
    dst_ok = F.forall("_k", lambda k: k.try_cast("bigint").isNotNull())
    w_ok = F.forall("_v", lambda v: F.coalesce(v.try_cast("bigint") > 0, F.lit(False)))
    reason = (
        F.when(~is_weight_map(F.col(links)), F.lit("not a dict of quoted ids to integers"))
        .when(~dst_ok, F.lit("target id does not fit in 64 bits"))
        .when(~w_ok, F.lit("weight is not a positive 64-bit integer"))
        .when(F.size("_k") != F.size(F.array_distinct("_k")), F.lit("target id listed twice"))
    )
    tagged = parsed.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull())
    edges = good.select(F.col(node).alias("src"), F.explode(F.arrays_zip("_k", "_v")).alias("_e")).select(
        "src", F.col("_e._k").cast("bigint").alias("dst"), F.col("_e._v").cast("bigint").alias("weight"))
    bad = tagged.where(F.col("reason").isNotNull()).select(node, links, "reason")
    return edges, bad


def node_table(lines: DataFrame, edges: DataFrame, node: str = "node_id") -> DataFrame:
    """(node_id, dangling): every listed node and every target; dangling = no out-edge."""
    listed = lines.select(F.col(node).alias("node_id"))
    targets = edges.select(F.col("dst").alias("node_id"))
    allnodes = listed.unionAll(targets).distinct()
    sources = edges.select(F.col("src").alias("node_id")).distinct().withColumn("_has_out", F.lit(True))
    return allnodes.join(sources, "node_id", "left").select(
        "node_id", F.col("_has_out").isNull().alias("dangling"))


def weighted_edges(pairs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(src, dst, weight) from one row per link occurrence: weight = occurrences of the pair.

    The count combines map-side, so a pair repeated a billion times is one
    partial row per task.
    """
    return pairs.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).cast("bigint").alias("weight"))


def adjacency_lists(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node_id, neighbors): sorted (dst, weight) list of every node, empty for dangling nodes.

    A node's list holds its own out-links, so it is no larger than the
    input line it was parsed from.
    """
    lists = edges.groupBy(F.col("src").alias("node_id")).agg(
        F.array_sort(F.collect_list(F.struct("dst", "weight"))).alias("_n"))
    empty = F.array().cast("array<struct<dst:bigint,weight:bigint>>")
    return nodes.select("node_id").join(lists, "node_id", "left").select(
        "node_id", F.coalesce(F.col("_n"), empty).alias("neighbors"))


# -- statistics ---------------------------------------------------------------

def out_degrees(edges: DataFrame) -> DataFrame:
    """(node_id, out_degree, targets): degree is the sum of weights."""
    return edges.groupBy(F.col("src").alias("node_id")).agg(
        F.sum("weight").cast("bigint").alias("out_degree"), F.count_distinct("dst").alias("targets"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """(node_id, in_degree, sources): weighted in-degree of every node that has in-links.

    Links pile onto popular pages, so the sum is combined map-side: a page
    linked from everywhere adds one partial row per task, not one per link.
    """
    return edges.groupBy(F.col("dst").alias("node_id")).agg(
        F.sum("weight").cast("bigint").alias("in_degree"), F.count_distinct("src").alias("sources"))


def transition_probabilities(edges: DataFrame) -> DataFrame:
    """(src, dst, p) with p = weight / total weight out of src."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    return edges.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))


def node_summary(lines: DataFrame, edges: DataFrame, nodes: DataFrame, node: str = "node_id") -> DataFrame:
    """nodes, listed, sources, dangling, edges, total_weight and mean out-degree, one row."""
    n = nodes.agg(F.count(F.lit(1)).alias("nodes"), F.count_if(~F.col("dangling")).alias("sources")).first()
    e = edges.agg(F.count(F.lit(1)).alias("edges"), F.sum("weight").alias("w")).first()
    listed = lines.select(node).distinct().count()
    sources = n["sources"]
    total_w = int(e["w"] or 0)
    mean = total_w / sources if sources else None
    return lines.sparkSession.createDataFrame(
        [(n["nodes"], listed, sources, n["nodes"] - sources, e["edges"], total_w, mean)],
        "nodes bigint, listed bigint, sources bigint, dangling bigint, edges bigint, total_weight bigint, "
        "mean_out_degree double")


# -- shortest paths -------------------------------------------------------------

_STEPS_APART = 32


def click_distances(nodes: DataFrame, edges: DataFrame, start: int) -> DataFrame:
    """(node_id, distance): the fewest links from ``start`` to every node, null where no path leads.

    The search goes out step by step. Only the nodes reached last are looked up
    among the links, which stay where they are, so a step costs about as much
    as the links it follows. Every step is checkpointed. What was reached
    earlier is gathered into one table every 32 steps, which keeps the plan of a
    long chain short.
    """
    links = edges.select("src", "dst").where("src != dst").distinct().repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    as_row = lambda df, distance: df.select("node_id", F.lit(distance).cast("int").alias("distance"))
    try:
        last = cut_lineage(as_row(nodes.where(F.col("node_id") == start).distinct(), 0))
        reached, distance = last, 0
        while not last.isEmpty():
            distance += 1
            ahead = links.join(last.select(F.col("node_id").alias("src")), "src").select(F.col("dst").alias("node_id")).distinct()
            last = cut_lineage(as_row(ahead.join(reached, "node_id", "left_anti"), distance))
            reached = reached.unionByName(last)
            if distance % _STEPS_APART == 0:
                reached = cut_lineage(reached.coalesce(links.rdd.getNumPartitions()))
        return nodes.select("node_id").join(reached, "node_id", "left")
    finally:
        links.unpersist()


# -- strong components ----------------------------------------------------------

def _merged(table: DataFrame) -> DataFrame:
    """``table`` marked to be joined by merging: tables of nodes and links grow with the graph, and a broadcast would pass each through the driver."""
    return table.hint("merge")


def _smallest_labels(links: DataFrame) -> DataFrame:
    """(node, up, down): the smallest label among the nodes that reach a node, and among those it reaches.

    Both searches run in the same steps, one forwards and one backwards. Only
    nodes whose label fell in the last step pass it on. A node also takes over
    what the node named by its own label has found; as labels are in random
    order, the stretch covered on a long chain grows by a constant factor with
    each step.
    """
    arcs = links.select(F.inline(F.array(
        F.struct(F.lit("up").alias("way"), F.col("src").alias("node"), F.col("dst").alias("other")),
        F.struct(F.lit("down").alias("way"), F.col("dst").alias("node"), F.col("src").alias("other")))))
    arcs = _kept_by(arcs, "way", "node")
    try:
        ends = arcs.select("node").union(arcs.select("other")).distinct()
        labels = cut_lineage(ends.select(F.explode(F.array(F.lit("up"), F.lit("down"))).alias("way"), "node",
                                         F.col("node").alias("label"), F.lit(True).alias("fell")))
        while not labels.where("fell").isEmpty():
            fell = labels.where("fell").drop("fell")
            named = labels.select("way", F.col("node").alias("label"), F.col("label").alias("offer"))
            offers = arcs.join(_merged(fell), ["way", "node"]).select("way", F.col("other").alias("node"), F.col("label").alias("offer")).unionByName(
                fell.where("label != node").join(_merged(named), ["way", "label"]).select("way", "node", "offer"))
            best = offers.groupBy("way", "node").agg(F.min("offer").alias("offer"))
            labels = cut_lineage(labels.join(_merged(best), ["way", "node"], "left").select(
                "way", "node", F.least("label", "offer").alias("label"), F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("fell")))
        of = lambda way: F.max(F.when(F.col("way") == way, F.col("label"))).alias(way)
        return cut_lineage(labels.groupBy("node").agg(of("up"), of("down")))
    finally:
        arcs.unpersist()


def _on_paths(links: DataFrame) -> DataFrame:
    """The links that start at the end of a link and end at the start of one: others lie on no ring."""
    starts, ends = links.select(F.col("src").alias("dst")).distinct(), links.select(F.col("dst").alias("src")).distinct()
    return links.join(_merged(starts), "dst", "left_semi").join(_merged(ends), "src", "left_semi").select("src", "dst")


def strong_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node_id, component, size, closed): groups of nodes that can all reach one another.

    ``component`` is the smallest id of the group and ``closed`` says that no
    link leads out of it. Where the smallest label that reaches a node is also
    the smallest that it reaches, the node belongs with the node of that label.
    Nodes of one component always agree in both labels, so links between nodes
    that differ are cut, and the rest is searched again. The node with most
    links has the smallest label, which finds the largest component of most
    graphs first; the other labels are in random order, which splits the rest
    into ever smaller parts. Nodes without links left are components of their
    own. Null ids are left out.
    """
    pages = nodes.select("node_id").where("node_id is not null").distinct()
    others = edges.where("src != dst").select("src", "dst").distinct()
    degree = lambda end: others.groupBy(F.col(end).alias("node_id")).agg(F.count(F.lit(1)).alias(end))
    hub = degree("src").join(_merged(degree("dst")), "node_id").agg(
        F.max_by("node_id", F.struct(F.col("src").cast("double") * F.col("dst"), "node_id"))).first()[0]
    # xxhash64 of a single bigint is a permutation of the 64-bit numbers, and so is the exclusive or that
    # gives the hub the smallest of them: no two ids share a label.
    hashed = lambda column: F.xxhash64(column.cast("bigint"))
    label = lambda name: hashed(F.col(name)).bitwiseXOR(hashed(F.lit(hub or 0))).bitwiseXOR(F.lit(-2**63))
    left = cut_lineage(_on_paths(others.select(label("src").alias("src"), label("dst").alias("dst"))))
    found = []
    while not left.isEmpty():
        labels = _smallest_labels(left)
        found.append(labels.where("up = down").select("node", F.col("up").alias("root")))
        at = lambda end: labels.where("up != down").select(F.col("node").alias(end), "up", "down")
        both = left.join(_merged(at("src")), "src").join(_merged(at("dst")), ["dst", "up", "down"])
        left = cut_lineage(_on_paths(both.select("src", "dst")))
    placed = pages.withColumn("node", label("node_id"))
    if found:
        placed = placed.join(_merged(reduce(DataFrame.unionByName, found)), "node", "left")
    else:
        placed = placed.withColumn("root", F.lit(None).cast("bigint"))
    placed = cut_lineage(placed.select("node_id", F.coalesce("root", "node").alias("root")))
    groups = placed.groupBy("root").agg(F.min("node_id").alias("component"), F.count(F.lit(1)).alias("size"))
    root_of = lambda end: placed.select(F.col("node_id").alias(end), F.col("root").alias(f"{end}_root"))
    left_by_links = (edges.where("src != dst").select("src", "dst").join(_merged(root_of("src")), "src").join(_merged(root_of("dst")), "dst")
                     .where("src_root != dst_root").select(F.col("src_root").alias("root")).distinct().withColumn("leaves", F.lit(True)))
    return placed.join(_merged(groups.join(_merged(left_by_links), "root", "left")), "root").select(
        "node_id", "component", "size", F.col("leaves").isNull().alias("closed"))


# -- iteration ----------------------------------------------------------------

@dataclass
class RankRun:
    ranks: DataFrame          # node_id, rank
    steps: int
    trace: list[tuple[int, float, float]]  # (step, dangling mass before, total after)


def iterate_ranks(
    spark: SparkSession,
    nodes: DataFrame,
    transitions: DataFrame,
    state_dir: str,
    max_steps: int,
    update: Callable[[Column, float, int], Column],
    init: float,
    stop: Callable[[DataFrame], bool] | None = None,
    stop_returns_previous: bool = False,
) -> RankRun:
    """Run ``r' = update(incoming, dangling_mass, n)`` from ``r = init`` for up to ``max_steps``.

    ``incoming`` is the sum of r(u) p(u, v) over v's in-edges (0 without
    any). Step t is stored at ``state_dir/step=t``; finished steps found
    there are reused, so a restarted run continues where it stopped.
    A step is stored with the ranks before it as ``prev``, so ``stop(step)``,
    which ends the loop when it returns true, needs no join to compare them.
    """
    nodes = nodes.select("node_id", "dangling").persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    edges = _kept_by(transitions, "src")
    trace: list[tuple[int, float, float]] = []

    def path(t):
        return f"{state_dir}/ranks={t}"

    def load(t):
        return spark.read.parquet(path(t))

    try:
        if path_exists(spark, f"{path(0)}/_SUCCESS"):
            ranks = load(0)
        else:
            nodes.select("node_id", "dangling", F.lit(float(init)).alias("rank")).write.mode("overwrite").parquet(path(0))
            ranks = load(0)
        steps_run = 0
        result = ranks

        def masses(df):
            row = df.agg(F.sum("rank").alias("t"),
                         F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("m")).first()
            return float(row["t"] or 0.0), float(row["m"] or 0.0)

        _, mass = masses(ranks)
        for t in range(1, max_steps + 1):
            if not path_exists(spark, f"{path(t)}/_SUCCESS"):
                contrib = (edges.join(ranks.select(F.col("node_id").alias("src"), "rank"), "src")
                           .groupBy(F.col("dst").alias("node_id"))
                           .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
                new = ranks.join(contrib, "node_id", "left").select(
                    "node_id", "dangling", update(F.coalesce(F.col("_in"), F.lit(0.0)), mass, n).alias("rank"), F.col("rank").alias("prev"))
                new.write.mode("overwrite").parquet(path(t))
            new_ranks = load(t)
            steps_run = t
            total, next_mass = masses(new_ranks)
            trace.append((t, mass, total))
            mass = next_mass
            result = new_ranks
            if stop is not None and stop(new_ranks):
                if stop_returns_previous:
                    result = ranks
                break
            ranks = new_ranks
        return RankRun(result.select("node_id", "rank"), steps_run, trace)
    finally:
        edges.unpersist()
        nodes.unpersist()


def pagerank(spark: SparkSession, nodes: DataFrame, transitions: DataFrame, state_dir: str, alpha: float = 0.15,
             max_steps: int = 10, tol: float | None = None) -> RankRun:
    """r'(v) = alpha/N + (1 - alpha)(m/N + incoming(v)), m = rank held by dangling nodes.

    alpha is the teleport probability and ranks keep summing to 1. With
    ``tol`` the loop also stops once no rank moves by more than ``tol``.
    """
    def update(incoming, m, n):
        return F.lit(alpha / n) + F.lit(1 - alpha) * (F.lit(m / n) + incoming)

    stop = None
    if tol is not None:
        def stop(step):
            return (step.agg(F.max(F.abs(F.col("rank") - F.col("prev")))).first()[0] or 0.0) <= tol

    n = nodes.count()
    return iterate_ranks(spark, nodes, transitions, state_dir, max_steps, update, 1.0 / n if n else 0.0, stop)


def power_iteration(spark: SparkSession, nodes: DataFrame, transitions: DataFrame, state_dir: str,
                    max_steps: int = 100, rtol: float = 1e-5, atol: float = 1e-8) -> RankRun:
    """x_t = P^T x_(t-1) without teleport, so dangling nodes leak mass.

    Stops at the first step where every node satisfies
    |x_t - x_(t-1)| <= atol + rtol |x_(t-1)| and returns x_(t-1).
    """
    def update(incoming, m, n):
        return incoming

    def stop(step):
        bad = step.agg(F.count_if(F.abs(F.col("rank") - F.col("prev")) > atol + rtol * F.abs(F.col("prev")))).first()[0]
        return bad == 0

    n = nodes.count()
    return iterate_ranks(spark, nodes, transitions, state_dir, max_steps, update, 1.0 / n if n else 0.0, stop,
                         stop_returns_previous=True)


def unweighted_pagerank(spark: SparkSession, lines: DataFrame, edges: DataFrame, state_dir: str,
                        reset: float = 0.15, max_steps: int = 10, node: str = "node_id") -> DataFrame:
    """Graph-library variant: listed nodes only, weights ignored, not normalised.

    r'(v) = reset + (1 - reset) sum r(u)/outdeg(u); rank of vertices without
    out-edges is not passed on; after the steps ranks are scaled to sum to N.
    """
    vertices = lines.select(F.col(node).alias("node_id")).distinct()
    kept = edges.select("src", "dst").distinct().join(
        vertices.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
    outdeg = kept.groupBy("src").agg(F.count(F.lit(1)).alias("_d"))
    transitions = kept.join(outdeg, "src").select("src", "dst", (1.0 / F.col("_d")).alias("p"))
    nodes = vertices.withColumn("dangling", F.lit(False))

    def update(incoming, m, n):
        return F.lit(reset) + F.lit(1 - reset) * incoming

    run = iterate_ranks(spark, nodes, transitions, state_dir, max_steps, update, 1.0)
    n = vertices.count()
    total = run.ranks.agg(F.sum("rank")).first()[0] or 0.0
    scale = n / total if total else 0.0
    return run.ranks.select("node_id", (F.col("rank") * F.lit(scale)).alias("rank"))
