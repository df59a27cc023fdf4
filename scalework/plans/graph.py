"""Link-graph jobs over ``link_lists`` (node and dict of weighted targets) and ``page_titles``.

Nodes are every listed node and every target; a node without out-edges is
dangling. Iterative jobs keep their per-step state in a folder of the
shared store named after the input's files and the settings, so rerunning a
stopped job resumes from its last finished step. Changed input, or a run that
has finished, starts afresh.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scalework.functions.maps import weight_map
from scalework.operators import graph as g
from scalework.operators.ranking import extremes
from scalework.operators.sampling import sample_fraction, sample_n
from scalework.session import cut_lineage, run_dir, shared_dir
from scalework.sources.tables import read_table, table_path, write_table

ALPHA = 0.15
STEPS = 10


def _graph(spark: SparkSession, root: str):
    lines = read_table(spark, root, "link_lists")
    edges, bad = g.parse_adjacency(lines)
    return lines, edges, bad


@contextmanager
def iteration_state(spark: SparkSession, root: str, job: str, **settings) -> Iterator[str]:
    """Folder for a job's finished steps: that of a stopped run over the same files and settings, or a new one.

    The files are told apart by name, size and time of change. When the block
    ends without an error the run is marked as finished and not used again.
    """
    source = table_path(root, "link_lists")
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")  # reads no content
    identity = files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    key = hashlib.sha1(repr((source, tuple(identity), sorted(settings.items()))).encode()).hexdigest()[:16]
    base, run = f"{shared_dir(spark)}/scalework/{job}/state-{key}", 0
    while g.path_exists(spark, f"{base}/run-{run}/finished/_SUCCESS"):
        run += 1
    yield f"{base}/run-{run}"
    spark.range(1).write.parquet(f"{base}/run-{run}/finished")


def graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Weighted edge table; bad lines quarantined; edge and node tables written."""
    dst = run_dir(spark, "graph_edges")
    lines, edges, bad = _graph(spark, root)
    bad.write.parquet(f"{dst}/quarantine")
    stored = write_table(edges, f"{dst}/edges")
    g.node_table(lines, stored).write.parquet(f"{dst}/nodes")
    return stored


def graph_node_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of nodes, listed nodes, sources, dangling nodes, edges and weight."""
    lines, edges, _ = _graph(spark, root)
    edges = edges.cache()
    try:
        return g.node_summary(lines, edges, g.node_table(lines, edges))
    finally:
        edges.unpersist()


def graph_out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Weighted out-degree and distinct targets of every node with out-links."""
    _, edges, _ = _graph(spark, root)
    return g.out_degrees(edges)


def graph_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Weighted in-degree and distinct linking sources of every node that has in-links."""
    _, edges, _ = _graph(spark, root)
    return g.in_degrees(edges)


def graph_adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every node with its out-link targets and their weights, in target order; empty when dangling."""
    lines, edges, _ = _graph(spark, root)
    lists = g.adjacency_lists(g.node_table(lines, edges), edges)
    return lists.select("node_id", F.col("neighbors.dst").alias("targets"), F.col("neighbors.weight").alias("weights"))


def graph_top_out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest weighted out-degrees, ties by node id."""
    deg = graph_out_degrees(spark, root)
    top = extremes(deg, [F.col("out_degree").desc(), F.col("node_id").asc()], 10).collect()
    return spark.createDataFrame([(i + 1, r["node_id"], r["out_degree"]) for i, r in enumerate(top)],
                                 "position int, node_id bigint, out_degree bigint")


def graph_click_distance(spark: SparkSession, root: str, start: int | None = None) -> DataFrame:
    """The fewest clicks from a start page to every page, null where no links lead.

    By default the start is the page with the largest total out-weight, ties by node id.
    """
    lines, edges, _ = _graph(spark, root)
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nodes = cut_lineage(g.node_table(lines, edges).select("node_id"))
        if start is None:
            first = (extremes(g.out_degrees(edges), [F.col("out_degree").desc(), F.col("node_id").asc()], 1).first()
                     or nodes.agg(F.min("node_id").alias("node_id")).first())
            start = first["node_id"]
        return g.click_distances(nodes, edges, start)
    finally:
        edges.unpersist()


def graph_strong_components(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its group of pages that can all reach one another, and whether a surfer can leave the group."""
    lines, edges, _ = _graph(spark, root)
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = g.strong_components(g.node_table(lines, edges), edges)
        return write_table(found, f"{run_dir(spark, 'graph_strong_components')}/components")
    finally:
        edges.unpersist()


def graph_degree_summary(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Degree report: the ten largest out-degrees, their mean and their whole distribution.

    Covers the listed pages whose line parses, dangling ones included. A
    repeatable sample of ``n`` pages with their degrees is written beside it.
    """
    weights = F.map_values(weight_map("links"))
    degree = F.aggregate(weights, F.lit(0).cast("bigint"), lambda total, w: total + w)
    listed = (read_table(spark, root, "link_lists").select("node_id", degree.alias("degree")).filter("degree is not null")
              .groupBy("node_id").agg(F.max("degree").alias("degree")))
    sample_n(listed, n, seed, row_id="node_id").write.parquet(f"{run_dir(spark, 'graph_degree_summary')}/sample")
    place = lambda *order: F.row_number().over(Window.orderBy(*order)).alias("position")
    value = F.col("degree").cast("double").alias("value")
    largest = extremes(listed, [F.col("degree").desc(), F.col("node_id").asc()], 10)
    top = largest.select(F.lit("top").alias("part"), place(F.col("degree").desc(), "node_id"), "node_id", value, F.lit(1).cast("bigint").alias("pages"))
    no_id = F.lit(None).cast("bigint").alias("node_id")
    mean = listed.agg(F.avg("degree").alias("value"), F.count("*").alias("pages")).select(
        F.lit("mean").alias("part"), F.lit(1).alias("position"), no_id, "value", "pages")
    # One row per distinct degree: a small table, however many pages there are.
    spread = listed.groupBy("degree").agg(F.count("*").alias("pages")).select(
        F.lit("distribution").alias("part"), place("degree"), no_id, value, "pages")
    return top.unionByName(mean).unionByName(spread)


def graph_page_sample(spark: SparkSession, root: str, share: float = 0.05, seed: int = 0) -> DataFrame:
    """A repeatable ``share`` of all pages with all their links, as a small graph for trial runs.

    Whether a page is kept depends on its id and the seed alone, so new pages
    and changed links leave the choice among the others as it was.
    """
    lines, edges, _ = _graph(spark, root)
    kept = lambda rows, page: sample_fraction(rows, share, seed, row_id=page)
    lists = g.adjacency_lists(kept(g.node_table(lines, edges), "node_id"), kept(edges, "src"))
    return lists.select("node_id", F.col("neighbors").alias("links"))


def graph_transition_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """weight / total out-weight of the source, for every edge."""
    _, edges, _ = _graph(spark, root)
    return g.transition_probabilities(edges)


def _prepared(spark: SparkSession, root: str):
    lines, edges, _ = _graph(spark, root)
    edges = edges.cache()
    nodes = g.node_table(lines, edges)
    return lines, edges, nodes, g.transition_probabilities(edges)


def weighted_run(spark: SparkSession, root: str, job: str, max_steps: int = STEPS, tol: float | None = None):
    lines, edges, nodes, trans = _prepared(spark, root)
    try:
        with iteration_state(spark, root, job, alpha=ALPHA, steps=max_steps, tol=tol) as state:
            return g.pagerank(spark, nodes, trans, state, alpha=ALPHA, max_steps=max_steps, tol=tol)
    finally:
        edges.unpersist()


def pagerank_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Ten steps of weighted PageRank with teleport 0.15; the rank table is written."""
    run = weighted_run(spark, root, "pagerank_weighted")
    return write_table(run.ranks, f"{run_dir(spark, 'pagerank_weighted')}/ranks")


def pagerank_trace(spark: SparkSession, root: str) -> DataFrame:
    """Dangling mass before and total mass after each of the ten steps."""
    run = weighted_run(spark, root, "pagerank_weighted")
    return spark.createDataFrame(run.trace, "step int, dangling_before double, total_after double")


def pagerank_converged(spark: SparkSession, root: str) -> DataFrame:
    """PageRank until no rank moves by more than 1e-10, at most 100 steps."""
    run = weighted_run(spark, root, "pagerank_converged", max_steps=100, tol=1e-10)
    return run.ranks.select("node_id", "rank", F.lit(run.steps).cast("int").alias("steps"))


def pagerank_top_titles(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest ranks, then their titles (untitled pages drop out)."""
    ranks = pagerank_weighted(spark, root)
    top = extremes(ranks, [F.col("rank").desc(), F.col("node_id").asc()], 20).collect()
    top_df = spark.createDataFrame([(i + 1, r["node_id"], r["rank"]) for i, r in enumerate(top)],
                                   "position int, node_id bigint, rank double")
    titles = read_table(spark, root, "page_titles").select(F.col("page_id").alias("node_id"), "title")
    # The ranked side has at most 20 rows, so it is the one broadcast.
    return titles.join(F.broadcast(top_df), "node_id").select("position", "node_id", "title", "rank")


def pagerank_unweighted_sources(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted, unnormalised PageRank over the listed pages only."""
    lines, edges, _ = _graph(spark, root)
    with iteration_state(spark, root, "pagerank_unweighted_sources") as state:
        return g.unweighted_pagerank(spark, lines, edges, state, reset=ALPHA, max_steps=STEPS)


def graph_power_iteration(spark: SparkSession, root: str) -> DataFrame:
    """Power iteration without teleport, stopping when every node is stable."""
    lines, edges, nodes, trans = _prepared(spark, root)
    try:
        with iteration_state(spark, root, "graph_power_iteration") as state:
            run = g.power_iteration(spark, nodes, trans, state)
    finally:
        edges.unpersist()
    return run.ranks.select("node_id", F.col("rank").alias("value"), F.lit(run.steps).cast("int").alias("steps"))
