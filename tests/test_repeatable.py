"""Results follow the input, not earlier runs, the number of cores or the length of a line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scalework.functions.maps import is_weight_map, weight_map
from scalework.operators.sampling import assign_folds, ordered_split, random_split, sample_fraction, sample_n
from scalework.sources.tables import with_row_id
from scalework.plans import graph
from scalework.session import run_dir


def _ranks(df, value):
    return {r["node_id"]: r[value] for r in df.collect()}


def test_ranks_follow_new_input_and_finished_runs_start_afresh(spark):
    root = run_dir(spark, "test_links")
    write = lambda rows: spark.createDataFrame(rows, "node_id long, links string").write.mode("append").parquet(f"{root}/link_lists.parquet")
    write([(1, "{'2': 1}"), (2, "{'3': 2}"), (3, "{}")])
    jobs = {graph.pagerank_weighted: "rank", graph.graph_power_iteration: "value", graph.pagerank_unweighted_sources: "rank"}
    first = {job: _ranks(job(spark, root), value) for job, value in jobs.items()}
    assert {job: _ranks(job(spark, root), value) for job, value in jobs.items()} == first
    write([(4, "{'5': 1, '1': 3}"), (5, "{'1': 1}")])
    for job, value in jobs.items():
        assert set(_ranks(job(spark, root), value)) == {1, 2, 3, 4, 5}, job.__name__


def test_stopped_run_resumes_its_state(spark):
    root = run_dir(spark, "test_links")
    spark.createDataFrame([(1, "{'2': 1}")], "node_id long, links string").write.parquet(f"{root}/link_lists.parquet")
    with pytest.raises(RuntimeError), graph.iteration_state(spark, root, "test_job", steps=3) as stopped:
        raise RuntimeError("stopped")
    with graph.iteration_state(spark, root, "test_job", steps=3) as resumed:
        assert resumed == stopped
    with graph.iteration_state(spark, root, "test_job", steps=3) as fresh:
        assert fresh != stopped


def test_very_long_link_lines_parse(spark):
    links = "{" + ", ".join(f"'{i}': {i % 7 + 1}" for i in range(100_000)) + "}"
    rows = spark.createDataFrame([(links,), (links[:-1],), (links[:-1] + ", x}",)], "links string")
    assert [r[0] for r in rows.select(is_weight_map("links")).collect()] == [True, False, False]
    assert rows.select(F.size(weight_map("links"))).first()[0] == 100_000


@pytest.mark.parametrize("draw", [
    lambda df: sample_fraction(df, 0.3, 5), lambda df: sample_n(df, 40, 5),
    lambda df: random_split(df, [8, 2], 5, ["train", "test"]), lambda df: assign_folds(df, 4, 5)])
def test_draws_do_not_depend_on_partitions(spark, draw):
    rows = spark.range(300).select((F.col("id") % 90).alias("a"), F.when(F.col("id") % 3 == 0, "x").alias("b"))
    results = [sorted(map(tuple, draw(rows.repartition(n)).collect()), key=str) for n in (1, 2, 7)]
    assert results[0] == results[1] == results[2]


def test_draws_from_a_stored_table_need_no_shuffle(spark):
    path = f"{run_dir(spark, 'test_draws')}/rows"
    spark.range(40_000).select((F.col("id") % 3).alias("a")).repartition(3).write.parquet(path)
    read = lambda: with_row_id(spark.read.parquet(path))
    plan = random_split(read(), [8, 2], 5, ["train", "test"], row_id="_row")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert read().select("_row").distinct().count() == 40_000
    chosen = []
    for size in ("1m", "4k"):  # few large tasks and many small ones
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        chosen.append({r["_row"] for r in sample_fraction(read(), 0.3, 5, row_id="_row").collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert chosen[0] == chosen[1] and abs(len(chosen[0]) - 12_000) < 400


def test_copies_are_drawn_independently(spark):
    copies = spark.range(250_000).select(F.lit("same").alias("a"))
    assert 0.49 < sample_fraction(copies, 0.5, 1).count() / 250_000 < 0.51


def test_ordered_split_keeps_rows_in_place(spark):
    rows = spark.createDataFrame([(f"d{i:02}", "text") for i in range(11)], "doc_id string, body string")
    parts = {r["doc_id"]: r["part"] for r in ordered_split(rows, "doc_id", 0.8).collect()}
    assert [d for d, p in sorted(parts.items()) if p == "train"] == [f"d{i:02}" for i in range(8)]
    assert ordered_split(rows.limit(0), "doc_id", 0.8).count() == 0


def test_degree_summary_and_page_sample(spark):
    root = run_dir(spark, "test_links")
    rows = [(i, "{" + ", ".join(f"'{j}': {j}" for j in range(1, i % 4 + 1)) + "}") for i in range(1, 400)] + [(1, "{'1': 1}"), (500, "{'1'")]
    spark.createDataFrame(rows, "node_id long, links string").write.parquet(f"{root}/link_lists.parquet")
    report = graph.graph_degree_summary(spark, root).collect()
    part = lambda name: [tuple(r)[1:] for r in sorted(report, key=lambda r: r["position"]) if r["part"] == name]
    assert part("top")[:2] == [(1, 3, 6.0, 1), (2, 7, 6.0, 1)] and len(part("top")) == 10
    assert part("distribution") == [(1, None, 0.0, 99), (2, None, 1.0, 100), (3, None, 3.0, 100), (4, None, 6.0, 100)]
    assert part("mean") == [(1, None, pytest.approx(1000 / 399), 399)]
    sample = {r["node_id"]: [tuple(x) for x in r["links"]] for r in graph.graph_page_sample(spark, root, 0.2).collect()}
    assert 40 < len(sample) < 120 and all(links == [(j, j) for j in range(1, i % 4 + 1)] for i, links in sample.items() if i < 400)
