"""Word counts over arriving messages, and shortest paths, on small rows made up for the tests."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from scalework.operators import graph as g
from scalework.plans import spam
from scalework.plans.graph import graph_click_distance
from scalework.streaming import counts
from scalework.streaming.counts import count_arrivals, read_counts


def stream(spark, landing):
    return spark.readStream.schema(spam.EMAIL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")


def arrive(spark, landing, name, rows):
    spark.createDataFrame(rows, spam.EMAIL_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def test_counts_survive_restarts_late_copies_and_a_crash(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = f"{base}/landing", f"{base}/state"
    messages = [(f"m{i}", i % 2, "Hello World" if i % 3 else None, f"word{i % 4} für b{'x' * (i % 5)}") for i in range(24)]
    messages += [("empty", 0, None, None), ("blank", 1, "", " ")]
    go = lambda: count_arrivals(stream(spark, landing), spam.doc_tokens(), state, merge_every=2)
    arrive(spark, landing, "a", messages[:8])
    arrive(spark, landing, "b", messages[4:12])  # half of them copies
    go()
    assert read_counts(spark, state).count() > 0

    written = counts._write

    def crash(found, folder, kind, number):
        written(found, folder, kind, number)
        raise RuntimeError("stopped after writing, before the stream noted it")

    arrive(spark, landing, "c", messages[12:20])
    monkeypatch.setattr(counts, "_write", crash)
    with pytest.raises(Exception):
        go()
    monkeypatch.setattr(counts, "_write", written)
    arrive(spark, landing, "d", messages[:3] + messages[18:])
    go()
    go()  # nothing new
    table = spark.createDataFrame(messages, spam.EMAIL_SCHEMA)
    expected = Counter(w for row in table.select(spam.doc_tokens().alias("t")).collect() for w in row["t"])
    assert {r["word"]: r["count"] for r in read_counts(spark, state).collect()} == dict(expected)


def test_incremental_job_equals_the_count_of_the_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    once, again = spam.email_word_count_incremental(spark, folder), spam.email_word_count_incremental(spark, folder)
    whole = spam.spam_word_count(spark, folder)
    for got in (once, again):
        assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def plain_distances(edges, nodes, start):
    ahead, found, queue = {}, {start: 0}, deque([start])
    for a, b in edges:
        ahead.setdefault(a, []).append(b)
    while queue:
        node = queue.popleft()
        for other in ahead.get(node, []):
            if other not in found:
                found[other] = found[node] + 1
                queue.append(other)
    return {n: found.get(n) for n in nodes}


def test_distances_on_a_chain_with_cycles_and_unreached_pages(spark):
    chain = [(i, i + 1) for i in range(40)]
    edges = chain + [(5, 5), (12, 3), (40, 0), (0, 7), (100, 2), (101, 100)]
    nodes = sorted({n for edge in edges for n in edge} | {200})
    table = spark.createDataFrame([(a, b, 1) for a, b in edges + edges[:3]], "src long, dst long, weight long")
    pages = spark.createDataFrame([(n,) for n in nodes], "node_id long")
    for start in (0, 101, 200):
        got = {r["node_id"]: r["distance"] for r in g.click_distances(pages, table, start).collect()}
        assert got == plain_distances(edges, nodes, start)
    assert {r["distance"] for r in g.click_distances(pages, table, -1).collect()} == {None}


def test_distances_over_the_link_graph(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{folder}/link_lists.parquet")
    parsed = g.parse_adjacency(lines)[0].collect()
    edges = [(r["src"], r["dst"]) for r in parsed]
    nodes = {r["node_id"] for r in lines.collect()} | {b for _, b in edges}
    weight = Counter()
    for r in parsed:
        weight[r["src"]] += r["weight"]
    start = min(weight, key=lambda n: (-weight[n], n))
    found = graph_click_distance(spark, folder)
    assert found.dtypes == [("node_id", "bigint"), ("distance", "int")]
    assert {r["node_id"]: r["distance"] for r in found.collect()} == plain_distances(edges, nodes, start)
    other = next(n for n in weight if n != start)
    assert graph_click_distance(spark, folder, start=other).where(F.col("distance") == 0).first()["node_id"] == other
