"""Strong components against a plain search, on small graphs made up for the tests and on the link graph."""

from __future__ import annotations

import os
import random

from scalework.operators import graph as g
from scalework.plans.graph import graph_strong_components


def plain_components(nodes, edges):
    """{node: (smallest id, size, closed)} by Kosaraju's two searches."""
    ahead, back = {n: [] for n in nodes}, {n: [] for n in nodes}
    for a, b in edges:
        ahead[a].append(b)
        back[b].append(a)
    order, seen = [], set()
    for start in nodes:
        stack = [(start, iter(ahead[start]))] if start not in seen else []
        seen.add(start)
        while stack:
            node, others = stack[-1]
            other = next((o for o in others if o not in seen), None)
            if other is None:
                order.append(node)
                stack.pop()
            else:
                seen.add(other)
                stack.append((other, iter(ahead[other])))
    group = {}
    for start in reversed(order):
        if start in group:
            continue
        members, stack = [], [start]
        group[start] = members
        while stack:
            node = stack.pop()
            members.append(node)
            for other in back[node]:
                if other not in group:
                    group[other] = members
                    stack.append(other)
    leaves = {id(group[a]) for a, b in edges if group[a] is not group[b]}
    return {n: (min(m), len(m), id(m) not in leaves) for n, m in group.items()}


def found(spark, nodes, edges):
    pages = spark.createDataFrame([(n,) for n in nodes], "node_id long")
    links = spark.createDataFrame([(a, b, 1) for a, b in edges], "src long, dst long, weight long")
    rows = g.strong_components(pages, links).collect()
    assert len(rows) == len(set(nodes))
    return {r["node_id"]: (r["component"], r["size"], r["closed"]) for r in rows}


def test_chains_rings_loops_and_repeats(spark):
    chain = [(i, i + 1) for i in range(10)]
    rings = [e for i in range(200, 206, 3) for e in ((i, i + 1), (i + 1, i + 2), (i + 2, i), (i + 2, i + 3))]
    edges = chain + rings + [(7, 7), (400, 400), (8, 4), (10, 200)] + chain[:5]
    nodes = sorted({n for e in edges for n in e} | {500})
    assert found(spark, nodes, edges) == plain_components(nodes, edges)


def test_turned_links_keep_the_groups_of_a_random_graph(spark):
    draw = random.Random(5)
    nodes = list(range(-40, 160))
    edges = [(draw.choice(nodes), draw.choice(nodes)) for _ in range(260)]
    straight, turned = found(spark, nodes, edges), found(spark, nodes, [(b, a) for a, b in edges])
    assert straight == plain_components(nodes, edges)
    assert {n: v[:2] for n, v in straight.items()} == {n: v[:2] for n, v in turned.items()}


def test_graphs_without_links_or_pages(spark):
    assert found(spark, [3, 4], []) == {3: (3, 1, True), 4: (4, 1, True)}
    assert found(spark, [], []) == {}


def test_components_of_the_link_graph(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{folder}/link_lists.parquet")
    edges = [(r["src"], r["dst"]) for r in g.parse_adjacency(lines)[0].collect()]
    nodes = sorted({r["node_id"] for r in lines.collect()} | {b for _, b in edges})
    got = graph_strong_components(spark, folder)
    assert got.dtypes == [("node_id", "bigint"), ("component", "bigint"), ("size", "bigint"), ("closed", "boolean")]
    assert {r["node_id"]: (r["component"], r["size"], r["closed"]) for r in got.collect()} == plain_components(nodes, edges)


def test_tables_of_nodes_and_links_are_not_broadcast(spark):
    pages = spark.createDataFrame([(n,) for n in range(8)], "node_id long")
    links = spark.createDataFrame([(n, (n + 1) % 8, 1) for n in range(8)] + [(0, 4, 1)], "src long, dst long, weight long")
    groups = g.strong_components(pages, links)
    assert {tuple(r) for r in groups.collect()} == {(n, 0, 8, True) for n in range(8)}
    assert "BroadcastExchange" not in groups._jdf.queryExecution().executedPlan().toString()
