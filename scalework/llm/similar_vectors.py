"""Near-duplicate vectors: a subspace pigeonhole join, links confirmed by exact cosine.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c. A rotation, which keeps distances, spreads them evenly over the
dimensions. The rotated vectors are cut into blocks, and each block gets a share
of that squared distance as its budget, by its number of dimensions. A pair
within the whole distance is within budget in at least one block, so a range join
in every block finds all pairs.

The range join of a block deals its vectors into the cells of centres. A vector
is sent to its own cell and to later cells that its range reaches. Large cells
are shared out over many tasks. A pair is counted in the first block that has
it within budget, so no pairs need to be gathered to tell repeats apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalework.llm.near_duplicates import connected
from scalework.session import cut_lineage

BLOCK_DIMENSIONS = 16
_CELL_ROWS = 2_000  # wanted vectors per cell, on average
_MOST_CENTRES = 2_048
_PART_ROWS = 4_096  # vectors of one cell that a task takes from each side
_STRIP = 512
_LATTICE = 2**20  # steps per unit: coordinates become whole numbers whose squared distances are exact in any order


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


class Blocks:
    """Blocks of the rotated dimensions with the budget and range of each, for a least cosine."""

    def __init__(self, dimensions: int, cosine: float):
        self.parts = np.array_split(np.arange(dimensions), -(-dimensions // BLOCK_DIMENSIONS))
        # Rounding to the lattice moves each coordinate's difference by one step at most.
        whole = (np.sqrt(2 - 2 * cosine) * _LATTICE + np.sqrt(dimensions) + 1) ** 2
        self.budgets = [whole * len(part) / dimensions for part in self.parts]
        self.ranges = [(np.sqrt(budget) + np.sqrt(len(part)) + 1) / _LATTICE for budget, part in zip(self.budgets, self.parts, strict=True)]


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of some lists of one length are proper vectors, and those, rotated and of length 1."""
    rows = np.array([np.nan if v is None else v for v in column.flatten().to_pylist()] if column.flatten().null_count
                    else column.flatten().to_numpy(), np.float64).reshape(len(column), -1)
    good = np.isfinite(rows).all(axis=1) & (rows != 0).any(axis=1)
    rows = rows[good]
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares of tiny or huge values would be lost
    return np.flatnonzero(good), (rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))) @ rotation(rows.shape[1])


def _centres(classes: DataFrame, wanted: int) -> dict[int, np.ndarray]:
    """Rotated centres for vectors of each length: at most ``wanted`` rows, picked by hash, that are well apart.

    They decide only how evenly the work is dealt, never which pairs are found.
    """
    rows = classes.orderBy(F.xxhash64("vector"), "id").select("vector").limit(2 * wanted).toArrow()
    column, found = rows.column("vector").combine_chunks(), {}
    sizes = np.array(column.value_lengths())
    for size in np.unique(sizes):
        _, vectors = unit_vectors(column.filter(pa.array(sizes == size)))
        kept = vectors[:0]
        for vector in vectors:
            # Many copies of one vector must not cut its surroundings into many cells.
            if len(kept) < wanted and (kept @ vector < 0.8).all():
                kept = np.vstack([kept, vector])
        found[int(size)] = kept
    return found


def _deal(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether it is the row's own, for each cell that a row is sent to."""
    if len(centres) < 2:
        return np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.ones(len(vectors), bool)
    far = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    own = far.argmin(axis=1)
    apart = np.sqrt(np.maximum(((centres[:, None] - centres) ** 2).sum(axis=2), 1e-300))
    # The plane halfway between two centres parts their cells; 1e-9 covers rounding.
    near = (far - far[np.arange(len(far)), own][:, None]) / (2 * apart[own]) <= reach + 1e-9
    near &= np.arange(len(centres)) > own[:, None]
    row, cell = np.nonzero(near)
    return np.append(np.arange(len(vectors)), row), np.append(own, cell), np.arange(len(vectors) + len(row)) < len(vectors)


def _tie(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give places that pairs ``a``, ``b`` connect the same root, the smallest of all, in place."""
    while len(a):
        low = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
        left = roots[a] != roots[b]
        a, b = a[left], b[left]


def count_links(a: np.ndarray, b: np.ndarray | None, copies: np.ndarray, blocks: Blocks, block: int,
                cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of ``a`` and ``b``, or among those of ``a``, which this block has to count.

    Returns for each place (``a``, then ``b``) the copies that it is linked
    with, and the smallest place that the links connect it to.
    """
    other, offset = (a, 0) if b is None else (b, len(a))
    counts, roots = np.zeros(len(copies), np.int64), np.arange(len(copies))
    lattice, other_lattice = np.rint(a * _LATTICE), np.rint(other * _LATTICE)
    for start in range(0, len(a), _STRIP):
        rows = slice(start, min(start + _STRIP, len(a)))
        linked = a[rows] @ other.T >= cosine
        if b is None:
            linked &= np.arange(len(a)) > np.arange(rows.start, rows.stop)[:, None]
        held = np.flatnonzero(linked.any(axis=1))
        if not len(held):
            continue
        linked = linked[held]
        for k in range(block + 1):
            left, right = lattice[rows][held][:, blocks.parts[k]], other_lattice[:, blocks.parts[k]]
            within = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T <= blocks.budgets[k]
            linked &= within if k == block else ~within
        at = held + start
        counts[at] += linked @ copies[offset : offset + len(other)]
        counts[offset : offset + len(other)] += copies[at] @ linked
        one, two = np.nonzero(linked)
        _tie(roots, at[one], two + offset)
    return counts, roots


def _links(spread: DataFrame, cosine: float) -> DataFrame:
    """Per vector and task: how many ``links`` were counted, and a ``root`` that they connect it to."""
    def run(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        order = np.argsort(side, kind="stable")
        ids, copies = table.column("id").to_numpy()[order], table.column("copies").to_numpy()[order]
        vectors = np.frombuffer(b"".join(table.column("unit").take(pa.array(order)).to_pylist())).reshape(len(ids), -1)
        n, block = int((side == 0).sum()), table.column("block")[0].as_py()
        alone = table.column("alone")[0].as_py()
        blocks = Blocks(vectors.shape[1], cosine)
        counts, roots = count_links(vectors[:n], None if alone else vectors[n:], copies, blocks, block, cosine)
        held = np.flatnonzero(counts)
        return pa.table({"id": ids[held], "links": counts[held], "root": ids[roots[held]]})

    keys = ["label", "dimensions", "block", "cell", "one", "other", "alone"]
    return spread.groupBy(*keys).applyInArrow(run, "id long, links long, root long")


def _spread(sent: DataFrame) -> DataFrame:
    """Send the vectors of each cell to its tasks: every part of its own vectors meets every part of all.

    A part has about ``_PART_ROWS`` vectors. ``one`` and ``other`` number the
    parts that a task compares, and ``side`` says which of them a row is in.
    """
    cell = ["label", "dimensions", "block", "cell"]
    parts = lambda own: F.greatest(F.ceil(F.count_if(own) / _PART_ROWS), F.lit(1))
    sizes = sent.groupBy(*cell).agg(parts(F.col("own")).alias("inner"), parts(~F.col("own")).alias("outer"), F.count_if(~F.col("own")).alias("guests"))
    hashed, count = F.xxhash64("id", "block"), F.when(F.col("own"), F.col("inner")).otherwise(F.col("outer"))
    rows = sent.join(sizes, cell).withColumn("part", F.pmod(hashed, count))
    part, none = F.col("part"), F.array().cast("array<bigint>")
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    task = lambda one, other, side, alone=False: F.struct(one.cast("long").alias("one"), other.cast("long").alias("other"),
                                                          F.lit(side).alias("side"), F.lit(alone).alias("alone"))
    among = F.transform(upto("inner"), lambda i: F.when(i == part, task(part, part, 0, True))
                        .when(i > part, task(part, i, 0)).otherwise(task(i, part, 1)))
    # Parts of guests, vectors of other cells in reach, are numbered from -1 downwards.
    hosting = F.transform(F.when(F.col("guests") > 0, upto("outer")).otherwise(none), lambda i: task(part, -1 - i, 0))
    visiting = F.transform(upto("inner"), lambda i: task(i, -1 - part, 1))
    tasks = F.when(F.col("own"), F.concat(among, hosting)).otherwise(visiting)
    return rows.select(*cell, "id", "copies", "unit", F.explode(tasks).alias("task")).select(*cell, "id", "copies", "unit", "task.*")


def near_vectors(rows: DataFrame, cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``cosine``, and the components they form.

    Returns one row per row of ``rows``: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable, its own
    included) and ``kept`` (the id is that one). Rows without a label, and
    vectors that are null, empty or zero or hold a null, an infinity or a NaN,
    are linked with nothing; nor are vectors of different lengths. Rows without
    an id count as links and join components, but are never kept; rows that
    repeat an id are different vectors.
    """
    given = rows.select(rows[id_column].alias("id"), rows[vector_column].alias("vector"), rows[label_column].alias("label"))
    proper = ((F.col("label").isNotNull()) & (F.size("vector") > 0)
              & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0))
    given = given.withColumn("proper", F.coalesce(proper, F.lit(False)))
    # Equal vectors are compared once, however many copies there are.
    classes = given.filter("proper").groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    classes = cut_lineage(classes.withColumn("id", F.monotonically_increasing_id()))
    wanted = min(_MOST_CENTRES, 1 + classes.count() // _CELL_ROWS)
    centres = _centres(classes, wanted)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = np.array(column.value_lengths())
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                good, units = unit_vectors(same.column("vector"))
                blocks, cells = Blocks(size, cosine), centres.get(size, np.empty((0, size)))
                raw = pa.array([u.tobytes() for u in units], pa.binary())
                same = same.take(pa.array(good))
                for k, (part, reach) in enumerate(zip(blocks.parts, blocks.ranges, strict=True)):
                    row, cell, own = _deal(units[:, part], cells[:, part], reach)
                    at, n = pa.array(row), len(row)
                    yield pa.RecordBatch.from_pydict({
                        "label": same.column("label").take(at), "dimensions": np.full(n, size, np.int32), "block": np.full(n, k, np.int32),
                        "cell": cell.astype(np.int32), "own": own, "id": same.column("id").take(at), "copies": same.column("copies").take(at),
                        "unit": raw.take(at)})

    label = classes.schema["label"].dataType.simpleString()
    sent = classes.select("label", "vector", "id", "copies").mapInArrow(
        deal, f"label {label}, dimensions int, block int, cell int, own boolean, id long, copies long, unit binary")
    links = cut_lineage(_links(_spread(cut_lineage(sent)), cosine))
    found = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    result = known.join(least, "component").join(counts, "id", "left").select(
        "label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    joined = given.filter("proper").join(result, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = given.filter("not proper").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionByName(alone).select(
        F.col("id").alias(id_column), "n_links", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
