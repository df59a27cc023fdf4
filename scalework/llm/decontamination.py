"""Find and remove benchmark passages in documents by shared word windows."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scalework.session import cut_lineage

# Letters a-z, digits and everything outside ASCII make words; A-Z are lowered and the rest separates.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))

BLOCK_CHARS = 2_000_000  # a hash table takes about 40 bytes a character in each Python worker
_BLOCKS_AT_ONCE = 4
_SPANS = "_benchmark_spans"


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


class Windows:
    """Hash table of the word windows of some benchmark items.

    ``window`` consecutive words of an item make a window; an item of fewer
    words, but not none, is one shorter window. Words are numbered, so that a
    document position whose word no item uses is passed over at once.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            n = min(window, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                self.items.setdefault(tuple(ids[i : i + n]), set()).add(item)
        self.lengths = sorted({len(w) for w in self.items})

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Hit spans of word positions, merged and in order, and the items whose windows occur."""
        if not self.lengths:
            return [], set()
        ids = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        # Runs of known words at least as long as the shortest window.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], (ids >= 0).view(np.int8), [0]])))
        spans, items = [], set()
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < self.lengths[0]:
                continue
            run = tuple(ids[start:end].tolist())
            for i in range(end - start - self.lengths[0] + 1):
                for n in self.lengths[: bisect_left(self.lengths, end - start - i + 1)]:
                    if found := self.items.get(run[i : i + n]):
                        items |= found
                        at = start + i
                        if spans and at <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(spans[-1][1], at + n))
                        else:
                            spans.append((at, at + n))
        return spans, items


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, block_chars: int) -> list[DataFrame]:
    """The benchmark's items (``item``, ``text``) in blocks of about ``block_chars`` characters each; at least one."""
    items = benchmark.select(benchmark[item_column].cast("string").alias("item"), benchmark[text_column].alias("text"))
    n = -(-(items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0) // block_chars)
    return [items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k) for k in range(n)] if n > 1 else [items]


def _windows(block: DataFrame, window: int) -> Windows:
    return Windows([(r["item"], r["text"]) for r in block.collect()], window)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS,
                  id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text") -> DataFrame:
    """Words of each document that lie inside any occurrence of a benchmark window.

    Returns a row per document: its id, ``n_words``, ``n_hit``, ``n_items``,
    ``items`` (sorted ids, as strings, of the items whose windows occur) and
    ``spans`` (word positions, end exclusive). Null texts have no words. An item
    without an id takes part in the hits but is not named. Repeated items count
    once, and rows with a null or repeated document id are scanned like any other.

    The windows are broadcast as a hash table. A benchmark of more than
    ``block_chars`` characters is taken in blocks of that size, each scanned
    against all documents, with the spans carried on from block to block. What
    a few blocks have found is written to the shared folder before the next
    ones are loaded, so a worker's memory doesn't grow with the benchmark.
    """
    context = docs.sparkSession.sparkContext
    kept = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    spans_type = "array<struct<start:int,end:int>>"
    found = kept.withColumns({"n_words": F.lit(None).cast("long"), "items": F.array().cast("array<string>"),
                              "spans": F.array().cast(spans_type)})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    blocks = _blocks(benchmark, item_column, item_text_column, block_chars)
    last = len(blocks) - 1
    for k, block in enumerate(blocks):
        if k and k % _BLOCKS_AT_ONCE == 0:
            found = cut_lineage(found)
        table = context.broadcast(_windows(block, window))

        def run(batches, table=table, keep_text=k < last):
            from pyspark.sql.pandas.types import to_arrow_schema

            arrow = to_arrow_schema(schema)
            windows = table.value
            for batch in batches:
                texts, n_words, all_items, all_spans = batch.column("text").to_pylist(), [], [], []
                for text, items, spans in zip(texts, batch.column("items").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                    words = words_of(text)
                    new, named = windows.scan(words)
                    n_words.append(len(words))
                    all_items.append(sorted(set(items) | {i for i in named if i is not None}))
                    all_spans.append([{"start": a, "end": b} for a, b in join_spans([(s["start"], s["end"]) for s in spans] + new)])
                values = [batch.column("id"), texts if keep_text else [None] * len(texts), n_words, all_items, all_spans]
                yield pa.RecordBatch.from_arrays(
                    [v.cast(f.type) if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

        found = found.mapInArrow(run, schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias(id_column), "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), "items", "spans")


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as spans that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS,
                    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents with every benchmark passage cut out of their text; all columns and rows are kept.

    A passage reaches from the first to the last word of a span (see
    ``find_overlaps``). Cutting can bring the words around it together, so a
    changed text is scanned again until nothing is found. A null text stays
    null. A benchmark of several blocks gives the same result as one block:
    the spans of all blocks are found before any is cut.
    """
    blocks = _blocks(benchmark, item_column, item_text_column, block_chars)
    if len(blocks) == 1:
        table = docs.sparkSession.sparkContext.broadcast(_windows(blocks[0], window))
        return _rewrite(docs, text_column, lambda text: cut_passages(text, table.value))
    clean, left = None, docs
    while clean is None or not left.isEmpty():
        rows = left.select(F.struct(*[left[c] for c in left.columns]).alias("row"), left[text_column].alias("text"))
        found = cut_lineage(find_overlaps(rows, benchmark, window, block_chars, "row", "text", item_column, item_text_column).select("row", "spans"))
        done = found.filter(F.size("spans") == 0).select("row.*")
        clean = done if clean is None else clean.unionAll(done)
        left = _rewrite(found.filter(F.size("spans") > 0).select("row.*", F.col("spans").alias(_SPANS)), text_column, cut_spans, _SPANS).drop(_SPANS)
    return clean


def _rewrite(docs: DataFrame, text_column: str, function: Callable, *more: str) -> DataFrame:
    """The rows with what ``function`` makes of each text and of the values in ``more`` columns."""
    place = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            texts = map(function, *[batch.column(docs_columns.index(c)).to_pylist() for c in (text_column, *more)])
            clean = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], clean, *batch.columns[place + 1 :]], schema=batch.schema)

    docs_columns = docs.columns
    return docs.mapInArrow(run, docs.schema)


def cut_spans(text: str, spans: list) -> str:
    """A text without the words in the given spans and what lies between them."""
    raw, kept, at = text.encode(), [], 0
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
    for first, end in (s.values() if isinstance(s, dict) else s for s in spans):
        kept.append(raw[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def cut_passages(text: str | None, windows: Windows) -> str | None:
    """A text without the passages that the windows find in it."""
    while text and (spans := windows.scan(words_of(text))[0]):
        text = cut_spans(text, spans)
    return text
