"""Run Python code over Arrow batches that carry an id column along."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_GROUP_CHARS = 8_000_000
_RESULT_BYTES = 2_000_000


def groups(texts: list[str | None], most_chars: int = _GROUP_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in groups of about ``most_chars`` characters; a longer text makes a group of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text or "") > most_chars:
            yield texts[start:i]
            start, held = i, 0
        held += len(text or "")
    if start < len(texts):
        yield texts[start:]


def parts(batch: pa.RecordBatch, column: str, most_bytes: int = _RESULT_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose values in one column have about ``most_bytes`` bytes; a longer value makes a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + most_bytes, "right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def map_groups(docs: DataFrame, id_column: str, text_column: str, start: Callable[[], Callable[[list], Iterable[tuple]]],
               result: str) -> DataFrame:
    """One row per document: its id and what a function makes of its text, given many texts at once.

    ``start`` runs once in each task and returns that function, which takes a
    list of texts and gives a row for each. ``result`` declares the rows'
    columns as a schema string. Only the two named columns are read; a null
    text reaches the function as None. A worker holds the texts and results of
    one group, a few megabytes, at a time.
    """
    kept = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    made = T.StructType.fromDDL(result)
    schema = T.StructType([T.StructField(id_column, kept.schema["id"].dataType), *made.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        function = start()
        for batch in batches:
            for part in parts(batch, "text"):
                columns = zip(*function(part.column("text").to_pylist()), strict=True)
                arrays = [pa.array(values, kind.type) for values, kind in zip(columns, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id").cast(arrow.field(0).type), *arrays], schema=arrow)

    return kept.mapInArrow(run, schema)


def map_texts(docs: DataFrame, id_column: str, text_column: str, start: Callable[[], Callable[[str | None], tuple]],
              result: str) -> DataFrame:
    """As ``map_groups``, with a function of a single text."""
    def start_group():
        function = start()
        return lambda texts: map(function, texts)

    return map_groups(docs, id_column, text_column, start_group, result)
