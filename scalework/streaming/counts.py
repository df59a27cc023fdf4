"""Word counts kept current while messages arrive, with Structured Streaming.

The stream remembers the ids of all messages seen, so a copy adds nothing
however late it comes. Each micro-batch is counted by itself, and its partial
counts are stored. Now and then the stored parts are merged into new totals.
A micro-batch therefore costs work in proportion to what arrived, not to the
vocabulary, and the current counts are the last totals plus a few parts.

A stopped job repeats its last micro-batch with the same messages. That writes
the same counts a second time under another name, and readers take one of the
two, so that nothing is lost or counted twice. Files are never changed or
removed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from scalework.operators.text import merge_counts, word_count

_STORED = re.compile(r"/(\w+)/batch=(\d+)/write=(\w+)/_SUCCESS$")
_COUNTS = "word string, count bigint"


def _stored(spark: SparkSession, state: str) -> dict[str, dict[int, str]]:
    """Folders of the completely written ``parts`` and ``totals``, by micro-batch; one where a micro-batch was repeated."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{state}/*/batch=*/write=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders: dict[str, dict[int, str]] = {"parts": {}, "totals": {}}
    for path in sorted(status.getPath().toString() for status in found or []):
        kind, batch, _ = _STORED.search(path).groups()
        folders[kind].setdefault(int(batch), path.removesuffix("/_SUCCESS"))
    return folders


def _write(counts: DataFrame, state: str, kind: str, batch: int) -> None:
    counts.write.parquet(f"{state}/{kind}/batch={batch}/write={uuid.uuid4().hex}")


def read_counts(spark: SparkSession, state: str, upto: int | None = None) -> DataFrame:
    """(word, count) over all messages counted so far, or up to a micro-batch: the last totals merged with later parts."""
    folders = _stored(spark, state)
    wanted = lambda kind: {b: path for b, path in folders[kind].items() if upto is None or b <= upto}
    totals = wanted("totals")
    last = max(totals, default=-1)
    paths = [totals[last]] if totals else []
    paths += [path for b, path in wanted("parts").items() if b > last]
    if not paths:
        return spark.createDataFrame([], _COUNTS)
    return merge_counts(spark.read.schema(_COUNTS).parquet(*paths))


def count_arrivals(messages: DataFrame, tokens: Column, state: str, id_column: str = "doc_id", merge_every: int = 20) -> None:
    """Count the words of every message that a stream has now, then stop; the next start goes on from there.

    ``messages`` is a streaming DataFrame, and ``state`` a folder that only this
    job writes. Messages that share an id are copies, and the first to arrive
    counts. ``tokens`` gives the words of a message. Parts are merged into new
    totals at every ``merge_every``-th micro-batch.
    """
    spark = messages.sparkSession

    def store(batch: DataFrame, number: int) -> None:
        # Always evaluated, also in a repeat: it moves the stream's memory of seen ids on.
        _write(word_count(batch, tokens), state, "parts", number)
        if number % merge_every == merge_every - 1:
            _write(read_counts(spark, state, number), state, "totals", number)

    (messages.dropDuplicates([id_column]).writeStream.foreachBatch(store)
     .option("checkpointLocation", f"{state}/progress").trigger(availableNow=True).start().awaitTermination())
