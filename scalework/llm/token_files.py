"""Token-id files: raw ids in shards, found by document key through a minimal perfect hash.

A shard holds whole documents in ascending key order:

    ids        every document's token ids one after another, little-endian unsigned integers
    starts     uint64 per run of equal keys, and one more: position of its first id, last the id count
    lengths    uint32 per document: how many ids it has
    rows       uint32 per run, and one more: number of its first document
    keys       int64 per run, for reading a shard from end to end
    slots      uint32 per hash slot: the run that the slot belongs to
    prints     uint32 per hash slot: fingerprint of the run's key
    seeds      uint32 per hash bucket: what spreads the bucket's keys over free slots
    footer     uint64 x 5: ids, documents, runs, buckets, bytes per id
    end mark   8 bytes

The hash maps each of n keys to one of n slots without collisions, so a look-up
reads one seed, one slot and one length, whatever the shard's size. The
fingerprint tells a key that is not there, with one false hit in four thousand
million. Beside the shards lies a table with a row per file: its key range and
how many ids come before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scalework.llm.batches import groups
from scalework.llm.token_counts import worker_pieces
from scalework.llm.word_pieces import load, single_tokens

END_MARK = "\nIDSHARD"
NO_KEY = -(2**63)  # stands for a null key
_KEYS_PER_BUCKET = 2  # larger buckets need thousands of seeds each when few slots are left
_SEEDS_AT_ONCE = 64


def mix(keys: np.ndarray, seed) -> np.ndarray:
    """A 64-bit hash of each key; the seed may differ by key."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + (np.asarray(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return x ^ x >> np.uint64(31)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds and slots of a minimal perfect hash over distinct integer keys.

    Buckets are placed from the largest to the smallest: the first seed that
    sends all keys of a bucket to free slots is kept. A seed with the top bit
    set names the slot of a bucket's only key itself.
    """
    n = len(keys)
    buckets = (mix(keys, 0) % np.uint64(n // _KEYS_PER_BUCKET + 1)).astype(np.int64)
    seeds = np.zeros(n // _KEYS_PER_BUCKET + 1, np.uint32)
    slots = np.full(n, n, np.uint32)
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets, minlength=len(seeds))
    ends = np.cumsum(sizes)
    for b in np.argsort(-sizes, kind="stable"):
        if sizes[b] < 2:
            break
        mine, first = order[ends[b] - sizes[b] : ends[b]], 1
        while True:
            at = (mix(keys[mine], np.arange(first, first + _SEEDS_AT_ONCE)[:, None]) % np.uint64(n)).astype(np.int64)
            good = (slots[at] == n).all(axis=1) & (np.diff(np.sort(at, axis=1), axis=1) > 0).all(axis=1)
            if good.any():
                break
            first += _SEEDS_AT_ONCE
        found = int(good.argmax())
        seeds[b], slots[at[found]] = first + found, mine
    free = np.flatnonzero(slots == n)
    alone = np.flatnonzero(sizes == 1)
    seeds[alone] = free.astype(np.uint32) | np.uint32(1 << 31)
    slots[free] = order[ends[alone] - 1]
    return seeds, slots


def find_slots(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The hash slot of each key."""
    seed = seeds[(mix(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    named = seed & np.uint32((1 << 31) - 1)
    return np.where(seed >> np.uint32(31) == 1, named, mix(keys, named) % np.uint64(n)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 2**40) >> np.uint64(32)).astype(np.uint32)


def pack(keys: list[int], parts: list[bytes], width: int) -> bytes:
    """One shard of documents given in ascending key order, without the end mark."""
    all_keys = np.array(keys, np.int64)
    lengths = np.array([len(p) // width for p in parts], np.uint32)
    first = np.flatnonzero(np.concatenate([[True], all_keys[1:] != all_keys[:-1]]))
    seeds, slots = build_hash(all_keys[first])
    begins = np.concatenate([[0], np.cumsum(lengths, dtype=np.uint64)]).astype(np.uint64)
    tables = [
        begins[np.append(first, len(keys))], lengths, np.append(first, len(keys)).astype(np.uint32),
        all_keys[first], slots, fingerprints(all_keys[first])[slots], seeds,
        np.array([begins[-1], len(keys), len(first), len(seeds), width], np.uint64),
    ]
    return b"".join(parts + [t.tobytes() for t in tables])


class Shard:
    """Keyed reader of one shard's bytes."""

    def __init__(self, content: bytes):
        mark = END_MARK.encode()
        if content[-len(mark) :] != mark:
            raise ValueError("not a complete shard")
        end = len(content) - len(mark)
        n_ids, n_docs, runs, buckets, width = np.frombuffer(content, np.uint64, 5, end - 40).tolist()
        at = n_ids * width
        self.ids = np.frombuffer(content, f"<u{width}", n_ids)

        def table(kind, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, n, at)
            at += found.nbytes
            return found

        self.starts, self.lengths = table(np.uint64, runs + 1), table(np.uint32, n_docs)
        self.rows, self.keys = table(np.uint32, runs + 1), table(np.int64, runs)
        self.slots = table(np.uint32, runs)
        self.prints, self.seeds = table(np.uint32, runs), table(np.uint32, buckets)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The run of each key, or -1 for a key that is not there."""
        slots = find_slots(keys, self.seeds, len(self.slots))
        return np.where(self.prints[slots] == fingerprints(keys), self.slots[slots].astype(np.int64), -1)

    def documents(self, run: int) -> list[tuple[int, np.ndarray]]:
        """Start within the shard and ids of each document of a run."""
        found = []
        start = int(self.starts[run])
        for n in self.lengths[self.rows[run] : self.rows[run + 1]].tolist():
            found.append((start, self.ids[start : start + n]))
            start += n
        return found


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 1, shard_mb: int = 8,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` and write shards and their table under ``folder``.

    Documents are written in ascending order of the integer id, a null id
    first. A null or empty text has only the end id. Rows that repeat an id
    are all written, and an empty table gives no shards. A shard closes at
    ``shard_mb`` of ids, so a task holds one shard at a time. A folder that
    exists is refused.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(frozenset(single_tokens(definition).items()))  # no larger than the vocabulary
    width = 2 if load(definition).get_vocab_size() <= 1 << 16 else 4
    rows = docs.select(F.coalesce(docs[id_column].cast("long"), F.lit(NO_KEY)).alias("key"),
                       docs[text_column].alias("text"))
    size = rows.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, -(-size // (2 * shard_mb << 20)))
    full = shard_mb << 20

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = worker_pieces(definition, known.value), end_id.to_bytes(width, "little")
        shard = lambda: pa.RecordBatch.from_pydict({"shard": pa.array([pack(keys, parts, width)], pa.binary())})
        keys, parts, held = [], [], 0
        for batch in batches:
            encoded = (ids for group in groups(batch.column("text").to_pylist()) for ids in pieces.encode(group, width))
            for key, ids in zip(batch.column("key").to_pylist(), encoded, strict=True):
                if held >= full and key != keys[-1]:
                    yield shard()
                    keys, parts, held = [], [], 0
                keys.append(key)
                parts.append(ids + end)
                held += len(parts[-1])
        if keys:
            yield shard()

    ordered = rows.repartitionByRange(int(n_tasks), "key").sortWithinPartitions("key")
    # The text writer puts a value's bytes and then the separator, here the end mark: one shard, one file.
    (ordered.mapInArrow(run, "shard binary").select(F.col("shard").cast("string").alias("value"))
     .write.option("lineSep", END_MARK).option("maxRecordsPerFile", 1).text(f"{folder}/shards"))
    shards = _shard_rows(spark, f"{folder}/shards", _describe, "path string, first_key long, last_key long, n_ids long")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/index")


def _shard_rows(spark: SparkSession, paths, function, schema: str) -> DataFrame:
    """Rows that ``function`` makes of each shard and its path."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                yield pa.RecordBatch.from_pydict(function(path, Shard(content.as_buffer())))

    return spark.read.format("binaryFile").load(paths).select("path", "content").mapInArrow(run, schema)


def _describe(path: str, shard: Shard) -> dict:
    return {"path": [path], "first_key": shard.keys[:1], "last_key": shard.keys[-1:], "n_ids": [len(shard.ids)]}


def _read_keys(path: str, shard: Shard, keys: np.ndarray, with_ids: bool) -> dict:
    """The shard's documents under the keys, each found through the hash."""
    rows = [(key, start, ids.astype("<u4").tobytes()) for key, run in zip(keys.tolist(), shard.find(keys).tolist(), strict=True)
            if run >= 0 for start, ids in shard.documents(run)]
    found = {"path": pa.array([path] * len(rows), pa.string()), "key": pa.array([r[0] for r in rows], pa.int64()),
             "local": pa.array([r[1] for r in rows], pa.int64()), "n_tokens": pa.array([len(r[2]) // 4 for r in rows], pa.int64())}
    if with_ids:
        return found | {"ids": pa.array([r[2] for r in rows], pa.binary())}
    return found | {"ids_crc32": pa.array([crc32(r[2]) for r in rows], pa.int64())}


def _located(rows: DataFrame, index: DataFrame, value: str, id_column: str) -> DataFrame:
    key = F.when(F.col("key") != NO_KEY, F.col("key")).alias(id_column)
    return rows.join(index.select("path", "start"), "path").select(
        key, (F.col("start") + F.col("local")).alias("start"), "n_tokens", value)


def read_documents(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Every document in the files: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The check sum covers the document's ids as 32-bit little-endian integers.
    """
    rows = _shard_rows(spark, f"{folder}/shards", lambda path, shard: _read_keys(path, shard, shard.keys, False),
                       "path string, key long, local long, n_tokens long, ids_crc32 long")
    return _located(rows, spark.read.parquet(f"{folder}/index"), "ids_crc32", id_column)


def look_up(spark: SparkSession, folder: str, keys: list[int], id_column: str = "doc_id") -> DataFrame:
    """The documents with these keys, with their ids; only the shards whose key range holds one are read."""
    index = spark.read.parquet(f"{folder}/index")
    wanted = np.array(sorted(set(keys)), np.int64)
    held = F.exists(F.array(*map(F.lit, wanted.tolist())), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    paths = [r["path"] for r in index.filter(held).select("path").collect()] if len(wanted) else []
    schema = "path string, key long, local long, n_tokens long, ids binary"
    if not paths:
        return _located(spark.createDataFrame([], schema), index, "ids", id_column)
    return _located(_shard_rows(spark, paths, lambda path, shard: _read_keys(path, shard, wanted, True), schema), index, "ids", id_column)
