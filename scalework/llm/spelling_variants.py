"""Group spelling variants: words that differ by one letter, led by the far more frequent one.

Letters are hashed to a few symbols. One edit of a word edits its reduced form
once at most, so the one-edit neighbourhood of a reduced word, itself included,
holds the reduced forms of all its near words. Nearness is mutual: each word
generates half of its neighbourhood, and the words in the other half generate
it. Neighbourhoods are joined with the reduced vocabulary, and the original
strings decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalework.session import cut_lineage

SYMBOLS = 8
LETTERS = "A-Za-z\\u00C0-\\u00FF"
_BATCH_CODES = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_VALUES = np.random.default_rng(20240301).integers(1, 2**63, SYMBOLS, dtype=np.uint64)


def runs_of_letters(text: Column, least: int = 1) -> Column:
    """All maximal runs of at least ``least`` letters (A-Z, a-z and the range from U+00C0 to U+00FF), with A-Z in lower case."""
    found = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return F.transform(found, lambda word: F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def reduced(words: np.ndarray) -> np.ndarray:
    """Symbols of code points, from 0."""
    return ((words.astype(np.uint64) * _STEP) >> np.uint64(40)) % np.uint64(SYMBOLS)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.insert(np.full(length, _STEP), 0, np.uint64(1)), dtype=np.uint64)


def codes(symbols: np.ndarray) -> np.ndarray:
    """A 64-bit code for each row of symbols; different rows may share one."""
    return (_VALUES[symbols] * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def neighbourhood(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of the rows themselves and of rows one edit away, a column for each edit, in parts.

    Of each two rows one edit apart, one has the other's code: the longer, or
    of equal ones that with the smaller symbol.
    """
    values, powers = _VALUES[symbols], _powers(symbols.shape[1])[:-1]
    terms = values * powers
    before = np.cumsum(np.insert(terms, 0, 0, axis=1), axis=1, dtype=np.uint64)
    whole = before[:, -1:]
    yield whole
    yield before[:, :-1] + (whole - before[:, 1:]) * _BACK  # one symbol left out
    for more in range(1, SYMBOLS):
        changed = symbols + more
        yield np.where(changed < SYMBOLS, whole - terms + _VALUES[changed % SYMBOLS] * powers, whole)


def _words_by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and symbols of words of equal length, in groups of bounded size."""
    words, keys = batch.column("word").to_pylist(), batch.column("key").to_numpy()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes).tolist():
        at, step = np.flatnonzero(sizes == size), max(1, _BATCH_CODES // (size + 1))
        for start in range(0, len(at), step):
            rows = at[start : start + step]
            text = "".join(words[i] for i in rows.tolist())
            yield keys[rows], reduced(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(rows), size)).astype(np.intp)


def _reduced_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, symbols in _words_by_length(batch):
            yield pa.RecordBatch.from_pydict({"near": keys, "code": codes(symbols).view(np.int64)})


def _edited_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, symbols in _words_by_length(batch):
            step = max(1, _BATCH_CODES // ((SYMBOLS + 1) * symbols.shape[1] + 1))
            for start in range(0, len(keys), step):
                own = keys[start : start + step]
                found = np.sort(np.concatenate(list(neighbourhood(symbols[start : start + step])), axis=1), axis=1)
                # Several edits can make the same word.
                new = np.insert(found[:, 1:] != found[:, :-1], 0, True, axis=1)
                yield pa.RecordBatch.from_pydict({"key": np.repeat(own, new.sum(axis=1)), "code": found[new].view(np.int64)})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs (``key``, ``near``) of rows whose ``word`` differs by exactly one inserted, deleted or replaced code point.

    ``vocabulary`` has distinct words under distinct numbers (``key``).
    """
    words = vocabulary.select("key", "word")
    edited = words.mapInArrow(_edited_words, "key long, code long")
    likely = edited.join(words.mapInArrow(_reduced_words, "near long, code long"), "code")
    # Words of equal reduced form find each other both ways.
    pairs = likely.filter("key != near").select(F.least("key", "near").alias("key"), F.greatest("key", "near").alias("near")).distinct()
    side = words.select(F.col("key").alias("near"), F.col("word").alias("other"))
    found = pairs.join(words, "key").join(side, "near").filter(F.levenshtein("word", "other", 1) == 1)
    return found.select(F.explode(F.array(F.struct("key", "near"), F.struct(F.col("near").alias("key"), F.col("key").alias("near")))).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, least_chars: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The form that every word of a corpus is a spelling variant of.

    ``words`` has one row per occurrence, in column ``word``; nulls and words of
    fewer than ``least_chars`` code points are left out, as are those with fewer
    than ``least_count`` occurrences. Returns one row per distinct word: ``n``
    (occurrences), ``n_near`` (words that differ by one code point), ``form``
    (the most frequent of those, the first in code-point order among equals, if
    it is at least ``ratio`` times as frequent, else null), ``form_n`` and
    ``root`` (where following the forms ends). ``ratio`` must be above 1.
    """
    counted = (words.select("word").filter(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
               .filter(F.col("n") >= least_count))
    vocabulary = cut_lineage(counted.withColumn("key", F.monotonically_increasing_id()))
    side = vocabulary.select(F.col("key").alias("near"), F.struct((-F.col("n")).alias("n"), "word").alias("other"))
    best = near_words(vocabulary).join(side, "near").groupBy("key").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    led = -F.col("best.n") >= ratio * F.col("n")
    found = cut_lineage(vocabulary.join(best, "key", "left").select(
        "word", F.when(led, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, -F.col("best.n")).alias("form_n")))
    steps = found.filter("form is not null").select("word", "form")
    roots, open_ends = steps.select("word", F.col("form").alias("root")), True
    while open_ends:
        # Each turn doubles the steps taken; counts grow along them, so they end.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        open_ends = not moved.filter("moved").isEmpty()
        roots = moved.select("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
