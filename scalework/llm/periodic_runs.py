"""Stretches of text that repeat themselves: periodic runs of words, from a dictionary of basic factors.

A basic factor is a window of 4, 8, 16... words, and the dictionary gives equal
windows of one text equal numbers. Occurrences of a window that lie close
together form arithmetic progressions. A run with period p repeats windows of
length f at distance p for the one f with f <= p < 2f, and at least one such
pair starts at the end of a progression or leads to the start of one.
Proposing only those pairs therefore misses no run and makes at most a few
proposals a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scalework.llm.batches import map_groups
from scalework.llm.rows import distinct

LEAST_WORDS = 12
_SHORTEST = 4  # words in the shortest factor: a run of 12 words with a period below 4 repeats it at that very distance
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _name(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers of windows from those of their halves; different windows share one about once in 2**64 pairs."""
    mixed = (first * _A ^ second) * _B
    mixed ^= mixed >> np.uint64(31)
    return mixed * _A


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``low`` up to below ``high`` for each row, and the row of each."""
    sizes = np.maximum(high - low, 0)
    rows = np.repeat(np.arange(len(low)), sizes)
    return low[rows] + np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows], rows


def _proposals(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of equal windows: where the first starts, how far the second lies behind, and their length.

    ``words`` holds a number for each word; those of different texts differ.
    """
    starts, distances, lengths = [], [], []
    names = words.astype(np.uint64) * _A
    for half in (1, 2):
        names = _name(names[:-half], names[half:])
    at, size, span = np.arange(len(names)), _SHORTEST, 4 * len(words)
    table = names.copy()
    while len(at):
        order = np.argsort(names, kind="stable")
        by_name, places = names[order], at[order]
        equal = by_name[1:] == by_name[:-1]
        repeated = np.append(equal, False) | np.insert(equal, 0, False)
        places, by_name = places[repeated], by_name[repeated]
        if not len(places):
            break
        new = np.insert(by_name[1:] != by_name[:-1], 0, True)
        keys = np.cumsum(new) * span + places  # windows of one name lie together, other names out of reach
        gaps = np.diff(keys)
        last, first = np.append(gaps > size // 2, True), np.insert(gaps > size // 2, 0, True)
        ahead, row = _ranges(np.searchsorted(keys, keys[last] + size), np.searchsorted(keys, keys[last] + 2 * size))
        behind, column = _ranges(np.searchsorted(keys, keys[first] - 2 * size, "right"), np.searchsorted(keys, keys[first] - size, "right"))
        found = [(places[last][row], places[ahead]), (places[behind], places[first][column])]
        if size == _SHORTEST:
            near = np.flatnonzero(gaps < size)
            found.append((places[near], places[near + 1]))
        for one, other in found:
            starts.append(one)
            distances.append(other - one)
            lengths.append(np.full(len(one), size))
        # A window of twice the length repeats only if both its halves do.
        active = np.zeros(len(words) + 1, bool)
        active[places] = True
        at = np.sort(places)
        at = at[at + size < len(table)]
        at = at[active[at + size]]
        names = _name(table[at], table[at + size])
        table[at] = names
        size *= 2
    if not starts:
        return (np.empty(0, np.int64),) * 3
    return np.concatenate(starts), np.concatenate(distances), np.concatenate(lengths)


def _equal_words(words: np.ndarray, one: int, other: int, step: int) -> int:
    """How many words from two places on agree, going forwards (``step`` 1) or backwards (-1), ``one`` before ``other``."""
    total, size = 0, 32
    while True:
        if step > 0:
            a, b = words[one + total : one + total + size], words[other + total : other + total + size]
            a = a[: len(b)]
        else:
            end = one - total + 1
            a, b = words[max(end - size, 0) : max(end, 0)][::-1], words[max(end - size, 0) + other - one : max(end, 0) + other - one][::-1]
        differ = a != b
        if differ.any():
            return total + int(differ.argmax())
        total += len(a)
        if len(a) < size:
            return total
        size *= 2


def runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period.

    A run is a stretch of at least ``least`` and at least two periods' words in
    which words one period apart are equal, with no smaller period, and which
    no neighbouring word continues. ``least`` must be 12 or more.
    """
    starts, distances, lengths = _proposals(words)
    order = np.lexsort((starts, distances))
    smallest: dict[tuple[int, int], int] = {}
    reached, period = 0, 0
    for start, distance, size in zip(starts[order].tolist(), distances[order].tolist(), lengths[order].tolist()):
        if distance == period and start < reached:
            continue  # inside the stretch just extended
        low = start - _equal_words(words, start - 1, start - 1 + distance, -1)
        reached, period = start + size + _equal_words(words, start + size, start + size + distance, 1), distance
        length = reached + distance - low
        if length >= max(least, 2 * distance):
            # A multiple of the smallest period covers the same words.
            smallest[low, length] = min(distance, smallest.get((low, length), distance))
    return sorted((start, length, distance) for (start, length), distance in smallest.items())


def _of_texts(texts: list[str | None], least: int) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Runs of each text, numbered from its first word, and its words without the repeats."""
    split = [(text or "").encode().split() for text in texts]
    ends = np.cumsum([len(words) for words in split])
    flat = [word for words in split for word in words]
    codes, _ = distinct(pa.array(flat, pa.binary()))
    text_of = np.repeat(np.arange(len(split)), [len(words) for words in split])
    found = [[] for _ in split]
    change = np.zeros(len(flat) + 1, np.int64)
    for start, length, period in runs(codes * len(split) + text_of, least) if flat else []:
        number = int(text_of[start])
        found[number].append((start - int(ends[number]) + len(split[number]), length, period))
        change[start + period] += 1
        change[start + length] -= 1
    repeats = np.cumsum(change)[:-1] > 0
    rows = []
    for words, own, end in zip(split, found, ends.tolist()):
        if own:
            words = [words[i] for i in np.flatnonzero(~repeats[end - len(words) : end]).tolist()]
        rows.append((own, b" ".join(words).decode()))
    return rows


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Periodic runs of the words of every text, and the text with each run cut to its first period.

    Words are separated by ASCII white space. Returns one row per row of
    ``docs``: the id, ``runs`` (start word from 0, length and period in words,
    by start and then period) and ``collapsed`` (the words kept, joined by one
    space). A word goes if any run holds it after that run's first period. Null
    and empty texts have no runs and give an empty text. Ids may be null or repeated.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"runs shorter than {LEAST_WORDS} words are not looked for")
    return map_groups(docs, id_column, text_column, lambda: lambda texts: _of_texts(texts, least),
                      "runs array<struct<start: long, length: long, period: long>>, collapsed string")
