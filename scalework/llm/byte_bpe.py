"""Byte-level BPE encoding and decoding by a table of merge ranks."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from scalework.llm.batches import map_groups, map_texts
from scalework.llm.rows import Rows, distinct, of_lists, stack

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(lines: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 text and number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines.splitlines()))}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the lowest-ranked pair is merged first, the leftmost of equals.

    The parts form a linked list over their start positions. A queue holds the
    rank of each neighbouring pair: every rank has a bucket of positions,
    lowest first. One bit per rank, in words of 256 bits, says that its bucket
    has entries, and one bit per word says that the word is not empty, so the
    lowest rank is two find-first-set steps away however long the piece is.
    An entry is stale, and skipped, when its position has been merged away or
    its pair has another rank by now.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    after = list(range(1, n + 1))  # where the part that starts here ends
    before = list(range(-1, n - 1))  # where the part in front starts
    pair_rank = [rank_of(piece[i : i + 2], -1) for i in range(n)]
    pair_rank[-1] = -1
    buckets, words, summary = {}, {}, 0
    for i, rank in enumerate(pair_rank):
        if rank in buckets:
            buckets[rank].append(i)
        elif rank >= 0:
            buckets[rank] = [i]
            word = rank >> 8
            words[word] = words.get(word, 0) | 1 << (rank & 255)
            summary |= 1 << word
    while summary:
        word = (summary & -summary).bit_length() - 1
        bits = words[word]
        low = bits & -bits
        rank = word << 8 | low.bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[word] = bits ^ low
            if bits == low:
                summary ^= 1 << word
        if pair_rank[i] != rank:
            continue
        gone = after[i]
        after[i] = end = after[gone]
        pair_rank[gone] = pair_rank[i] = -1
        front = before[i]
        fresh = [(front, end)] if front >= 0 else []
        if end < n:
            before[end] = i
            fresh.append((i, after[end]))
        for i, end in fresh:
            pair_rank[i] = rank = rank_of(piece[i:end], -1)
            if rank in buckets:
                heappush(buckets[rank], i)
            elif rank >= 0:
                buckets[rank] = [i]
                word = rank >> 8
                words[word] = words.get(word, 0) | 1 << (rank & 255)
                summary |= 1 << word
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class MergeTable:
    """Merges many short pre-tokens at once.

    The pre-tokens lie one after another, with a separator between them that
    merges with nothing, and share one queue of the kind that ``merge`` has.
    Whoever holds the lowest rank merges its leftmost pair in the same step.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.none = len(ranks)
        pairs = sorted((a * (self.none + 1) + b, rank) for token, rank in ranks.items() for i in range(1, len(token))
                       if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None)
        self.keys, self.merged = np.array(pairs or [(-1, -1)], np.int64).T.copy()
        self.single = np.array([*(ranks[bytes([b])] for b in range(256)), self.none])
        self.of_bytes = self.rank_of(self.single[:, None], self.single)  # the last row and column are the separator's

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens, or -1."""
        keys = np.asarray(left, np.int64) * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> Rows:
        """Token ids of each pre-token."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), sizes + 1)  # each has a separator in front
        inside = np.ones(len(owner) + 1, bool)
        inside[np.append(np.cumsum(sizes + 1) - sizes - 1, len(owner))] = False
        content = np.full(len(inside), 256)
        content[inside] = np.frombuffer(b"".join(pieces), np.uint8)
        token, pair_rank = self.single[content], np.append(self.of_bytes[content[:-1], content[1:]], -1)
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)

        order = np.flatnonzero(pair_rank >= 0)
        order = order[np.argsort(pair_rank[order], kind="stable")]
        starts = np.flatnonzero(np.diff(pair_rank[order], prepend=-1))
        initial = dict(zip(pair_rank[order[starts]].tolist(), np.split(order, starts[1:])))
        buckets, words, summary = {}, {}, 0
        for rank in initial:
            words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
            summary |= 1 << (rank >> 8)
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            low = bits & -bits
            rank = word << 8 | low.bit_length() - 1
            words[word] = bits ^ low
            if bits == low:
                summary ^= 1 << word
            at = np.array(buckets.pop(rank, ()), np.int64)
            if rank in initial:
                at = np.concatenate([initial.pop(rank), at])
            at = at[pair_rank[at] == rank]
            if len(at) > 1:
                at.sort()
                again = np.append(False, owner[at[1:]] == owner[at[:-1]])
                later, at = at[again], at[~again]
            else:
                later = at[:0]
            gone = after[at]
            end = after[gone]
            front = before[at]
            token[at], token[gone] = rank, -1
            after[at], before[end] = end, at
            pair_rank[gone] = -1
            changed = np.concatenate([at, front])
            fresh = self.rank_of(token[changed], token[np.concatenate([end, at])])
            pair_rank[changed] = fresh
            good = fresh >= 0
            for i, new in zip(changed[good].tolist() + later.tolist(), fresh[good].tolist() + [rank] * len(later)):
                if new in buckets:
                    buckets[new].append(i)
                else:
                    buckets[new] = [i]
                    word = new >> 8
                    words[word] = words.get(word, 0) | 1 << (new & 255)
                    summary |= 1 << word
        left = inside & (token >= 0)
        return Rows(token[left].astype("<u4"), np.bincount(owner[left[:-1]], minlength=len(pieces)))


class ByteBpe:
    """Encoder and decoder of many texts at once.

    A text is cut in front of each space that follows other text than white
    space. No match of the split pattern spans such a cut, so each distinct
    chunk is encoded once. Pre-tokens of over ``long_piece`` bytes are merged
    alone, the others together.
    """

    space_after_white = re.compile(r"\s ").search
    long_piece = 64

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.table = ranks, MergeTable(ranks)
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must be the numbers from 0 without gaps")
        self.split = regex.compile(SPLIT_PATTERN).findall

    def _merge(self, pieces: list[str]) -> Rows:
        """Token ids of distinct pre-tokens."""
        raw = [p.encode() for p in pieces]
        alone = [i for i, p in enumerate(raw) if p in self.ranks or len(p) > self.long_piece]
        place = np.arange(len(raw))
        place[alone] = len(raw) + np.arange(len(alone))
        by_itself = of_lists([merge(raw[i], self.ranks) for i in alone], "<u4")
        for i in alone:
            raw[i] = b""
        return stack(self.table.merge(raw), by_itself).take(place)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as consecutive 32-bit little-endian integers."""
        whole = [t or "" for t in texts]
        # A text that can't be cut is its own first chunk.
        cut = ["" if self.space_after_white(t) else t for t in whole]
        parts = pc.split_pattern(pa.array(cut, pa.large_string()), " ")
        counts = pc.list_value_length(parts).to_numpy().astype(np.int64)
        chunk, names = distinct(parts.flatten())
        chunk[np.cumsum(counts) - counts] = len(names) + np.arange(len(whole))
        firsts = [c.partition(" ")[0] if c else t for c, t in zip(cut, whole, strict=True)]
        pieces, n_pieces = [], []
        for text in chain(map(" ".__add__, names), firsts):
            found = self.split(text)
            pieces += found
            n_pieces.append(len(found))
        piece, names = distinct(pa.array(pieces, pa.large_string()))
        chunks = self._merge(names).take(piece).joined(np.array(n_pieces, np.int64))
        return chunks.take(chunk).joined(counts).to_bytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of 32-bit token ids stands for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def worker_bpe(lines: str) -> ByteBpe:
    """One encoder for all tasks of a Python worker."""
    return ByteBpe(read_ranks(lines))


def encode(docs: DataFrame, ranks: str, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Token ids of every text by the lines of a rank file: ``n_tokens`` and ``ids`` (32-bit little-endian integers in one binary value).

    Null and empty texts have no ids. Special tokens are ordinary text. Other
    columns are ignored; rows with a null or repeated id are encoded like any other.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)  # a fixed vocabulary

    def start():
        bpe = worker_bpe(table.value)
        return lambda texts: ((len(ids) // 4, ids) for ids in bpe.encode(texts))

    return map_groups(docs, id_column, text_column, start, "n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: str, id_column: str = "doc_id",
           ids_column: str = "ids") -> DataFrame:
    """The bytes behind each row's token ids, as column ``decoded``; null ids decode to no bytes."""
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    def start():
        bpe = worker_bpe(table.value)
        return lambda ids: (bpe.decode(ids or b""),)

    return map_texts(encoded, id_column, ids_column, start, "decoded binary")


def round_trip(docs: DataFrame, ranks: str, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Check sums of each text's token ids and of the bytes they decode to, made in one pass.

    ``ids_sha256`` covers the ids as 32-bit little-endian integers and
    ``decoded_sha256`` the decoded bytes, which equals the text's own digest.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        bpe = worker_bpe(table.value)

        def run(texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
            for ids in bpe.encode(texts):
                yield len(ids) // 4, sha256(ids).hexdigest(), sha256(bpe.decode(ids)).hexdigest()

        return run

    return map_groups(docs, id_column, text_column, start, "n_tokens long, ids_sha256 string, decoded_sha256 string")
