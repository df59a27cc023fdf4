"""Rows of numbers of different lengths, and the distinct strings of many: encode each once, then copy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Rows(NamedTuple):
    """Rows of numbers, one after another in ``values``, with as many in each as ``sizes`` says."""

    values: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        """The rows with these numbers, which may repeat."""
        starts = np.cumsum(self.sizes) - self.sizes
        sizes = self.sizes[rows]
        shift = starts[rows] - (np.cumsum(sizes) - sizes)
        return Rows(self.values[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes)

    def joined(self, counts: np.ndarray) -> Rows:
        """Consecutive rows joined, as many to each new row as ``counts`` says."""
        ends = np.concatenate([[0], np.cumsum(self.sizes)])
        return Rows(self.values, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])]))

    def to_bytes(self) -> list[bytes]:
        """The bytes of each row's values."""
        content, width = self.values.tobytes(), self.values.itemsize
        ends = (np.cumsum(self.sizes) * width).tolist()
        return [content[a:b] for a, b in zip([0, *ends], ends)]


def stack(first: Rows, second: Rows) -> Rows:
    return Rows(np.concatenate([first.values, second.values]), np.concatenate([first.sizes, second.sizes]))


def of_lists(lists: list[list[int]], kind) -> Rows:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return Rows(np.fromiter((x for row in lists for x in row), kind, int(sizes.sum())), sizes)


def distinct(strings: pa.Array) -> tuple[np.ndarray, list[str]]:
    """The number of each string among the distinct ones, and those."""
    found = strings.dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary.to_numpy(zero_copy_only=False).tolist()
