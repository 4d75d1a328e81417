"""Numpy views of many texts at once: joined bytes, words and substring hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; only a longer single text exceeds it.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches by text size; yield each with its texts in UTF-8, NULL as empty."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column(column).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= SLICE_BYTES or i + 1 == len(texts):
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def join_texts(texts: list[bytes], gap: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one byte array, ``gap`` before, between and after them; starts and lengths."""
    data = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = len(gap) + np.concatenate(([0], np.cumsum(lengths + len(gap))[:-1])).astype(np.int64)
    return data, starts[: len(texts)], lengths


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    powers = np.array([[_BASE], [inverse]], np.uint64).repeat(n, axis=1)
    powers[:, 0] = 1
    return tuple(np.cumprod(powers, axis=1))


class PrefixHash:
    """Polynomial hashes modulo 2**64 of any slice of an array, from prefix sums."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = _powers(1 << int(len(values)).bit_length())
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.up[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all its bits; as signed 64-bit integers."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (h ^ (h >> np.uint64(31))).view(np.int64)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs between ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's start and 64-bit hash, in order."""
    starts, ends = word_spans(data)
    return starts, mixed(PrefixHash(data).of(starts, ends))
