"""Whole batches of texts as NumPy arrays: words, hashes and runs.

Functions here work inside Spark tasks, on the Arrow batches that
``mapInArrow`` hands them.  Texts are handled as UTF-8 bytes; a word is a run
of bytes other than space and the controls 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each (nulls are empty)."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; no run crosses a bound."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[heads] = inside[heads]
    last[:-1] &= ~inside[1:]
    last[tails] = inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the bounds of each text counted in words."""
    starts, ends = runs(~SPACES[data], bounds)
    return starts, ends, np.searchsorted(starts, bounds)


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case texts as bytes with their bounds, the starts and ends of all runs of
    letters (every character beyond ASCII counts as one), and the bounds of each text in runs."""
    data, bounds = utf8(pc.utf8_lower(column))
    starts, ends = runs(LETTERS[data], bounds)
    return data, bounds, starts, ends, np.searchsorted(starts, bounds)


class _Powers(dict):
    """Powers of the hash base and of its inverse, by how many; each process makes its own."""

    def __missing__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        self.clear()
        steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
        steps[:, 0] = 1
        self[size] = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
        return self[size]

    def __reduce__(self) -> tuple:
        return type(self), ()


_POWERS = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each range of ``values``: equal ranges have equal hashes.

    A polynomial hash by prefix sums, so the cost does not depend on how many
    ranges there are or how they overlap.
    """
    size = max(_POWERS, default=1 << 16)
    while size <= len(values):
        size *= 2
    up, down = _POWERS[size]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each byte range, such as the words of a text."""
    return range_hashes(_BYTE_CODES[data], starts, ends)


def seen(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes equal an earlier one of their text, and which equal any other one."""
    keys = mixed(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the ranges."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as the signed longs that Spark has."""
    return pa.array(values.view(np.int64))
