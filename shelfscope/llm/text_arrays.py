"""Whole columns of text as flat NumPy arrays, for work inside Arrow tasks.

``mapInArrow`` hands a task its rows as Arrow batches. The helpers here view the
text column of such a batch as one byte array with row offsets, split it into
words and hash words and word windows without a Python loop over rows. Memory
stays bounded: batches are cut into pieces by text size, and arrays with one
entry per byte exist for one block of text at a time, also inside long rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(_BASE, PIECE_BYTES)
_INVERSES = powers(_BASE_INVERSE, PIECE_BYTES)


def text_pieces(batch: pa.RecordBatch, column: str = "text", piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``piece_bytes`` of text each (one row at least)."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // piece_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and where each begins (with the end as last entry). Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte positions, 64-bit hashes, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def fits(self, length: int) -> np.ndarray:
        """Whether ``length`` words from each word on lie in one text."""
        return np.arange(len(self.hashes)) + length <= np.repeat(self.offsets[1:], self.counts)


def _blocks(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``size`` that never cut a word."""
    a = 0
    while a < len(data):
        b = min(a + size, len(data))
        while b < len(data) and not IS_SPACE[data[b]]:
            step = np.flatnonzero(IS_SPACE[data[b : b + 4096]])
            b = b + int(step[0]) if len(step) else min(b + 4096, len(data))
        yield a, b
        a = b


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words as maximal runs of bytes other than ASCII white space; ``lower`` folds A-Z before hashing."""
    starts, ends, hashes = [], [], []
    for a, b in _blocks(data, offsets, PIECE_BYTES // 2):
        part = data[a:b]
        word = ~IS_SPACE[part]
        cut = offsets[np.searchsorted(offsets, a, "right") : np.searchsorted(offsets, b, "left")] - a
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[cut] = word[cut]
        last[cut - 1] = word[cut - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        if not len(s):
            continue
        n = len(part)
        up, down = (_POWERS, _INVERSES) if n <= PIECE_BYTES else (powers(_BASE, n), powers(_BASE_INVERSE, n))
        values = _BYTE_VALUES[ASCII_LOWER[part] if lower else part] * up[:n]
        values[~word] = 0
        hashes.append(mix(np.add.reduceat(values, s) * down[s]))
        starts.append(s + a)
        ends.append(e + a)
    none = np.zeros(0, np.int64)
    starts = np.concatenate(starts) if starts else none
    return Words(
        starts,
        np.concatenate(ends) if ends else none,
        np.concatenate(hashes) if hashes else none.astype(np.uint64),
        np.searchsorted(starts, offsets, "left"),
    )


def join_words(data: np.ndarray, offsets: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's words for which ``kept`` is true, joined by single spaces."""
    kept = np.flatnonzero(kept)
    row = words.rows[kept]
    last = np.ones(len(kept), bool)
    last[:-1] = row[1:] != row[:-1]
    # A kept word takes the white space behind it along as one space, unless it is the last.
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.starts[kept]] += 1
    edge[words.ends[kept] + ~last] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    out = np.where(IS_SPACE[data], np.uint8(0x20), data)[inside]
    bounds = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(out)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.string())


def window_hashes(hashes: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """Hash of ``length`` consecutive entries from each entry on; the last ``length - 1`` have no window."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    factor = np.uint64(mix(np.array([seed], np.uint64))[0] | np.uint64(1))
    for i in range(length if n else 0):
        total *= factor
        total += hashes[i : i + n]
    return mix(total)


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of ``width`` consecutive values from each position on, the leftmost of equals."""
    n = max(len(values) - width + 1, 0)
    at, least = np.arange(n), values[:n].copy()
    for i in range(1, width if n else 0):
        smaller = values[i : i + n] < least
        np.copyto(least, values[i : i + n], where=smaller)
        at[smaller] = np.flatnonzero(smaller) + i
    return at


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, column: str | None = None, size: int = PIECE_BYTES
) -> Iterator[pa.Table]:
    """From batches sorted by ``key``, tables of about ``size`` that never part the rows of one key.

    The size is in bytes of the binary ``column``, or in rows without one.
    """
    rest: list[pa.RecordBatch] = []
    waiting = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        waiting += batch.column(column).nbytes if column else batch.num_rows
        if waiting < size:
            continue
        table = pa.Table.from_batches(rest)
        keys = table.column(key).to_numpy()
        each = pc.binary_length(table.column(column)).to_numpy() if column else np.ones(len(keys), np.int64)
        total = np.concatenate([[0], np.cumsum(each, dtype=np.int64)])
        done = 0
        for end in (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist():
            if total[end] - total[done] >= size:
                yield table.slice(done, end - done)
                done = end
        rest = table.slice(done).to_batches()
        waiting = int(total[-1] - total[done])
    if rest:
        yield pa.Table.from_batches(rest)
