"""Document fingerprints that show how much two versions of a text differ.

A fingerprint is an invertible Bloom lookup table over a text's paragraphs. Every
paragraph digest is added to three cells, which hold a count, a sum of digests and
a sum of check values. Subtracting one fingerprint from another leaves only the
digests that differ, and peeling finds them: a cell with a single digest left gives
it away, taking it out of its other cells uncovers more. A fingerprint of fixed
size recovers a few differences. When peeling gets stuck, both texts are sketched
again with four times the cells until every difference is found, so likeness is
exact for any pair.

Paragraphs end at line breaks, and inside a line after words chosen by their hash
(one in eight) and after 16 words at most, so that a long line has several and an
edit changes few of them. A text's first eight words stand alone, for short texts.

Defined results for odd rows: a null text counts as empty; two empty texts are
alike (1.0), an empty and another one are not (0.0); a paragraph that repeats
counts as often as it occurs; an empty table gives no rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import as_bytes, mix, powers, split_words, text_pieces

CELLS = 24
WORDS_PER_PARAGRAPH = 8
MOST_WORDS = 16
OPENING_WORDS = 8
_FACTOR = powers(np.uint64(0xD6E8FEB86659FD93), MOST_WORDS)


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit digests of all paragraphs, the n-th copy of one in a text being told apart, and each text's range."""
    data, offsets = as_bytes(texts)
    words = split_words(data, offsets)
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lines = np.cumsum(data == 0x0A)[words.starts]
    first = np.ones(n, bool)
    first[1:] = (lines[1:] != lines[:-1]) | (words.hashes[:-1] % np.uint64(WORDS_PER_PARAGRAPH) == 0)
    first |= np.arange(n) - np.repeat(words.offsets[:-1], words.counts) <= OPENING_WORDS
    starts = np.flatnonzero(first)
    place = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    first |= place % MOST_WORDS == 0
    starts = np.flatnonzero(first)
    place %= MOST_WORDS
    digests = mix(np.add.reduceat(mix(words.hashes + place.astype(np.uint64)) * _FACTOR[place], starts))
    row = words.rows[starts]
    order = np.lexsort((digests, row))
    new = np.ones(len(order), bool)
    new[1:] = (digests[order][1:] != digests[order][:-1]) | (row[order][1:] != row[order][:-1])
    copies = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return mix(digests[order] + copies.astype(np.uint64)), np.searchsorted(starts, words.offsets)


class Sketches:
    """One lookup table of ``cells`` cells (a multiple of three) for each of several texts."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count = np.zeros(rows * cells, np.int32)
        self.digest = np.zeros(rows * cells, np.uint64)
        self.check = np.zeros(rows * cells, np.uint32)

    def places(self, rows: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """The three cells of each digest, one in each third of its row's table."""
        third = self.cells // 3
        seeds = np.arange(1, 4, dtype=np.uint64)[:, None] * np.uint64(0xA0761D6478BD642F)
        inside = mix(digests + seeds + np.uint64(self.cells)) % np.uint64(third)
        return rows * self.cells + np.arange(3)[:, None] * third + inside.astype(np.int64)

    def add(self, rows: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> np.ndarray:
        """Add digests, or take them out where ``sign`` is -1. Returns the cells."""
        sign = np.broadcast_to(np.asarray(sign, np.int32), digests.shape)
        places = self.places(rows, digests)
        for cell in places:
            np.add.at(self.count, cell, sign)
            np.add.at(self.digest, cell, digests * sign.astype(np.uint64))
            np.add.at(self.check, cell, (_check(digests) * sign.astype(np.uint32)))
        return places.ravel()

    def differences(self) -> tuple[np.ndarray, np.ndarray]:
        """Peel tables that were subtracted: how many digests each holds, and whether all were found."""
        rows = len(self.count) // self.cells
        found = np.zeros(rows, np.int64)
        cells = np.flatnonzero(self.count)
        while len(cells):
            sign = self.count[cells]
            digests = self.digest[cells] * sign.astype(np.uint64)
            pure = (np.abs(sign) == 1) & (_check(digests) * sign.astype(np.uint32) == self.check[cells])
            cells, sign, digests = cells[pure], sign[pure], digests[pure]
            _, once = np.unique(digests + mix((cells // self.cells).astype(np.uint64)), return_index=True)
            row = cells[once] // self.cells
            found += np.bincount(row, minlength=rows)
            cells = np.unique(self.add(row, digests[once], -sign[once]))
        left = (self.count != 0) | (self.digest != 0)
        return found, ~left.reshape(rows, self.cells).any(1)

    def texts(self) -> list[str]:
        """Each table as printable text."""
        count = self.count.astype("<i4").reshape(-1, self.cells)
        digest = self.digest.astype("<u8").reshape(-1, self.cells)
        check = self.check.astype("<u4").reshape(-1, self.cells)
        return [base64.b64encode(a.tobytes() + b.tobytes() + c.tobytes()).decode() for a, b, c in zip(count, digest, check)]


def _check(digests: np.ndarray) -> np.ndarray:
    return (mix(digests ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def sketch(digests: np.ndarray, offsets: np.ndarray, cells: int = CELLS) -> Sketches:
    tables = Sketches(len(offsets) - 1, cells)
    tables.add(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), digests)
    return tables


def likeness(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], cells: int = CELLS) -> np.ndarray:
    """Share of paragraphs (of both texts together) that are the same, row by row."""
    counts = np.diff(left[1]) + np.diff(right[1])
    different = np.zeros(len(counts), np.int64)
    open_rows = np.flatnonzero(counts)
    while len(open_rows):
        tables = Sketches(len(open_rows), cells)
        for (digests, offsets), sign in ((left, 1), (right, -1)):
            many = np.diff(offsets)[open_rows]
            at = np.arange(many.sum()) + np.repeat(offsets[open_rows] - (np.cumsum(many) - many), many)
            tables.add(np.repeat(np.arange(len(open_rows)), many), digests[at], sign)
        found, complete = tables.differences()
        different[open_rows[complete]] = found[complete]
        open_rows = open_rows[~complete]
        cells *= 4
    return np.where(counts > 0, 1 - different / np.maximum(counts, 1), 1.0)


def compare_versions(rows: DataFrame, text: str, others: Sequence[str], sketched: Sequence[str] = ()) -> DataFrame:
    """Fingerprint ``text`` and compare it with the texts in the columns ``others``.

    Replaces these columns by ``<text>_fingerprint``, for each other column
    ``<other>_likeness`` and, if it is in ``sketched``, ``<other>_fingerprint``.
    """
    kept = [c for c in rows.columns if c not in {text, *others}]
    schema = rows.select(
        *kept,
        *(F.lit("").alias(f"{c}_fingerprint") for c in (text, *sketched)),
        *(F.lit(0.0).alias(f"{c}_likeness") for c in others),
    ).schema

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch, text):
                digests = {c: paragraph_digests(part.column(c)) for c in (text, *others)}
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in kept),
                        *(pa.array(sketch(*digests[c]).texts(), pa.string()) for c in (text, *sketched)),
                        *(pa.array(likeness(digests[text], digests[c])) for c in others),
                    ],
                    schema.names,
                )

    return rows.mapInArrow(compare, schema)
