"""Find and collapse runs: stretches of words that repeat with a fixed period.

A run of period q holds squares, that is q words followed by the same q words. They
are caught as the words of a text come in:

* For periods of up to six words, every word is compared with the one q words before.
  The length of agreement so far is all that needs to be kept.
* For longer periods, every completed block of 4, 8, 16, ... words sets up a catcher.
  Each word that comes in completes a suffix as long as the block, and the suffix is
  compared with the catchers set up between two and four blocks before. If a period
  lies in that range, its squares agree over a whole block, so none slips through.
* A catch is followed to both sides until words differ. Overlapping squares of one
  period end up as the same stretch, which is a run if it is long enough. Multiples of
  a period give the same stretch again, so each stretch counts with its smallest.

Each level compares every word twice, so a text of n words takes n log n steps. The
steps are the same for all words, so NumPy takes them for many words at once.

Words are runs of anything but ASCII white space. Defined results for odd rows: a null,
empty or short text has no runs and loses nothing (null collapses to an empty text),
repeated rows are judged one by one, and an empty table gives no rows. Other columns
than ``doc_id`` and ``text`` are neither read nor returned, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import Words, as_bytes, join_words, mix, split_words, text_pieces

#: Fewest words of a run.
LEAST = 12
#: Periods that are compared word by word; blocks of four words catch from the next one on.
SHORT = 6
COMPARED = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = "doc_id long, collapsed string, n_words long, runs array<struct<start: long, length: long, period: long>>"


def _agreement(words: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words from ``i`` and from ``j`` on agree, going forwards (step 1) or backwards (-1)."""
    total, size = 0, 32
    while True:
        room = len(words) - max(i, j) if step > 0 else min(i, j) + 1
        n = min(size, room)
        if n <= 0:
            return total
        if step > 0:
            differ = words[i : i + n] != words[j : j + n]
        else:
            differ = words[i - n + 1 : i + 1][::-1] != words[j - n + 1 : j + 1][::-1]
        at = int(differ.argmax())
        if differ[at]:
            return total + at
        total, i, j, size = total + n, i + step * n, j + step * n, size * 2


def _short_periods(words: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Runs of up to SHORT words of period, as start, end and period."""
    for q in range(1, min(SHORT, len(words) - 1) + 1):
        differ = np.flatnonzero(words[q:] != words[:-q])
        edges = np.concatenate([[-1], differ, [len(words) - q]])
        long_enough = np.flatnonzero(np.diff(edges) - 1 >= max(least - q, q))
        for k in long_enough.tolist():
            yield int(edges[k]) + 1, int(edges[k + 1]) + q, q


def _catches(suffixes: np.ndarray, size: int, known_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words, and the distances (2 * size - 1 to 4 * size - 2) at which they come again.

    What lies as a whole in a run of a period that fits into a block is left out, as
    it can only be a multiple of that period.
    """
    blocks = suffixes[::size]
    width = 2 * size
    later = np.zeros(len(blocks) * size + width, np.uint64)
    tail = suffixes[width - 1 :]
    later[: len(tail)] = tail[: len(later)]
    later = np.lib.stride_tricks.sliding_window_view(later, width)[::size]
    found = []
    rows = max(COMPARED // width, 1)
    for a in range(0, len(blocks), rows):
        row, shift = np.nonzero(later[a : min(a + rows, len(blocks))] == blocks[a : a + rows, None])
        start, distance = (row + a) * size, shift + width - 1
        new = start + distance + size > known_end[row + a]
        found.append((start[new], distance[new]))
    return tuple(np.concatenate(part) for part in zip(*found))


def find_runs(words: np.ndarray, longest: int, least: int = LEAST) -> np.ndarray:
    """All runs among ``words`` as rows of start, end and period, by start and period.

    ``words`` are hashes; ``longest`` is the most words that a run can span.
    """
    runs: dict[tuple[int, int], int] = {}
    for start, end, q in _short_periods(words, least):
        runs.setdefault((start, end), q)
    spans = [(start, end, q) for (start, end), q in runs.items()]
    suffixes, size = mix(words[:-1] * _FACTOR + words[1:]), 2
    while 2 * (4 * size - 1) <= longest:
        suffixes = mix(suffixes[:-size] * _FACTOR + suffixes[size:])
        size *= 2
        known_end = np.zeros(-(-len(suffixes) // size), np.int64)
        for start, end, q in spans:
            if q <= size:
                inside = slice(-(-start // size), max(end // size, 0))
                np.maximum(known_end[inside], end, out=known_end[inside])
        start, distance = _catches(suffixes, size, known_end)
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        first = np.ones(len(start), bool)
        first[1:] = (distance[1:] != distance[:-1]) | (start[1:] != start[:-1] + size)
        added = []
        heads = np.flatnonzero(first)
        spanned = np.diff(np.append(heads, len(start))) * size
        # The words around a chain of blocks can add less than a block on either side.
        likely = heads[spanned + 2 * size - 2 >= distance[heads]]
        for at, q in zip(start[likely].tolist(), distance[likely].tolist()):
            begin = at - _agreement(words, at - 1, at - 1 + q, -1) if at else 0
            end = at + q + _agreement(words, at, at + q, 1)
            if end - begin >= max(least, 2 * q) and runs.setdefault((begin, end), q) == q:
                added.append((begin, end, q))
        spans += added
    found = sorted((start, q, end) for (start, end), q in runs.items())
    return np.array([(start, end, q) for start, q, end in found], np.int64).reshape(-1, 3)


def with_separators(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an entry of its own kind behind each text, and where each text begins in them."""
    n = len(words.offsets) - 1
    begins = words.offsets[:-1] + np.arange(n)
    out = np.empty(len(words.hashes) + n, np.uint64)
    out[np.arange(len(words.hashes)) + words.rows] = words.hashes
    out[words.offsets[1:] + np.arange(n)] = mix(np.arange(1, n + 1, dtype=np.uint64) * _FACTOR)
    return out, begins


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_pieces(batch):
            data, offsets = as_bytes(part.column("text"))
            words = split_words(data, offsets)
            separated, begins = with_separators(words)
            runs = find_runs(separated, int(words.counts.max(initial=0)), least)
            text = np.searchsorted(begins, runs[:, 0], "right") - 1
            # A run's words go from its second period on.
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2] - text, 1)
            np.add.at(edge, runs[:, 1] - text, -1)
            kept = np.cumsum(edge[:-1]) == 0
            columns = [runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
            spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    join_words(data, offsets, words, kept),
                    pa.array(words.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), spans),
                ],
                ["doc_id", "collapsed", "n_words", "runs"],
            )


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id``, ``collapsed`` (the text with only the first period of each run), ``n_words`` and ``runs``.

    A run has at least ``least`` words and two periods. ``runs`` are sorted by start,
    then period, and count in words from 0.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_collapse, least=least), _SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document in numbers: how many, the longest one, and digests of all and of what is left."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("a"), (-r.period).alias("b")))
    )
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return (
        collapse_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.a")).alias("start"),
            F.col("longest.length"),
            (-F.col("longest.b")).alias("period"),
            F.expr("longest.length * 1000 DIV -longest.b").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
