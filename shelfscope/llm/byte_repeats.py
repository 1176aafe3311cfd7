"""Remove byte strings that occur more than once in the corpus, found with suffix arrays.

A suffix array of the whole corpus would hold a number for every byte of it. Most
bytes aren't part of any repeat, so two steps narrow the work down first:

* In every window of 400 bytes, the 32-byte gram with the smallest hash is its anchor.
  Equal windows have equal anchors. The text that all neighbouring windows with one
  anchor span is that anchor's context, about 600 bytes.
* Anchors and contexts are counted by their hashes. A context that occurs twice
  repeats as a whole. One whose anchor occurs nowhere else holds no repeat.

What is left are contexts that share an anchor but differ somewhere. All that share
one go to the same task, which builds a suffix array over them by two-stage sorting:
suffixes that are smaller than their successors are sorted directly, one scan over
the buckets of first bytes puts all others in place, and common prefixes of
neighbours show the repeated windows.

An anchor in a widely shared passage has a context for every text around it, too many
for one task. Such groups are split first: windows whose anchor lies at a similar
offset form a cell and have a core of bytes in common. Equal windows have equal cells
and cores, so these take the anchor's place, with smaller cells in each round. A cell
of one window is its own core, so every group gets small enough in the end.

Texts are UTF-8 bytes. Windows never cross documents and are judged on the given
texts. Defined results for odd rows: a null text is empty, texts under 400 bytes stay
as they are, equal texts of 400 bytes or more lose everything (no copy is spared),
rows without an id lose nothing, and an empty table gives no rows. Ids are unique;
rows that repeat one share what is found in any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import _BASE, _BASE_INVERSE, _BYTE_VALUES, as_bytes, mix, powers, text_pieces, whole_groups

WINDOW = 400
GRAM = 32
STEP = 1 << 20
SORTED_BYTES = 1 << 18
#: Contexts that one suffix array may hold for a single anchor, each under 800 bytes.
GROUP_CONTEXTS = 1000
#: Windows in a cell, for each round of splitting larger groups.
CELLS = (64, 8, 1)

_PLACE_BITS = np.uint64((1 << 21) - 1)
_CONTEXTS = "anchor long, context long, doc_id long, start long, windows long"
_CELLS = f"{_CONTEXTS}, origin long"
_SPANS = "doc_id long, start long, windows long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from each position on, from minima within blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges."""
    edge = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edge[:size]) > 0


def _anchors(data: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running sums for hashes of byte ranges, the hash of every gram, and the anchor's place for every window."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[: len(data)])])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    place = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_minimum((grams & ~_PLACE_BITS) | place, WINDOW - GRAM + 1)
    return sums, grams, (least & _PLACE_BITS).astype(np.int64)


def context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every anchor and its context, the context's start in its document and its number of windows."""
    up = powers(_BASE, STEP + WINDOW)
    down = powers(_BASE_INVERSE, STEP + WINDOW)
    for batch in batches:
        for part in text_pieces(batch):
            whole, offsets = as_bytes(part.column("text"))
            ids = part.column("doc_id").to_numpy()
            for a in range(0, len(whole), STEP):
                data = whole[a : a + STEP + WINDOW - 1]
                size = len(data) - WINDOW + 1
                first = np.clip(offsets[:-1] - a, 0, max(size, 0))
                last = np.clip(offsets[1:] - a - WINDOW + 1, first, max(size, 0))
                at = np.flatnonzero(_covered(first, last, max(size, 0)))
                if not len(at):
                    continue
                sums, grams, anchors = _anchors(data, up, down)
                anchor = anchors[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
                begin = at[new]
                windows = np.diff(np.append(np.flatnonzero(new), len(at)))
                context = mix((sums[begin + windows + WINDOW - 1] - sums[begin]) * down[begin] + windows.astype(np.uint64))
                row = np.searchsorted(offsets, begin + a, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(grams[anchor[new]].view(np.int64)),
                        pa.array(context.view(np.int64)),
                        pa.array(ids[row]),
                        pa.array(begin + a - offsets[row]),
                        pa.array(windows),
                    ],
                    ["anchor", "context", "doc_id", "start", "windows"],
                )


def cell_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Cut contexts into cells of up to ``width`` windows, as contexts whose anchor is the cell's core."""
    up = powers(_BASE, STEP + 2 * WINDOW)
    down = powers(_BASE_INVERSE, STEP + 2 * WINDOW)
    for batch in batches:
        for part in text_pieces(batch, "body", STEP):
            data, offsets = as_bytes(part.column("body"))
            sums, _, anchors = _anchors(data, up, down)
            begin = offsets[:-1]
            lead = anchors[begin] - begin
            windows = np.minimum(np.diff(offsets) - WINDOW, lead) + 1
            lowest = (lead - windows + 1) // width
            many = lead // width - lowest + 1
            row = np.repeat(np.arange(len(begin)), many)
            cell = lowest[row] + np.arange(len(row)) - (np.cumsum(many) - many)[row]
            # Offsets of the anchor in the cell's first and last window.
            first = np.minimum(lead[row], cell * width + width - 1)
            last = np.maximum((lead - windows + 1)[row], cell * width)
            start, count = lead[row] - first, first - last + 1
            core = begin[row] + lead[row] - cell * width
            cores = (sums[core + WINDOW - width + 1] - sums[core]) * down[core]
            a = begin[row] + start
            bodies = (sums[a + count + WINDOW - 1] - sums[a]) * down[a]
            group = part.column("anchor").to_numpy().view(np.uint64)[row]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(mix(cores + mix(group + cell.astype(np.uint64))).view(np.int64)),
                    pa.array(mix(bodies + count.astype(np.uint64)).view(np.int64)),
                    pa.array(part.column("doc_id").to_numpy()[row]),
                    pa.array(part.column("start").to_numpy()[row] + start),
                    pa.array(count),
                    pa.array(part.column("start").to_numpy()[row]),
                ],
                ["anchor", "context", "doc_id", "start", "windows", "origin"],
            )


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``data`` in the order of their next ``depth`` bytes, by two-stage sorting."""
    n = len(data)
    text = data.tobytes()
    # A suffix is smaller than its successor if the next different byte is larger; the last one isn't.
    changes = np.flatnonzero(data[1:] != data[:-1])
    rising = np.append(data[changes + 1] > data[changes], False)
    smaller = rising[np.searchsorted(changes, np.arange(n))]

    direct = np.flatnonzero(smaller)
    pairs = data[direct].astype(np.uint16) << 8 | data[direct + 1]
    direct = direct[np.argsort(pairs, kind="stable")]
    pairs.sort()
    cuts = [0, *(np.flatnonzero(np.diff(pairs)) + 1), len(direct)]
    sorted_direct: list[int] = []
    for a, b in zip(cuts, cuts[1:]):
        sorted_direct += sorted(direct[a:b].tolist(), key=lambda i: text[i : i + depth])
    direct = np.array(sorted_direct, np.int64)
    direct_from = np.searchsorted(data[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        bucket = []
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):  # runs of one byte induce each other inside their bucket
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[(data[wave] == byte) & ~smaller[wave]]
        bucket.append(direct[direct_from[byte] : direct_from[byte + 1]])
        scanned = np.concatenate(bucket)
        order.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[(data[before] > byte) & ~smaller[before]]
        if len(before):
            keys = data[before]
            before = before[np.argsort(keys, kind="stable")]
            keys.sort()
            edges = np.flatnonzero(np.diff(keys)) + 1
            for group in np.split(before, edges):
                waiting[data[group[0]]].append(group)
    return np.concatenate(order)


def repeated_windows(data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which of the windows that start where ``valid`` is set occur more than once."""
    order = suffix_order(data, WINDOW)
    order = order[valid[order]]
    eight = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    eight = np.ascontiguousarray(eight).view(np.uint64).ravel()
    pair = np.arange(len(order) - 1)
    for k in range(0, WINDOW, 8):
        pair = pair[eight[order[pair] + k] == eight[order[pair + 1] + k]]
    repeated = np.zeros(len(data), bool)
    repeated[order[pair]] = repeated[order[pair + 1]] = True
    return repeated


def _compare_contexts(table: pa.Table) -> pa.RecordBatch:
    """Repeated windows of contexts that occur once, as spans of their documents."""
    data, offsets = as_bytes(table.column("body").combine_chunks())
    valid = _covered(offsets[:-1], offsets[1:] - WINDOW + 1, len(data))
    repeated = repeated_windows(data, valid)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    repeated &= table.column("copies").to_numpy()[row] == 1
    at = np.flatnonzero(repeated)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    begin = at[new]
    row = row[begin]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(table.column("doc_id").to_numpy()[row]),
            pa.array(table.column("start").to_numpy()[row] + begin - offsets[row]),
            pa.array(np.diff(np.append(np.flatnonzero(new), len(at)))),
        ],
        ["doc_id", "start", "windows"],
    )


def compare_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare contexts, sorted by anchor, a few anchors at a time."""
    for table in whole_groups(batches, "anchor", "body", SORTED_BYTES):
        yield _compare_contexts(table)


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``windows``: runs of windows that occur elsewhere, too."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    contexts = texts.mapInArrow(context_rows, _CONTEXTS)
    length = F.col("windows").cast("int") + F.lit(WINDOW - 1)
    # Cells are cut from the contexts fetched before, so whole texts are shuffled only once.
    sources, key, begin = texts, ["doc_id"], F.col("start")
    found = []
    for width in (*CELLS, 0):
        counted = (
            contexts.groupBy("anchor", "context")
            .agg(F.count("*").alias("copies"), F.min(F.struct(*contexts.columns[2:])).alias("one"))
            .withColumn("kinds", F.count("*").over(Window.partitionBy("anchor")))
            .where("copies > 1 OR kinds > 1")
            .checkpoint()
        )
        whole = contexts.join(counted.where("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
        bodies = (
            counted.where("kinds > 1")
            .select("anchor", "copies", "kinds", "one.*")
            .join(sources, key)
            .withColumn("body", F.substring(F.col("text").cast("binary"), begin.cast("int") + 1, length))
            .select("anchor", "copies", "kinds", "doc_id", "start", "body")
        )
        large = F.col("kinds") > GROUP_CONTEXTS if width else F.lit(False)
        split = not counted.where(large).isEmpty()
        if split:
            bodies = bodies.checkpoint()
        compared = (
            bodies.where(~large)
            .drop("kinds")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(compare_rows, _SPANS)
        )
        found += [whole.select("doc_id", "start", "windows"), compared]
        if not split:
            break
        bodies = bodies.where(large & (F.length("body") >= WINDOW))
        contexts = bodies.mapInArrow(partial(cell_rows, width=width), _CELLS).checkpoint()
        sources = bodies.select("doc_id", F.col("start").alias("origin"), F.col("body").alias("text"))
        key, begin = ["doc_id", "origin"], F.col("start") - F.col("origin")
    return reduce(DataFrame.unionByName, found)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch):
                data, offsets = as_bytes(part.column("text"))
                lists = part.column("spans")
                many = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
                spans = lists.flatten()
                start = spans.field("start").to_numpy() + np.repeat(offsets[:-1], many)
                end = start + spans.field("windows").to_numpy() + WINDOW - 1
                limit = np.repeat(offsets[1:], many)
                removed = _covered(np.minimum(start, limit), np.minimum(end, limit), len(data))
                opening = removed.copy()
                opening[1:] &= ~removed[:-1]
                filled = offsets[:-1][np.diff(offsets) > 0]
                opening[filled] = removed[filled]
                before = np.concatenate([[0], np.cumsum(removed)])[offsets]
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(many), [None, pa.py_buffer(offsets - before), pa.py_buffer(data[~removed])]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        kept.cast(pa.binary()),
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(before)),
                        pa.array(np.diff(np.concatenate([[0], np.cumsum(opening)])[offsets])),
                    ],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    spans = find_repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return texts.join(spans, "doc_id", "left").mapInArrow(remove, schema)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What is left of each document, as counts and a digest."""
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
