"""Remove passages of words that an earlier document holds already.

Seed and extend, without comparing documents pair by pair:

* Seeds. In every window of 13 words, the 5-word gram with the smallest hash is its
  anchor (winnowing). Equal windows have equal anchors, and neighbouring windows
  mostly share one, so a document has about one anchor per five words.
* Join. Anchors meet in a shuffle. An anchor brings hashes of the up to nine windows
  that reach from it to both sides.
* Extend. A window is a repeat if a document with a smaller id has the same one at
  the same anchor. Repeats that touch or overlap make up the maximal passages.

Repeats inside one piece of input are settled before the shuffle, so a passage that
a third of all documents share sends a row per piece of input, not per document.
Texts without repeats are never shuffled.

Words are runs of anything but ASCII white space. Windows are judged on the given
texts, not on what is left of them. Defined results for odd rows: a null, empty or
short text loses nothing (null has no words), of texts that are equal the one with
the smallest id stays, rows that repeat an id don't count as earlier than each
other, rows without an id lose nothing, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import (
    as_bytes,
    join_words,
    leftmost_minimum,
    mix,
    split_words,
    text_pieces,
    window_hashes,
)
from shelfscope.llm.touched_rows import TOUCHED, mark_touched

WINDOW = 13
GRAM = 5
#: Windows that can share an anchor; their states fit in the bits of a number.
REACH = WINDOW - GRAM + 1
PIECE_BYTES = 4 << 20

#: Full window hashes tell windows apart; the anchor only brings equal ones together, so half its hash is enough.
_ANCHORS = "anchor int, doc_id long, place long, windows binary"
_REPEATS = "doc_id long, place long"


def _later(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same key."""
    order = np.lexsort((ids, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    least = ids[order][new][np.cumsum(new) - 1] if len(keys) else ids
    out = np.empty(len(keys), bool)
    out[order] = ids[order] > least
    return out


def _bits(groups: np.ndarray, bits: np.ndarray, count: int) -> np.ndarray:
    """Numbers with the given bits set, one for each of ``count`` groups."""
    return np.bincount(groups, weights=1 << bits, minlength=count).astype(np.int64)


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each anchor: its place (in words), known repeats and open windows as bits, hashes of the open ones.

    Bit b stands for the window that starts REACH - 1 - b words before the anchor.
    """
    for batch in batches:
        for part in text_pieces(batch, "text", PIECE_BYTES):
            words = split_words(*as_bytes(part.column("text")))
            windows = window_hashes(words.hashes, WINDOW)
            at = np.flatnonzero(words.fits(WINDOW)[: len(windows)])
            if not len(at):
                continue
            grams = window_hashes(words.hashes, GRAM, seed=2)
            anchor = leftmost_minimum(grams, REACH)[at]
            row = words.rows[at]
            ids = part.column("doc_id").to_numpy()
            known = _later(windows[at], ids[row])
            first = np.ones(len(at), bool)
            first[1:] = anchor[1:] != anchor[:-1]
            group = np.cumsum(first) - 1
            bit = REACH - 1 - (anchor - at)
            count = group[-1] + 1
            repeats = _bits(group[known], bit[known], count)
            asked = _bits(group[~known], bit[~known], count)
            place = (anchor - words.offsets[row])[first]
            sent = np.bincount(group[~known], minlength=count)
            hashes = windows[at[~known]]
            offsets = np.concatenate([[0], np.cumsum(sent) * 8]).astype(np.int32)
            # Anchors with nothing to ask only pass through, so they go anywhere.
            keys = np.where(sent > 0, grams[anchor[first]], mix(grams[anchor[first]] + ids[row[first]].astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((keys >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    pa.array(ids[row[first]]),
                    pa.array((place << 2 * REACH) + (repeats << REACH) + asked),
                    pa.BinaryArray.from_buffers(pa.binary(), count, [None, pa.py_buffer(offsets), pa.py_buffer(hashes)]),
                ],
                ["anchor", "doc_id", "place", "windows"],
            )


def repeat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor and id, the repeats of each anchor: its place and the windows' bits.

    An anchor's rows may span batches; its distinct windows are carried over.
    """
    carried_key, carried_id = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        ids = batch.column("doc_id").to_numpy()
        place = batch.column("place").to_numpy()
        data, offsets = as_bytes(batch.column("windows"))
        keys = np.frombuffer(data.tobytes(), np.uint64)
        row = np.repeat(np.arange(len(ids)), np.diff(offsets) // 8)
        asked = (place[:, None] >> np.arange(REACH)) & 1
        bit = np.nonzero(asked)[1]
        all_keys = np.concatenate([carried_key, keys])
        all_ids = np.concatenate([carried_id, ids[row]])
        later = _later(all_keys, all_ids)
        found = later[len(carried_key) :]
        repeats = ((place >> REACH) & ((1 << REACH) - 1)) | _bits(row[found], bit[found], len(ids))
        some = repeats > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array((place[some] >> 2 * REACH << REACH) + repeats[some])], ["doc_id", "place"]
        )
        last = np.concatenate([np.full(len(carried_key), anchor[0] == anchor[-1]), anchor[row] == anchor[-1]]) & ~later
        carried_key, first = np.unique(all_keys[last], return_index=True)
        carried_id = all_ids[last][first]


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats``: where windows start that an earlier document has (packed by anchor)."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    anchors = texts.mapInArrow(anchor_rows, _ANCHORS)
    return (
        anchors.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(repeat_rows, _REPEATS)
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("repeats"))
    )


def _without_repeats(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Kept words of each text, joined by spaces, and the numbers of all and of removed words."""
    data, offsets = as_bytes(part.column("text"))
    words = split_words(data, offsets)
    n = len(words.hashes)
    lists = part.column("repeats")
    packed = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
    which, bit = np.nonzero((packed[:, None] >> np.arange(REACH)) & 1)
    start = np.zeros(n + 1, np.int64)
    begin = words.offsets[row[which]] + (packed[which] >> REACH) - (REACH - 1 - bit)
    start[begin[begin + WINDOW <= words.offsets[row[which] + 1]] + 1] = 1
    seen = np.cumsum(start)
    removed = seen[1:] > seen[np.maximum(np.arange(n) + 1 - WINDOW, 0)]
    lost = np.concatenate([[0], np.cumsum(removed)])[words.offsets]
    return join_words(data, offsets, words, ~removed), words.counts, np.diff(lost)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the words left, joined by spaces), ``n_words`` and ``n_removed`` of every document."""
    schema = "doc_id long, kept string, n_words long, n_removed long"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch):
                texts, words, removed = _without_repeats(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), texts, pa.array(words.astype(np.int64)), pa.array(removed.astype(np.int64))],
                    ["doc_id", "kept", "n_words", "n_removed"],
                )

    repeats = find_repeats(docs).checkpoint()
    texts = mark_touched(docs.select(F.col("doc_id").cast("long"), "text"), repeats)
    touched = texts.where(TOUCHED).drop(TOUCHED).join(repeats, "doc_id", "left")
    whole = texts.where(f"NOT {TOUCHED}").drop(TOUCHED).withColumn("repeats", F.lit(None).cast("array<bigint>"))
    return touched.unionByName(whole).mapInArrow(remove, schema)


def passage_digests(docs: DataFrame) -> DataFrame:
    """What is left of each document, as counts and a digest."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
