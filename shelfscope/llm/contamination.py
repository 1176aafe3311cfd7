"""Find benchmark items inside documents, also with small edits.

An item is found where as many words as it has are within an edit distance of
20 percent of them. Edit distance is costly, so three steps narrow the search down:

* A window can only match if at least 80 percent of its words occur in the items of
  its length, with about as many different ones. A running count of known words
  rules out nearly all windows.
* The windows left are embedded by the CGK random walk: it copies words while a hash
  of step and word decides whether to move on, so that texts a few edits apart fall
  into step again and differ in few places. Edit distance becomes Hamming distance.
* Locality-sensitive hashing of the embeddings samples a few places in each of many
  tables; windows that agree with an item in all places of a table are candidates.
  Walks and tables are sized for a recall of 99 percent at the largest distance.

Candidates are verified by their exact edit distance. Items are looked for in blocks
of bounded size, each in one pass over the documents, and nothing is shuffled.

Words are runs of anything but white space, A-Z in lower case. Defined results for
odd rows: items that are null or have fewer than five words are too common to prove
anything and are never found, null and short documents hold nothing, repeated items
are found each, an item that occurs several times in a document is reported at its
closest and first place, and empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import Words, as_bytes, mix, split_words, text_pieces

LEAST_WORDS = 5
EDIT_PERCENT = 20
WALKS = 4
TABLES = 16
PLACES = 3
GROUP_SLOTS = 1 << 16
WINDOWS_AT_ONCE = 1 << 16
BLOCK_ITEMS = 5000
PIECE_BYTES = 8 << 20

_MATCHES = "doc_id long, item_id long, word long, n_words long, edits long"


def embed(windows: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of word windows (rows): three times as long, zeros after the end."""
    count, length = windows.shape
    padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1)
    out = np.empty((3 * length, count), np.uint64)
    rows, at = np.arange(count), np.zeros(count, np.int64)
    for step in range(3 * length):
        out[step] = padded[rows, at]
        move = mix(out[step] + np.uint64(step * WALKS + walk + 1)) & np.uint64(1)
        at = np.minimum(at + move.astype(np.int64), length)
    return out


def bucket_keys(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of windows of one length in every table of every walk."""
    for walk in range(WALKS):
        embedded = embed(windows, walk)
        # Places are drawn from the part that every walk fills with words.
        places = np.random.default_rng(walk).integers(0, 2 * windows.shape[1] * 4 // 5, (TABLES, PLACES))
        for table, chosen in enumerate(places):
            key = np.full(len(windows), walk * TABLES + table, np.uint64)
            for place in chosen:
                key = mix(key + embedded[place])
            yield key


def edit_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Word edit distance between the rows of two tables of windows of one length."""
    count, length = left.shape
    steps = np.arange(length + 1)
    row = np.broadcast_to(steps, (count, length + 1)).copy()
    for i in range(length):
        best = np.minimum(row[:, 1:] + 1, row[:, :-1] + (left[:, i : i + 1] != right))
        row = np.concatenate([np.full((count, 1), i + 1), best], axis=1)
        row = np.minimum.accumulate(row - steps, axis=1) + steps
    return row[:, -1]


def _distinct(windows: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """How many different words of the vocabulary each window has."""
    windows = np.sort(windows, axis=1)
    known = vocabulary[windows & np.uint64(GROUP_SLOTS - 1)]
    known[:, 1:] &= windows[:, 1:] != windows[:, :-1]
    return known.sum(1)


class ItemIndex:
    """Items by their number of words, with the bucket keys of each."""

    def __init__(self, ids: np.ndarray, words: Words, edit_percent: int):
        self.edit_percent = edit_percent
        self.groups = []
        for length in np.unique(words.counts[words.counts >= LEAST_WORDS]):
            items = np.flatnonzero(words.counts == length)
            windows = words.hashes[words.offsets[items][:, None] + np.arange(length)]
            tables = []
            for key in bucket_keys(windows):
                order = np.argsort(key)
                tables.append((key[order], order))
            own = np.zeros(GROUP_SLOTS, bool)
            own[windows.ravel() & np.uint64(GROUP_SLOTS - 1)] = True
            self.groups.append((int(length), ids[items], windows, own, _distinct(windows, own).min(), tables))

    def search(self, words: Words) -> tuple[np.ndarray, ...]:
        """Text, item id, first word, length and distance of the best match of each item in each text."""
        slots = (words.hashes & np.uint64(GROUP_SLOTS - 1)).astype(np.int64)
        known = np.zeros(len(slots) + 1, np.int32)
        rows = words.rows
        ends = words.offsets[1:][rows]
        found = [np.zeros((5, 0), np.int64)]
        for length, ids, items, own, least_distinct, tables in self.groups:
            edits = length * self.edit_percent // 100
            np.cumsum(own[slots], out=known[1:])
            starts = np.flatnonzero(known[length:] - known[:-length] >= length - edits)
            starts = starts[starts + length <= ends[starts]]
            for part in range(0, len(starts), WINDOWS_AT_ONCE):
                at = starts[part : part + WINDOWS_AT_ONCE]
                windows = words.hashes[at[:, None] + np.arange(length)]
                varied = _distinct(windows, own) >= least_distinct - edits
                at, windows = at[varied], windows[varied]
                if not len(at):
                    continue
                pairs = [np.zeros(0, np.int64)]
                for key, (keys, order) in zip(bucket_keys(windows), tables):
                    low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
                    many = high - low
                    window = np.repeat(np.arange(len(at)), many)
                    place = np.arange(len(window)) + np.repeat(low - (np.cumsum(many) - many), many)
                    pairs.append(window * len(items) + order[place])
                pairs = np.unique(np.concatenate(pairs))
                for some in range(0, len(pairs), WINDOWS_AT_ONCE):
                    window, item = np.divmod(pairs[some : some + WINDOWS_AT_ONCE], len(items))
                    distance = edit_distances(windows[window], items[item])
                    hit = distance <= edits
                    place = at[window[hit]]
                    text = rows[place]
                    found.append(
                        np.stack([text, ids[item[hit]], place - words.offsets[text], np.full(len(place), length), distance[hit]])
                    )
        text, item, word, length, distance = np.concatenate(found, axis=1)
        order = np.lexsort((word, distance, item, text))
        text, item, word, length, distance = (x[order] for x in (text, item, word, length, distance))
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
        return text[new], item[new], word[new], length[new], distance[new]


def item_blocks(items: DataFrame, edit_percent: int = EDIT_PERCENT) -> Iterator[ItemIndex]:
    """Indexes over all items, up to about BLOCK_ITEMS of them at a time."""
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // BLOCK_ITEMS)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if table.num_rows:
            words = split_words(*as_bytes(table.column("text").combine_chunks()), lower=True)
            yield ItemIndex(table.column("item_id").to_numpy(), words, edit_percent)


def find_items(docs: DataFrame, items: DataFrame, edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """A row for every item in every document: ids, first word of the match, length and edit distance in words."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], _MATCHES)
    for index in item_blocks(items, edit_percent):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_pieces(batch, "text", PIECE_BYTES):
                    text, *rest = shared.value.search(split_words(*as_bytes(part.column("text")), lower=True))
                    columns = [part.column("doc_id").take(pa.array(text)), *map(pa.array, rest)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "word", "n_words", "edits"])

        found = found.unionByName(texts.mapInArrow(search, _MATCHES))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """The documents that hold none of the items, with all their columns."""
    for index in item_blocks(items, edit_percent):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_pieces(batch, "text", PIECE_BYTES):
                    text = shared.value.search(split_words(*as_bytes(part.column("text")), lower=True))[0]
                    keep = np.ones(part.num_rows, bool)
                    keep[text] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
