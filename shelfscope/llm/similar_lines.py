"""Remove lines that are similar to an earlier line, by an exact set-similarity join.

Lines are sets of words, and two lines match if they share at least 80 percent of
all their words. The join finds every such pair without comparing all lines:

* Words are put in one global order, the rarest first. If two lines match, their
  first ``n - ceil(0.8 n) + 1`` words in that order have one in common (prefix
  filter), so lines meet only under these few, rare words.
* Of the lines that meet, those are left out whose lengths differ too much (length
  filter), whose shared word comes too late for enough others to follow (positional
  filter), or whose 128-bit word parities already differ in too many bits.
* What remains is verified on the words themselves: first the most alike candidates of
  each line, then all others of the few lines that this leaves undecided.

Bit tables of fixed size tell which words and lines occur more than once and which
lines a step asks for, so that little else is shuffled. They and the list of the most
frequent words save work, but results don't depend on their sizes.

A line goes if any line before it, by document id and line number, has the same words
or matches it; lines are judged on the given texts. Words are runs of anything but
white space, A-Z in lower case. Defined results for odd rows: lines without words
stay, null texts stay null, of repeated lines the first stays, rows without an id
lose nothing, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import as_bytes, mix, split_words, text_pieces, whole_groups
from shelfscope.llm.touched_rows import TOUCHED, mark_touched

PERCENT = 80
FREQUENT_WORDS = 1 << 17
#: Bits of a bit table (Spark's bitmaps hold 32,768 each).
TABLE_BITS = 1 << 26
#: Bits of a word's hash under which lines meet.
WORD_KEY = (1 << 40) - 1
#: Earlier lines that are compared with a line before it is compared with all that it meets.
CANDIDATES = 3
#: Mark of lines that look for all their matches.
OPEN = 1 << 8
PAIR = ["doc_a", "line_a", "differ", "doc_b", "line_b", "more"]


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of all lines as sorted pairs of a line's number and a hash; each line's text and place in it."""
    data, offsets = as_bytes(texts)
    words = split_words(data, offsets, lower=True)
    breaks = np.flatnonzero(data == 0x0A)
    # Lines are numbered through all texts: one more than line breaks in each.
    line = np.searchsorted(breaks, words.starts) + words.rows
    bits = np.uint64(max(int(line[-1]).bit_length(), 1) if len(line) else 1)
    order = np.argsort((line.astype(np.uint64) << (np.uint64(64) - bits)) | (words.hashes >> bits))
    line, hashes = line[order], words.hashes[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    text, place, _, _ = line_places(data, offsets)
    return line[new], hashes[new], text, place


def line_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each line's text, its place in it, and where its bytes start and end."""
    breaks = np.flatnonzero(data == 0x0A)
    count = np.diff(np.searchsorted(breaks, offsets)) + 1
    text = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    place = np.arange(len(text)) - np.repeat(first, count)
    starts, ends = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    starts[place > 0] = breaks + 1
    starts[first] = offsets[:-1]
    ends[np.append(place[1:] > 0, False)[: len(text)]] = breaks
    ends[first + count - 1] = offsets[1:]
    return text, place, starts, ends


def line_digests(line: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line's words begin, and two digests of its set of words."""
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.zeros(0, np.int64)
    if not len(first):
        return first, hashes, hashes
    return first, np.add.reduceat(hashes, first), np.add.reduceat(mix(hashes), first)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many lines of a batch each word occurs, and how often each line does, by digest."""
    for batch in batches:
        found = []
        for part in text_pieces(batch):
            line, hashes, _, _ = line_words(part.column("text"))
            found += [hashes, line_digests(line, hashes)[2]]
        if found:
            words, lines = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(lines)], ["word", "lines"])


def bit_table(values: DataFrame) -> np.ndarray:
    """A table of fixed size with the bits of all values (one column of integers) set."""
    bit = F.col(values.columns[0]).bitwiseAND(F.lit(TABLE_BITS - 1))
    bitmaps = values.groupBy(F.floor(bit / 32768).alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        table[row.part * 4096 : row.part * 4096 + 4096] = np.frombuffer(row.bits, np.uint8)
    return table


def in_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for values that are surely not in a bit table."""
    bit = values.astype(np.uint64) & np.uint64(TABLE_BITS - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


class WordOrder:
    """Global order of words by rarity, and a table of the words and lines that occur more than once."""

    def __init__(self, frequent: np.ndarray, shared: np.ndarray):
        self.rank = np.arange(len(frequent), 0, -1)[np.argsort(frequent)]
        self.frequent = np.sort(frequent)
        self.shared = shared

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """0 for rare words, then growing with frequency."""
        if not len(self.frequent):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.rank[at], 0)


def word_order(texts: DataFrame) -> WordOrder:
    """Count words over all lines; what reaches the driver has a fixed size."""
    counts = texts.mapInArrow(count_words, "word long, lines long").groupBy("word").agg(F.sum("lines").alias("lines"))
    counts = counts.where("lines > 1").checkpoint()
    top = counts.orderBy(F.desc("lines"), "word").limit(FREQUENT_WORDS).select("word").toArrow()
    return WordOrder(top.column("word").to_numpy().view(np.uint64), bit_table(counts.select("word")))


def line_sets(texts: DataFrame, order: WordOrder) -> DataFrame:
    """Place, size and digests of each line that may have copies, and of a few others."""
    shared = texts.sparkSession.sparkContext.broadcast(order.shared)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch):
                line, hashes, text, place = line_words(part.column("text"))
                first, digest, digest2 = line_digests(line, hashes)
                size = np.diff(np.append(first, len(line)))
                found = in_table(shared.value, digest2)
                at = line[first[found]]
                columns = [
                    part.column("doc_id").to_numpy()[text[at]],
                    part.column("line").to_numpy()[text[at]] + place[at],
                    size[found],
                    digest[found].view(np.int64),
                    digest2[found].view(np.int64),
                ]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "line", "size", "digest", "digest2"])

    return texts.mapInArrow(describe, "doc_id long, line long, size long, digest long, digest2 long")


def place_key(doc_id: np.ndarray, line: np.ndarray) -> np.ndarray:
    """What lines are looked up by in a bit table of places."""
    return mix(mix(doc_id.astype(np.uint64)) + line.astype(np.uint64))


def place_table(places: DataFrame) -> np.ndarray:
    """Bit table of the lines at ``doc_id`` and ``line``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = place_key(*(batch.column(c).to_numpy() for c in ("doc_id", "line")))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["place"])

    return bit_table(places.select("doc_id", "line").mapInArrow(keys, "place long"))


def prefix_words(
    texts: DataFrame, order: WordOrder, percent: int, firsts: np.ndarray | None = None, words: np.ndarray | None = None
) -> DataFrame:
    """A row for each word of each line's prefix that may meet others, with the line's place, size and parities.

    A text starts with line number ``line`` of its document. With ``firsts``, a bit table of places, copies of a
    line are left out except for the first (and a few others, which do no harm); ``words`` asks for the words in a
    bit table. Without either, the lines are marked as ``open``: they look for all their matches.
    ``spot`` holds the line number, that mark and the word's position in the prefix.
    """
    shared = texts.sparkSession.sparkContext.broadcast((order, firsts, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, firsts, words = shared.value
        for batch in batches:
            for part in text_pieces(batch):
                line, hashes, text, place = line_words(part.column("text"))
                first, _, digest2 = line_digests(line, hashes)
                size = np.diff(np.append(first, len(line)))
                of = text[line[first]]
                doc, number = part.column("doc_id").to_numpy()[of], part.column("line").to_numpy()[of] + place[line[first]]
                # Smaller lines can only match equal ones, which need no join.
                wanted = size * 100 >= (size + 1) * percent
                if firsts is not None:
                    wanted &= ~in_table(order.shared, digest2) | in_table(firsts, place_key(doc, number))
                of_wanted = np.repeat(wanted, size)
                line, hashes = line[of_wanted], hashes[of_wanted]
                size, doc, number = size[wanted], doc[wanted], number[wanted]
                if not len(line):
                    continue
                first = np.cumsum(size) - size
                bit, half = np.uint64(1) << (hashes >> np.uint64(58)), (hashes >> np.uint64(57)) & np.uint64(1)
                parity, parity2 = (np.bitwise_xor.reduceat(bit * x, first) for x in (half, half ^ np.uint64(1)))
                # Rows are sorted by line and hash, so sorting by rank within lines keeps hashes in order.
                hashes = hashes[np.argsort(line * np.int64(FREQUENT_WORDS * 2) + order.ranks(hashes), kind="stable")]
                prefix = size - -(-size * percent // 100) + 1
                position = np.arange(len(line)) - np.repeat(first, size)
                sent = position < np.repeat(prefix, size)
                sent[sent] = in_table(order.shared, hashes[sent])
                key = hashes & np.uint64(WORD_KEY)
                if words is not None:
                    sent[sent] = in_table(words, key[sent])
                packed = (key[sent] << np.uint64(8)) | np.minimum(position[sent], 255).astype(np.uint64)
                ends = np.concatenate([[0], np.cumsum(np.add.reduceat(sent.astype(np.int32), first))]).astype(np.int32)
                columns = [doc, number, size, parity.view(np.int64), parity2.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.ListArray.from_arrays(pa.array(ends), pa.array(packed.view(np.int64)))],
                    ["doc_id", "line", "size", "parity", "parity2", "prefix"],
                )

    lines = texts.mapInArrow(describe, "doc_id long, line long, size long, parity long, parity2 long, prefix array<long>")
    mark = F.lit(OPEN if firsts is None and words is None else 0)
    position = F.col("packed").bitwiseAND(F.lit(255))
    return lines.select("doc_id", "line", "size", "parity", "parity2", F.explode("prefix").alias("packed")).select(
        F.shiftright("packed", 8).alias("word"),
        "doc_id",
        F.shiftleft("line", 9).bitwiseOR(mark).bitwiseOR(position).alias("spot"),
        "size", "parity", "parity2",
    )


def candidate_pairs(meetings: DataFrame, percent: int, every: bool = False) -> DataFrame:
    """Pairs of a line ``a`` and an earlier ``b`` that meet under a word and pass all filters.

    Up to ``CANDIDATES`` such ``b`` under each word, the last of them with ``more``, as there may be others;
    or with ``every`` each one, for lines marked ``OPEN``. ``differ`` is small for lines that are much alike.
    """

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "word", size=1 << 16):
            word, doc, spot, size, parity, parity2 = (
                table.column(c).to_numpy() for c in ("word", "doc_id", "spot", "size", "parity", "parity2")
            )
            order = np.lexsort((spot, doc, word))
            word, doc, spot, size, parity, parity2 = (x[order] for x in (word, doc, spot, size, parity, parity2))
            parity, parity2 = parity.view(np.uint64), parity2.view(np.uint64)
            line, position = spot >> 9, spot & 255
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            b = np.repeat(first, np.diff(np.append(first, len(word))))
            a = np.flatnonzero(spot & OPEN) if every else np.arange(len(word))
            b, found = b[a], np.zeros(len(a), np.int64)
            while len(a):  # each round tries the next earlier line of the same word
                left = b < a
                a, b, found = a[left], b[left], found[left]
                both = size[a] + size[b]
                needed = -(-both * percent // (100 + percent))
                reach = np.minimum(position[a], position[b]) + np.minimum(size[a] - position[a], size[b] - position[b])
                ok = (reach >= needed) | (np.maximum(position[a], position[b]) >= 255)
                ok &= np.minimum(size[a], size[b]) * 100 >= np.maximum(size[a], size[b]) * percent
                # Every word that only one line has flips one bit.
                differ = np.bitwise_count(parity[a] ^ parity[b]).astype(np.int64) + np.bitwise_count(parity2[a] ^ parity2[b])
                ok &= differ <= both - 2 * needed
                ok &= (doc[a] != doc[b]) | (line[a] != line[b])
                found += ok
                if ok.any():
                    x, y = a[ok], b[ok]
                    columns = (doc[x], line[x], differ[ok], doc[y], line[y], found[ok] >= CANDIDATES)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], PAIR)
                if not every:
                    left = found < CANDIDATES
                    a, b, found = a[left], b[left], found[left]
                b = b + 1

    return (
        meetings.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(pair_up, "doc_a long, line_a long, differ long, doc_b long, line_b long, more boolean")
    )


def best_candidates(pairs: DataFrame) -> DataFrame:
    """The most alike ``CANDIDATES`` of each line as an array ``found``; ``more`` if the line may have others."""
    found = F.array_sort(F.collect_set(F.struct("differ", "doc_b", "line_b")))
    lines = pairs.groupBy("doc_a", "line_a").agg(found.alias("found"), F.max("more").alias("more"))
    return lines.select(
        "doc_a", "line_a", F.slice("found", 1, CANDIDATES).alias("found"), (F.col("more") | (F.size("found") > CANDIDATES)).alias("more")
    )


def fetch_lines(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Text of the lines at the given places (``doc_id``, ``line``), and of a few others."""
    shared = texts.sparkSession.sparkContext.broadcast(place_table(places))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch):
                data, offsets = as_bytes(part.column("text"))
                text, place, starts, ends = line_places(data, offsets)
                doc = part.column("doc_id").to_numpy()[text]
                found = np.flatnonzero(in_table(shared.value, place_key(doc, place)))
                lines = [data[a:b].tobytes() for a, b in zip(starts[found], ends[found])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[found]), pa.array(place[found]), pa.array(lines, pa.binary()).cast(pa.string())],
                    ["doc_id", "line", "text"],
                )

    return texts.mapInArrow(fetch, "doc_id long, line long, text string")


def _word_set(line: Column) -> Column:
    """Distinct words of a line."""
    lower = F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.filter(F.split(lower, r"[ \t\x0B\f\r]+"), lambda word: word != ""))


def verify_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``line`` of each line ``a`` that shares enough of its words with a ``b``."""
    pair = ["doc_a", "line_a", "doc_b", "line_b"]
    sides = [F.struct(F.col(f"doc_{x}").alias("doc_id"), F.col(f"line_{x}").alias("line"), F.lit(x).alias("side")) for x in "ab"]
    places = pairs.select(*pair, F.inline(F.array(*sides)))
    lines = fetch_lines(texts, places)
    words = [F.collect_list(F.when(F.col("side") == x, _word_set(F.col("text")))).alias(x) for x in "ab"]

    def alike(a: Column, b: Column) -> Column:
        common = F.size(F.array_intersect(a, b))
        return common * 100 >= (F.size(a) + F.size(b) - common) * percent

    # Each side is one line, or several if ids repeat.
    matches = F.exists("a", lambda a: F.exists("b", lambda b: alike(a, b)))
    compared = places.join(lines, ["doc_id", "line"]).groupBy(pair).agg(*words).where(matches)
    return compared.select(F.col("doc_a").alias("doc_id"), F.col("line_a").alias("line")).distinct()


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that an earlier one matches."""
    texts = docs.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("line"), "text")
    texts = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    order = word_order(texts)
    same = ["size", "digest", "digest2"]
    several = line_sets(texts, order).checkpoint()
    firsts = several.groupBy(same).agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies")).checkpoint()
    copies = (
        several.join(firsts.where("copies > 1").select(*same, "first"), same)
        .where(F.struct("doc_id", "line") > F.col("first"))
        .select("doc_id", "line")
    )
    table = place_table(firsts.select("first.*"))
    found = best_candidates(candidate_pairs(prefix_words(texts, order, percent, table), percent)).checkpoint()
    matched = verify_pairs(found.select("doc_a", "line_a", F.inline("found")).drop("differ"), texts, percent).checkpoint()
    # Few lines look like several earlier ones and match none of these; they are compared with all others they meet.
    undecided = found.where("more").select(F.col("doc_a").alias("doc_id"), F.col("line_a").alias("line"))
    undecided = undecided.join(matched, ["doc_id", "line"], "left_anti").checkpoint()
    if not undecided.isEmpty():
        left = fetch_lines(texts, undecided).join(undecided, ["doc_id", "line"], "left_semi")
        left = prefix_words(left, order, percent).checkpoint()
        others = prefix_words(texts, order, percent, table, bit_table(left.select("word")))
        pairs = candidate_pairs(others.unionByName(left), percent, every=True).drop("differ", "more").distinct().checkpoint()
        matched = matched.unionByName(verify_pairs(pairs, texts, percent))
    return copies.unionByName(matched)


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without those lines, and ``lines_removed``; ``n_chars`` is brought up to date if there is one.

    Only texts that lose lines are shuffled. A column ``lines_removed`` of the input is replaced.
    """
    removed = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line").alias("_removed")).checkpoint()
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_removed", i.cast("long")))
    marked = mark_touched(docs.drop("lines_removed", "_removed"), removed)
    changed = marked.where(TOUCHED).join(removed, "doc_id", "left").withColumns(
        {
            "text": F.when(F.col("_removed").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text")),
            "lines_removed": F.coalesce(F.size("_removed"), F.lit(0)),
        }
    )
    same = marked.where(f"NOT {TOUCHED}").withColumn("lines_removed", F.lit(0))
    out = same.unionByName(changed.drop("_removed")).drop(TOUCHED)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
