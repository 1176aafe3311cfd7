"""Groups of near-duplicate documents by MinHash and exact verification.

Documents are sets of word shingles. Equal sets are one class from the start.
One-permutation hashing splits the hash range into 200 bins and keeps the smallest
hash in each; an empty bin borrows from bins that a fixed random sequence names
(optimal densification). Forty bands of five bins each put similar sets into a
common bucket; at a similarity of 0.8 one pair in ten million meets in none.

Each bucket proposes a star: links from its smallest id to all others, as many as
it has members. Links are confirmed on the full sets. A star can miss a link
between two members when its centre is unlike one of them, so stars whose members
are still in different components get a second look. What each member has unlike the
centre is known by then, and two members differ exactly in what only one of these
differences holds. That gives all missing links without comparing texts again.

Words are runs of anything but ASCII white space, with A-Z lower-cased. Defined
results for odd rows: a text with fewer words than a shingle is one shingle, one
without words (or null) has none and is linked with nothing, repeated texts share a
group, rows without an id are left out, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.text_arrays import as_bytes, mix, split_words, text_pieces, whole_groups, window_hashes

BANDS = 40
BAND_ROWS = 5
BINS = BANDS * BAND_ROWS


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin."""
    words = split_words(*as_bytes(texts), lower=True)
    hashes = window_hashes(words.hashes, size)
    at = np.flatnonzero(words.fits(size)[: len(hashes)])
    rows, hashes = words.rows[at], hashes[at]
    for length in range(1, size):
        short = np.flatnonzero(words.counts == length)
        if len(short):
            rows = np.append(rows, short)
            hashes = np.append(hashes, window_hashes(words.hashes, length, seed=3 + length)[words.offsets[short]])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def band_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket keys of each non-empty set: densified one-permutation hashes, banded."""
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    empty = np.uint64(2**64 - 1)
    bins = np.full(rows * BINS, empty, np.uint64)
    np.minimum.at(bins, row * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    own = bins != empty
    wanted = np.flatnonzero(~own & np.repeat(np.diff(offsets) > 0, BINS))
    attempt = 0
    while len(wanted):
        attempt += 1
        donor = mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        source = wanted - wanted % BINS + donor.astype(np.int64)[wanted % BINS]
        filled = own[source]
        bins[wanted[filled]] = bins[source[filled]]
        wanted = wanted[~filled]
    keys = np.zeros((rows, BANDS), np.uint64)
    for i in range(BAND_ROWS):
        keys = mix(keys + bins.reshape(rows, BANDS, BAND_ROWS)[:, :, i])
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def describe_sets(texts: DataFrame, size: int) -> DataFrame:
    """Size, digest and bucket keys of every document's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch):
                hashes, offsets = shingle_sets(part.column("text"), size)
                keys = band_keys(hashes, offsets)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[offsets] for x in (hashes, mix(hashes))]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(offsets)),
                        *(pa.array(np.diff(x).view(np.int64)) for x in sums),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, len(keys) * BANDS + 1, BANDS, dtype=np.int32)),
                            pa.array(keys.ravel().view(np.int64)),
                        ),
                    ],
                    ["doc_id", "n_shingles", "digest", "digest2", "bands"],
                )

    return texts.mapInArrow(describe, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>")


def compare_pairs(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """For pairs of documents ``a``, ``b``: set sizes, number of common shingles, and the hashes that only one has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch, "text_a"):
                sides = [shingle_sets(part.column(x), size) for x in ("text_a", "text_b")]
                sizes = [np.diff(offsets) for _, offsets in sides]
                row = np.concatenate([np.repeat(np.arange(len(x)), x) for x in sizes])
                both = np.concatenate([hashes for hashes, _ in sides])
                order = np.lexsort((both, row))
                both, row = both[order], row[order]
                twice = np.zeros(len(both) + 1, bool)
                twice[1:-1] = (both[1:] == both[:-1]) & (row[1:] == row[:-1])
                single = ~(twice[1:] | twice[:-1])
                ends = np.searchsorted(row[single], np.arange(part.num_rows + 1)) * 8
                differences = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(both[single])]
                )
                common = np.bincount(row[twice[:-1]], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), *map(pa.array, (*sizes, common)), differences.cast(pa.binary())],
                    ["a", "b", "size_a", "size_b", "common", "differences"],
                )

    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    schema = "a long, b long, size_a long, size_b long, common long, differences binary"
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, schema)


def _links_across(star: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between members of one star that are in different components, one for each member and component."""
    component, ids, size = (star.column(c).to_numpy() for c in ("component", "a", "size_a"))
    data, offsets = as_bytes(star.column("differences").combine_chunks())
    _, element = np.unique(np.frombuffer(data.tobytes(), np.uint64), return_inverse=True)
    offsets = offsets // 8
    far = np.diff(offsets)
    owner = np.repeat(np.arange(len(ids)), far)
    values, counts = np.unique(component, return_counts=True)
    mark = np.zeros(len(element) + 1, bool)
    found = [], []
    for i in np.flatnonzero(component != values[counts.argmax()]):
        own = element[offsets[i] : offsets[i + 1]]
        mark[own] = True
        shared = np.bincount(owner[mark[element]], minlength=len(ids))
        mark[own] = False
        # Two sets differ in what only one of them has unlike the centre.
        apart = far + far[i] - 2 * shared
        common = (size + size[i] - apart) // 2
        linked = np.flatnonzero((common * 100 >= (common + apart) * percent) & (component != component[i]))
        _, first = np.unique(component[linked], return_index=True)
        found[0].append(np.full(len(first), ids[i]))
        found[1].append(ids[linked[first]])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(found[0] or none), np.concatenate(found[1] or none)


def missed_links(scored: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between members of a star whose centre is unlike one of them."""
    placed = scored.join(components.withColumnRenamed("node", "a"), "a", "left").withColumn(
        "component", F.coalesce("component", "a")
    )
    stars = placed.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "b", size=1000):
            center = table.column("b").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(center)) + 1).tolist(), len(center)]
            for start, end in zip(cuts, cuts[1:]):
                a, b = _links_across(table.slice(start, end - start), percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        placed.join(stars.select("b"), "b")
        .select("b", "a", "component", "size_a", "differences")
        .repartition("b")
        .sortWithinPartitions("b")
        .mapInArrow(link, "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if they share at least ``percent`` of all their distinct
    shingles of ``size`` words. ``component_id`` is the smallest id that links
    lead to, and that document is the one to keep.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    sets = describe_sets(texts, size).checkpoint()
    same = ["n_shingles", "digest", "digest2"]
    classes = sets.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("class_id"))
    buckets = sets.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("bucket"))
    centers = buckets.groupBy("bucket").agg(F.min("doc_id").alias("center"), F.count("*").alias("members")).where("members > 1")
    members = buckets.join(centers.drop("members"), "bucket").where("doc_id > center")
    stars = members.select(F.col("doc_id").alias("a"), F.col("center").alias("b")).distinct().checkpoint()

    involved = stars.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    scored = compare_pairs(stars, texts.join(involved, "doc_id", "left_semi"), size).checkpoint()
    links = scored.where(F.col("common") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("common")) * percent).select("a", "b")
    components = connected_components(links)
    more = missed_links(scored, components, percent).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    component = F.coalesce("component", "class_id", "doc_id")
    return (
        sets.select("doc_id", *same)
        .join(classes, same, "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
