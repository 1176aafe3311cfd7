"""Sampled subword segmentation with a SentencePiece vocabulary, and its lossless inverse.

A text has many segmentations into vocabulary pieces. Training on sampled ones
makes a model robust to rare splits. For every distinct word, a forward pass over
the lattice of matching pieces sums the weight of all paths to each position
(forward filtering); then every occurrence walks back from its end and draws each
piece in proportion to those sums (backward sampling). That draws segmentations
exactly from the distribution that the piece weights define. The random numbers
are hashes of the row's key, the word's place and the position in the word, so a
row gets the same pieces in every run and partitioning.

Bytes without a piece of their own use the vocabulary's 256 byte pieces, white
space is kept as it is and nothing is normalised, so joining the pieces gives the
text back exactly. Words start at a run of spaces and where letters meet other
characters, and long ones are cut every 64 bytes; pieces do not reach across.

Defined results for odd rows: a null text has null pieces and an empty text has
none; repeated rows of one key get the same pieces; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import _BASE, _BASE_INVERSE, _BYTE_VALUES, PIECE_BYTES, as_bytes, mix, powers, text_pieces

#: The hash index of pieces has 2**20 slots, numbered by a hash's top bits. Most strings that are no piece fall into an empty one.
SLOT_BITS = 20
SLOT_SHIFT = np.uint64(64 - SLOT_BITS)

#: Words of more bytes are cut after so many, as in scripts without spaces a whole text can be one word.
LONGEST_WORD = 64

#: Spaces, letters (with all bytes of other scripts) and the rest.
_KIND = np.full(256, 2, np.uint8)
_KIND[0x20] = 0
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1


class Vocabulary:
    """Pieces as byte strings, with log weights from their rank and a hash index."""

    def __init__(self, model_file: str, alpha: float = 1.5):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        self.bytes_of = [b""] * size
        self.byte_ids = np.full(256, -1, np.int32)
        weights = np.full(size, -np.inf)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes_of[i] = piece.replace("▁", " ").encode()
                weights[i] = -alpha * np.log(i + 2)
        if (self.byte_ids < 0).any():
            raise ValueError(f"{model_file} has no byte pieces, so it cannot encode every text")
        self.byte_weight = -alpha * 2 * np.log(size)
        ids = np.flatnonzero(np.isfinite(weights))
        self.needs_byte = np.ones(256, bool)
        self.needs_byte[[self.bytes_of[i][0] for i in ids if len(self.bytes_of[i]) == 1]] = False
        hashes = np.array([_hash(self.bytes_of[i]) for i in ids], np.uint64)
        slots = hashes >> SLOT_SHIFT
        order = np.argsort(slots, kind="stable")
        self.hashes, self.ids = hashes[order], ids[order].astype(np.int32)
        self.weights = weights[self.ids]
        self.lengths = np.unique([len(self.bytes_of[i]) for i in ids])
        self.slots = slots[order]
        self.first_in = np.full(1 << SLOT_BITS, -1, np.int32)
        self.first_in[self.slots[::-1]] = np.arange(len(order))[::-1]
        self.most_in_slot = int(np.bincount(self.slots.astype(np.int64)).max())

    def edges(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in ``data``: first byte, byte after the last, id and log weight. ``room``: bytes left in each word."""
        up, down = powers(_BASE, len(data)), powers(_BASE_INVERSE, len(data))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up)])
        at = np.arange(len(data), dtype=np.int32)
        alone = np.flatnonzero(self.needs_byte[data])
        found = [(alone, alone + 1, self.byte_ids[data[alone]], np.full(len(alone), self.byte_weight))]
        for length in self.lengths:
            at = at[room[at] >= length]
            hashes = (sums[at + length] - sums[at]) * down[at]
            index = self.first_in[hashes >> SLOT_SHIFT]
            maybe = np.flatnonzero(index >= 0)
            index = index[maybe]
            for _ in range(self.most_in_slot):
                hit = self.hashes[index] == hashes[maybe]
                start, piece = at[maybe[hit]], index[hit]
                found.append((start, start + length, self.ids[piece], self.weights[piece]))
                more = ~hit & (index + 1 < len(self.slots))
                more[more] = self.slots[index[more] + 1] == self.slots[index[more]]
                maybe, index = maybe[more], index[more] + 1
        return tuple(np.concatenate(x) for x in zip(*found))


def _hash(piece: bytes) -> np.uint64:
    values = _BYTE_VALUES[np.frombuffer(piece, np.uint8)] * powers(_BASE, len(piece))
    return values.sum(dtype=np.uint64)


def _units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at texts, at runs of spaces, and between letters and other characters; long words are cut."""
    kind = _KIND[data]
    first = np.ones(len(data), bool)
    first[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != _KIND[0x20])
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    size = np.diff(np.append(starts, len(data)))
    for start, length in zip(starts[size > LONGEST_WORD].tolist(), size[size > LONGEST_WORD].tolist()):
        characters = np.flatnonzero(data[start : start + length] & 0xC0 != 0x80)
        first[start + characters[1:][np.diff(characters // LONGEST_WORD) > 0]] = True
    return np.flatnonzero(first)


def sample_pieces(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts back to back, and where each text's pieces begin."""
    data, offsets = as_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    starts = _units(data, offsets)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    seeds = mix(keys.astype(np.uint64)[text_of] + mix((starts - offsets[text_of]).astype(np.uint64)))
    # Long texts are taken in blocks of whole words, as the lattice takes far more room than the text.
    cuts = np.unique(np.searchsorted(starts, np.append(np.arange(0, len(data), PIECE_BYTES), len(data))))
    ends = np.append(starts, len(data))
    parts = [_sample_words(data[ends[a] : ends[b]], starts[a:b] - starts[a], seeds[a:b], vocabulary) for a, b in zip(cuts, cuts[1:])]
    pieces = np.concatenate([[0], np.cumsum(np.concatenate([counts for _, counts in parts]))])
    return np.concatenate([ids for ids, _ in parts]), pieces[np.searchsorted(starts, offsets)]


def _sample_words(data: np.ndarray, starts: np.ndarray, seed: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words back to back, and how many each word has."""
    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    distinct, begin = as_bytes(words.dictionary)
    size = np.diff(begin)
    word = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(distinct)) - begin[word]

    # A word of n bytes has n + 1 nodes, the places between its bytes. An edge is a piece between two nodes.
    left, right, ids, weight = vocabulary.edges(distinct, size[word] - depth)
    left, right = left + word[left], right + word[right - 1]
    order = np.argsort(right, kind="stable")
    left, ids, weight = left[order], ids[order], weight[order]
    first_node = begin[:-1] + np.arange(len(size))
    edges_to = np.bincount(right, minlength=len(distinct) + len(size))
    first_edge = np.concatenate([[0], np.cumsum(edges_to)])

    # Forward: the log weight of all paths from a word's start to each node.
    reach = np.zeros(len(edges_to))
    by_size = np.argsort(-size, kind="stable")
    longer = len(size) - np.searchsorted(np.sort(size), np.arange(1, size.max() + 1), "left")
    chance = np.empty(len(ids))
    for step, count in enumerate(longer, 1):
        nodes = first_node[by_size[:count]] + step
        many = edges_to[nodes]
        group = np.cumsum(many) - many
        edge = np.arange(many.sum()) + np.repeat(first_edge[nodes] - group, many)
        path = reach[left[edge]] + weight[edge]
        top = np.maximum.reduceat(path, group)
        path = np.exp(path - np.repeat(top, many))
        total = np.add.reduceat(path, group)
        reach[nodes] = top + np.log(total)
        chance[edge] = path / np.repeat(total, many)

    # Backward: whole numbers as shares of an edge keep the draws free of rounding by neighbours.
    shares = np.concatenate([[0], np.cumsum(np.rint(chance * (1 << 24)).astype(np.int64))])
    word_of = words.indices.to_numpy(zero_copy_only=False)
    active = np.arange(len(starts))
    node = first_node[word_of] + size[word_of]
    drawn = []
    while len(active):
        low, high = shares[first_edge[node]], shares[first_edge[node + 1]]
        random = mix(seed[active] + (node - first_node[word_of[active]]).astype(np.uint64)) >> np.uint64(32)
        target = low + ((random * (high - low).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        edge = first_edge[node]
        beyond = np.flatnonzero(shares[edge + 1] <= target)
        while len(beyond):
            edge[beyond] += 1
            beyond = beyond[shares[edge[beyond] + 1] <= target[beyond]]
        drawn.append((active, ids[edge]))
        node = left[edge]
        more = node > first_node[word_of[active]]
        active, node = active[more], node[more]
    pieces = np.zeros(len(starts) + 1, np.int64)
    for words_left, _ in drawn:
        pieces[words_left + 1] += 1
    pieces = np.cumsum(pieces)
    out = np.empty(pieces[-1], np.int32)
    for back, (words_left, piece) in enumerate(drawn, 1):
        out[pieces[words_left + 1] - back] = piece
    return out, np.diff(pieces)


def _encode(texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """Lists of piece ids; null for null."""
    ids, offsets = sample_pieces(texts, seeds, vocabulary)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids), mask=texts.is_null())


def encode_pieces(docs: DataFrame, model_file: str | None = None, alpha: float = 1.5, key: str = "doc_id") -> DataFrame:
    """Add ``pieces``, a sampled segmentation of ``text`` as ids of the vocabulary in ``model_file``.

    The file defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR
    names and is read once, by the caller. ``alpha`` sharpens (above 1) or
    flattens the distribution of segmentations.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file or default_model(), alpha))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch, "text"):
                lists = _encode(part.column("text"), part.column("_seed").to_numpy(), vocabulary.value)
                columns = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*columns, lists], [*part.schema.names[:-1], "pieces"])

    docs = docs.drop("pieces", "_seed")
    schema = docs.withColumn("pieces", F.lit(None).cast("array<int>")).schema
    return docs.withColumn("_seed", F.xxhash64(key)).mapInArrow(encode, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def join_pieces(lists: pa.Array, table: pa.Array) -> pa.Array:
    """The texts that lists of piece ids stand for; ``table`` has each piece's bytes."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    data, offsets = as_bytes(table.take(lists.flatten()))
    bounds = offsets[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    texts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return pc.if_else(lists.is_null(), None, texts).cast(pa.string())


def _slices(batch: pa.RecordBatch, ids: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about so many piece ids each."""
    total = np.cumsum(pc.list_value_length(batch.column("pieces")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(total // ids)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that the ids in ``pieces`` stand for."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file or default_model()).bytes_of)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces.value, pa.large_binary())
        for batch in batches:
            for part in _slices(batch):
                texts = join_pieces(part.column("pieces"), table)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(None).cast("string")).schema)


def segment_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Sampled pieces of every document, with a check that they decode to its text.

    Both are done in one pass, so the texts go to Python once and nothing of them comes back.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file or default_model()))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(vocabulary.value.bytes_of, pa.large_binary())
        for batch in batches:
            for part in text_pieces(batch):
                texts = part.column("text")
                lists = _encode(texts, part.column("seed").to_numpy(), vocabulary.value)
                lossless = pc.if_else(texts.is_null(), lists.is_null(), pc.equal(join_pieces(lists, table), texts))
                counts = pc.list_value_length(lists)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, lists, lossless], ["doc_id", "n_pieces", "pieces", "lossless"])

    seeded = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id").alias("seed"))
    return seeded.mapInArrow(segment, "doc_id long, n_pieces int, pieces array<int>, lossless boolean")
