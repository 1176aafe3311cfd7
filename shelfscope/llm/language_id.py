"""Language identification by prediction by partial matching (PPM).

For each language, counts of which symbol follows which context of up to three
symbols give a tree of context statistics. A symbol that a context has not seen
costs an escape and is then coded by the next shorter context, without the
symbols that the longer one already ruled out. The statistics are frozen after
training, so the exact code length of any text is a sum of table entries, and
the language that codes a text shortest is its prediction.

Text is read as UTF-8 bytes with case folded (ASCII and Latin-1 letters); runs of
bytes that are not part of letters count as one separator.

Defined results for odd rows: a null text, or one without any letter, is ``und``
with score 0, and so is every text when there is nothing to learn from. On ties
the language that sorts first wins. Repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import as_bytes, text_pieces

ORDER = 3
UNKNOWN = "und"
#: One symbol for separators, 26 letters, and the 128 bytes of other characters.
SYMBOLS = 155
#: Code lengths are kept in steps of 1/256 bit.
STEPS = 256

_SYMBOL_OF = np.zeros(256, np.uint8)
_SYMBOL_OF[ord("a") : ord("z") + 1] = _SYMBOL_OF[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOL_OF[128:] = np.arange(27, SYMBOLS)


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, the context before each, and where each text begins."""
    data, offsets = as_bytes(texts)
    code = _SYMBOL_OF[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    code[capital] += 32
    keep = code != 0
    keep[1:] |= code[:-1] != 0
    offsets = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[offsets]
    code = code[keep]
    context = np.zeros(len(code), np.int32)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, ORDER + 1):
        before = np.zeros(len(code), np.int32)
        before[back:] = code[:-back]
        for i in range(back):
            before[starts[starts + i < len(code)] + i] = 0
        context += before * SYMBOLS ** (back - 1)
    return code, context, offsets


def context_tree(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For orders 0 to 3: the contexts that occur, and the probability of each symbol after each of them."""
    code, context, _ = symbols(texts)
    tree: list[tuple[np.ndarray, np.ndarray]] = []
    for order in range(ORDER + 1):
        seen, at = np.unique(context % SYMBOLS**order, return_inverse=True)
        counts = np.bincount(at * SYMBOLS + code, minlength=len(seen) * SYMBOLS).reshape(-1, SYMBOLS)
        if order:
            shorter, lower = tree[-1]
            lower = lower[np.searchsorted(shorter, seen % SYMBOLS ** (order - 1))]
        else:
            lower = np.full(counts.shape, 1 / SYMBOLS)
        known = counts > 0
        total, kinds = counts.sum(1, keepdims=True), known.sum(1, keepdims=True)
        rest = np.where(known, 0, lower)
        rest_sum = rest.sum(1, keepdims=True)
        escape = np.where(rest_sum > 0, kinds, 0)
        tree.append((seen, np.where(known, counts, escape * rest / np.where(rest_sum > 0, rest_sum, 1)) / (total + escape)))
    return tree


class LanguageModel:
    """Frozen code lengths of every symbol after every context, for all languages side by side."""

    def __init__(self, trees: dict[str, list[tuple[np.ndarray, np.ndarray]]]):
        self.languages = sorted(trees)
        self.row_of = np.zeros(SYMBOLS**ORDER, np.int32)
        rows = 0
        tables = []
        for order in range(ORDER + 1):
            contexts = np.unique(np.concatenate([trees[x][order][0] for x in self.languages]))
            table = np.empty((len(contexts), SYMBOLS, len(self.languages)), np.int16)
            for i, language in enumerate(self.languages):
                probability = np.empty((len(contexts), SYMBOLS))
                for shorter in range(order + 1):  # the longest part of the context that this language knows
                    seen, known = trees[language][shorter]
                    part = contexts % SYMBOLS**shorter
                    at = np.minimum(np.searchsorted(seen, part), len(seen) - 1)
                    hit = seen[at] == part
                    probability[hit] = known[at[hit]]
                table[:, :, i] = np.minimum(np.rint(-np.log2(probability) * STEPS), 2**15 - 1)
            tables.append(table)
            self.row_of.reshape(-1, SYMBOLS**order)[:, contexts] = rows + np.arange(len(contexts))
            rows += len(contexts)
        self.lengths = np.concatenate(tables).reshape(rows * SYMBOLS, len(self.languages))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        code, context, offsets = symbols(texts)
        cost = self.lengths[self.row_of[context] * np.int64(SYMBOLS) + code]
        total = np.zeros((len(code) + 1, len(self.languages)), np.int64)
        np.cumsum(cost, axis=0, out=total[1:])
        return (total[offsets[1:]] - total[offsets[:-1]]) / STEPS


def fit_languages(labelled: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Learn from up to ``per_language`` documents of each value of ``lang``; None if there are none.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. The documents with the
    smallest hashed ids are taken, whole. They bound what one language's task
    counts and what the model holds, whatever the size of the corpus.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    order = F.xxhash64("doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    last = (
        labelled.select("lang", order.alias("hash"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= per_language)
        .groupBy("lang")
        .agg(F.max("hash").alias("last"))
    )
    # One row per language, so this side stays small.
    sample = labelled.join(F.broadcast(last), "lang").where(order <= F.col("last")).select("lang", "text")

    def fit(table: pa.Table) -> pa.Table:
        tree = context_tree(pa.concat_arrays(table.column("text").chunks))
        return pa.table(
            {
                "lang": [table.column("lang")[0].as_py()],
                "contexts": [[x.astype(np.int32).tobytes() for x, _ in tree]],
                "chances": [[x.astype(np.float32).tobytes() for _, x in tree]],
            }
        )

    fitted = sample.groupBy("lang").applyInArrow(fit, "lang string, contexts array<binary>, chances array<binary>")
    trees = {
        row.lang: [
            (np.frombuffer(x, np.int32), np.frombuffer(p, np.float32).reshape(-1, SYMBOLS))
            for x, p in zip(row.contexts, row.chances)
        ]
        for row in fitted.toLocalIterator()
    }
    return LanguageModel(trees) if trees else None


def detect_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the winner's share of the probability) to every document."""
    docs = docs.drop("lang_pred", "score", "_letters")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for piece in text_pieces(batch):
                bits = model.code_lengths(piece.column("text"))
                score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                letters = piece.column("_letters").to_numpy(zero_copy_only=False)
                predicted = pa.array(names[np.where(letters, bits.argmin(1), len(names) - 1)], pa.string())
                columns = [*piece.columns[:-1], predicted, pa.array(np.where(letters, score, 0.0))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    return docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that training never sees, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, then predict the language of all."""
    model = fit_languages(docs.where(~held_out()))
    return detect_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
