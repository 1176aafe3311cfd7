"""Title words: tokens, exact frequencies, and frequent words from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import lower_words
from shelfscope.operators.ranking import top_k


def title_tokens(rows: DataFrame) -> DataFrame:
    """One row per word occurrence of each lower-cased title, with its 1-based position."""
    return rows.select(
        "file_name", "line_no", F.posexplode(lower_words(F.col("title"))).alias("position", "word")
    ).select("file_name", "line_no", (F.col("position") + 1).cast("int").alias("position"), "word")


def word_frequency(rows: DataFrame) -> DataFrame:
    """Occurrences of each word, most first, ties by word."""
    words = rows.select(F.explode(lower_words(F.col("title"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "word")


def top_title_words(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words, ties settled by the word, ranked 1..k."""
    return top_k(word_frequency(rows), [F.desc("count"), F.asc("word")], k, ["word", "count"])


def total_words(rows: DataFrame):
    """Number of word occurrences as a column expression (per-row array size, nulls as 0)."""
    return F.coalesce(F.array_size(lower_words(F.col("title"))), F.lit(0))


#: Items that a sketch tracks; counts are off by at most 3.5 in 10,000 words then.
SKETCH_ITEMS = 10_000


def word_sketches(rows: DataFrame, items: int = SKETCH_ITEMS) -> DataFrame:
    """A sketch of the frequent title words for each export file (``file_name``, ``sketch``).

    A sketch has a bounded size whatever the vocabulary. Sketches can be kept as a table,
    so that a new export file adds its own and no other file is read again.
    """
    words = rows.select("file_name", F.explode(lower_words(F.col("title"))).alias("word"))
    return words.groupBy("file_name").agg(F.expr(f"approx_top_k_accumulate(word, {items})").alias("sketch"))


def top_words_from(sketches: DataFrame, k: int = 10, items: int = SKETCH_ITEMS) -> DataFrame:
    """The k most frequent words of all files together, with estimated counts.

    Words too rare to be told from the sketch's error are left out, so there can be fewer.
    """
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {items})").alias("sketch"))
    return merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {k}))")).toDF("word", "approx_count")


def approx_top_title_words(rows: DataFrame, k: int = 10) -> DataFrame:
    """Approximate k most frequent words with estimated counts, in bounded memory."""
    return top_words_from(word_sketches(rows), k)
