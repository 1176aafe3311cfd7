"""Tell apart the documents that a small list of ids concerns, so that only these are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOUCHED = "_touched"
#: Bits of the table of ids: 8 MB, whatever the number of ids. Spark's bitmaps hold 32,768 each.
TABLE_BITS = 1 << 26
BITMAP = 1 << 15


def _bit(doc_id: Column) -> Column:
    return F.xxhash64(doc_id.cast("long")).bitwiseAND(F.lit(TABLE_BITS - 1))


def mark_touched(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``_touched``: false for documents that are surely not among ``ids`` (a column ``doc_id``).

    The ids go to all tasks as a table of bits. Some other documents are marked as well,
    and more of them the more ids there are, so marked ones still have to be joined.
    """
    bit = _bit(F.col("doc_id"))
    bitmaps = ids.groupBy(F.floor(bit / BITMAP).alias("_part")).agg(F.bitmap_construct_agg(bit % BITMAP).alias("_bits"))
    place = _bit(F.col("doc_id")) % BITMAP
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    # At most TABLE_BITS / BITMAP rows.
    found = docs.withColumn("_part", F.floor(bit / BITMAP)).join(F.broadcast(bitmaps), "_part", "left")
    return found.withColumn(TOUCHED, marked).select(*docs.columns, TOUCHED)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't among ``ids``; rows without an id stay."""
    marked = mark_touched(docs, ids)
    touched = marked.where(TOUCHED).join(ids.select("doc_id"), "doc_id", "left_anti")
    return marked.where(f"NOT {TOUCHED}").unionByName(touched).select(docs.columns)
