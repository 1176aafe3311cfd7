"""Cleaned-CSV export files, stored one text line per row, loaded leniently.

Each export line is parsed on its own (a record broken by a line break inside
a title yields two lines) and its fields are mapped by position to the export
header. Numbers are cast so that junk, ``nan`` or ``-inf`` become null instead
of failing the job or shifting columns. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.csvline import field_values, has_open_quote, raw_fields, split_csv_line
from shelfscope.functions.numbers import lenient_double, lenient_flag
from shelfscope.functions.text import is_blank

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Header of an export file: the cleaned catalog's twelve columns.
EXPORT_HEADER = [
    "asin", "title", "stars", "reviews", "price", "listPrice", "categoryName",
    "isBestSeller", "boughtInLastMonth", "discount_percent", "popularity_score", "price_diff",
]
# Fields read as doubles; the rest stay text except the bestseller flag.
NUMERIC_FIELDS = [
    "stars", "reviews", "price", "listPrice", "boughtInLastMonth",
    "discount_percent", "popularity_score", "price_diff",
]
FLAG_FIELDS = ["isBestSeller"]

# Every field of an export record as text, before any cast.
RAW_EXPORT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in EXPORT_HEADER])

LOADED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(
            n,
            T.DoubleType() if n in NUMERIC_FIELDS else T.BooleanType() if n in FLAG_FIELDS else T.StringType(),
        )
        for n in EXPORT_HEADER
    ]
)


def read_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Export lines (Parquet: file_name, line_no, line).

    ``partitions`` deals the lines out over so many tasks, for input with few row groups.
    """
    lines = spark.read.schema(LINES_SCHEMA).parquet(path)
    return lines.repartition(partitions) if partitions else lines


def parse_fields(lines: DataFrame, open_quote: bool = False) -> DataFrame:
    """Add ``fields``: the line's field values as an array of text, computed once per line.

    The split is produced through a one-element ``inline`` (a Generate node).
    Filters on ``fields`` then stay above it; with a plain projection the
    optimizer would copy the whole regex split into every pushed-down filter
    (and below any repartition), parsing each line two or more times.
    ``open_quote`` adds whether a quoted field runs past the line's end, from the same split.
    """
    if open_quote:
        split = lines.select("*", F.inline(F.array(F.struct(raw_fields(F.col("line")).alias("_raw")))))
        both = F.struct(field_values(F.col("_raw")).alias("fields"), has_open_quote(F.col("_raw")).alias("open_quote"))
        return split.select(*lines.columns, F.inline(F.array(both)))
    once = F.inline(F.array(F.struct(split_csv_line(F.col("line")).alias("fields"))))
    return lines.select("*", once)


def field(i: int) -> Column:
    """The 1-based i-th field of ``fields``, null when the line is shorter."""
    return F.get(F.col("fields"), i - 1)


def raw_records(lines: DataFrame) -> DataFrame:
    """Kept lines as all-text records: blank lines and header lines are skipped.

    A missing field is null; a present but empty field is the empty string.
    """
    parsed = parse_fields(lines.where(~is_blank(F.col("line"))))
    return parsed.where(F.coalesce(field(1) != "asin", F.lit(True))).select(
        "file_name",
        "line_no",
        *[field(i + 1).cast(t.dataType).alias(t.name) for i, t in enumerate(RAW_EXPORT_SCHEMA)],
    )


def type_records(raw: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Cast all-text records: numbers leniently to doubles, the flag to boolean."""
    cols = []
    for name in EXPORT_HEADER:
        if name in NUMERIC_FIELDS:
            cols.append(lenient_double(F.col(name)).alias(name))
        elif name in FLAG_FIELDS:
            cols.append(lenient_flag(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*keys, *cols)


def load_export_lines(lines: DataFrame) -> DataFrame:
    """One typed row per kept export line (the lenient load)."""
    return type_records(raw_records(lines))
