"""Units bought last month per category, from export lines taken one at a time.

A map-and-reduce computation expressed as a Spark plan: the map side parses
each line alone (a record broken across two lines yields two lines, each
counted if it passes), the reduce side sums truncated purchases per category.
Partial sums are combined map-side, so a dominant category costs one row per
partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import lenient_double, truncate_to_long
from shelfscope.functions.text import strip_whitespace
from shelfscope.sources.export_lines import field, parse_fields

CATEGORY_FIELD = 7
PURCHASES_FIELD = 9


def category_purchases(lines: DataFrame) -> DataFrame:
    """(category, purchases) pairs of the lines that pass the line job's checks."""
    stripped = lines.select(strip_whitespace(F.col("line")).alias("line")).where(F.col("line") != "")
    parsed = parse_fields(stripped)
    category = strip_whitespace(field(CATEGORY_FIELD))
    purchases = strip_whitespace(field(PURCHASES_FIELD))
    units = truncate_to_long(lenient_double(purchases))
    return (
        parsed.where(
            (field(1) != "asin")
            & (F.array_size("fields") >= PURCHASES_FIELD)
            & (category != "")
            & (purchases != "")
        )
        .select(category.alias("category"), units.alias("units"))
        .where(F.col("units").isNotNull())
    )


def demand_from_lines(lines: DataFrame) -> DataFrame:
    """Total truncated purchases per category (exact category text)."""
    return category_purchases(lines).groupBy("category").agg(F.sum("units").alias("total"))


def write_demand_tsv(totals: DataFrame, path: str, replace: bool = False) -> None:
    """Write (category, total) as tab-separated text, no header, sorted by category.

    An existing ``path`` is an error unless ``replace``.
    """
    mode = "overwrite" if replace else "errorifexists"
    line = F.concat_ws("\t", "category", F.col("total").cast("string")).alias("value")
    totals.orderBy("category").select(line).write.mode(mode).text(path)


def read_demand_tsv(spark, path: str) -> DataFrame:
    """Read back a demand TSV written by ``write_demand_tsv``."""
    # The last tab separates the total; a category may hold others.
    pattern = r"(?s)^(.*)\t(-?\d*)$"
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).alias("category"), F.regexp_extract("value", pattern, 2).cast("long").alias("total")
    )


def loaded_demand(rows: DataFrame) -> DataFrame:
    """Truncated units per named category over properly loaded export rows."""
    return (
        rows.where(
            F.col("categoryName").isNotNull()
            & (F.col("categoryName") != "")
            & F.col("boughtInLastMonth").isNotNull()
        )
        .groupBy(F.col("categoryName").alias("category"))
        .agg(F.sum(truncate_to_long(F.col("boughtInLastMonth"))).alias("loaded_total"))
    )


def demand_reconciliation(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Line-job totals beside loaded totals per category, with their difference.

    Both sides are per-category aggregates (a few hundred rows), so the full
    outer join is cheap whatever the input size.
    """
    line_totals = demand_from_lines(lines).withColumnRenamed("total", "line_total")
    joined = line_totals.join(loaded_demand(rows), "category", "full_outer")
    return joined.select(
        "category", "line_total", "loaded_total", (F.col("line_total") - F.col("loaded_total")).alias("difference")
    )
