"""Data-quality checks: rule violations, bad export lines, duplicate codes,
category spellings and a column profile.

Each check is a projection plus grouped aggregates; rows breaking several
rules fan out to one row per rule with ``explode`` over a compacted array, so
no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import DECIMAL_NUMBER, nan_to_null
from shelfscope.functions.text import collapse_whitespace, is_blank, strip_whitespace
from shelfscope.sources.export_lines import EXPORT_HEADER, field, parse_fields

# A well-formed product code: Z followed by nine of 0-9 and A-Z.
ASIN_PATTERN = r"\AZ[0-9A-Z]{9}\z"

LISTING_RULES = [
    "asin_missing", "asin_malformed", "duplicate_asin", "title_missing", "price_missing",
    "price_zero", "price_negative", "stars_missing", "stars_out_of_range", "list_below_price",
    "category_missing", "flag_missing",
]


def validate_listings(raw: DataFrame) -> DataFrame:
    """One row per (row_id, rule) broken by a raw listing row; NaN counts as null.

    Eleven rules look at one row only and are evaluated where the rows are
    read, with no shuffle. ``duplicate_asin`` needs the earliest row of each
    code: a grouped minimum (combined map-side) joined back to just the
    (row_id, asin) pairs, so only two narrow columns cross the network and a
    hot code never gathers whole rows in one task.
    """
    stars = nan_to_null(F.col("stars"))
    price = nan_to_null(F.col("price"))
    lp = nan_to_null(F.col("listPrice"))
    asin_present = F.col("asin").isNotNull() & (F.col("asin") != "")
    checks = {
        "asin_missing": ~asin_present,
        "asin_malformed": asin_present & ~F.col("asin").rlike(ASIN_PATTERN),
        "title_missing": F.col("title").isNull() | is_blank(F.col("title")),
        "price_missing": price.isNull(),
        "price_zero": price == 0,
        "price_negative": price < 0,
        "stars_missing": stars.isNull(),
        "stars_out_of_range": (stars < 0) | (stars > 5) | ((stars > 0) & (stars < 1)),
        "list_below_price": (lp > 0) & (lp < price),
        "category_missing": F.col("categoryName").isNull() | is_blank(F.col("categoryName")),
        "flag_missing": F.col("isBestSeller").isNull(),
    }
    broken = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    )
    row_rules = raw.select("row_id", F.explode(broken).alias("rule"))
    keyed = raw.where(F.col("asin").isNotNull()).select("row_id", "asin")
    # Joined on the unique row_id, so a code that fills a third of the rows stays spread out.
    firsts = keyed.groupBy("asin").agg(F.min("row_id").alias("row_id")).select("row_id")
    duplicates = keyed.join(firsts, "row_id", "left_anti").select("row_id", F.lit("duplicate_asin").alias("rule"))
    return row_rules.unionByName(duplicates)


# Fields of an export record that must be empty or a finite decimal number.
CHECKED_NUMBERS = ["stars", "reviews", "price", "listPrice", "boughtInLastMonth"]
FLAG_WORDS = ["", "0", "1", "true", "false"]


def line_failure_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule an export line breaks, or null for a clean record."""
    parsed = parse_fields(lines, open_quote=True)
    idx = {n: i + 1 for i, n in enumerate(EXPORT_HEADER)}

    def bad_number(name):
        t = strip_whitespace(field(idx[name]))
        ok = (t == "") | (t.rlike(DECIMAL_NUMBER) & (F.abs(t.try_cast("double")) < F.lit(float("inf"))))
        return ~ok

    flag = F.lower(strip_whitespace(field(idx["isBestSeller"])))
    reason = (
        F.when(is_blank(F.col("line")), F.lit("empty"))
        .when(field(1) == "asin", F.lit("header"))
        .when(F.col("open_quote"), F.lit("open_quote"))
        .when(F.array_size("fields") != len(EXPORT_HEADER), F.lit("field_count"))
        .when(F.exists(F.array(*[bad_number(n) for n in CHECKED_NUMBERS]), lambda b: b), F.lit("bad_number"))
        .when(~flag.isin(FLAG_WORDS), F.lit("bad_flag"))
    )
    return parsed.withColumn("reason", reason).drop("fields", "open_quote")


VALUE_COLUMNS = [
    "title", "imgUrl", "productURL", "stars", "reviews", "price", "listPrice",
    "categoryName", "isBestSeller", "boughtInLastMonth",
]


def duplicate_asins(raw: DataFrame) -> DataFrame:
    """Codes occurring more than once: copies, earliest row and number of distinct versions.

    Two grouped aggregates: first per (code, full value tuple), then per code.
    Grouping treats null as equal to null and NaN as equal to NaN, and each
    level is combined map-side, so hot codes stay cheap.
    """
    versions = (
        raw.where(F.col("asin").isNotNull())
        .groupBy("asin", *VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("row_id").alias("_first"))
    )
    return (
        versions.groupBy("asin")
        .agg(
            F.sum("_n").alias("copies"),
            F.min("_first").alias("first_row_id"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("copies") >= 2)
    )


def category_spelling_variants(raw: DataFrame) -> DataFrame:
    """Per normalised category: raw rows, distinct raw spellings and case-insensitive twins."""
    spelled = (
        raw.where(F.col("categoryName").isNotNull())
        .groupBy("categoryName")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_norm", collapse_whitespace(F.col("categoryName")))
    )
    per_name = spelled.groupBy(F.col("_norm").alias("categoryName")).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("spellings")
    )
    twins = per_name.groupBy(F.lower("categoryName").alias("_lower")).agg(
        F.count(F.lit(1)).alias("case_variants")
    )
    return per_name.join(twins, F.lower(per_name["categoryName"]) == twins["_lower"]).select(
        "categoryName", "rows", "spellings", "case_variants"
    )


def profile_counts(df: DataFrame) -> list[Column]:
    """Aggregates for a profile: all rows, and non-null and NaN values of each column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema:
        aggs.append(F.count(F.col(f.name)).alias(f"nn__{f.name}"))
        if f.dataType.typeName() in ("double", "float"):
            aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"nan__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan__{f.name}"))
    return aggs


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, table row count, non-null count and NaN count (doubles only)."""
    one = df.agg(*profile_counts(df))
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col("__rows").alias("rows"),
                F.col(f"nn__{f.name}").alias("non_null"),
                F.col(f"nan__{f.name}").cast("long").alias("nan"),
            )
            for f in df.schema
        ]
    )
    return one.select(F.inline(rows))



def violations_by_rule(violations: DataFrame, total_rows: int) -> DataFrame:
    """Rows breaking each rule and their share of all ``total_rows`` listing rows."""
    return violations.groupBy("rule").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "share", F.try_divide(F.col("rows").cast("double"), F.lit(total_rows).cast("double"))
    )


def export_file_health(lines: DataFrame) -> DataFrame:
    """Per export file: its lines, the records a lenient load keeps, and lines failing the checks.

    One pass over the lines: each line is checked once and counted into its
    file's totals with a map-side combined aggregate.
    """
    tagged = line_failure_reason(lines)
    kept = ~F.col("reason").isin("empty", "header")
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(kept, F.lit(True))).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
