"""Filters, projections, tiers and category counts over loaded export rows.

All thresholds are parameters with the catalog team's defaults. A null value
never passes a comparison. Every operator here is a narrow projection/filter
or a grouped aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import truncate_to_long
from shelfscope.operators.ranking import top_k

ROW_KEY = ["file_name", "line_no"]
PRODUCT_VIEW = ROW_KEY + ["asin", "title", "stars", "reviews", "price"]


def premium(rows: DataFrame, min_price: float = 100.0) -> DataFrame:
    """Rows priced above ``min_price``."""
    return rows.where(F.col("price") > min_price).select(*PRODUCT_VIEW)


def top_rated(rows: DataFrame, min_stars: float = 4.5, min_reviews: float = 100) -> DataFrame:
    """Rows rated at least ``min_stars`` with at least ``min_reviews`` reviews."""
    return rows.where((F.col("stars") >= min_stars) & (F.col("reviews") >= min_reviews)).select(*PRODUCT_VIEW)


def bestsellers(rows: DataFrame) -> DataFrame:
    """Rows flagged as bestsellers (false and null fail)."""
    return rows.where(F.col("isBestSeller")).select(*PRODUCT_VIEW)


def affordable_well_rated(rows: DataFrame, min_stars: float = 4.0, max_price: float = 50.0) -> DataFrame:
    """Category and price of rows rated at least ``min_stars`` and priced under ``max_price``."""
    return rows.where((F.col("stars") >= min_stars) & (F.col("price") < max_price)).select(
        *ROW_KEY, "categoryName", "price"
    )


def title_price(rows: DataFrame) -> DataFrame:
    """Title and price of every row, a missing price shown as 0.0."""
    return rows.select(*ROW_KEY, "title", F.coalesce(F.col("price"), F.lit(0.0)).alias("price"))


def discount_amount(rows: DataFrame) -> DataFrame:
    """List price minus price per row, a missing operand taken as 0.0, to cents (halves away from zero)."""
    lp = F.coalesce(F.col("listPrice"), F.lit(0.0))
    p = F.coalesce(F.col("price"), F.lit(0.0))
    return rows.select(*ROW_KEY, "asin", F.round(lp - p, 2).alias("discount"))


def price_tiers(rows: DataFrame, budget_below: float = 20.0, luxury_above: float = 200.0) -> DataFrame:
    """Budget and luxury rows, tagged, as a bag union (repeated products stay)."""
    budget = F.when(F.col("price") < budget_below, F.lit("budget"))
    luxury = F.when(F.col("price") > luxury_above, F.lit("luxury"))
    return rows.select(*ROW_KEY, "asin", "price", F.explode(F.array_compact(F.array(budget, luxury))).alias("tier"))


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in file then line order."""
    return rows.orderBy(*ROW_KEY).limit(n).select(*ROW_KEY, "asin", "title", "price", "categoryName")


def _named_category(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("categoryName").isNotNull() & (F.col("categoryName") != ""))


def reviews_by_category(rows: DataFrame) -> DataFrame:
    """Reviews (each truncated to a whole number) summed per named category, most first."""
    return (
        _named_category(rows)
        .where(F.col("reviews").isNotNull())
        .groupBy("categoryName")
        .agg(F.sum(truncate_to_long(F.col("reviews"))).alias("total_reviews"))
        .orderBy(F.desc("total_reviews"), F.asc("categoryName"))
    )


def products_per_category(rows: DataFrame) -> DataFrame:
    """Rows per non-null category (the empty string is its own category), most first."""
    return (
        rows.where(F.col("categoryName").isNotNull())
        .groupBy("categoryName")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.desc("product_count"), F.asc("categoryName"))
    )


def top_categories_by_reviews(rows: DataFrame, k: int = 8) -> DataFrame:
    """The k categories with the most reviews, ranked."""
    return top_k(
        reviews_by_category(rows), [F.desc("total_reviews"), F.asc("categoryName")], k,
        ["categoryName", "total_reviews"],
    )


def top_categories_by_count(rows: DataFrame, k: int = 8) -> DataFrame:
    """The k categories with the most rows, ranked."""
    return top_k(
        products_per_category(rows), [F.desc("product_count"), F.asc("categoryName")], k,
        ["categoryName", "product_count"],
    )


def _category_prices(rows: DataFrame) -> DataFrame:
    return _named_category(rows).where(F.col("price").isNotNull()).select(
        "categoryName", F.round("price", 2).alias("price")
    )


def prices_by_category(rows: DataFrame) -> DataFrame:
    """Every price (to cents) of each named category as one ascending list, copies kept.

    Prices are first counted per (category, price) pair, which is combined
    map-side; each category then gathers only its distinct prices with their
    counts, and the full list is expanded from those. The per-category list is
    the requested output and grows with the category; use
    ``lowest_prices_by_category`` where only the head is needed.
    """
    counted = _category_prices(rows).groupBy("categoryName", "price").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("categoryName").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("price", "n"))),
                lambda s: F.array_repeat(s["price"], s["n"].cast("int")),
            )
        ).alias("prices")
    )


def lowest_prices_by_category(rows: DataFrame, n: int = 5) -> DataFrame:
    """The n lowest prices of each named category and whether it has more than n.

    ``row_number() <= n + 1`` over a per-category window plans as a group limit on
    both sides of the shuffle, so few rows per category and partition are moved,
    whatever the category's size; the last one only tells that there are more.
    """
    prices = _category_prices(rows)
    w = Window.partitionBy("categoryName").orderBy("price")
    return (
        prices.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n + 1)
        .groupBy("categoryName")
        .agg(F.sort_array(F.collect_list("price")).alias("_prices"))
        .select("categoryName", F.slice("_prices", 1, n).alias("lowest"), (F.size("_prices") > n).alias("has_more"))
    )


def distinct_categories(rows: DataFrame) -> DataFrame:
    """Distinct category values (null and empty each one value), ascending by code point, null last."""
    return rows.select("categoryName").distinct().orderBy(F.asc_nulls_last("categoryName"))
