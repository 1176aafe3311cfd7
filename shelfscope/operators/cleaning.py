"""Raw scraped listings to the cleaned catalog: one row per product code.

Steps, per row: NaN is null; a zero list price is missing and a missing list
price takes the row's price; a missing rating takes the mean rating of all
input rows (taken before copies are removed, zeros included); missing review
counts are 0; category whitespace is collapsed and titles are stripped. Then
the earliest row (lowest ``row_id``) of each product code is kept, and the
discount percentage, popularity score and price difference are derived.

Plan shape: one scan, a scalar subquery for the mean (run only when ratings
are used downstream), and one shuffle on ``asin`` with a group limit on both
sides, so a product code that repeats millions of times is reduced to one row
per task before it crosses the network, and only the columns later steps read
are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import nan_to_null
from shelfscope.functions.text import collapse_whitespace, strip_whitespace
from shelfscope.sources.listings import CATALOG_COLUMNS

# Raw columns the catalog keeps (the two link columns are dropped).
KEPT_COLUMNS = [
    "title", "stars", "reviews", "price", "listPrice", "categoryName", "isBestSeller", "boughtInLastMonth",
]


@dataclass(frozen=True)
class CleanedCatalog:
    """The cleaned catalog and, when given, the mean rating used to fill missing ratings."""

    products: DataFrame
    mean_stars: float | None


def mean_rating(raw: DataFrame) -> float | None:
    """Mean of the non-null, non-NaN ratings over every raw row (one small aggregate)."""
    return raw.agg(F.avg(nan_to_null(F.col("stars")))).first()[0]


def mean_rating_column(raw: DataFrame) -> Column:
    """The same mean as a scalar subquery inside the plan.

    It runs once per query, and only if some output still needs ``stars``:
    a report that never reads ratings does not pay for the extra scan.
    """
    return raw.agg(F.avg(nan_to_null(F.col("stars")))).scalar()


def earliest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, per ``key``, the row with the lowest ``order`` (null keys form one group).

    ``row_number() == 1`` over (key ordered by ``order``) is planned as a
    group limit on both sides of the shuffle: each map task keeps only the
    earliest row of every key it saw, so a key repeated millions of times
    sends one row per task over the network. Unlike an aggregate over a
    struct of all columns, the window lets Catalyst prune columns that later
    steps never read, so a two-column report does not shuffle titles.
    """
    w = Window.partitionBy(key).orderBy(F.col(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def discount_percent(list_price: Column, price: Column) -> Column:
    """(list price - price) / list price * 100; null when undefined (division by zero included)."""
    return F.try_divide(list_price - price, list_price) * F.lit(100.0)


def repair_values(df: DataFrame, stars_fill: Column | float | None) -> DataFrame:
    """Row-level repairs of the cleaner, on raw-typed columns; ``stars_fill`` replaces missing ratings."""
    if not isinstance(stars_fill, Column):
        stars_fill = F.lit(stars_fill).cast("double")
    stars = nan_to_null(F.col("stars"))
    price = nan_to_null(F.col("price"))
    list_price = F.coalesce(F.nullif(nan_to_null(F.col("listPrice")), F.lit(0.0)), price)
    return df.withColumns(
        {
            "stars": F.coalesce(stars, stars_fill),
            "reviews": F.coalesce(F.col("reviews").cast("long"), F.lit(0).cast("long")),
            "price": price,
            "listPrice": list_price,
            "categoryName": collapse_whitespace(F.col("categoryName")),
            "title": strip_whitespace(F.col("title")),
            "isBestSeller": F.col("isBestSeller").cast("int"),
            "boughtInLastMonth": F.col("boughtInLastMonth").cast("long"),
        }
    )


def derive_measures(df: DataFrame) -> DataFrame:
    """Add discount percentage, popularity score and price difference."""
    return df.withColumns(
        {
            "discount_percent": discount_percent(F.col("listPrice"), F.col("price")),
            "popularity_score": F.col("reviews") * F.col("stars"),
            "price_diff": F.col("listPrice") - F.col("price"),
        }
    )


def clean_listings(raw: DataFrame, mean_stars: float | None = None) -> CleanedCatalog:
    """The whole cleaner, lazily. Missing ratings take ``mean_stars`` when given,
    else the mean over ``raw`` itself as an in-plan scalar subquery."""
    fill = mean_rating_column(raw) if mean_stars is None else F.lit(mean_stars).cast("double")
    kept = earliest_per_key(raw.select("row_id", "asin", *KEPT_COLUMNS), "asin", "row_id")
    products = derive_measures(repair_values(kept, fill)).select(*CATALOG_COLUMNS)
    return CleanedCatalog(products, mean_stars)

