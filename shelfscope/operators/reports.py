"""Per-category and per-price-band reports over the cleaned catalog.

The five classic catalog reports are written in Spark SQL over a named view
(the catalog is usually shared as a table); the rest use the DataFrame API.
Every report groups by a low-cardinality key, so each is one scan, a map-side
partial aggregate and a tiny shuffle: a category holding a third of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.segments import PRICE_BANDS, TOP_BAND, price_segment
from shelfscope.operators.cumulative import running_total
from shelfscope.operators.ranking import top_k

CATALOG_VIEW = "cleaned_catalog"


def _segment_sql(col: str = "price") -> str:
    whens = " ".join(f"WHEN {col} < {bound} THEN '{label}'" for label, bound in PRICE_BANDS)
    return f"CASE {whens} ELSE '{TOP_BAND}' END"


def register_catalog(products: DataFrame, name: str = CATALOG_VIEW) -> str:
    """Expose the cleaned catalog to SQL under ``name``."""
    products.createOrReplaceTempView(name)
    return name


def _sql(products: DataFrame, text: str) -> DataFrame:
    view = register_catalog(products)
    return products.sparkSession.sql(text.format(t=view))


def avg_rating_by_category(products: DataFrame) -> DataFrame:
    """Mean rating per category (zeros count), highest first."""
    return _sql(
        products,
        """SELECT categoryName, AVG(stars) AS avg_rating FROM {t}
           GROUP BY categoryName
           ORDER BY avg_rating DESC NULLS LAST, categoryName ASC NULLS LAST""",
    )


def price_distribution(products: DataFrame) -> DataFrame:
    """Products per fixed price band; empty bands are absent."""
    seg = _segment_sql()
    return _sql(
        products,
        f"""SELECT {seg} AS price_segment, COUNT(*) AS product_count FROM {{t}}
            GROUP BY {seg}""",
    )


def bestsellers_by_category(products: DataFrame) -> DataFrame:
    """Bestseller count per category, most first; categories without any are absent."""
    return _sql(
        products,
        """SELECT categoryName, COUNT(*) AS bestseller_count FROM {t}
           WHERE isBestSeller = 1
           GROUP BY categoryName
           ORDER BY bestseller_count DESC, categoryName ASC NULLS LAST""",
    )


def demand_by_category(products: DataFrame) -> DataFrame:
    """Units bought last month per category, most first."""
    return _sql(
        products,
        """SELECT categoryName, SUM(boughtInLastMonth) AS total_units FROM {t}
           GROUP BY categoryName
           ORDER BY total_units DESC NULLS LAST, categoryName ASC NULLS LAST""",
    )


def popularity_vs_price_diff(products: DataFrame) -> DataFrame:
    """Mean popularity, mean list-price gap and product count per category."""
    return _sql(
        products,
        """SELECT categoryName,
                  AVG(popularity_score) AS avg_popularity,
                  AVG(price_diff) AS avg_price_diff,
                  COUNT(*) AS product_count
           FROM {t}
           GROUP BY categoryName
           ORDER BY avg_popularity DESC NULLS LAST, categoryName ASC NULLS LAST""",
    )


def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Mean of non-null prices per category, highest first."""
    return (
        products.groupBy("categoryName")
        .agg(F.avg("price").alias("avg_price"))
        .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_last("categoryName"))
    )


def top_reviewed_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The k most-reviewed products, ties by product code (null last), ranked 1..k."""
    order = [F.desc_nulls_last("reviews"), F.asc_nulls_last("asin")]
    return top_k(products, order, k, ["asin", "title", "reviews"])


def dashboard_summary(products: DataFrame) -> DataFrame:
    """Both dashboard tables from one scan: a row per category (``of = 'category'``) and per price band (``'price'``)."""
    banded = products.select("categoryName", price_segment(F.col("price")).alias("price_segment"), "stars", "isBestSeller", "boughtInLastMonth")
    by_either = banded.groupingSets([["categoryName"], ["price_segment"]], "categoryName", "price_segment")
    return by_either.agg(
        F.when(F.grouping("price_segment") == 1, "category").otherwise("price").alias("of"),
        F.count(F.lit(1)).alias("product_count"),
        F.avg("stars").alias("avg_rating"),
        F.count_if(F.col("isBestSeller") == 1).alias("bestseller_count"),
        F.sum("boughtInLastMonth").alias("total_units"),
    )


def category_scorecard(products: DataFrame) -> DataFrame:
    """Every per-category measure of the reports, one row per category."""
    return products.groupBy("categoryName").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("stars").alias("avg_rating"),
        F.avg("price").alias("avg_price"),
        F.count_if(F.col("isBestSeller") == 1).alias("bestseller_count"),
        F.sum("boughtInLastMonth").alias("total_units"),
        F.sum("reviews").alias("total_reviews"),
        F.avg("popularity_score").alias("avg_popularity"),
        F.avg("price_diff").alias("avg_price_diff"),
    )


def segment_by_category(products: DataFrame) -> DataFrame:
    """Product count per (category, price band) pair that holds rows."""
    return (
        products.withColumn("price_segment", price_segment(F.col("price")))
        .groupBy("categoryName", "price_segment")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


def bestseller_rate_by_segment(products: DataFrame) -> DataFrame:
    """Share of bestsellers among flagged products in each price band."""
    agg = (
        products.withColumn("price_segment", price_segment(F.col("price")))
        .groupBy("price_segment")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.count("isBestSeller").alias("flagged"),
            F.count_if(F.col("isBestSeller") == 1).alias("bestseller_count"),
        )
    )
    return agg.withColumn(
        "bestseller_rate", F.try_divide(F.col("bestseller_count").cast("double"), F.col("flagged"))
    )


def discount_by_category(products: DataFrame) -> DataFrame:
    """Mean discount percentage, discounted-product count and product count per category."""
    return products.groupBy("categoryName").agg(
        F.avg("discount_percent").alias("avg_discount_percent"),
        F.count_if(F.col("discount_percent") > 0).alias("discounted"),
        F.count(F.lit(1)).alias("product_count"),
    )


def price_band_share_by_category(products: DataFrame) -> DataFrame:
    """Products per (category, price band) and the band's share of the category's products.

    The category totals come from a second, tiny aggregate of the pair
    counts, joined back on the category; no window over a whole category.
    """
    pairs = segment_by_category(products)
    totals = pairs.groupBy("categoryName").agg(F.sum("product_count").alias("_total"))
    joined = pairs.join(totals, pairs["categoryName"].eqNullSafe(totals["categoryName"])).drop(totals["categoryName"])
    return joined.select(
        "categoryName", "price_segment", "product_count",
        (F.col("product_count") / F.col("_total")).alias("share"),
    )


def demand_concentration(products: DataFrame) -> DataFrame:
    """Categories by units bought (most first, ties by name, null last) with running
    totals: how few categories make up most of the demand.

    Category totals are a small aggregate; rank and cumulative units are
    running totals over them (``operators.cumulative``), never a window over
    one partition. cumulative_share is the running total over all units.
    """
    totals = products.groupBy("categoryName").agg(
        F.coalesce(F.sum("boughtInLastMonth"), F.lit(0)).alias("total_units")
    )
    grand = totals.agg(F.sum("total_units")).first()[0] or 0
    ties = [F.asc_nulls_last("categoryName")]
    ranked = running_total(totals, "total_units", F.lit(1), "rank", ties, descending=True)
    ranked = running_total(ranked, "total_units", "total_units", "cumulative_units", ties, descending=True)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "categoryName", "total_units", "cumulative_units",
        F.try_divide(F.col("cumulative_units").cast("double"), F.lit(float(grand))).alias("cumulative_share"),
    ).orderBy("rank")
