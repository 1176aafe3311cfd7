"""Products that no other product of their category beats on price, rating and reviews together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_value_products(products: DataFrame) -> DataFrame:
    """Priced products that none of their category beats.

    One product beats another if it is no worse in price, rating and reviews, and
    better in one of them. Three steps keep large categories cheap: the most reviews
    per category, rating and price are found before the shuffle; of those, only
    offers with more reviews than every cheaper one of the same rating remain; and
    only these few are compared across ratings.
    """
    priced = products.where("price > 0")
    offers = priced.groupBy("categoryName", "stars", "price").agg(F.max("reviews").alias("reviews"))
    cheaper = Window.partitionBy("categoryName", "stars").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    offers = offers.withColumn("_most", F.max("reviews").over(cheaper)).where("_most IS NULL OR reviews > _most").drop("_most")
    a, b = offers.alias("a"), offers.alias("b")
    beaten = (
        F.col("a.categoryName").eqNullSafe(F.col("b.categoryName"))
        & (F.col("b.stars") > F.col("a.stars"))
        & (F.col("b.price") <= F.col("a.price"))
        & (F.col("b.reviews") >= F.col("a.reviews"))
    )
    best = a.join(b, beaten, "left_anti").alias("best")
    p = priced.alias("p")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"best.{c}")) for c in ("categoryName", "stars", "price", "reviews")]
    kept = p.join(best, same[0] & same[1] & same[2] & same[3], "left_semi")
    return kept.select("asin", "categoryName", "title", "price", "stars", "reviews")
