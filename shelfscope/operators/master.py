"""One record per product from all sources, with the newest known value of every field."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import nan_to_null
from shelfscope.functions.text import collapse_whitespace, strip_whitespace
from shelfscope.operators.changes import valid_events

FIELDS = ["title", "categoryName", "stars", "reviews", "price", "listPrice", "isBestSeller", "boughtInLastMonth"]


def product_master(listings: DataFrame, scrapes: DataFrame, feed: DataFrame) -> DataFrame:
    """The last value that isn't missing, for every field of every product that still exists.

    Scrapes count as oldest, then listings, then change events, each in their own order.
    Missing are null, NaN, a price of 0 and blank text. Every field is a maximum over
    (order, value), which Spark combines before the shuffle, so a busy product is cheap
    and neither the order of arrival nor redelivered events matter.
    """
    sources = [
        scrapes.where("asin IS NOT NULL AND scraped_at IS NOT NULL").withColumns(
            {"_order": F.struct(F.lit(0).alias("source"), F.col("scraped_at").alias("at"), F.col("scrape_id").alias("id"))}
        ),
        listings.where("asin IS NOT NULL").withColumns(
            {"_order": F.struct(F.lit(1).alias("source"), F.lit(None).cast("timestamp").alias("at"), F.col("row_id").alias("id"))}
        ),
        valid_events(feed).withColumns(
            {"_order": F.struct(F.lit(2).alias("source"), F.col("changed_at").alias("at"), F.col("update_id").alias("id"))}
        ),
    ]
    observed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    known = observed.withColumns(
        {
            "title": F.nullif(strip_whitespace(F.col("title")), F.lit("")),
            "categoryName": F.nullif(collapse_whitespace(F.col("categoryName")), F.lit("")),
            "stars": nan_to_null(F.col("stars")),
            "price": F.nullif(nan_to_null(F.col("price")), F.lit(0.0)),
            "listPrice": nan_to_null(F.col("listPrice")),
        }
    )
    newest = [F.max_by(field, F.when(F.col(field).isNotNull(), F.col("_order"))).alias(field) for field in FIELDS]
    last_op = F.max_by("op", F.when(F.col("op").isNotNull(), F.col("_order"))).alias("_op")
    records = known.groupBy("asin").agg(*newest, last_op)
    return records.where("_op IS NULL OR _op <> 'delete'").select("asin", *FIELDS)
