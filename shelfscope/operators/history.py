"""The catalog over time: product states with their validity, version differences, stale products."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.changes import cleaned_payload, same_value, valid_events
from shelfscope.sources.change_feed import PAYLOAD_COLUMNS
from shelfscope.sources.listings import CATALOG_COLUMNS


def catalog_history(catalog: DataFrame, feed: DataFrame, mean_stars: float | None) -> DataFrame:
    """Every state of each product with the time it was valid.

    The catalog's rows are the first states, from an unknown time on. Each upsert
    starts a state, and the product's next event of either kind ends it.
    """
    latest = F.max(F.struct("update_id", "op", *PAYLOAD_COLUMNS)).alias("_event")
    events = valid_events(feed).groupBy("asin", "changed_at").agg(latest).select("asin", "changed_at", "_event.*")
    started = cleaned_payload(events, mean_stars, keep=["changed_at"]).withColumn("_exists", F.lit(True))
    ended = events.where("op <> 'upsert'").select("asin", "changed_at", F.lit(False).alias("_exists"))
    first = catalog.select(*CATALOG_COLUMNS, F.lit(None).cast("timestamp").alias("changed_at"), F.lit(True).alias("_exists"))
    states = first.unionByName(started).unionByName(ended, allowMissingColumns=True)
    valid_to = F.lead("changed_at").over(Window.partitionBy("asin").orderBy(F.col("changed_at").asc_nulls_first()))
    return (
        states.withColumn("valid_to", valid_to)
        .where("_exists")
        .select(*CATALOG_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )


def version_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """A row for each product and column whose value differs between two catalog versions.

    A product that one version lacks counts there as null in every column. Text
    and numbers stand in columns of their own; the row without a code is left out.
    """
    types = dict(old.select(*CATALOG_COLUMNS).dtypes)
    sides = [df.select("asin", F.struct(*CATALOG_COLUMNS).alias(side)).where("asin IS NOT NULL") for df, side in ((old, "o"), (new, "n"))]
    both = sides[0].join(sides[1], "asin", "full_outer")
    change = F.when(F.col("o").isNull(), "inserted").when(F.col("n").isNull(), "deleted").otherwise("updated")
    values = []
    for name in CATALOG_COLUMNS[1:]:
        before, after = F.col(f"o.{name}"), F.col(f"n.{name}")
        text = types[name] == "string"
        no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
        values.append(
            F.struct(
                F.lit(name).alias("column"),
                change.alias("change"),
                (before if text else no_text).alias("old_text"),
                (after if text else no_text).alias("new_text"),
                (no_number if text else before.cast("double")).alias("old_number"),
                (no_number if text else after.cast("double")).alias("new_number"),
                same_value(before, after, types[name]).alias("same"),
            )
        )
    return both.select("asin", F.inline(F.array(*values))).where("NOT same").drop("same")


def stale_products(catalog: DataFrame, feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Products of the catalog that have no change event at or after the cut-off."""
    changed = valid_events(feed).groupBy("asin").agg(F.max("changed_at").alias("last_changed_at"))
    known = catalog.select("asin").where("asin IS NOT NULL").join(changed, "asin", "left")
    return known.where(F.col("last_changed_at").isNull() | (F.col("last_changed_at") < F.lit(cutoff)))
