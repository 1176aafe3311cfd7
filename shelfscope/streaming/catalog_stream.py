"""Apply the product change feed to the catalog continuously (merge on read).

The stream keeps, per product, the winning event so far (latest
``changed_at``, ties to the larger ``update_id``) as streaming aggregation
state: a ``max`` over a struct, so redelivered copies and late events older
than the applied one change nothing. After each micro-batch only the winners
of the products touched in that batch are appended to a change log, in a
``batch=<id>`` partition written with dynamic overwrite, so a replayed batch
rewrites its own partition and nothing is applied twice. A batch therefore
costs in proportion to its own size, never to the catalog's.

Readers see the catalog as the last committed catalog version merged with
the latest logged winner of each product (``read_merged_catalog``);
``fold_changes`` commits that view as a new catalog version whenever the log
has grown enough to make the merge worth persisting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from shelfscope.operators.changes import compact_feed, merge_changes
from shelfscope.sources import snapshots
from shelfscope.sources.change_feed import FEED_COLUMNS, FEED_SCHEMA

BATCH = "batch"


def arriving_events(spark: SparkSession, feed_dir: str, files_per_batch: int = 4) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)


def log_batch(changes_dir: str):
    """foreachBatch function: append one batch's changed winners to the change log."""

    def append(winners: DataFrame, batch_id: int) -> None:
        (
            winners.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(changes_dir)
        )

    return append


def start_catalog_upsert(
    spark: SparkSession, feed_dir: str, changes_dir: str, checkpoint_dir: str,
    files_per_batch: int = 4, available_now: bool = False,
) -> StreamingQuery:
    """Track winning events of arriving changes and log them after every batch."""
    winners = compact_feed(arriving_events(spark, feed_dir, files_per_batch))
    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(log_batch(changes_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def logged_winners(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Latest logged winner per product across all batches (an empty frame before the first batch)."""
    try:
        log = spark.read.schema(FEED_SCHEMA).parquet(changes_dir)
    except AnalysisException:
        return spark.createDataFrame([], FEED_SCHEMA)
    return compact_feed(log.select(*FEED_COLUMNS))


def read_merged_catalog(spark: SparkSession, catalog_path: str, changes_dir: str) -> DataFrame:
    """The catalog as of the last logged batch: committed version merged with logged winners."""
    version, params = snapshots.latest_commit(spark, catalog_path)
    base = snapshots.read_version(spark, catalog_path, version).drop(snapshots.VERSION)
    return merge_changes(base, logged_winners(spark, changes_dir), params.get("mean_stars"))


def fold_changes(spark: SparkSession, catalog_path: str, changes_dir: str) -> DataFrame:
    """Commit the merged view as the next catalog version (idempotent: winners re-merge to the same rows)."""
    version, params = snapshots.latest_commit(spark, catalog_path)
    merged = read_merged_catalog(spark, catalog_path, changes_dir)
    return snapshots.write_version(merged, catalog_path, version + 1, params).drop(snapshots.VERSION)
