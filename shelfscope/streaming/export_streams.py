"""Streams over arriving export files (stored as lines: file_name, line_no, line).

* ``start_lenient_load`` appends the typed rows of each new file to a table.
  The file sink records committed files in its own log, so after a restart
  no line is lost or written twice, and batch readers see committed files only.
* ``start_demand_totals`` keeps per-category demand totals in streaming state
  and, after each batch, commits the current totals as a new snapshot version
  keyed by the batch id, so a replayed batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators.demand import demand_from_lines
from shelfscope.sources import snapshots
from shelfscope.sources.export_lines import LINES_SCHEMA, load_export_lines


#: How much a batch reads. A limit by files would make a batch of every few small ones.
BYTES_PER_BATCH = 256 << 20


def arriving_lines(spark: SparkSession, landing_dir: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Lines of export files as they land in ``landing_dir`` (oldest files first)."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing_dir)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_lenient_load(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
    bytes_per_batch: int = BYTES_PER_BATCH, available_now: bool = False,
) -> StreamingQuery:
    """Append typed rows of every arriving export line to ``table_dir`` (exactly once)."""
    rows = load_export_lines(arriving_lines(spark, landing_dir, bytes_per_batch))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def start_demand_totals(
    spark: SparkSession, landing_dir: str, totals_dir: str, checkpoint_dir: str,
    bytes_per_batch: int = BYTES_PER_BATCH, available_now: bool = False,
) -> StreamingQuery:
    """Keep demand totals per category current; commit them after every batch."""
    totals = demand_from_lines(arriving_lines(spark, landing_dir, bytes_per_batch))

    def commit(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_version(batch, totals_dir, batch_id, {"batch": batch_id})

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()
