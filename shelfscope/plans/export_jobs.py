"""Jobs over cleaned-CSV export lines: lenient load, filters, counts, words, demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import demand, quality, selection, words
from shelfscope.operators.words import total_words
from shelfscope.plans.inputs import export_lines, loaded_rows
from shelfscope.workspace import job_output, new_run, publish, write_and_reload


def tolerant_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every kept export line, written as the loaded-exports table."""
    return write_and_reload(loaded_rows(spark, data_dir), job_output(spark, data_dir, "loaded_exports"))


def _rows(spark, data_dir) -> DataFrame:
    return loaded_rows(spark, data_dir)


def premium_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.premium(_rows(spark, data_dir))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.top_rated(_rows(spark, data_dir))


def bestseller_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.bestsellers(_rows(spark, data_dir))


def affordable_well_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.affordable_well_rated(_rows(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.price_tiers(_rows(spark, data_dir))


def title_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.title_price(_rows(spark, data_dir))


def discount_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.discount_amount(_rows(spark, data_dir))


def preview_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.preview(_rows(spark, data_dir))


def reviews_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.reviews_by_category(_rows(spark, data_dir))


def top_categories_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.top_categories_by_reviews(_rows(spark, data_dir))


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.products_per_category(_rows(spark, data_dir))


def top_categories_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.top_categories_by_count(_rows(spark, data_dir))


def prices_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.prices_by_category(_rows(spark, data_dir))


def lowest_prices_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.lowest_prices_by_category(_rows(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.distinct_categories(_rows(spark, data_dir))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.title_tokens(_rows(spark, data_dir))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_frequency(_rows(spark, data_dir))


def top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.top_title_words(_rows(spark, data_dir))


def approx_top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.approx_top_title_words(_rows(spark, data_dir))


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the loaded rows, all from one aggregate pass."""
    rows = _rows(spark, data_dir)
    price, stars, reviews = F.col("price"), F.col("stars"), F.col("reviews")
    budget = F.count_if(price < 20)
    luxury = F.count_if(price > 200)
    cat = F.col("categoryName")
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(price > 100).alias("premium"),
        F.count_if((stars >= 4.5) & (reviews >= 100)).alias("top_rated"),
        F.count_if(F.col("isBestSeller")).alias("bestsellers"),
        F.count_if((stars >= 4.0) & (price < 50)).alias("affordable_rated"),
        budget.alias("budget"),
        luxury.alias("luxury"),
        (budget + luxury).alias("tiers_total"),
        F.sum(total_words(rows)).cast("long").alias("total_words"),
        (F.count_distinct(cat) + F.when(F.count_if(cat.isNull()) > 0, 1).otherwise(0)).alias("distinct_categories"),
    )


def demand_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-by-line demand per category, written as sorted TSV and read back."""
    path = job_output(spark, data_dir, "demand_tsv")
    run = new_run(path)
    demand.write_demand_tsv(demand.demand_from_lines(export_lines(spark, data_dir)), run)
    publish(spark, path, run)
    return demand.read_demand_tsv(spark, run)


def demand_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = export_lines(spark, data_dir)
    return demand.demand_reconciliation(lines, loaded_rows(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every export line once and write it, in one pass, to ``outcome=quarantined``
    (with its first failed rule) or ``outcome=passed`` of the line-checks table.

    Downstream loads read only ``outcome=passed``; the quarantine is returned.
    """
    path = job_output(spark, data_dir, "export_line_checks")
    tagged = quality.line_failure_reason(export_lines(spark, data_dir))
    outcome = F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    run = new_run(path)
    tagged.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(run)
    publish(spark, path, run)
    checked = spark.read.schema("file_name string, line_no long, line string, reason string, outcome string").parquet(run)
    return checked.where(F.col("outcome") == "quarantined").select("file_name", "line_no", "reason", "line")


def export_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, loaded records and quarantined lines."""
    return quality.export_file_health(export_lines(spark, data_dir))
