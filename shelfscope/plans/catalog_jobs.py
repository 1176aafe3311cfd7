"""Jobs over the raw listings and the cleaned catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import best_value, quality, reports, trends
from shelfscope.operators.cleaning import clean_listings, mean_rating
from shelfscope.plans.inputs import cleaned, listings, scrapes
from shelfscope.sources import snapshots
from shelfscope.functions.text import collapse_whitespace
from shelfscope.workspace import job_output, write_and_reload

CATALOG_TABLE = "catalog"


def catalog_path(spark: SparkSession, data_dir: str) -> str:
    """The catalog snapshot table of one input folder."""
    return job_output(spark, data_dir, CATALOG_TABLE)


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest committed version of the catalog table of an input folder."""
    return snapshots.read_current(spark, catalog_path(spark, data_dir)).drop(snapshots.VERSION)


def publish_catalog(spark: SparkSession, data_dir: str, show_profile: bool = True) -> tuple[DataFrame, float | None]:
    """Clean the listings and commit them as the next version of the catalog table."""
    raw = listings(spark, data_dir)
    cat = clean_listings(raw, mean_rating(raw))
    # The profile is counted while the rows are written, so it costs no second read.
    counts = Observation("catalog profile")
    profiled = cat.products.observe(counts, *quality.profile_counts(cat.products))
    _, table = snapshots.append_version(profiled, catalog_path(spark, data_dir), {"mean_stars": cat.mean_stars})
    if show_profile:
        print("cleaned catalog profile:")
        for name, kind in cat.products.dtypes:
            print(f"  {name:<20} {kind:<8} rows={counts.get['__rows']} non_null={counts.get[f'nn__{name}']}")
    return table.drop(snapshots.VERSION), cat.mean_stars


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalog, one row per product code, written as the catalog table."""
    return publish_catalog(spark, data_dir)[0]


def _products(spark, data_dir) -> DataFrame:
    return cleaned(spark, data_dir).products


def avg_rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_rating_by_category(_products(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_distribution(_products(spark, data_dir))


def bestsellers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bestsellers_by_category(_products(spark, data_dir))


def demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_by_category(_products(spark, data_dir))


def popularity_vs_price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.popularity_vs_price_diff(_products(spark, data_dir))


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_price_by_category(_products(spark, data_dir))


def top_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_reviewed_products(_products(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_scorecard(_products(spark, data_dir))


def segment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_by_category(_products(spark, data_dir))


def bestseller_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bestseller_rate_by_segment(_products(spark, data_dir))


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_by_category(_products(spark, data_dir))


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's category table and price distribution; return the category table."""
    return write_dashboard(spark, data_dir, _products(spark, data_dir))


def write_dashboard(spark: SparkSession, data_dir: str, products: DataFrame) -> DataFrame:
    """Both dashboard tables of a catalog, which is read once."""
    summary = write_and_reload(reports.dashboard_summary(products), job_output(spark, data_dir, "dashboard", "summary"))
    prices = summary.where("of = 'price'").select("price_segment", "product_count")
    write_and_reload(prices, job_output(spark, data_dir, "dashboard", "price_distribution"))
    categories = summary.where("of = 'category'").drop("of", "price_segment")
    return write_and_reload(categories, job_output(spark, data_dir, "dashboard", "categories"))


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the raw listings, written as a table."""
    return write_and_reload(quality.validate_listings(listings(spark, data_dir)), job_output(spark, data_dir, "listing_violations"))


def duplicate_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_asins(listings(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_spelling_variants(listings(spark, data_dir))


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_columns(listings(spark, data_dir))


def approx_distinct_asins_by_category(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct product codes per normalised category, from HLL sketches.

    Apache DataSketches HLL sketches are built map-side and merged per
    category (memory per category is bounded by 2^lg_config_k registers).
    They count small sets exactly and large ones with about 0.8% relative
    standard error at the default size, well inside a 5% tolerance.
    """
    raw = listings(spark, data_dir)
    sketch = F.hll_sketch_agg("asin", lg_config_k)
    return raw.groupBy(collapse_whitespace(F.col("categoryName")).alias("categoryName")).agg(
        F.hll_sketch_estimate(sketch).alias("approx_products")
    )


def approx_price_quartiles_by_category(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of price per category (Greenwald-Khanna summaries, merged map-side)."""
    products = _products(spark, data_dir).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return products.groupBy("categoryName").agg(q.alias("_q")).select(
        "categoryName", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def best_value_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_value.best_value_products(_products(spark, data_dir))


def bestseller_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.bestseller_trends(scrapes(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.price_history(scrapes(spark, data_dir))


def violations_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw listing rows break each data-quality rule, and what share of rows that is."""
    raw = listings(spark, data_dir)
    return quality.violations_by_rule(quality.validate_listings(raw), raw.count())


def price_band_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_band_share_by_category(_products(spark, data_dir))


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_concentration(_products(spark, data_dir))
