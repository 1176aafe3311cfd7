"""Shared inputs of the jobs: raw tables and the two central derived frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.cleaning import CleanedCatalog, clean_listings
from shelfscope.sources.change_feed import read_change_feed
from shelfscope.sources.export_lines import load_export_lines, read_lines
from shelfscope.sources.listings import read_listings
from shelfscope.sources.scrapes import read_scrapes


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, table_file(data_dir, "listings"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_file(data_dir, "listing_lines"))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_change_feed(spark, table_file(data_dir, "listing_updates"))


def scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scrapes(spark, table_file(data_dir, "listing_scrapes"))


def cleaned(spark: SparkSession, data_dir: str) -> CleanedCatalog:
    """The cleaned catalog of the folder's listings (lazy apart from the mean rating)."""
    return clean_listings(listings(spark, data_dir))


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the folder's export lines (lazy)."""
    return load_export_lines(export_lines(spark, data_dir))
