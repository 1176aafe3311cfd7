"""Jobs that move the catalog through CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.cleaning import clean_listings
from shelfscope.plans.inputs import cleaned
from shelfscope.sources.csv_files import read_csv, read_export_files, write_csv
from shelfscope.sources.export_lines import RAW_EXPORT_SCHEMA, type_records
from shelfscope.sources.listings import CATALOG_SCHEMA, read_listings_csv
from shelfscope.workspace import job_output, new_run, publish, write_and_reload


class RoundTripMismatch(RuntimeError):
    """CSV files read back differ from the table that was written."""


def round_trip_differences(written: DataFrame, read_back: DataFrame) -> int:
    """Rows present on one side only (as a bag), after mapping empty text to null.

    CSV cannot tell an empty string from a missing value, so empty text
    columns are compared as null. Both directions are distributed
    ``exceptAll`` plans; only the count returns to the driver.
    """
    texts = [f.name for f in written.schema if f.dataType.simpleString() == "string"]
    fixed = written.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
    back = read_back.select(*written.columns)
    return fixed.exceptAll(back).count() + back.exceptAll(fixed).count()


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned catalog as CSV files with a header, read them back with declared types,
    and fail if the round trip lost or shifted any field."""
    path = new_run(job_output(spark, data_dir, "catalog_csv"))
    # cleaned once and materialised: the CSV write and both comparison passes read it
    products = write_and_reload(cleaned(spark, data_dir).products, job_output(spark, data_dir, "catalog_csv_source"))
    write_csv(products, path)
    back = read_csv(spark, path, CATALOG_SCHEMA, multi_line=True)
    differing = round_trip_differences(products, back)
    if differing:
        raise RoundTripMismatch(f"{differing} rows differ after the CSV round trip at {path}")
    publish(spark, job_output(spark, data_dir, "catalog_csv"), path)
    print(f"CSV round trip of the catalog: all rows equal ({path})")
    return back


def scan_export_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Typed rows of whole export CSV files: a title broken by a line break stays one record."""
    raw = read_export_files(spark, files_dir, RAW_EXPORT_SCHEMA)
    return type_records(raw, keys=("file_name",))


def clean_listings_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """The cleaned catalog of raw scraped CSV files, written as a table; of repeated products the first in file order stays."""
    products = clean_listings(read_listings_csv(spark, files_dir)).products
    return write_and_reload(products, job_output(spark, files_dir, "catalog_from_csv"))
