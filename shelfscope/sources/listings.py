"""The raw scraped product table, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.numbers import lenient_double, lenient_flag, truncate_to_long

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("imgUrl", T.StringType()),
        T.StructField("productURL", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("listPrice", T.DoubleType()),
        T.StructField("categoryName", T.StringType()),
        T.StructField("isBestSeller", T.BooleanType()),
        T.StructField("boughtInLastMonth", T.LongType()),
    ]
)

# Columns of the cleaned catalog, in output order, with their types.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("listPrice", T.DoubleType()),
        T.StructField("categoryName", T.StringType()),
        T.StructField("isBestSeller", T.IntegerType()),
        T.StructField("boughtInLastMonth", T.LongType()),
        T.StructField("discount_percent", T.DoubleType()),
        T.StructField("popularity_score", T.DoubleType()),
        T.StructField("price_diff", T.DoubleType()),
    ]
)
CATALOG_COLUMNS = CATALOG_SCHEMA.fieldNames()


# The scraped product CSV: the listings columns without the row position.
# Whole numbers and flags are read as text, as exports write them in several ways (120.0, 1, True).
LOOSE_COLUMNS = {"reviews", "isBestSeller", "boughtInLastMonth"}
RAW_CSV_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) if f.name in LOOSE_COLUMNS else f for f in LISTINGS_SCHEMA if f.name != "row_id"]
)


def read_listings_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Raw product rows from scraped CSV files, with a ``row_id`` that follows file order.

    Quoted fields may hold commas, doubled quotes and line breaks (multi-line
    records). ``row_id`` orders rows by file path, then position within the
    file, so "keep the first row of a product" means the same as reading the
    files top to bottom. Values that do not parse as their declared type are
    null. ``infer_schema`` samples the files for types instead of declaring
    them (an extra pass over the data; the declared schema is the default).
    """
    reader = (
        spark.read.option("header", "true").option("quote", '"').option("escape", '"')
        .option("multiLine", "true").option("mode", "PERMISSIVE")
    )
    reader = reader.option("inferSchema", "true") if infer_schema else reader.schema(RAW_CSV_SCHEMA)
    df = (
        reader.csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        # multi-line CSV files are never split, so the id's low 33 bits are the
        # record's position within its file
        .withColumn("_pos", F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33))
    )
    # ranks the list of input files (one row per file, not per record)
    files = df.select("_file").distinct().withColumn("_file_rank", F.dense_rank().over(Window.orderBy("_file")))
    ordered = df.join(files, "_file").withColumn(
        "row_id", F.col("_file_rank") * F.lit(1 << 33) + F.col("_pos")
    )
    ordered = ordered.withColumns(
        {
            "reviews": truncate_to_long(lenient_double(F.col("reviews").cast("string"))),
            "boughtInLastMonth": truncate_to_long(lenient_double(F.col("boughtInLastMonth").cast("string"))),
            "isBestSeller": lenient_flag(F.col("isBestSeller").cast("string")),
        }
    )
    return ordered.select("row_id", *[c for c in df.columns if not c.startswith("_")])


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Raw product rows (Parquet) with the declared listings schema."""
    return spark.read.schema(LISTINGS_SCHEMA).parquet(path)
