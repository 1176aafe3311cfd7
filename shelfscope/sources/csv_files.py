"""CSV files of the cleaned catalog: a lossless writer and whole-file readers.

Spark's CSV defaults escape quotes with a backslash and trim values on write;
both corrupt product titles that contain inch marks or padding. This dialect
doubles inner quotes, quotes fields holding a comma, quote or line break, and
trims nothing, so a written catalog reads back field for field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {**CSV_DIALECT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write CSV files with a header. An existing ``path`` is an error unless ``replace``."""
    df.write.mode("overwrite" if replace else "errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV files with the same dialect and a declared schema.

    ``multi_line`` lets quoted fields span line breaks; it makes each file one
    split, so keep files to a sensible size when writing them.
    """
    return (
        spark.read.options(**CSV_DIALECT)
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def read_export_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read export CSV files as whole files (quoted titles may span lines), all fields as text.

    Adds ``file_name`` (a ``file_name=<name>`` folder level if the files are
    laid out that way, else the file's own name); padding outside quotes is
    ignored, repeated header lines inside a file (two exports joined) are dropped.
    """
    first = schema.fieldNames()[0]
    df = (
        spark.read.options(**CSV_DIALECT)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )
    if "file_name" not in df.columns:
        df = df.withColumn("file_name", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
    return df.where(F.coalesce(F.col(first) != first, F.lit(True)))
