"""Tables that are replaced or merged in place, one committed version at a time.

Plain Parquet cannot rewrite a table while a job reads it. Here every write goes to a
new folder, and a record in the commit log then points to it. A job that dies
half-way leaves the table as it was, a version that is written again is replaced as a
whole, also by no rows, and frames that were read before stay valid. Both log and
data lie in hidden folders, so that no reader mixes versions by accident. Old
versions are kept for audit; expiring them is a storage-retention task.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "version"
_LOG = "version long, at long, folder string, params string"


def _commit(spark: SparkSession, path: str, version: int | None = None) -> Row | None:
    """The last record of a version, or of the latest one; None if there is none."""
    try:
        log = spark.read.schema(_LOG).json(f"{path}/_commits")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    if version is not None:
        log = log.where(F.col(VERSION) == version)
    return log.orderBy(F.desc(VERSION), F.desc("at")).first()


def latest_commit(spark: SparkSession, path: str) -> tuple[int | None, dict]:
    """Latest committed version and its parameters, from one read of the commit log."""
    commit = _commit(spark, path)
    return (commit.version, json.loads(commit.params)) if commit else (None, {})


def current_version(spark: SparkSession, path: str) -> int | None:
    """Latest committed version, or None for a table never written."""
    return latest_commit(spark, path)[0]


def _read(spark: SparkSession, path: str, commit: Row | None) -> DataFrame:
    if commit is None:
        raise FileNotFoundError(f"no such committed version in {path}")
    return spark.read.parquet(f"{path}/_versions/{commit.folder}")


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version's rows."""
    return _read(spark, path, _commit(spark, path, version))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, _commit(spark, path))


def write_version(df: DataFrame, path: str, version: int, params: dict | None = None) -> DataFrame:
    """Write ``df`` as ``version``, then commit it; an earlier attempt at that version is superseded."""
    spark = df.sparkSession
    folder = uuid.uuid4().hex
    df.write.parquet(f"{path}/_versions/{folder}")
    record = spark.createDataFrame([(version, time.time_ns(), folder, json.dumps(params or {}))], _LOG)
    record.coalesce(1).write.mode("append").json(f"{path}/_commits")
    return spark.read.parquet(f"{path}/_versions/{folder}")


def append_version(df: DataFrame, path: str, params: dict | None = None) -> tuple[int, DataFrame]:
    """Commit ``df`` as the next version of the table."""
    v = current_version(df.sparkSession, path)
    nxt = 0 if v is None else v + 1
    return nxt, write_version(df, path, nxt, params)
