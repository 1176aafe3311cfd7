"""Where jobs write their tables: a folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` must name shared storage that every
executor and the driver can reach; jobs write their outputs and lineage cuts
there, never to a machine-local temporary folder. Only a local-mode session
without that setting gets a private temporary folder, so tests and laptops
work out of the box.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT_NAME = "shelfscope"
_RUNS = "at long, run string"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set to a temp folder only in local mode when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that all executors reach"
        )
    root = tempfile.mkdtemp(prefix="shelfscope-")
    sc.setCheckpointDir(root)
    return os.path.dirname(sc.getCheckpointDir().rstrip("/"))


def input_key(data_dir: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs never collide."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output under the job root, e.g. ``table_path(spark, "catalog")``."""
    return "/".join([checkpoint_root(spark).rstrip("/"), ROOT_NAME, *parts])


def job_output(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output location of a job run on one input folder: ``<job root>/<parts>/<input key>``.

    Runs on different input folders never share (or overwrite) an output.
    """
    return table_path(spark, *parts, input_key(data_dir))


def new_run(path: str) -> str:
    """A folder of its own for one run of the job that owns ``path``."""
    return f"{path}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str, run: str) -> None:
    """Make a complete run the current output of ``path``."""
    record = spark.createDataFrame([(time.time_ns(), run.rpartition("/")[2])], _RUNS)
    record.coalesce(1).write.mode("append").json(f"{path}/_runs")


def published(spark: SparkSession, path: str) -> str:
    """The folder of the latest complete run."""
    latest = spark.read.schema(_RUNS).json(f"{path}/_runs").orderBy(F.desc("at")).first()
    return f"{path}/{latest.run}"


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a result to a new folder under ``path``, publish it and read it back.

    Frames that earlier runs returned stay readable, and a failed write leaves the
    published output as it was. Writing cuts the lineage: later stages read the
    materialised table instead of recomputing the plan.
    """
    run = new_run(path)
    df.write.format(fmt).save(run)
    publish(df.sparkSession, path, run)
    return df.sparkSession.read.format(fmt).load(run)
