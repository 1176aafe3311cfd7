"""The training-corpus pipeline: from raw documents to sampled subword pieces.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, in
the columns of ``documents``; the last one returns what a trainer reads. Stages hand
over through Parquet files in the session's ``spark.checkpoint.dir``, so a failure
costs one stage, and each plans with the true size of its input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.contamination import drop_contaminated
from shelfscope.llm.language_id import UNKNOWN, detect_language, fit_languages
from shelfscope.llm.near_duplicates import near_duplicate_groups
from shelfscope.llm.sentence_pieces import encode_pieces
from shelfscope.llm.similar_lines import remove_repeated_lines
from shelfscope.llm.touched_rows import without
from shelfscope.workspace import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters."""
    return detect_language(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, and documents that have no text left."""
    lines = remove_repeated_lines(docs)
    return lines.where("lines_removed = 0 OR text RLIKE '[^ \\\\t-\\\\r]'").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return without(docs, near_duplicate_groups(docs, size=5, percent=80).where("NOT kept").select("doc_id").checkpoint())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled subword pieces of each document."""
    return encode_pieces(docs).select("doc_id", "lang", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("language identification", keep_identified),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages and return the last one's table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = table_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
