"""Corpus jobs that read their tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import (
    byte_repeats,
    contamination,
    html_text,
    language_id,
    near_duplicates,
    passages,
    sentence_pieces,
    similar_lines,
    vector_search,
    whitening,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that are left without passages of earlier documents."""
    return passages.passage_digests(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    return language_id.predict_languages(documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.page_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled subword segmentation of every document, checked to decode to its text."""
    return sentence_pieces.segment_documents(documents(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, each with where and how closely."""
    return contamination.find_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without lines that match an earlier line."""
    return similar_lines.remove_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: at least 85 percent of all three-word shingles in common."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir), size=3, percent=85)


def byte_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that are left without strings that occur elsewhere, too."""
    return byte_repeats.repeat_digests(documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the sixteen directions of largest variance, each scaled to variance one."""
    return whitening.whitened_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other embeddings of every twentieth one."""
    return vector_search.neighbours_of_sample(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
