"""The catalog refresh run: clean, report, total demand and train, in order.

Each stage's output is written under ``refresh/<stage>`` (replacing the
previous run's), reports read the catalog just committed, and the run stops at the first failing stage, so no later
artifact is replaced by a run that did not get that far. The returned table
says how many rows each stage produced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import reports
from shelfscope.plans import catalog_jobs, export_jobs, model_jobs
from shelfscope.workspace import job_output, write_and_reload

Stage = tuple[str, Callable[[SparkSession, str], DataFrame]]


def _of_catalog(report: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A report over the catalog that the run's first stage has committed."""
    return lambda spark, data_dir: report(catalog_jobs.current_catalog(spark, data_dir))


def _dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_jobs.write_dashboard(spark, data_dir, catalog_jobs.current_catalog(spark, data_dir))


STAGES: list[Stage] = [
    ("clean_products", catalog_jobs.clean_products),
    ("avg_rating_by_category", _of_catalog(reports.avg_rating_by_category)),
    ("price_distribution", _of_catalog(reports.price_distribution)),
    ("bestsellers_by_category", _of_catalog(reports.bestsellers_by_category)),
    ("demand_by_category", _of_catalog(reports.demand_by_category)),
    ("popularity_vs_price_diff", _of_catalog(reports.popularity_vs_price_diff)),
    ("demand_from_lines", export_jobs.demand_from_lines),
    ("dashboard_tables", _dashboard),
    ("bestseller_forest", model_jobs.bestseller_forest),
]


class StageFailed(RuntimeError):
    """A refresh stage failed; later stages were not run."""


def run_stages(spark: SparkSession, data_dir: str, stages: list[Stage] = STAGES) -> list[tuple[str, int]]:
    produced = []
    for name, job in stages:
        try:
            out = write_and_reload(job(spark, data_dir), job_output(spark, data_dir, "refresh", name))
            produced.append((name, out.count()))
        except Exception as exc:
            raise StageFailed(f"stage {name} failed; later stages were not run") from exc
    return produced


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage in order and report the rows each one produced."""
    return spark.createDataFrame(run_stages(spark, data_dir), "artifact string, rows bigint")
