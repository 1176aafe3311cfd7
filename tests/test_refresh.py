"""The refresh run writes stages in order and stops at the first failure."""

from __future__ import annotations

import pytest

from shelfscope.plans import catalog_jobs, model_jobs
from shelfscope.plans.refresh import StageFailed, run_stages
from shelfscope.workspace import job_output, published


def test_failed_stage_stops_the_run(spark, small_dir):
    later = job_output(spark, small_dir, "refresh", "later_stage")
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").parquet(later)

    def broken(spark, data_dir):
        raise ValueError("made-up failure for the test")

    def later_stage(spark, data_dir):
        return spark.createDataFrame([(2,), (3,)], "x int")

    stages = [("price_distribution", catalog_jobs.price_distribution), ("broken", broken), ("later_stage", later_stage)]
    with pytest.raises(StageFailed):
        run_stages(spark, small_dir, stages)
    assert spark.read.parquet(published(spark, job_output(spark, small_dir, "refresh", "price_distribution"))).count() == 7
    assert [r.x for r in spark.read.parquet(later).collect()] == [1]  # not replaced


def test_rerun_replaces_artifacts(spark, small_dir):
    stages = [("demand_by_category", catalog_jobs.demand_by_category)]
    first = run_stages(spark, small_dir, stages)
    second = run_stages(spark, small_dir, stages)
    assert first == second
    assert spark.read.parquet(published(spark, job_output(spark, small_dir, "refresh", "demand_by_category"))).count() == first[0][1]


def test_forest_is_trained_after_the_catalog_is_profiled(spark, small_dir):
    stages = [("clean_products", catalog_jobs.clean_products), ("bestseller_forest", model_jobs.bestseller_forest)]
    assert [name for name, _ in run_stages(spark, small_dir, stages)] == ["clean_products", "bestseller_forest"]
