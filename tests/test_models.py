"""Bestseller models: hold-out quality, kept model, scores table, importances, vectors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfscope.operators import ml
from shelfscope.plans import model_jobs


@pytest.fixture(scope="module")
def forest(spark, odd_dir):
    return model_jobs.bestseller_forest(spark, odd_dir).first()


def test_forest_quality(spark, odd_dir, forest):
    balance = model_jobs.ml_class_balance(spark, odd_dir).first()
    assert forest["train_rows"] + forest["test_rows"] == balance["total"]
    for m in ("auc", "accuracy", "f1"):
        assert 0.0 <= forest[m] <= 1.0
    assert forest["auc"] > 0.5


@pytest.mark.parametrize("job", ["bestseller_logistic", "bestseller_forest_with_category"])
def test_other_models_beat_chance(spark, odd_dir, job):
    r = getattr(model_jobs, job)(spark, odd_dir).first()
    assert 0.5 < r["auc"] <= 1.0 and 0.0 <= r["f1"] <= 1.0


def test_importances_sum_to_one(spark, odd_dir, forest):
    imp = [r["importance"] for r in model_jobs.forest_feature_importance(spark, odd_dir).collect()]
    assert len(imp) == 5 and math.isclose(sum(imp), 1.0, rel_tol=1e-9)
    assert imp == sorted(imp, reverse=True)


def test_scores_and_report(spark, odd_dir, forest):
    scores = model_jobs.bestseller_scores(spark, odd_dir)
    n = model_jobs.ml_dataset(spark, odd_dir).count()
    assert scores.count() == n
    bad = scores.where("probability < 0 OR probability > 1 OR predicted <> IF(probability > 0.5, 1.0, 0.0)")
    assert bad.count() == 0
    report = model_jobs.forest_prediction_report(spark, odd_dir).collect()
    test_keys = {(r[0], r[1]) for r in scores.where("split = 'test'").select("file_name", "line_no").collect()}
    assert len(report) == 10 and all((r["file_name"], r["line_no"]) in test_keys for r in report)


def test_feature_vectors_use_training_statistics(spark, odd_dir):
    stats = {r["feature"]: r for r in model_jobs.ml_standardized_features(spark, odd_dir).collect()}
    medians = {r["feature"]: r["median"] for r in model_jobs.ml_impute_medians(spark, odd_dir).collect()}
    vec = {(r[0], r[1]): r[2] for r in model_jobs.ml_feature_vectors(spark, odd_dir).collect()}
    ds = model_jobs.ml_dataset(spark, odd_dir).collect()
    assert len(vec) == len(ds)
    for row in ds[:200]:
        got = vec[(row["file_name"], row["line_no"])]
        for i, f in enumerate(["stars", "reviews", "price", "boughtInLastMonth", "discount_percent"]):
            v = row[f] if row[f] is not None else medians[f]
            s = stats[f]
            want = 0.0 if not s["std"] else (v - s["mean"]) / s["std"]
            assert got[i] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_calibration_covers_test_rows(spark, odd_dir, forest):
    bands = model_jobs.bestseller_calibration(spark, odd_dir).collect()
    assert sum(r["rows"] for r in bands) == forest["test_rows"]
    for r in bands:
        assert 0 <= r["band"] <= 9
        assert 0.0 <= r["mean_probability"] <= 1.0 and 0.0 <= r["observed_rate"] <= 1.0
        assert r["band"] / 10 <= r["mean_probability"] <= (r["band"] + 1) / 10


def test_changed_input_leads_to_a_new_model(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/listing_lines.parquet")
    lines.write.parquet(f"{tmp_path}/listing_lines.parquet")
    before = model_jobs.forest_feature_importance(spark, str(tmp_path)).collect()
    assert model_jobs.forest_feature_importance(spark, str(tmp_path)).collect() == before
    lines.where("line_no % 2 = 0").write.mode("append").parquet(f"{tmp_path}/listing_lines.parquet")
    assert model_jobs.forest_feature_importance(spark, str(tmp_path)).collect() != before


@pytest.mark.parametrize("make", [ml.random_forest, ml.logistic_regression])
def test_fitted_models_score_after_observed_metrics(spark, make):
    counted = Observation()
    spark.range(3).observe(counted, F.count("*").alias("n")).collect()
    assert counted.get == {"n": 3}
    values = [f"CAST(id % {7 + i} AS DOUBLE) AS {c}" for i, c in enumerate(ml.FEATURES)]
    rows = spark.range(60).selectExpr(*values, "CAST(id % 7 > 3 AS DOUBLE) AS label")
    model, _ = ml.fit_model(rows, make())
    assert ml.score(model, rows).where("predicted = label").count() > 50


def test_forests_remember_the_place_of_rows(spark):
    assert ml.random_forest(depth=9).getCacheNodeIds()
    values = [f"CAST(id * {7 + i} % 101 AS DOUBLE) AS {c}" for i, c in enumerate(ml.FEATURES)]
    rows = spark.range(0, 400, 1, 2).selectExpr(*values, "CAST(id % 7 > 3 AS DOUBLE) AS label")
    forests = [ml.random_forest(trees=5, depth=5).setCacheNodeIds(cached) for cached in (True, False)]
    trees = [ml.fit_model(rows, forest)[0].stages[-1].toDebugString.partition("\n")[2] for forest in forests]
    assert trees[0] == trees[1]


def test_scores_are_computed_once_for_the_area(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def model_score(x):
        calls.add(1)
        return None if x == 0 else x / 10

    rows = spark.range(0, 10, 1, 1).selectExpr("CAST(id AS DOUBLE) AS x", "CAST(id > 4 AS DOUBLE) AS label")
    assert ml.exact_auc(rows.withColumn("s", model_score("x")), "s") == 1.0
    assert calls.value == 10


def test_rows_are_dealt_out_for_fitting(spark):
    rows = spark.range(0, 1000, 1, 2).selectExpr("id % 300 AS x")
    dealt = ml.dealt_for_fitting(rows, rows_per_task=100)
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 110
    assert sorted(dealt.collect()) == sorted(rows.collect())
    assert ml.dealt_for_fitting(rows, rows_per_task=500) is rows
    # One partition with all rows among many empty ones.
    uneven = spark.range(0, 1000, 1, 20).where("id < 50").union(spark.range(0, 1000, 1, 1))
    assert ml.dealt_for_fitting(uneven, rows_per_task=500).rdd.getNumPartitions() == 3
