"""Forecasts one month ahead."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfscope.operators import forecasting


def test_probabilities_after_observed_metrics(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count("*").alias("n")).collect()
    assert counted.get == {"n": 3}
    examples = spark.range(80).selectExpr(
        "CAST(id AS STRING) AS asin", "id AS last_units", "CAST(id AS DOUBLE) AS usual_units", "id AS reviews", "1.0D AS price",
        "4.0D AS stars", "0 AS was_bestseller", "CAST(id % 40 > 20 AS DOUBLE) AS label", "id >= 40 AS is_test",
    )
    found = forecasting.bestseller_probabilities(forecasting.fit_bestsellers(examples), examples).collect()
    assert len(found) == 40 and all(0 <= r.probability <= 1 for r in found)
