"""Cross-validation of the bestseller forest."""

from __future__ import annotations

import random

import pytest

from shelfscope.operators import ml
from shelfscope.plans import model_jobs

COLUMNS = "asin string, stars double, reviews double, price double, boughtInLastMonth double, discount_percent double, label double"


def labelled_rows(n: int, label=lambda units: float(units > 700)) -> list[tuple]:
    """Made-up products, every third one twice."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        units = rng.randrange(1000)
        row = (f"p{i}", rng.choice([None, 4.0, 3.5]), float(rng.randrange(90)), rng.uniform(1, 90), float(units), 0.0, label(units))
        rows += [row] * (2 if i % 3 == 0 else 1)
    return rows


def tuple_of_numbers(row: tuple) -> tuple:
    return tuple(x for x in row if isinstance(x, float))


def test_job_keeps_the_chosen_forest(spark, odd_dir):
    rows = model_jobs.bestseller_tuning(spark, odd_dir).orderBy("max_depth").collect()
    assert [r.max_depth for r in rows] == [3, 6, 9]
    best = max(rows, key=lambda r: (r.cv_auc, -r.max_depth))
    assert [r.chosen for r in rows] == [r is best for r in rows]
    assert all(0.5 < r.cv_auc <= 1 for r in rows)
    assert [r.test_auc is None for r in rows] == [r is not best for r in rows]
    scores = model_jobs.bestseller_scores(spark, odd_dir, model_jobs.TUNED).where("split = 'test'")
    truth = model_jobs.labelled(spark, odd_dir).select("file_name", "line_no", "label")
    assert ml.exact_auc(scores.join(truth, ["file_name", "line_no"]), "probability") == pytest.approx(best.test_auc)
