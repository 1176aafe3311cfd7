"""Distributed exact statistics and metrics against brute force on made-up data."""

from __future__ import annotations

import math
import random

import pytest

from shelfscope.operators.ml import accuracy_f1, binned_auc, exact_auc, exact_lower_quantiles


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1.0]
    neg = [s for s, y in pairs if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("distinct", [3, 50, 5000])
def test_exact_auc(spark, distinct):
    rnd = random.Random(distinct)
    pairs = [(float(rnd.randrange(distinct)), float(rnd.random() < 0.3)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "score double, label double").repartition(5)
    assert exact_auc(df, "score", buckets=16) == pytest.approx(brute_auc(pairs), rel=1e-12)
    assert binned_auc(df, "score") == pytest.approx(brute_auc(pairs), rel=0.01)


def test_auc_needs_both_classes(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "score double, label double")
    assert exact_auc(df, "score") is None


@pytest.mark.parametrize("settled", [100_000, 20])
def test_exact_lower_median(spark, settled):
    rnd = random.Random(7)
    data = {
        "a": [1.0, 2.0, 3.0, 10.0],
        "b": [rnd.choice([0.0, 0.0, 0.0, 50.0, 100.0, 1000.0]) for _ in range(999)],
        "c": [rnd.gauss(0, 1e6) for _ in range(2001)],
    }
    n = max(len(v) for v in data.values())
    rows = [(*(data[k][i] if i < len(data[k]) else None for k in "abc"), None) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(3)
    got = exact_lower_quantiles(df, ["a", "b", "c", "d"], 0.5, sketch_size=64, settled=settled)
    for k, vals in data.items():
        s = sorted(vals)
        assert got[k] == s[math.ceil(len(s) / 2) - 1]
    assert got["d"] is None
    q = exact_lower_quantiles(df, ["c"], 0.25, sketch_size=64, settled=settled)["c"]
    assert q == sorted(data["c"])[math.ceil(0.25 * 2001) - 1]


def test_accuracy_and_weighted_f1(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(0.0, 1.0)] * 1 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "label double, predicted double")
    acc, f1 = accuracy_f1(df)
    assert acc == pytest.approx(0.7)
    f_pos = 2 * 0.75 * 0.6 / (0.75 + 0.6)
    f_neg = 2 * (4 / 6) * 0.8 / (4 / 6 + 0.8)
    assert f1 == pytest.approx((f_pos * 5 + f_neg * 5) / 10)


def test_random_split_option(spark):
    from shelfscope.operators.ml import with_split

    df = spark.range(20000).selectExpr("CAST(id AS STRING) AS asin")
    counts = {r[0]: r[1] for r in with_split(df, method="random").groupBy("split").count().collect()}
    assert abs(counts["train"] / 20000 - 0.8) < 0.02
    hashed = {r[0]: r[1] for r in with_split(df).groupBy("split").count().collect()}
    assert abs(hashed["train"] / 20000 - 0.8) < 0.02
