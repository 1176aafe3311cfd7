"""Hot keys: one product code and one category holding a third of all rows."""

from __future__ import annotations

import datetime as dt
import random
from shelfscope.operators.cleaning import clean_listings
from shelfscope.operators.quality import validate_listings
from shelfscope.operators.reports import demand_by_category
from shelfscope.sources.listings import LISTINGS_SCHEMA

N = 30000


def _listings(spark):
    # Made-up listings: every third row is a copy of product HOT in category Big.
    rnd = random.Random(3)
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        asin = "HOT" if hot else f"P{i % 9000}"
        cat = "Big" if hot else f"C{i % 50}"
        rows.append((i, asin, f"t{i}", "i", "u", 1.0 + rnd.random() * 4, i % 7, 10.0 + i % 90, 0.0, cat, i % 11 == 0, 50))
    return spark.createDataFrame(rows, LISTINGS_SCHEMA).repartition(6)


def test_dedup_with_a_hot_code(spark):
    raw = _listings(spark)
    products = clean_listings(raw).products
    got = {r["asin"]: r for r in products.collect()}
    assert len(got) == raw.select("asin").distinct().count()
    assert got["HOT"]["title"] == "t0"  # earliest copy wins
    demand = {r[0]: r[1] for r in demand_by_category(products).collect()}
    assert demand["Big"] == 50
    plan = products.sparkSession._jvm.PythonSQLUtils.explainString(products._jdf.queryExecution(), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_repeated_codes_with_a_hot_code(spark):
    raw = _listings(spark)
    repeated = {r["row_id"] for r in validate_listings(raw).where("rule = 'duplicate_asin'").collect()}
    seen, expected = set(), set()
    for r in sorted(raw.select("row_id", "asin").collect()):
        (expected if r["asin"] in seen else seen).add(r["row_id"] if r["asin"] in seen else r["asin"])
    assert repeated == expected and len(expected) > N // 3
