"""The cleaner and the reports on a small hand-made listing table with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.numbers import lenient_double, lenient_flag
from shelfscope.functions.text import collapse_whitespace
from shelfscope.operators import reports
from shelfscope.operators.cleaning import clean_listings
from shelfscope.sources.listings import LISTINGS_SCHEMA

# Made-up listings: a copy of E01 with a higher row_id, zero and missing list
# prices, a missing rating, a missing price and a missing category.
EDGE = [
    (0, "E01", '  Drill 3" bit, 0.5" shank ', "i", "u", 4.5, 100, 100.0, 125.0, " Power   Tools ", True, 50),
    (1, "E02", "Red red MUG", "i", "u", 4.0, 10, 10.0, 0.0, "Kitchen", False, 100),
    (2, "E01", "Later duplicate", "i", "u", 1.0, 1, 1.0, 1.0, "Kitchen", False, 999),
    (3, "E03", "Free sample", "i", "u", 0.0, 0, 0.0, 0.0, "Kitchen", False, 0),
    (4, "E04", None, "i", "u", None, 20, 500.0, 400.0, "Power Tools", True, 200),
    (5, "E05", "No price", "i", "u", 5.0, 2, None, 30.0, "Kitchen", False, 0),
    (6, "E06", "Mug", "i", "u", 3.5, 4, 20.0, None, None, False, 10),
]


@pytest.fixture(scope="module")
def products(spark):
    raw = spark.createDataFrame(EDGE, LISTINGS_SCHEMA)
    return clean_listings(raw).products.cache()


def test_clean_rows(products):
    got = {r["asin"]: r for r in products.collect()}
    assert len(got) == 6
    e01 = got["E01"]
    assert e01["title"] == 'Drill 3" bit, 0.5" shank'
    assert (e01["stars"], e01["listPrice"], e01["categoryName"]) == (4.5, 125.0, "Power Tools")
    assert (e01["discount_percent"], e01["popularity_score"], e01["price_diff"]) == (20.0, 450.0, 25.0)
    assert (got["E02"]["listPrice"], got["E02"]["discount_percent"]) == (10.0, 0.0)
    assert got["E03"]["discount_percent"] is None and got["E03"]["price_diff"] == 0.0
    assert got["E04"]["stars"] == pytest.approx(3.0)  # mean before removing the copy
    assert got["E04"]["discount_percent"] == pytest.approx(-25.0)
    assert got["E05"]["discount_percent"] is None and got["E05"]["price_diff"] is None
    assert got["E06"]["categoryName"] is None and got["E06"]["listPrice"] == 20.0
    assert got["E04"]["isBestSeller"] == 1 and got["E06"]["isBestSeller"] == 0


def test_reports(products):
    a1 = [(r[0], round(r[1], 6)) for r in reports.avg_rating_by_category(products).collect()]
    assert a1 == [("Power Tools", 3.75), (None, 3.5), ("Kitchen", 3.0)]
    a2 = {r[0]: r[1] for r in reports.price_distribution(products).collect()}
    assert a2 == {"<$10": 1, "$10-25": 2, "$100-250": 1, "$500+": 2}
    assert [tuple(r) for r in reports.bestsellers_by_category(products).collect()] == [("Power Tools", 2)]
    a4 = [tuple(r) for r in reports.demand_by_category(products).collect()]
    assert a4 == [("Power Tools", 250), ("Kitchen", 100), (None, 10)]
    a5 = {r[0]: (round(r[1], 6), r[2], r[3]) for r in reports.popularity_vs_price_diff(products).collect()}
    assert a5 == {"Power Tools": (255.0, -37.5, 2), "Kitchen": (16.666667, 0.0, 3), None: (14.0, 0.0, 1)}


def test_lenient_casts(spark):
    # Made-up dirty numeric texts.
    texts = ["inf", "-inf", "Infinity", "-infinity", "NaN", "null", "None", "", "abc", "+inf", "1e999",
             " 4.5 ", "1e2", "1.5d", "0x10", None]
    want = [None] * 11 + [4.5, 100.0, None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_double(F.col("t"))).collect()]
    assert got == want
    flags = ["0", "1", "2", "x", "True", "false", " 1.0 ", "nan", None]
    df = spark.createDataFrame([(t,) for t in flags], "t string")
    assert [r[0] for r in df.select(lenient_flag(F.col("t"))).collect()] == [
        False, True, True, None, True, False, True, None, None]


def test_collapse_unicode_whitespace(spark):
    df = spark.createDataFrame([("a\t b",), (" x 　 y\n",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(collapse_whitespace(F.col("c"))).collect()] == ["a b", "x y", "", None]
