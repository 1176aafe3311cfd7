"""Column functions against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F
from shelfscope.functions.segments import price_segment


def test_price_bands_at_their_edges(spark):
    prices = [-5.0, 0.0, 9.99, 10.0, 24.99, 25.0, 50.0, 99.99, 100.0, 250.0, 499.99, 500.0, 1e9, None]
    want = ["<$10", "<$10", "<$10", "$10-25", "$10-25", "$25-50", "$50-100", "$50-100", "$100-250",
            "$250-500", "$250-500", "$500+", "$500+", "$500+"]
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    assert [r[0] for r in df.select(price_segment(F.col("price"))).collect()] == want
    labelled = df.select(price_segment(F.col("price"), null_label="unknown")).collect()
    assert labelled[-1][0] == "unknown" and labelled[0][0] == "<$10"
