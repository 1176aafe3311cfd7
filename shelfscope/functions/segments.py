"""Fixed price bands of the catalog reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels with their exclusive upper bounds, lowest first; anything else
# (including a null price) is "$500+".
PRICE_BANDS = [
    ("<$10", 10),
    ("$10-25", 25),
    ("$25-50", 50),
    ("$50-100", 100),
    ("$100-250", 250),
    ("$250-500", 500),
]
TOP_BAND = "$500+"


def price_segment(price: Column, null_label: str | None = None) -> Column:
    """Label a price with its band. Exactly 10 is "$10-25"; a negative price is "<$10".

    A null price falls through to "$500+" unless ``null_label`` names a band for it.
    """
    expr = None
    if null_label is not None:
        expr = F.when(price.isNull(), F.lit(null_label))
    for label, bound in PRICE_BANDS:
        cond = price < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))
