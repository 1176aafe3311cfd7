"""Top-k helpers: a global sort limited to k rows, then ranks 1..k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """The first k rows in ``order`` with a ``rank`` column 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition
    keeps its own k best rows and only those reach the final merge, so no full
    sort and no large shuffle happen. The numbering window then sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)
