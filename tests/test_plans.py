"""Plan shape: no Python in the hot path, filters and columns pushed into the scans."""

from __future__ import annotations

import pytest

from shelfscope.sources.export_lines import read_lines


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lines_are_reshuffled_only_when_asked(spark, small_dir):
    path = f"{small_dir}/listing_lines.parquet"
    assert "Exchange" not in plan_text(read_lines(spark, path))
    spread = read_lines(spark, path, partitions=6)
    assert "RoundRobinPartitioning(6)" in plan_text(spread) and spread.count() == read_lines(spark, path).count()
