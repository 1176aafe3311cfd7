"""Streaming load and demand jobs resume from their checkpoints without loss or repeats."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from shelfscope.operators.demand import demand_from_lines
from shelfscope.plans.inputs import export_lines
from shelfscope.sources import snapshots
from shelfscope.sources.export_lines import load_export_lines
from shelfscope.streaming.export_streams import start_demand_totals, start_lenient_load
from shelfscope.workspace import table_path


def test_streams_survive_a_restart(spark, small_dir):
    lines = export_lines(spark, small_dir)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    base = table_path(spark, "test_streams", uuid.uuid4().hex[:8])
    landing = f"{base}/landing"
    for wave in (names[: len(names) // 2], names[len(names) // 2 :]):
        lines.where(F.col("file_name").isin(wave)).repartition(len(wave), "file_name").write.mode("append").parquet(landing)
        start_lenient_load(spark, landing, f"{base}/table", f"{base}/ck1", available_now=True).awaitTermination()
        start_demand_totals(spark, landing, f"{base}/totals", f"{base}/ck2", available_now=True).awaitTermination()
    # a third start with nothing new must not add anything
    start_lenient_load(spark, landing, f"{base}/table", f"{base}/ck1", available_now=True).awaitTermination()
    table = spark.read.parquet(f"{base}/table")
    want = load_export_lines(lines)
    assert table.count() == want.count()
    assert table.exceptAll(want.select(*table.columns)).count() == 0
    totals = snapshots.read_current(spark, f"{base}/totals").drop("version")
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, demand_from_lines(lines).collect()))


def test_small_files_share_a_batch(spark, tmp_path):
    lines = spark.range(0, 40, 1, 4).selectExpr("CONCAT('f', id) AS file_name", "0L AS line_no", "'a,b,1,1,1,1,toys,True,5' AS line")
    lines.write.parquet(f"{tmp_path}/landing")
    for size, batches in ((1 << 20, 1), (1, 4)):
        out = f"{tmp_path}/{size}"
        start_demand_totals(spark, f"{tmp_path}/landing", out, f"{out}-ck", size, available_now=True).awaitTermination()
        assert snapshots.current_version(spark, out) == batches - 1
        assert [tuple(r) for r in snapshots.read_current(spark, out).collect()] == [("toys", 200)]
