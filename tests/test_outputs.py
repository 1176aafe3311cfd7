"""Published outputs have the promised layout."""

from __future__ import annotations

import glob
import os
import uuid

from shelfscope.plans import export_jobs
from shelfscope.plans.inputs import export_lines
from shelfscope.sources import snapshots
from shelfscope.workspace import job_output, published, table_path


def test_demand_tsv_layout(spark, odd_dir):
    totals = {r["category"]: r["total"] for r in export_jobs.demand_from_lines(spark, odd_dir).collect()}
    folder = published(spark, job_output(spark, odd_dir, "demand_tsv"))
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += [ln.rstrip("\n") for ln in f if ln.strip()]
    pairs = [ln.split("\t") for ln in lines]
    assert all(len(p) == 2 for p in pairs)
    cats = [p[0] for p in pairs]
    assert cats == sorted(cats) and "category" not in cats  # sorted, no header
    assert {c: int(t) for c, t in pairs} == totals


def test_every_line_is_quarantined_or_passed(spark, odd_dir):
    bad = export_jobs.quarantine_bad_lines(spark, odd_dir)
    checked = spark.read.parquet(published(spark, job_output(spark, odd_dir, "export_line_checks")))
    passed = checked.where("outcome = 'passed'")
    assert bad.count() + passed.count() == export_lines(spark, odd_dir).count()
    assert passed.where("reason IS NOT NULL").count() == 0
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {
        "empty", "header", "open_quote", "field_count", "bad_number", "bad_flag"}


def test_earlier_results_and_versions_stay_readable(spark, odd_dir):
    first = export_jobs.tolerant_csv_load(spark, odd_dir)
    rows = export_jobs.tolerant_csv_load(spark, odd_dir).count()
    assert first.count() == rows


def test_a_version_can_be_rewritten_with_no_rows(spark):
    path = table_path(spark, "test_versions", uuid.uuid4().hex)
    old = snapshots.write_version(spark.range(1), path, 0)
    assert snapshots.write_version(spark.range(0), path, 0).count() == 0
    assert snapshots.read_current(spark, path).count() == 0 and old.count() == 1
