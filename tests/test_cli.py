"""The command-line runner lists jobs, runs one, and never overwrites an output."""

from __future__ import annotations

import uuid

import pytest

from shelfscope.__main__ import jobs, main
from shelfscope.workspace import table_path


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "demand_by_category" in listed and "publish_catalog" not in listed
    assert set(listed) == set(jobs())


def test_runs_a_job_and_refuses_to_overwrite(spark, small_dir):
    out = table_path(spark, "cli_test", uuid.uuid4().hex[:8])
    main(["price_distribution", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == 7
    with pytest.raises(Exception):
        main(["price_distribution", small_dir, "--output", out])
