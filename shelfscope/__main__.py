"""Run one job from the command line.

    python -m shelfscope --list
    python -m shelfscope demand_by_category /data/catalog --show 20
    spark-submit --py-files shelfscope.zip shelfscope/__main__.py \\
        demand_by_category hdfs:///data/catalog --output hdfs:///reports/demand

Without ``--output`` the first rows are shown; with it the full result is
written as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfscope.plans import catalog_jobs, export_jobs, feed_jobs, file_jobs, market_jobs, model_jobs, refresh

MODULES = [catalog_jobs, export_jobs, feed_jobs, file_jobs, market_jobs, model_jobs, refresh]
HELPERS = {"current_catalog", "labelled", "merged_catalog"}


def jobs() -> dict:
    """Every public function that turns a session and a folder into a DataFrame, by name."""
    out = {}
    for m in MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if not inspect.isfunction(fn) or name.startswith("_") or name in HELPERS or fn.__module__ != m.__name__:
                continue
            signature = inspect.signature(fn)
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if needed in (["spark", "data_dir"], ["spark", "files_dir"]) and signature.return_annotation == "DataFrame":
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="shelfscope", description="Run a product-catalog job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet (the path must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = SparkSession.builder.appName(f"shelfscope-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
