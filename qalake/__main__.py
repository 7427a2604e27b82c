"""Command line: run a lakehouse variant, or one job, over an export folder.

    python -m qalake run full <export>
    python -m qalake job plans.gold.post_counts_by_user_job <export> --out <folder>

On a cluster, pass this file to spark-submit with the package on the Python path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m qalake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="land, curate and refresh metrics for one variant")
    run.add_argument("variant", choices=["full", "light"])
    run.add_argument("export", help="folder holding <table>.parquet for each raw table")
    job = sub.add_parser("job", help="run one job function of (spark, export folder)")
    job.add_argument("function", help="dotted path inside qalake, e.g. plans.gold.top_tags_job")
    job.add_argument("export")
    for p in (run, job):
        p.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("qalake").getOrCreate()
    if args.command == "run":
        from qalake.plans.layers import run_lakehouse
        result = run_lakehouse(spark, args.export, args.variant)
    else:
        module, name = args.function.rsplit(".", 1)
        result = getattr(importlib.import_module(f"qalake.{module}"), name)(spark, args.export)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(100, truncate=False)


if __name__ == "__main__":
    main()
