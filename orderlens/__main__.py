"""Command line: run the whole pipeline, one job, or one named result.

    spark-submit -m orderlens run-all RAW_DIR OUT_DIR
    spark-submit -m orderlens result NAME RAW_DIR OUT_PATH [--format parquet|csv]
    python -m orderlens list

``run-all`` runs the load, funnel, review and segmentation jobs in order and skips
stages a previous run completed. ``result`` computes one named result from the
raw folder and writes it.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _names() -> list[str]:
    from orderlens import entrypoints

    skip = {"Sources", "RawInputs", "DataFrame", "SparkSession", "cached_property"}
    return sorted(
        n for n, f in vars(entrypoints).items()
        if inspect.isfunction(f) and not n.startswith("_") and n not in skip
        and f.__module__ == entrypoints.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named results")
    run_all = sub.add_parser("run-all", help="run every stage, resuming a stopped run")
    run_all.add_argument("raw_dir")
    run_all.add_argument("out_dir")
    result = sub.add_parser("result", help="compute one named result and write it")
    result.add_argument("name")
    result.add_argument("raw_dir")
    result.add_argument("out_path")
    result.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_names()))
        return 0

    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName("orderlens")
    if not SparkConf().contains("spark.ui.enabled"):
        # A batch run needs no web page; spark-submit --conf can still turn it on.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.command == "run-all":
        from orderlens.plans import jobs
        from orderlens.sources.raw import RawInputs

        jobs.run_all_stages(spark, RawInputs(spark, args.raw_dir), args.out_dir).show()
        return 0
    from orderlens import entrypoints
    from orderlens.sources.warehouse_io import write_csv

    if args.name not in _names():
        parser.error(f"unknown result {args.name!r}; see `list`")
    df = getattr(entrypoints, args.name)(spark, args.raw_dir)
    if args.format == "csv":
        write_csv(df, args.out_path)
    else:
        df.write.mode("overwrite").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
