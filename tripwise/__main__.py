"""Run one job from the command line.

    spark-submit --py-files tripwise.zip tripwise/__main__.py rides_by_borough s3a://bucket/tables \
        --output s3a://bucket/reports/rides_by_borough

Without --output the result is printed. ``--list`` shows the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from tripwise.plans import landing, model, profiles, reports, stores, streams


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, data_dir)."""
    found = {}
    for module in (landing, profiles, reports, model, stores, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripwise", description="Run a tripwise job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding fhv_trips, fhv_trips_legacy and borough_zones")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"tripwise-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
