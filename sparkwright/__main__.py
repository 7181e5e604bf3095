"""Run one job over a folder of Parquet tables and show or store its result.

    python -m sparkwright listings.listing_price_variance_job /data/tables
    python -m sparkwright artists.top_artists_of_top_tags /data/tables --out /data/results/top_artists

The job is ``<module>.<function>`` from ``sparkwright.plans`` (or ``running.<function>`` from
``sparkwright.streaming``); every job takes the session and the tables folder. ``--out`` writes the
result as Parquet to a path that must not exist yet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function or function.startswith("_"):
        raise SystemExit(f"expected <module>.<job>, got {name!r}")
    package = "sparkwright.streaming" if module == "running" else "sparkwright.plans"
    job = getattr(importlib.import_module(f"{package}.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in {package}.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sparkwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, e.g. listings.listing_price_variance_job")
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet (a new path) instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"sparkwright {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
