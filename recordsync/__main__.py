"""Run one job and write its result: ``python -m recordsync JOB TABLES_DIR OUTPUT_DIR``.

Submit it with ``spark-submit`` (or run it with a local Spark): the session
comes from the submitting environment (the web UI stays off unless that
environment turns it on).  ``--set name=value`` passes a job
option; values are read with the type of the option's default (dates as
``yyyy-MM-dd``, timestamps in ISO form with a zone, booleans and numbers as
written; anything else stays text).  The result is written as Parquet to
OUTPUT_DIR, which must not exist yet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

import recordsync.jobs as jobs


def typed(value: str, default):
    """``value`` converted to the type of ``default``."""
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, dt.datetime):
        return dt.datetime.fromisoformat(value)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(value)
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    return value


def job_options(fn, settings: list[str]) -> dict:
    params = inspect.signature(fn).parameters
    out = {}
    for item in settings:
        name, _, value = item.partition("=")
        if name not in params:
            raise SystemExit(f"{fn.__name__} has no option {name!r}")
        default = params[name].default
        out[name] = typed(value, None if default is inspect.Parameter.empty else default)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordsync", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. export_journal_articles")
    parser.add_argument("tables_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("output_dir", help="new folder for the job's result")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job option")
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown job {args.job!r}")
    builder = SparkSession.builder.appName(f"recordsync {args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = fn(spark, args.tables_dir, **job_options(fn, args.set))
    result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
