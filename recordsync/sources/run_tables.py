"""Dated run tables, each run replaced as a whole.

A run is a ``run_date`` and a ``batch_id``.  Every attempt at a run writes to a
folder of its own, and a commit then names that folder.  Readers take the
newest committed attempt of each run: a rerun replaces its run completely, also
by an empty result, while one that fails leaves the earlier rows in place.
Nothing is deleted; replaced attempts stay until the storage is cleared.

A table that does not exist reads as an empty frame of the declared schema,
and every other error propagates.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RUN_COLUMNS = "run_date DATE, batch_id STRING"
COMMIT_SCHEMA = f"{RUN_COLUMNS}, attempt STRING, committed_at TIMESTAMP"


def new_attempt() -> str:
    return uuid.uuid4().hex


def commit_runs(runs: DataFrame, path: str, attempt: str) -> None:
    """Make ``attempt`` the current one of the runs ``run_date, batch_id``, in one append."""
    now = dt.datetime.now(dt.timezone.utc)
    (runs.select("run_date", "batch_id", F.lit(attempt).alias("attempt"), F.lit(now).alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(f"{path}/_commits"))


def current_runs(spark: SparkSession, path: str) -> DataFrame:
    """``run_date, batch_id, attempt``: the newest committed attempt of each run."""
    log = read_table_or_empty(spark, f"{path}/_commits", COMMIT_SCHEMA)
    return log.groupBy("run_date", "batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))


def write_runs(df: DataFrame, path: str, runs: DataFrame) -> None:
    """Replace ``runs`` (``run_date, batch_id``) of a run table with the rows of ``df``, which holds both columns.

    A run without rows becomes empty.
    """
    attempt = new_attempt()
    df.write.mode("errorifexists").partitionBy("run_date", "batch_id").parquet(f"{path}/attempt={attempt}")
    commit_runs(runs, path, attempt)


def write_run_table(df: DataFrame, path: str, run_date, batch_id: str) -> None:
    """Replace one run of a run table with ``df``."""
    run = [F.lit(run_date).cast("date").alias("run_date"), F.lit(str(batch_id)).alias("batch_id")]
    write_runs(df.select("*", *run), path, df.sparkSession.range(1).select(*run))


def write_counted(df: DataFrame, path: str, **counts: Column) -> tuple[DataFrame, dict]:
    """Write a new table and read it back; ``counts`` are aggregates that come with the write, without another scan."""
    seen = Observation()
    watched = df.observe(seen, *[value.alias(name) for name, value in counts.items()]) if counts else df
    watched.write.mode("errorifexists").parquet(path)
    found = seen.get if counts else {}
    return df.sparkSession.read.schema(df.schema).parquet(path), {name: found.get(name) or 0 for name in counts}


def _is_missing_path(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", lambda: None)() or getattr(err, "getErrorClass", lambda: None)()
    return cls == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with its declared schema; only a missing path reads as empty.

    The declared schema (partition columns included) means a table whose run
    wrote no rows reads as empty instead of failing schema inference.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_run_table(spark: SparkSession, path: str, schema: str, run_date=None,
                   batch_id: str | None = None, commits: str | None = None) -> DataFrame:
    """The current rows of all runs, or of one date or batch, pruned by partition.

    Tables that are committed together name the folder that holds their commits.
    """
    df = read_table_or_empty(spark, path, f"{schema}, {RUN_COLUMNS}, attempt STRING")
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date).cast("date"))
    if batch_id is not None:
        df = df.where(F.col("batch_id") == F.lit(str(batch_id)))
    current = df.join(current_runs(spark, commits or path), ["run_date", "batch_id", "attempt"], "left_semi")
    return current.select(*[c for c in df.columns if c != "attempt"])


def latest_run(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the newest committed ``run_date`` of a run table.

    The commits name it, so no list of files is needed; it then becomes a
    literal partition filter that prunes older runs before any file is opened.
    """
    newest = current_runs(spark, path).agg(F.max("run_date").alias("run_date")).first()["run_date"]
    df = read_run_table(spark, path, schema, run_date=newest)
    return df if newest is not None else df.where(F.lit(False))
