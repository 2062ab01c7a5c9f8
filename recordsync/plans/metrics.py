"""Reconciliation metrics and report tables.

Metrics are a long table ``(scope, metric, dimension, value)``; ``(n/a)`` is
the dimension of metrics without a breakdown.  Reports are the data half of
the run dashboards: plain tables that a renderer can format.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.functions.text import strip, to_number
from recordsync.sources.tables import RUN_SUMMARY_COUNTERS

NA = "(n/a)"
METRIC_SCHEMA = "scope string, metric string, dimension string, value double"


def metric_rows(df: DataFrame, scope: str, metric: str, value_col: str = "value",
                dimension_col: str | None = None) -> DataFrame:
    """Shape an aggregate into metric rows."""
    dim = F.col(dimension_col).cast("string") if dimension_col else F.lit(NA)
    return df.select(F.lit(scope).alias("scope"), F.lit(metric).alias("metric"), dim.alias("dimension"),
                     F.col(value_col).cast("double").alias("value"))


def count_metric(df: DataFrame, scope: str, metric: str, by: str | None = None) -> DataFrame:
    if by is None:
        agg = df.agg(F.count(F.lit(1)).alias("value"))
        return metric_rows(agg, scope, metric)
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("value"))
    return metric_rows(agg, scope, metric, dimension_col=by)


def metrics_grid(spark: SparkSession, expected) -> DataFrame:
    """The expected ``(scope, metric, dimension, is_rate)`` keys of a run."""
    return spark.createDataFrame(list(expected), "scope string, metric string, dimension string, is_rate boolean")


def pivot_metrics(metrics: DataFrame, grid: DataFrame) -> DataFrame:
    """One value per expected key: absent counts become 0, absent rates stay null."""
    m = metrics.groupBy("scope", "metric", "dimension").agg(F.first("value", ignorenulls=True).alias("value"))
    out = grid.join(m, ["scope", "metric", "dimension"], "left")
    value = F.when(F.col("is_rate"), F.col("value")).otherwise(F.coalesce(F.col("value"), F.lit(0.0)))
    return out.select("scope", "metric", "dimension", value.alias("value"))


def parse_run_day(c) -> F.Column:
    """A run date written as ``yyyy-MM-dd`` or ``yyyyMMdd``; junk gives null."""
    s = strip(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(F.try_to_date(s, "yyyy-MM-dd"), F.when(s.rlike(r"^[0-9]{8}$"),
                                                              F.try_to_date(s, "yyyyMMdd")))


def run_summary_filter(summaries: DataFrame, scope: str, day: dt.date) -> DataFrame:
    """Run-summary rows of one scope (trimmed, case-insensitive) and day."""
    return summaries.withColumn("run_day", parse_run_day("run_date")).where(
        (F.lower(strip("scope")) == scope.strip().lower()) & (F.col("run_day") == F.lit(day)))


def match_summary_totals(rows: DataFrame, with_row_count: bool = False) -> DataFrame:
    """Counter totals (unreadable counts as 0), overall match rate and first threshold."""
    sums = [F.coalesce(F.sum(F.coalesce(to_number(c), F.lit(0.0))), F.lit(0.0)).cast("long").alias(c)
            for c in RUN_SUMMARY_COUNTERS]
    thr = F.min_by(F.col("threshold_used"), F.when(F.col("threshold_used").isNotNull(), F.col("seq")))
    extra = [F.count(F.lit(1)).alias("n_rows")] if with_row_count else []
    agg = rows.agg(*sums, thr.alias("threshold_used"), *extra)
    rate = F.try_divide(F.col("matched").cast("double"), F.nullif(F.col("total_source"), F.lit(0)))
    return agg.select(*RUN_SUMMARY_COUNTERS, rate.alias("match_rate"), "threshold_used",
                      *(["n_rows"] if with_row_count else []))
