"""Metric and report jobs: run metrics, matching-run counters and dashboard tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.config import CUSTOM, DEFAULT_TENANT, GRANTS, SCHOLARLY, Tenant
from recordsync.functions.text import blank, strip
from recordsync.jobs.changes import compacted, new_run_dir
from recordsync.jobs.enrichment import grant_participant_rows
from recordsync.jobs.grants import grant_rows
from recordsync.operators import changes as ch
from recordsync.plans import exports as ex
from recordsync.plans import metrics as mt
from recordsync.plans.enrich import storage_ready
from recordsync.sources.run_tables import write_counted
from recordsync.sources.tables import Catalogue

REPORT_DAY = dt.date(2026, 7, 6)
CHANGE_TYPES = ("CREATE", "UPDATE", "DELETE")


def run_summary_filter(spark: SparkSession, tables_dir: str, scope: str = GRANTS,
                       day: dt.date = REPORT_DAY) -> DataFrame:
    """External matching-run rows of one scope and day."""
    rs = Catalogue(spark, tables_dir).run_summaries
    return mt.run_summary_filter(rs, scope, day).select("seq", "run_day", "type", "total_source", "matched",
                                                        "no_facultyid_skipped")


def match_summary_totals(spark: SparkSession, tables_dir: str, scope: str = SCHOLARLY,
                         day: dt.date = REPORT_DAY) -> DataFrame:
    """Counter totals and overall match rate of one scope and day's matching runs."""
    rs = Catalogue(spark, tables_dir).run_summaries
    return mt.match_summary_totals(mt.run_summary_filter(rs, scope, day))


def measured_run(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(metrics, grants, delivered)`` of a run: its delivery metrics, enriched grants and export rows' keys.

    The tables of the run are written once and counted while they are written.
    """
    run_dir = new_run_dir(cat.spark, "delivery_metrics")
    cat = compacted(cat, run_dir)
    rows = F.count(F.lit(1))
    internal = F.col("internal") == 1
    grants, enriched = write_counted(storage_ready(grant_rows(cat, tenant)), os.path.join(run_dir, "grants"), n=rows)
    people, matched = write_counted(grant_participant_rows(cat, tenant), os.path.join(run_dir, "participants"), n=rows,
                                    internal=F.count_if(internal), resolved=F.count_if(internal & ~blank("faculty_id")))
    delivered, routed = write_counted(ex.grant_export(grants, people, tenant).select("uuid_output", "changetype"), os.path.join(run_dir, "delivered"),
                                      new=F.count_if(F.col("changetype") == "CREATE"), updates=F.count_if(F.col("changetype") == "UPDATE"))
    _, exported = write_counted(ex.grant_collaborators(people, delivered, grants), os.path.join(run_dir, "collaborators"), n=rows)
    uuids = delivered.select(F.col("uuid_output").alias("uuid"), F.lit(1).alias("delivered")).distinct()
    distinct, dropped = grants.select("uuid").distinct().join(uuids, "uuid", "left").agg(F.count("delivered"), F.count_if(F.col("delivered").isNull())).first()
    # At most a row for each scope and change type that its allow-list names, and for its deletes.
    counts = cat.change_log.where(ch.is_delete() | ch.allow_list_condition(tenant.allow_lists) & (F.col("scope") == GRANTS)).groupBy("scope", "changeType").agg(rows)
    changes = {(scope, kind): n for scope, kind, n in counts.collect()}
    allowed = tenant.allow_lists.get(GRANTS)

    found = [(GRANTS, "received", kind, n) for (scope, kind), n in changes.items() if scope == GRANTS and (allowed is None or kind in allowed)]
    found += [(GRANTS, "delivered", route, n) for route, n in routed.items() if n]
    found += [(GRANTS, metric, mt.NA, n) for metric, n in (
        ("enriched", enriched["n"]), ("distinct_delivered", distinct), ("silently_dropped", dropped),
        ("deletes_delivered", changes.get((GRANTS, "DELETE"), 0)), ("collaborators_exported", exported["n"]))]
    if matched["n"]:
        found.append((GRANTS, "faculty_match_rate", mt.NA, matched["resolved"] / matched["internal"] if matched["internal"] else None))
    for scope in (SCHOLARLY, CUSTOM):
        found += [(scope, metric, mt.NA, changes.get((scope, "DELETE"), 0)) for metric in ("deletes_received", "deletes_delivered")]
    metrics = cat.spark.createDataFrame([(*key, None if n is None else float(n)) for *key, n in found], mt.METRIC_SCHEMA)
    return metrics, grants, delivered


def delivery_metrics(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Long table of the run's per-scope delivery metrics."""
    return measured_run(Catalogue(spark, tables_dir), tenant)[0].orderBy("scope", "metric", "dimension")


def expected_metric_keys():
    keys = [(GRANTS, "received", t, False) for t in CHANGE_TYPES]
    keys += [(GRANTS, m, mt.NA, False) for m in ("enriched", "distinct_delivered", "silently_dropped",
                                                 "deletes_delivered", "collaborators_exported")]
    keys += [(GRANTS, "faculty_match_rate", mt.NA, True)]
    keys += [(GRANTS, "delivered", r, False) for r in ("new", "updates")]
    for scope in (SCHOLARLY, CUSTOM):
        keys += [(scope, "deletes_received", mt.NA, False), (scope, "deletes_delivered", mt.NA, False)]
    return keys


def metrics_pivot(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """One value per expected scope, metric and dimension: absent counts 0, absent rates null."""
    m = measured_run(Catalogue(spark, tables_dir), tenant)[0]
    return mt.pivot_metrics(m, mt.metrics_grid(spark, expected_metric_keys())).orderBy("scope", "metric", "dimension")


REPORT_SCHEMA = ("section string, item string, change_type string, count bigint, pct bigint, "
                 "rate double, title string")


def _report_row(df: DataFrame, section: str, item=None, change_type=None, count=None, pct=None,
                rate=None, title=None) -> DataFrame:
    def c(v, t):
        if v is None:
            return F.lit(None).cast(t)
        return F.col(v).cast(t) if isinstance(v, str) else v.cast(t)
    return df.select(F.lit(section).alias("section"), c(item, "string").alias("item"),
                     c(change_type, "string").alias("change_type"), c(count, "bigint").alias("count"),
                     c(pct, "bigint").alias("pct"), c(rate, "double").alias("rate"),
                     c(title, "string").alias("title"))


def grants_report_table(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Grants run report as rows: received by type with percent of max, totals, warnings, dropped titles."""
    cat = Catalogue(spark, tables_dir)
    metrics, grants, delivered = measured_run(cat, tenant)
    metrics = mt.pivot_metrics(metrics, mt.metrics_grid(spark, expected_metric_keys()))
    metrics = metrics.where(F.col("scope") == GRANTS)
    received = metrics.where(F.col("metric") == "received").withColumn("count", F.col("value").cast("long"))
    received = ch.percent_of_max(received)
    total = received.agg(F.sum("count").alias("count"))
    delivered = delivered.select(F.col("uuid_output").alias("uuid")).distinct()
    dropped = grants.join(delivered, "uuid", "left_anti").groupBy("uuid").agg(
        F.min_by(F.struct("changeType", "title"), F.coalesce("award_uuid", F.lit(""))).alias("r"))
    title = F.col("r.title")
    real_title = F.when(~F.lower(strip(title)).isin("", "none", "nan") & title.isNotNull(), title)
    status = dropped.agg(F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") > 0, "Completed with warnings").otherwise("Completed").alias("item"),
        F.col("n").alias("count"))
    singles = metrics.where(F.col("metric").isin("enriched", "distinct_delivered", "faculty_match_rate"))
    parts = [
        _report_row(total, "received_total", item=F.lit("all"), count="count"),
        _report_row(received, "received", item="dimension", change_type="dimension", count="count", pct="pct"),
        _report_row(singles.where(F.col("metric") != "faculty_match_rate"), "summary", item="metric",
                    count="value"),
        _report_row(singles.where(F.col("metric") == "faculty_match_rate"), "summary", item="metric",
                    rate="value"),
        _report_row(status, "status", item="item", count="count"),
        _report_row(dropped, "undelivered", item="uuid", change_type=F.col("r.changeType"), title=real_title),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deletions_report_table(spark: SparkSession, tables_dir: str, scope: str = SCHOLARLY,
                           day: dt.date = REPORT_DAY) -> DataFrame:
    """Deletions run report as rows: matching totals, deletions per scope with percent of max, warning."""
    cat = Catalogue(spark, tables_dir)
    filtered = mt.run_summary_filter(cat.run_summaries, scope, day)
    totals = mt.match_summary_totals(filtered, with_row_count=True)
    deletes = ch.tombstones(ch.last_events(ch.with_scope(cat.change_log)))
    per_scope = deletes.where(F.col("scope").isin(SCHOLARLY, CUSTOM)).groupBy("scope").agg(
        F.count(F.lit(1)).alias("count"))
    per_scope = ch.percent_of_max(per_scope)
    available = F.col("n_rows") > 0
    warn = (~available) | (F.col("no_facultyid_skipped") > 0)
    parts = [
        _report_row(totals, "totals", item=F.lit("evaluated"), count=F.when(available, F.col("total_source"))),
        _report_row(totals, "totals", item=F.lit("matched"), count=F.when(available, F.col("matched")),
                    rate=F.col("match_rate")),
        _report_row(totals, "totals", item=F.lit("exported"), count=F.when(available, F.col("exported_step3"))),
        _report_row(per_scope.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count")), "totals",
                    item=F.lit("deleted"), count="count"),
        _report_row(per_scope, "deletions", item="scope", count="count", pct="pct"),
        _report_row(totals, "status", item=F.when(warn, "Completed with warnings").otherwise("Completed")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    place = F.when(F.col("section") == "totals", 0).when(F.col("section") == "deletions", 1).otherwise(2)
    return out.orderBy(place, F.when(F.col("section") == "deletions", F.col("count")).desc_nulls_last(), "item")  # a few rows


__all__ = ["run_summary_filter", "match_summary_totals", "delivery_metrics", "metrics_pivot",
           "grants_report_table", "deletions_report_table"]
