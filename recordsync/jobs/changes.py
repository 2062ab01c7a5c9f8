"""Jobs over the change feed: discovery counts, compaction, ingest and deletes.

Each job takes a Spark session and the folder holding the landed tables and
returns a DataFrame.  Jobs whose purpose includes a write perform it and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid as uuidlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.config import GRANTS, SCHOLARLY, SCOPES
from recordsync.operators import changes as ch
from recordsync.sources import landed
from recordsync.session import output_path
from recordsync.sources.csv_files import write_deletes_csv
from recordsync.sources.run_tables import latest_run, write_counted, write_runs
from recordsync.sources.tables import Catalogue
from recordsync.functions.text import utc_date
from recordsync.streaming import ingest as ing

OUT_EVENT = ["scope", "uuid", "changeType", "familySystemName", "version", "seq"]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return output_path(spark, job, uuidlib.uuid4().hex)


def compacted(cat: Catalogue, run_dir: str) -> Catalogue:
    """The same catalogue with a change feed that holds only each record's last event, written once.

    Whatever a job derives from last events comes out the same, and the whole
    feed is read a single time.
    """
    changes, _ = write_counted(ch.last_events(ch.with_scope(cat.change_log)), os.path.join(run_dir, "changes"))
    return cat.replacing(change_log=changes)


def scope_filter(spark: SparkSession, tables_dir: str, scope: str = "ALL") -> DataFrame:
    """Change events of the selected scope's families, labelled with the scope."""
    ev = Catalogue(spark, tables_dir).change_log
    return ch.with_scope(ev, scope).select("seq", "scope", "uuid", "changeType",
                                           "familySystemName", "version")


def last_event_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last event (highest seq) per scope and record, every change type kept."""
    ev = Catalogue(spark, tables_dir).change_log
    return ch.last_events(ch.with_scope(ev)).select(*OUT_EVENT)


def change_type_filter(spark: SparkSession, tables_dir: str, allow_lists: dict | None = None) -> DataFrame:
    """Compacted last events that pass their scope's change-type allow-list."""
    ev = Catalogue(spark, tables_dir).change_log
    return ch.apply_allow_lists(ch.last_events(ch.with_scope(ev)), allow_lists).select(
        "scope", "uuid", "changeType", "seq")


def split_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each compacted change labelled as a delete or a record to enrich."""
    ev = Catalogue(spark, tables_dir).change_log
    return ch.split_deletes(ch.last_events(ch.with_scope(ev))).select(
        "scope", "uuid", "changeType", "is_delete")


def tombstones(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The run's deletes tables: records whose last change is a deletion, one folder per scope.

    One write, partitioned by scope and run, produces every scope's table.
    """
    ev = Catalogue(spark, tables_dir).change_log
    result = ch.tombstones(ch.last_events(ch.with_scope(ev)))
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    path = os.path.join(new_run_dir(spark, "tombstones"), "deletes")
    (result.withColumn("run_date", F.lit(run_date).cast("date")).withColumn("batch_id", F.lit("0"))
        .write.mode("errorifexists").partitionBy("scope", "run_date", "batch_id").parquet(path))
    return spark.read.parquet(path).select("uuid", "changeType", "version", "scope")


def export_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes delivery: one CSV per scope of records whose last change is a deletion."""
    ev = Catalogue(spark, tables_dir).change_log
    result = ch.tombstones(ch.last_events(ch.with_scope(ev))).select(
        "scope", "uuid", "changeType", "version")
    path = os.path.join(new_run_dir(spark, "export_deletes"), "deletes")
    write_deletes_csv(result, path)
    return result


def family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events per family, most frequent first."""
    return ch.family_counts(Catalogue(spark, tables_dir).change_log)


def family_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events per family and change type."""
    return ch.family_change_counts(Catalogue(spark, tables_dir).change_log)


def percent_of_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (family, change type) count as a percentage of the family's largest."""
    counts = Catalogue(spark, tables_dir).change_log.groupBy(
        "familySystemName", "changeType").agg(F.count(F.lit(1)).alias("count"))
    return ch.percent_of_max(counts, "familySystemName").select(
        "familySystemName", "changeType", "count", "pct")


def ingest_summary(spark: SparkSession, tables_dir: str, allow_lists: dict | None = None) -> DataFrame:
    """Per-scope ingest log: raw and unique events and allowed last-event types."""
    return ch.ingest_summary(Catalogue(spark, tables_dir).change_log, allow_lists)


def retention_clamped_scan(spark: SparkSession, tables_dir: str,
                           cutoff: dt.date = dt.date(2026, 6, 11),
                           as_of: dt.date = dt.date(2026, 7, 23),
                           retention_days: int = 29) -> DataFrame:
    """First-ingest start clamped to the feed's retention, with events kept and gap per scope."""
    return ch.retention_clamped_scan(Catalogue(spark, tables_dir).change_log,
                                     cutoff, as_of, retention_days)


def changed_records_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct records changed per day and family."""
    return ch.changed_records_per_day_approx(Catalogue(spark, tables_dir).change_log)


def latest_run_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed as daily run tables, then read only the newest run."""
    ev = Catalogue(spark, tables_dir).change_log
    path = os.path.join(new_run_dir(spark, "latest_run_scan"), "change_runs")
    runs = ev.select("seq", "uuid", "changeType", "familySystemName", utc_date("ts").alias("run_date"), F.lit("0").alias("batch_id"))
    write_runs(runs.hint("rebalance", "run_date"), path, runs.select("run_date", "batch_id").distinct())
    schema = "seq BIGINT, uuid STRING, changeType STRING, familySystemName STRING"
    return latest_run(spark, path, schema).select("run_date", "seq", "uuid", "changeType",
                                                   "familySystemName")


def ingest_changes(spark: SparkSession, tables_dir: str, run_date=None,
                   allow_lists: dict | None = None, state_dir: str | None = None,
                   since: dt.datetime | None = None) -> DataFrame:
    """Daily ingest: compact, allow-list and save each scope's run, then commit cursors.

    Returns the rows of this run.  Without ``state_dir`` the run starts from
    empty cursors in a fresh folder; a scope without a cursor reads the events
    from ``since`` on.
    """
    ev = Catalogue(spark, tables_dir).change_log
    state_dir = state_dir or new_run_dir(spark, "ingest_changes")
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    batch = ing.ingest_batch(spark, ev, state_dir, run_date, allow_lists, since=since)
    return ing.read_ingested(spark, state_dir, run_date, batch_ids=batch).select(*OUT_EVENT)


RESUME_SINCE = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)


def ingest_changes_resume(spark: SparkSession, tables_dir: str, run_date=None, allow_lists: dict | None = None,
                          since: dt.datetime = RESUME_SINCE) -> DataFrame:
    """Ingest only what each scope has not read yet, by the cursors of ``ingest_cursors``.

    A scope's cursor is that of its last commit.  Without one, or after a reset
    to null, the scope reads the events from ``since`` on.
    """
    cat = Catalogue(spark, tables_dir)
    last = cat.ingest_cursors.groupBy("scope").agg(F.max_by(F.struct("last_seq"), "commit_no").alias("c"))
    cursors = {r["scope"]: r["last_seq"] for r in last.where(F.col("scope").isin(list(SCOPES))).select("scope", "c.last_seq").collect()}
    state_dir = new_run_dir(spark, "ingest_changes_resume")
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    batch = ing.ingest_batch(spark, cat.change_log, state_dir, run_date, allow_lists, since=since, cursors=cursors)
    return ing.read_ingested(spark, state_dir, run_date, batch_ids=batch).select(*OUT_EVENT)


#: Up to when the first load's snapshot covers each scope.
SNAPSHOT_CUTOFFS = {SCHOLARLY: dt.date(2026, 7, 23), GRANTS: dt.date(2026, 6, 25)}


def first_ingest(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2026, 7, 31), cutoffs: dict | None = None,
                 retention_days: int = 29, state_dir: str | None = None) -> DataFrame:
    """Start a new tenant's ingest where its snapshot ends, or at the oldest date that the feed keeps.

    Returns the last event of every changed record, of any change type.  The
    table ``lost_days`` tells for each scope how many days between the snapshot
    and the start are lost.  Later runs with the same ``state_dir`` resume from
    the scopes' cursors, whatever the cutoffs.
    """
    cutoffs = cutoffs or SNAPSHOT_CUTOFFS
    state_dir = state_dir or new_run_dir(spark, "first_ingest")
    starts = {scope: ch.retention_start(cutoff, run_date, retention_days) for scope, cutoff in cutoffs.items()}
    scopes = spark.createDataFrame([(s, cutoffs[s], starts[s], (starts[s] - cutoffs[s]).days) for s in cutoffs],
                                   "scope string, cutoff date, start_date date, lost_days int")
    scopes.write.mode("append").parquet(os.path.join(state_dir, "lost_days"))
    since = {s: dt.datetime.combine(start, dt.time(0), dt.timezone.utc) for s, start in starts.items()}
    batch = ing.ingest_batch(spark, Catalogue(spark, tables_dir).change_log, state_dir, run_date, dict.fromkeys(cutoffs), tuple(cutoffs), since)
    rows = ing.read_ingested(spark, state_dir, run_date, tuple(cutoffs), batch)
    return rows.join(scopes.select("scope", "start_date"), "scope").select(
        "scope", "uuid", "start_date", "changeType", "familySystemName", "version", "seq")


def ingest_changes_streaming(spark: SparkSession, tables_dir: str, allow_lists: dict | None = None,
                             state_dir: str | None = None, files_per_trigger: int = 1000) -> DataFrame:
    """The ingest as restartable per-scope streams over landed feed files.

    Called again with the same ``state_dir``, it lands and reads only new events.
    """
    ev = Catalogue(spark, tables_dir).change_log
    state_dir = state_dir or new_run_dir(spark, "ingest_changes_streaming")
    landing = os.path.join(state_dir, "landing")
    ing.land_feed_files(ev, landing)
    ing.run_streams(spark, landing, state_dir, files_per_trigger=files_per_trigger)
    return ing.read_stream_result(spark, state_dir, allow_lists).select(*OUT_EVENT)


def ingest_change_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events of the landed feed pages, the last readable landing of each page.

    Writes the unreadable landings to ``quarantine``, the pages that have no
    readable landing to ``missing_pages``, and to ``cursor`` the last page
    before the first of those, up to which the feed is complete.
    """
    run_dir = new_run_dir(spark, "ingest_change_pages")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(os.path.join(run_dir, name))
        return spark.read.schema(df.schema).parquet(os.path.join(run_dir, name))

    landings = save(landed.parse_landings(Catalogue(spark, tables_dir).change_pages), "landings")
    save(landings.where(~F.col("readable")).select("landing_no", "page_no", "body"), "quarantine")
    found = landings.groupBy("page_no").agg(F.bool_or("readable").alias("found"))
    missing = save(found.where(~F.col("found")).select("page_no"), "missing_pages")
    gap = missing.agg(F.min("page_no").alias("gap")).first()["gap"]
    complete = landings if gap is None else landings.where(F.col("page_no") < F.lit(gap))
    save(complete.agg(F.max("page_no").alias("page_no")), "cursor")
    return landed.page_events(landings)


def records_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed keys (not deleted) whose record is missing from its family's table."""
    cat = Catalogue(spark, tables_dir)
    tables = {"ResearchOutput": cat.research_outputs, "Activity": cat.activities,
              "Project": cat.projects, "Award": cat.awards}
    ev = cat.change_log.where(F.col("familySystemName").isin(list(tables)))
    last = ch.last_events(ev, keys=("uuid", "familySystemName")).where(~ch.is_delete())
    keys = None
    for fam, t in tables.items():
        k = t.select("uuid").withColumn("familySystemName", F.lit(fam))
        keys = k if keys is None else keys.unionByName(k)
    return last.join(keys, ["uuid", "familySystemName"], "left_anti").select(
        "uuid", "familySystemName", "changeType")


__all__ = [
    "scope_filter", "last_event_per_key", "change_type_filter", "split_deletes", "tombstones",
    "export_deletes", "family_counts", "family_change_counts", "percent_of_max",
    "ingest_summary", "retention_clamped_scan", "changed_records_per_day_approx",
    "latest_run_scan", "ingest_changes", "ingest_changes_streaming", "ingest_changes_resume", "first_ingest",
    "ingest_change_pages", "records_by_key",
]
