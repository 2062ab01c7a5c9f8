"""Change-feed operators: scope labelling, compaction, allow-lists and counts.

The feed is ordered by arrival (``seq``); ``version`` and ``ts`` never decide
which event is the last one.  Compaction is a grouped ``max_by`` so Spark
combines partial results map-side: a record that receives a large share of
all events is reduced inside each input partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsync.config import DEFAULT_ALLOW_LISTS, FAMILY_SCOPE, SCOPES
from recordsync.functions.text import literal_map, utc_date

EVENT_COLUMNS = ("uuid", "changeType", "familySystemName", "version", "seq")


def scope_of(family: Column | str = "familySystemName") -> Column:
    """Scope name of a record family, null for families in no scope."""
    fam = F.col(family) if isinstance(family, str) else family
    return F.try_element_at(literal_map(FAMILY_SCOPE), fam)


def with_scope(events: DataFrame, scope: str = "ALL") -> DataFrame:
    """Events of the families in ``scope`` (or all scopes), labelled with it.

    Matching is exact and case-sensitive; families in no scope are dropped.
    """
    families = [f for f, s in FAMILY_SCOPE.items() if scope == "ALL" or s == scope]
    if scope != "ALL" and scope not in SCOPES:
        raise ValueError(f"unknown scope {scope!r}")
    return events.where(F.col("familySystemName").isin(families)).withColumn(
        "scope", scope_of("familySystemName"))


def last_events(events: DataFrame, keys=("scope", "uuid"), order: str = "seq",
                columns=EVENT_COLUMNS) -> DataFrame:
    """The event with the highest ``order`` value per key.

    Replayed events are identical copies, so whichever copy wins is the same
    row.  The result keeps ``keys`` and ``columns``.
    """
    payload = [c for c in columns if c not in keys]
    picked = events.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload])


def allow_list_condition(allow_lists: dict | None = None) -> Column:
    """Per-scope allow-list as one predicate; null types never pass."""
    allow_lists = DEFAULT_ALLOW_LISTS if allow_lists is None else allow_lists
    cond = F.lit(False)
    for scope, types in allow_lists.items():
        if types is None:
            cond = cond | (F.col("scope") == scope)
        else:
            cond = cond | ((F.col("scope") == scope) & F.col("changeType").isin(list(types)))
    return F.coalesce(cond, F.lit(False))


def apply_allow_lists(compacted: DataFrame, allow_lists: dict | None = None) -> DataFrame:
    """Keep compacted events whose type the scope allows (after compaction)."""
    return compacted.where(allow_list_condition(allow_lists))


def is_delete(change_type: str = "changeType") -> Column:
    """Exactly ``DELETE``; null and other spellings are not deletes."""
    return F.col(change_type).eqNullSafe("DELETE")


def split_deletes(compacted: DataFrame) -> DataFrame:
    """Label every compacted change as a delete or a record to enrich."""
    return compacted.withColumn("is_delete", is_delete())


def tombstones(compacted: DataFrame) -> DataFrame:
    """Records whose last change is a deletion: ``uuid, changeType, version, scope``."""
    return compacted.where(is_delete()).select("uuid", "changeType", "version", "scope")


def changed_records(events: DataFrame, families, keep_deletes: bool = False) -> DataFrame:
    """Last event per uuid over ``families``; deletes dropped unless asked for.

    This is the input of enrichment: no allow-list applies.
    """
    last = last_events(events.where(F.col("familySystemName").isin(list(families))),
                       keys=("uuid",))
    return last if keep_deletes else last.where(~is_delete())


def with_arrival_date(events: DataFrame) -> DataFrame:
    """Add ``run_date``, the latest UTC date of ``ts`` among the events up to each one's ``seq``.

    A late event so belongs to the day on which it turns up.  The date can only
    rise where a day is seen for the first time, so each day's first event (one
    row per calendar date) decides for all others, and the feed needs no order.
    """
    firsts = events.groupBy(utc_date("ts").alias("day")).agg(F.min("seq").alias("seq")).where("day is not null").orderBy("seq").collect()
    rises: list = []
    for first in firsts:
        if not rises or first["day"] > rises[-1]["day"]:
            rises.append(first)
    days, seqs = (F.array(*[F.lit(r[c]) for r in rises]).cast(kind) for c, kind in (("day", "array<date>"), ("seq", "array<bigint>")))
    return events.withColumn("run_date", F.get(days, F.size(F.filter(seqs, lambda s: s <= F.col("seq"))) - 1))


def family_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy("familySystemName").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events")))


def family_change_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("familySystemName", "changeType").agg(F.count(F.lit(1)).alias("events"))


def percent_of_max(counts: DataFrame, group: str | None = None, count_col: str = "count",
                   out: str = "pct") -> DataFrame:
    """Each count as a share of its group's (or the table's) largest, rounded half to even; 0 if that is 0.

    Meant for aggregated counts (a row per group and category); without a
    group the window spans the whole, already small, table.
    """
    mx = F.max(count_col).over(Window.partitionBy(group) if group else Window.partitionBy())
    pct = F.when(mx > 0, F.bround(F.col(count_col) * 100.0 / mx, 0)).otherwise(F.lit(0.0))
    return counts.withColumn(out, pct.cast("long"))


def scope_list(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SCOPES], "scope string")


def ingest_summary(events: DataFrame, allow_lists: dict | None = None) -> DataFrame:
    """Per scope: raw and unique events, then counts per allowed last change type."""
    scoped = with_scope(events)
    spark = events.sparkSession
    raw = scoped.groupBy("scope").agg(F.count(F.lit(1)).alias("raw_events"),
                                      F.countDistinct("uuid").alias("unique_events"))
    allowed = apply_allow_lists(last_events(scoped), allow_lists)
    per_type = allowed.groupBy("scope", "changeType").agg(F.count(F.lit(1)).alias("count"))
    scopes = scope_list(spark)
    base = scopes.join(raw, "scope", "left").select(
        "scope", F.coalesce("raw_events", F.lit(0)).alias("raw_events"),
        F.coalesce("unique_events", F.lit(0)).alias("unique_events"))
    return base.join(per_type, "scope", "left").select(
        "scope", "raw_events", "unique_events", "changeType",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def retention_start(cutoff: dt.date, as_of: dt.date, retention_days: int = 29) -> dt.date:
    """First day a new ingest can cover: the cutoff, clamped to the feed's retention."""
    return max(cutoff, as_of - dt.timedelta(days=retention_days))


def retention_clamped_scan(events: DataFrame, cutoff: dt.date, as_of: dt.date,
                           retention_days: int = 29) -> DataFrame:
    """Events kept per scope from the clamped start, and the uncovered gap in days."""
    start = retention_start(cutoff, as_of, retention_days)
    lo = dt.datetime.combine(start, dt.time(0), dt.timezone.utc)
    hi = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(0), dt.timezone.utc)
    scoped = with_scope(events)
    kept = F.when((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)), 1).otherwise(0)
    return scoped.groupBy("scope").agg(F.sum(kept).cast("long").alias("events_kept")).select(
        "scope", F.lit(start).alias("start_date"),
        F.lit((start - cutoff).days).cast("int").alias("gap_days"), "events_kept")


def changed_records_per_day_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct records changed per UTC day and family (HyperLogLog++)."""
    return events.groupBy(utc_date("ts").alias("day"), "familySystemName").agg(
        F.approx_count_distinct("uuid", rsd).cast("double").alias("approx_records"),
        F.count(F.lit(1)).alias("events"))
