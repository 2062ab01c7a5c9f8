"""Keyed dimension tables with incremental refresh.

A dimension lives in a folder of immutable versions plus an append-only
commit log.  Each refresh writes a complete new version, then appends one
commit row naming it; readers take the newest committed version.  A failed
write therefore never changes what readers see, and no version is ever
overwritten while it may be read.

Refresh is incremental: the high-water mark is the newest ``ingest_ts``
minus one day of overlap, only entities created after it are normalised, and
they are upserted by key (matched rows replaced, new rows inserted, nothing
deleted).  An empty batch commits nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.functions.text import first_item, localized, term
from recordsync.sources.run_tables import read_table_or_empty

COMMIT_SCHEMA = "version BIGINT, path STRING, rows BIGINT, committed_at TIMESTAMP"


def normalize_person(persons: DataFrame, locale: str) -> DataFrame:
    """Person dimension rows: names, first email, and the last matching identifiers."""
    ids = F.col("identifiers")

    def last_id(pred, field) -> Column:
        return F.try_element_at(F.filter(ids, pred), F.lit(-1)).getField(field)

    def classified(name):
        return lambda x: ((x.getField("typeDiscriminator") == "ClassifiedId")
                          & (term(x.getField("type"), locale) == name))

    first_assoc = first_item("staffOrganizationAssociations")
    return persons.select(
        "uuid", F.col("systemId").alias("system_id"),
        F.col("name").getField("firstName").alias("first_name"),
        F.col("name").getField("lastName").alias("last_name"),
        first_item(first_assoc.getField("emails")).getField("value").alias("email"),
        last_id(lambda x: x.getField("typeDiscriminator") == "PrimaryId", "value").alias("primary_id"),
        last_id(classified("Scopus Author ID"), "id").alias("scopus_author_id"),
        last_id(classified("Employee ID"), "id").alias("employee_id"),
        F.col("createdDate"))


def normalize_venue(venues: DataFrame, locale: str) -> DataFrame:
    """Publisher and event dimension rows; fields of the other kind are null.

    Event sponsors are kept as JSON text of their organisation references.
    """
    pub = F.col("kind") == "publisher"
    ev = F.col("kind") == "event"
    countries = F.filter(F.transform("countries", lambda t: term(t, locale)), lambda v: v.isNotNull())
    return venues.select(
        "uuid", F.col("systemId").alias("system_id"), "kind",
        F.when(pub, F.col("name")).alias("name"),
        F.when(pub, F.nullif(F.array_join(countries, "; "), F.lit("")))
         .when(ev, term("country", locale)).alias("country"),
        F.when(ev, term("type", locale)).alias("type"),
        F.when(ev, localized("title", locale)).alias("title"),
        F.when(ev, F.col("city")).alias("city"),
        F.when(ev, F.col("lifecycle").getField("startDate")).alias("start_date"),
        F.when(ev, F.col("lifecycle").getField("endDate")).alias("end_date"),
        F.when(ev, F.to_json("sponsorOrganizations")).alias("sponsors"),
        F.col("createdDate"))


def normalize_organisation(organisations: DataFrame, locale: str) -> DataFrame:
    """Organisation dimension rows of both kinds."""
    return organisations.select("uuid", "kind", F.col("systemId").alias("system_id"),
                                localized("name", locale).alias("name"), F.col("createdDate"))


def high_water_mark(dimension: DataFrame | None, default_since: dt.datetime,
                    ts_col: str = "ingest_ts") -> DataFrame:
    """One-row frame ``since``: newest ingest time minus one day, else the default."""
    spark = SparkSession.getActiveSession()
    if dimension is None:
        return spark.createDataFrame([(default_since,)], "since timestamp")
    return dimension.agg(F.coalesce(F.max(ts_col) - F.expr("INTERVAL 24 HOURS"),
                                    F.lit(default_since).cast("timestamp")).alias("since"))


def created_since(entities: DataFrame, since, ts_col: str = "createdDate") -> DataFrame:
    """Entities created strictly after ``since`` (a filter Parquet can push down)."""
    return entities.where(F.col(ts_col) > F.lit(since).cast("timestamp"))


def dedupe_by_key(batch: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``; a row without any comes last."""
    others = [c for c in batch.columns if c not in keys]
    picked = batch.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(order_col)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def upsert(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Target rows not in the batch, plus the batch: matched keys replaced, none deleted."""
    keys = list(keys)
    return target.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


class VersionedTable:
    """A table stored as immutable versions with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_commits")

    def _newest(self):
        log = read_table_or_empty(self.spark, self.log_path, COMMIT_SCHEMA)
        row = log.agg(F.max_by(F.struct("version", "path"), "version").alias("n")).first()
        return None if row is None or row["n"] is None else row["n"]

    def current_version(self):
        newest = self._newest()
        return None if newest is None else newest["version"]

    def read(self) -> DataFrame | None:
        """The newest committed version, or None when nothing was committed."""
        newest = self._newest()
        if newest is None:
            return None
        return self.spark.read.parquet(newest["path"])

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, then record the commit.

        Each attempt writes to its own folder, so a retry after a failed write
        never collides with the leftovers; only the committed folder is read.
        """
        v = (self.current_version() or 0) + 1
        path = os.path.join(self.root, f"version={v}-{uuid.uuid4().hex}")
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        now = dt.datetime.now(dt.timezone.utc)
        (self.spark.createDataFrame([(v, path, rows, now)], COMMIT_SCHEMA)
            .coalesce(1).write.mode("append").parquet(self.log_path))
        return v


def sync_dimension(table: VersionedTable, source: DataFrame, normalize, keys,
                   default_since: dt.datetime, run_ts: dt.datetime | None = None,
                   created_col: str = "createdDate", incremental: bool = True) -> DataFrame:
    """Refresh one dimension from ``source`` and return its newest version.

    Absent dimension, or an entity without an incremental read
    (``incremental=False``): every source row is normalised and upserted.
    Otherwise entities created after the high-water mark are.  Rows are
    stamped with ``run_ts`` as ``ingest_ts``; nothing is ever deleted, and an
    empty batch commits nothing.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    current = table.read()
    if current is None or not incremental:
        batch = source
    else:
        since = high_water_mark(current, default_since).first()["since"]
        batch = created_since(source, since, created_col)
    rows = dedupe_by_key(normalize(batch), keys, created_col).drop(created_col)
    rows = rows.withColumn("ingest_ts", F.lit(run_ts).cast("timestamp"))
    if current is not None:
        if rows.limit(1).count() == 0:
            return current
        rows = upsert(current, rows, keys)
    table.commit(rows)
    return table.read()
