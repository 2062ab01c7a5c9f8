"""Dimension jobs: incremental syncs, high-water marks, upserts and creation scans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.config import DEFAULT_TENANT, Tenant
from recordsync.jobs.changes import new_run_dir
from recordsync.operators import dimensions as dm
from recordsync.sources.tables import Catalogue

UTC = dt.timezone.utc
DEFAULT_SINCE = dt.datetime(2026, 1, 1, tzinfo=UTC)
SCAN_SINCE = dt.datetime(2026, 7, 1, tzinfo=UTC)

PERSON_COLUMNS = ["uuid", "system_id", "first_name", "last_name", "email", "primary_id",
                  "scopus_author_id", "employee_id", "ingest_ts"]
VENUE_COLUMNS = ["uuid", "system_id", "kind", "name", "country", "type", "title", "city",
                 "start_date", "end_date", "ingest_ts"]
ORG_COLUMNS = ["uuid", "kind", "system_id", "name", "ingest_ts"]


def sync_persons(spark: SparkSession, tables_dir: str, dimension_dir: str | None = None,
                 default_since: dt.datetime = DEFAULT_SINCE, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Refresh the person dimension (full load when it does not exist yet)."""
    root = dimension_dir or os.path.join(new_run_dir(spark, "sync_persons"), "persons")
    persons = Catalogue(spark, tables_dir).persons
    out = dm.sync_dimension(dm.VersionedTable(spark, root), persons,
                            lambda df: dm.normalize_person(df, tenant.locale), ["uuid"], default_since)
    return out.select(*PERSON_COLUMNS)


def sync_persons_incremental(spark: SparkSession, tables_dir: str, dimension_dir: str | None = None,
                             run_ts: dt.datetime = dt.datetime(2026, 8, 1, tzinfo=UTC),
                             default_since: dt.datetime = DEFAULT_SINCE, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Bring an existing person dimension up to date with the persons created since its last refresh.

    ``person_dimension`` is the dimension so far; ``upserted`` tells the rows
    that this run replaced or added.  Without new persons no version is written.
    """
    cat = Catalogue(spark, tables_dir)
    current = cat.person_dimension.select(*PERSON_COLUMNS)
    since = dm.high_water_mark(current, default_since).first()["since"]
    new = dm.normalize_person(dm.created_since(cat.persons, since), tenant.locale)
    batch = (dm.dedupe_by_key(new, ["uuid"], "createdDate").drop("createdDate")
               .withColumn("ingest_ts", F.lit(run_ts).cast("timestamp")).withColumn("upserted", F.lit(True)))
    kept = current.withColumn("upserted", F.lit(False))
    columns = PERSON_COLUMNS[:-1] + ["upserted", "ingest_ts"]
    if batch.isEmpty():
        return kept.select(*columns)
    table = dm.VersionedTable(spark, dimension_dir or os.path.join(new_run_dir(spark, "sync_persons_incremental"), "persons"))
    table.commit(dm.upsert(kept, batch, ["uuid"]))
    return table.read().select(*columns)


def sync_venues(spark: SparkSession, tables_dir: str, dimension_dir: str | None = None,
                default_since: dt.datetime = DEFAULT_SINCE, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Refresh the publisher and event dimensions, one table per kind."""
    root = dimension_dir or new_run_dir(spark, "sync_venues")
    venues = Catalogue(spark, tables_dir).venues
    parts = []
    for kind in ("publisher", "event"):
        src = venues.where(F.col("kind") == kind)
        parts.append(dm.sync_dimension(dm.VersionedTable(spark, os.path.join(root, kind)), src,
                                       lambda df: dm.normalize_venue(df, tenant.locale), ["uuid"],
                                       default_since).select(*VENUE_COLUMNS))
    return parts[0].unionByName(parts[1])


def sync_organisations(spark: SparkSession, tables_dir: str, dimension_dir: str | None = None,
                       default_since: dt.datetime = DEFAULT_SINCE,
                       tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Refresh the internal and external organisation dimensions, one table per kind."""
    root = dimension_dir or new_run_dir(spark, "sync_organisations")
    orgs = Catalogue(spark, tables_dir).organisations
    parts = []
    for kind in ("internal", "external"):
        src = orgs.where(F.col("kind") == kind)
        parts.append(dm.sync_dimension(dm.VersionedTable(spark, os.path.join(root, kind)), src,
                                       lambda df: dm.normalize_organisation(df, tenant.locale),
                                       ["uuid", "kind"], default_since).select(*ORG_COLUMNS))
    return parts[0].unionByName(parts[1])


def high_water_mark(spark: SparkSession, tables_dir: str,
                    default_since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Start of the next person sync, with persons' creation time standing in for ingest time."""
    persons = Catalogue(spark, tables_dir).persons.select(F.col("createdDate").alias("ingest_ts"))
    return dm.high_water_mark(persons, default_since)


def _entities(cat: Catalogue) -> DataFrame:
    org_entity = F.concat(F.col("kind"), F.lit("_organisation"))
    return (cat.persons.select(F.lit("person").alias("entity"), "uuid", "createdDate")
            .unionByName(cat.venues.select(F.col("kind").alias("entity"), "uuid", "createdDate"))
            .unionByName(cat.organisations.select(org_entity.alias("entity"), "uuid", "createdDate")))


def created_since_scan(spark: SparkSession, tables_dir: str, since: dt.datetime = SCAN_SINCE) -> DataFrame:
    """Keys of dimension entities created after ``since``."""
    return dm.created_since(_entities(Catalogue(spark, tables_dir)), since).select(
        "entity", "uuid").distinct()


def created_since_count(spark: SparkSession, tables_dir: str, since: dt.datetime = SCAN_SINCE) -> DataFrame:
    """Number of entities created after ``since``, per entity kind (0 included)."""
    counts = dm.created_since(_entities(Catalogue(spark, tables_dir)), since).groupBy("entity").agg(
        F.count(F.lit(1)).alias("n"))
    kinds = spark.createDataFrame([(k,) for k in ("person", "publisher", "event", "internal_organisation",
                                                  "external_organisation")], "entity string")
    return kinds.join(counts, "entity", "left").select("entity", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def keyed_upsert(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT,
                 target_before: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=UTC),
                 batch_from: dt.datetime = dt.datetime(2026, 6, 15, tzinfo=UTC)) -> DataFrame:
    """Upsert a batch of normalised persons into an existing person dimension.

    The existing dimension holds persons created before ``target_before``
    (their creation time as ingest time); the batch holds persons created
    from ``batch_from`` on, so the two overlap.  Writes the result as the
    dimension's next version.
    """
    persons = dm.normalize_person(Catalogue(spark, tables_dir).persons, tenant.locale)
    target = (persons.where(F.col("createdDate") < F.lit(target_before))
                     .withColumn("ingest_ts", F.col("createdDate")).drop("createdDate")
                     .withColumn("from_batch", F.lit(False)))
    run_ts = dt.datetime.now(UTC)
    batch = (dm.dedupe_by_key(persons.where(F.col("createdDate") >= F.lit(batch_from)), ["uuid"], "createdDate")
                    .drop("createdDate").withColumn("ingest_ts", F.lit(run_ts).cast("timestamp"))
                    .withColumn("from_batch", F.lit(True)))
    table = dm.VersionedTable(spark, os.path.join(new_run_dir(spark, "keyed_upsert"), "persons"))
    table.commit(target)
    table.commit(dm.upsert(table.read(), batch, ["uuid"]))
    return table.read().select("uuid", "system_id", "first_name", "last_name", "email", "from_batch",
                               "ingest_ts")


__all__ = ["sync_persons", "sync_persons_incremental", "sync_venues", "sync_organisations", "high_water_mark",
           "created_since_scan", "created_since_count", "keyed_upsert"]


# Expected dimension rows, stated in DuckDB SQL over the landed tables.  The
# run-time ``ingest_ts`` stamp is left out because it is the clock's value.
PERSON_DIMENSION_SQL = """
SELECT uuid, systemId AS system_id, name.firstName AS first_name, name.lastName AS last_name,
       staffOrganizationAssociations[1].emails[1].value AS email,
       list_filter(identifiers, lambda i: i.typeDiscriminator = 'PrimaryId')[-1].value AS primary_id,
       list_filter(identifiers, lambda i: i.typeDiscriminator = 'ClassifiedId'
                   AND i.type.term['en_GB'] = 'Scopus Author ID')[-1].id AS scopus_author_id,
       list_filter(identifiers, lambda i: i.typeDiscriminator = 'ClassifiedId'
                   AND i.type.term['en_GB'] = 'Employee ID')[-1].id AS employee_id
FROM persons
"""

VENUE_DIMENSION_SQL = """
SELECT uuid, systemId AS system_id, kind,
       CASE WHEN kind = 'publisher' THEN name END AS name,
       CASE WHEN kind = 'publisher'
            THEN nullif(array_to_string(list_filter(list_transform(countries, lambda t: t.term['en_GB']),
                                                    lambda v: v IS NOT NULL), '; '), '')
            WHEN kind = 'event' THEN country.term['en_GB'] END AS country,
       CASE WHEN kind = 'event' THEN type.term['en_GB'] END AS type,
       CASE WHEN kind = 'event' THEN title['en_GB'] END AS title,
       CASE WHEN kind = 'event' THEN city END AS city,
       CASE WHEN kind = 'event' THEN lifecycle.startDate END AS start_date,
       CASE WHEN kind = 'event' THEN lifecycle.endDate END AS end_date
FROM venues WHERE kind IN ('publisher', 'event')
"""

ORGANISATION_DIMENSION_SQL = """
SELECT DISTINCT uuid, kind, systemId AS system_id, name['en_GB'] AS name
FROM organisations WHERE kind IN ('internal', 'external')
"""

KEYED_UPSERT_SQL = """
WITH p AS (SELECT uuid, systemId AS system_id, name.firstName AS first_name, name.lastName AS last_name,
                  staffOrganizationAssociations[1].emails[1].value AS email, createdDate FROM persons)
SELECT uuid, system_id, first_name, last_name, email, false AS from_batch FROM p
WHERE createdDate < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND uuid NOT IN (SELECT uuid FROM p WHERE createdDate >= TIMESTAMPTZ '2026-06-15 00:00:00+00')
UNION ALL
SELECT uuid, system_id, first_name, last_name, email, true FROM p
WHERE createdDate >= TIMESTAMPTZ '2026-06-15 00:00:00+00'
"""
