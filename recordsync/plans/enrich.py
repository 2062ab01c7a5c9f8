"""Enrichment plans: changed keys -> records -> normalised rows and participants.

Records are fetched by joining the changed keys to the record tables (the
change type rides along on the join), normalised with the scope's spec and
joined to dimensions.  Participants are exploded from the same records and
resolved to target-system ids.  Deletes are never enriched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync.config import DEFAULT_TENANT, Tenant
from recordsync.operators import changes as ch
from recordsync.operators.identity import attach_faculty_id, resolve_persons
from recordsync.operators.lookups import event_lookup, org_names, publisher_lookup, yearly_metric
from recordsync.operators.participants import explode_participants
from recordsync.plans.fields import activity_fields, research_output_fields


def changed_keys(change_log: DataFrame, families) -> DataFrame:
    """``uuid, changeType, familySystemName``: last non-delete event per uuid of ``families``."""
    return ch.changed_records(change_log, families).select("uuid", "changeType", "familySystemName")


def fetch_records(keys: DataFrame, records: DataFrame) -> DataFrame:
    """The changed records that exist, with the change type carried along."""
    return records.join(keys.select("uuid", "changeType"), "uuid", "inner")


def missing_records(keys: DataFrame, records: DataFrame) -> DataFrame:
    """Changed keys whose record cannot be found."""
    return keys.join(records.select("uuid"), "uuid", "left_anti")


def storage_ready(df: DataFrame) -> DataFrame:
    """Nested values as JSON text and NaN as null, ready for a flat table or CSV."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def enrich_research_outputs(records: DataFrame, venues: DataFrame, metrics: DataFrame,
                            tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Normalised research outputs with venue attributes and the yearly impact factor."""
    norm = research_output_fields(records, tenant.locale)
    pub = publisher_lookup(venues, tenant.locale)
    ev = event_lookup(venues, tenant.locale)
    imp = yearly_metric(metrics).select(F.col("journal_id").alias("_jid"), F.col("year").alias("_yr"),
                                        F.col("value").alias("journal_impact_factor"))
    out = norm.join(pub, "publisher_uuid", "left").join(ev, "event_uuid", "left")
    out = out.join(imp, (out["journal_id"] == imp["_jid"]) & (out["statusYear"] == imp["_yr"]), "left")
    return out.drop("_jid", "_yr")


def participants(records: DataFrame, list_col: str, persons: DataFrame, directory: DataFrame,
                 tenant: Tenant = DEFAULT_TENANT, keep=("uuid", "changeType"),
                 outer: bool = False, with_email: bool = True, resolved: DataFrame | None = None) -> DataFrame:
    """Exploded participants of ``records`` with resolved ``email`` and ``faculty_id``.

    ``resolved`` (from ``resolve_persons``) lets several participant sets share
    one resolution of the persons against the directory.
    """
    rows = explode_participants(records, list_col, tenant.locale, keep=keep, outer=outer)
    resolved = resolve_persons(persons, directory) if resolved is None else resolved
    return attach_faculty_id(rows, resolved, with_email=with_email)


def research_output_authors(records: DataFrame, persons: DataFrame, directory: DataFrame,
                            tenant: Tenant = DEFAULT_TENANT, resolved: DataFrame | None = None) -> DataFrame:
    """One row per contributor position with its resolved identity."""
    return participants(records, "contributors", persons, directory, tenant, resolved=resolved)


def enrich_activities(records: DataFrame, organisations: DataFrame, persons: DataFrame,
                      directory: DataFrame, tenant: Tenant = DEFAULT_TENANT,
                      resolved: DataFrame | None = None, by: tuple = ()) -> DataFrame:
    """Custom-section rows: normalised activity fields and inline participants.

    An activity without participants keeps one row with null participant fields.
    ``by`` names key columns besides ``uuid``, such as the run's date.
    """
    norm = activity_fields(records, tenant.locale)
    names = org_names(organisations, tenant.locale)
    mo = names.select(F.col("org_uuid").alias("managing_organization_uuid"),
                      F.col("org_name").alias("managing_organization"))
    mb = names.select(F.col("org_uuid").alias("member_of_uuid"), F.col("org_name").alias("member_of_name"))
    norm = (norm.join(mo, "managing_organization_uuid", "left").join(mb, "member_of_uuid", "left")
                .withColumn("type", F.lit("Custom Sections")))
    people = participants(records.select(*by, "uuid", "persons"), "persons", persons, directory,
                          tenant, keep=(*by, "uuid"), outer=True, with_email=False, resolved=resolved)
    return norm.join(people, [*by, "uuid"], "inner")
