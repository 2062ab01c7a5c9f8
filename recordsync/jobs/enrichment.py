"""Enrichment jobs: changed records, participants, identities and dimensions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.config import (ACTIVITY_EXPORT_TYPES, CUSTOM, DEFAULT_TENANT, GRANTS,
                               RESEARCH_EXPORT_TYPES, SCHOLARLY, Tenant)
from recordsync.functions.formats import client_name as client_name_rule
from recordsync.functions.formats import composite_record_id as composite_rule
from recordsync.functions.text import blank, literal_map, nonblank_or_null, term
from recordsync.jobs.changes import new_run_dir
from recordsync.operators import grants as gr
from recordsync.operators.identity import (directory_index as index_op, email_key, internal_resolved,
                                           resolve_persons)
from recordsync.operators.lookups import event_lookup, org_names, publisher_lookup, yearly_metric
from recordsync.operators.participants import explode_participants as explode_op
from recordsync.plans import enrich as en
from recordsync.plans.authors import author_string as author_string_op
from recordsync.plans.authors import match_rate
from recordsync.sources.run_tables import write_run_table
from recordsync.sources.tables import Catalogue
from recordsync.functions.formats import status_item


def run_date_of(change_log: DataFrame):
    """The run's date label: today in UTC (a partition label only; it reads no data)."""
    return dt.datetime.now(dt.timezone.utc).date()


def write_and_read(spark: SparkSession, df: DataFrame, job: str, table: str, run_date) -> DataFrame:
    """Write ``df`` as the run's table (nested values as JSON) and read it back."""
    path = os.path.join(new_run_dir(spark, job), table)
    ready = en.storage_ready(df)
    write_run_table(ready, path, run_date, "0")
    return spark.read.schema(ready.schema).parquet(path)


MAIN_COLUMNS = ["uuid", "systemId", "changeType", "subtype", "title", "scopus_id", "status",
                "statusYear", "statusMonth", "doi", "journal_id", "publisher_name", "event_title",
                "journal_impact_factor"]
AUTHOR_COLUMNS = ["uuid", "changeType", "sort_order", "internal", "person_uuid", "first_name",
                  "last_name", "role", "email", "faculty_id"]


def changed_research_outputs(cat: Catalogue) -> DataFrame:
    """Changed, non-deleted research outputs that exist, with their change type."""
    keys = en.changed_keys(cat.change_log, ["ResearchOutput"])
    return en.fetch_records(keys, cat.research_outputs)


def research_output_main(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT,
                         recs: DataFrame | None = None) -> DataFrame:
    recs = changed_research_outputs(cat) if recs is None else recs
    return en.enrich_research_outputs(recs.drop("contributors"), cat.venues, cat.journal_metrics, tenant)


def research_output_author_rows(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT,
                                recs: DataFrame | None = None, resolved: DataFrame | None = None) -> DataFrame:
    recs = changed_research_outputs(cat) if recs is None else recs
    return en.research_output_authors(recs.select("uuid", "changeType", "contributors"), cat.persons,
                                      cat.directory_users, tenant, resolved=resolved)


def enrich_research_output(spark: SparkSession, tables_dir: str,
                           tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Changed research outputs, normalised, with venues and the yearly impact factor.

    Writes the run's main table and a table of changed keys whose record is missing.
    """
    cat = Catalogue(spark, tables_dir)
    run_date = run_date_of(cat.change_log)
    keys = en.changed_keys(cat.change_log, ["ResearchOutput"])
    write_and_read(spark, en.missing_records(keys, cat.research_outputs), "enrich_research_output",
                   "missing_records", run_date)
    main = write_and_read(spark, research_output_main(cat, tenant), "enrich_research_output",
                          "research_output_main", run_date)
    return main.select(*MAIN_COLUMNS)


def enrich_research_output_authors(spark: SparkSession, tables_dir: str,
                                   tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Contributors of changed research outputs with resolved target-system ids."""
    cat = Catalogue(spark, tables_dir)
    rows = research_output_author_rows(cat, tenant).select(*AUTHOR_COLUMNS)
    out = write_and_read(spark, rows, "enrich_research_output_authors", "research_output_authors",
                         run_date_of(cat.change_log))
    return out.select(*AUTHOR_COLUMNS)


ACTIVITY_COLUMNS = ["uuid", "changeType", "type", "subtype", "title", "url", "managing_organization",
                    "member_of_uuid", "start_year", "sort_order", "person_uuid", "role", "faculty_id"]


def activity_rows(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT, resolved: DataFrame | None = None) -> DataFrame:
    keys = en.changed_keys(cat.change_log, ["Activity"])
    recs = en.fetch_records(keys, cat.activities)
    return en.enrich_activities(recs, cat.organisations, cat.persons, cat.directory_users, tenant, resolved)


def enrich_activities(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Changed activities as custom-section rows with inline resolved participants."""
    cat = Catalogue(spark, tables_dir)
    rows = activity_rows(cat, tenant).withColumn("start_year", F.col("start_date_year").cast("int"))
    out = write_and_read(spark, rows, "enrich_activities", "custom_sections",
                         run_date_of(cat.change_log))
    return out.select(*ACTIVITY_COLUMNS)


def explode_participants(spark: SparkSession, tables_dir: str,
                         tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """One row per contributor position of every research output."""
    ro = Catalogue(spark, tables_dir).research_outputs
    return explode_op(ro, "contributors", tenant.locale).select(
        "uuid", "sort_order", "internal", "person_uuid", "external_uuid", "first_name",
        "last_name", "role")


def directory_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email-to-id index of the target-system directory."""
    return index_op(Catalogue(spark, tables_dir).directory_users)


def resolve_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue person with their email and resolved target-system id."""
    cat = Catalogue(spark, tables_dir)
    return resolve_persons(cat.persons, cat.directory_users)


def all_author_rows(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Contributor rows of every research output with resolved ids."""
    return en.participants(cat.research_outputs.select("uuid", "systemId", "contributors"),
                           "contributors", cat.persons, cat.directory_users, tenant,
                           keep=("uuid", "systemId"))


def composite_record_id(spark: SparkSession, tables_dir: str,
                        tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """``<record>_<faculty>`` id of every contributor row."""
    rows = all_author_rows(Catalogue(spark, tables_dir), tenant)
    rid = F.col("systemId").cast("string")
    return rows.select("uuid", "sort_order", rid.alias("record_id"),
                       composite_rule(rid, "faculty_id").alias("composite"))


def internal_faculty_filter(spark: SparkSession, tables_dir: str,
                            tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Contributor rows that are internal and resolved to a target-system id."""
    rows = internal_resolved(all_author_rows(Catalogue(spark, tables_dir), tenant))
    return rows.select("uuid", "sort_order", "person_uuid", "faculty_id", "role")


def author_string(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Co-author cell of every research output with resolved internal authors."""
    rows = internal_resolved(all_author_rows(Catalogue(spark, tables_dir), tenant))
    return author_string_op(rows)


def attach_dimensions(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Publisher and event attributes of every research output."""
    cat = Catalogue(spark, tables_dir)
    ro = cat.research_outputs.select("uuid", F.col("publisher").getField("uuid").alias("publisher_uuid"),
                                     F.col("event").getField("uuid").alias("event_uuid"))
    out = (ro.join(publisher_lookup(cat.venues, tenant.locale), "publisher_uuid", "left")
             .join(event_lookup(cat.venues, tenant.locale), "event_uuid", "left"))
    return out.select("uuid", "publisher_name", "publisher_country", "event_type", "event_title",
                      "event_city", "event_country", "event_start", "event_end")


def yearly_metric_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact factor of each research output's journal for its exact publication year."""
    cat = Catalogue(spark, tables_dir)
    ro = cat.research_outputs.select(
        "uuid", F.col("journalAssociation").getField("journal").getField("uuid").alias("journal_id"),
        status_item("publicationStatuses").getField("publicationDate").getField("year").alias("year"))
    ro = ro.where(F.col("journal_id").isNotNull())
    m = yearly_metric(cat.journal_metrics)
    return ro.join(m, ["journal_id", "year"], "left").select(
        "uuid", "journal_id", "year", F.col("value").alias("impact_factor"))


def _activity_orgs(cat: Catalogue, tenant: Tenant) -> DataFrame:
    names = org_names(cat.organisations, tenant.locale)
    act = cat.activities.select(
        "uuid", F.col("managingOrganization").getField("uuid").alias("mo_uuid"),
        F.coalesce(F.col("memberOf").getField("externalOrganization").getField("uuid"),
                   F.col("memberOf").getField("organization").getField("uuid")).alias("member_of_uuid"))
    mo = names.select(F.col("org_uuid").alias("mo_uuid"), F.col("org_name").alias("managing_organization"))
    mb = names.select(F.col("org_uuid").alias("member_of_uuid"), F.col("org_name").alias("member_of_name"))
    return act.join(mo, "mo_uuid", "left").join(mb, "member_of_uuid", "left")


def resolve_org_names(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Managing and member-of organisation names of every activity."""
    return _activity_orgs(Catalogue(spark, tables_dir), tenant).select(
        "uuid", "managing_organization", "member_of_uuid", "member_of_name")


def client_name(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Client name of every activity: member-of organisation, else the managing one."""
    o = _activity_orgs(Catalogue(spark, tables_dir), tenant)
    return o.select("uuid", client_name_rule("member_of_name", "managing_organization").alias("client_name"))


def activity_subtype(typ, type_term):
    return F.nullif(F.concat_ws(": ", nonblank_or_null(typ), nonblank_or_null(type_term)), F.lit(""))


def classify_subtype(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Export type of every research output and activity; null without a template."""
    cat = Catalogue(spark, tables_dir)
    ro = cat.research_outputs.select(F.lit("research_output").alias("source"), "uuid",
                                     term("type", tenant.locale).alias("subtype"))
    ro = ro.withColumn("export_type", F.try_element_at(literal_map(RESEARCH_EXPORT_TYPES), F.col("subtype")))
    act_map = {k: k for k in ACTIVITY_EXPORT_TYPES}
    act = cat.activities.select(F.lit("activity").alias("source"), "uuid",
                                activity_subtype(F.col("typeDiscriminator"),
                                                 term("type", tenant.locale)).alias("subtype"))
    act = act.withColumn("export_type", F.try_element_at(literal_map(act_map), F.col("subtype")))
    return ro.unionByName(act)


def link_project_to_award(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The award each project links to through its first non-empty cluster."""
    return gr.link_project_to_award(Catalogue(spark, tables_dir).projects)


def link_award_to_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project holding each award's cluster."""
    cat = Catalogue(spark, tables_dir)
    return gr.link_award_to_project(cat.awards, cat.projects)


def grant_pairs(cat: Catalogue) -> DataFrame:
    keys = en.changed_keys(cat.change_log, ["Project", "Award"])
    return gr.pair_grants(keys, cat.projects, cat.awards)


def pair_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed project or award paired with its counterpart and trigger."""
    return grant_pairs(Catalogue(spark, tables_dir))


GRANT_AUTHOR_COLUMNS = ["grant_uuid", "award_uuid", "changeType", "sort_order", "internal",
                        "person_uuid", "role", "faculty_id"]


def grant_participant_rows(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT,
                           resolved: DataFrame | None = None) -> DataFrame:
    recs = gr.grant_records(grant_pairs(cat), cat.projects, cat.awards)
    lists = gr.grant_participant_list(recs)
    return en.participants(lists, "people", cat.persons, cat.directory_users, tenant,
                           keep=("grant_uuid", "award_uuid", "changeType"), with_email=False, resolved=resolved)


def enrich_grant_participants(spark: SparkSession, tables_dir: str,
                              tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Participants of changed grants with resolved target-system ids."""
    cat = Catalogue(spark, tables_dir)
    rows = grant_participant_rows(cat, tenant).select(*GRANT_AUTHOR_COLUMNS)
    out = write_and_read(spark, rows, "enrich_grant_participants", "grants_authors",
                         run_date_of(cat.change_log))
    return out.select(*GRANT_AUTHOR_COLUMNS)


def identity_match_rate(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Per scope, the share of internal participant rows resolved to an id."""
    cat = Catalogue(spark, tables_dir)
    cols = ["internal", "faculty_id"]
    resolved = resolve_persons(cat.persons, cat.directory_users)
    rows = (research_output_author_rows(cat, tenant, resolved=resolved).select(*cols)
            .withColumn("scope", F.lit(SCHOLARLY))
            .unionByName(grant_participant_rows(cat, tenant, resolved).select(*cols).withColumn("scope", F.lit(GRANTS)))
            .unionByName(activity_rows(cat, tenant, resolved).select(*cols).withColumn("scope", F.lit(CUSTOM))))
    scopes = spark.createDataFrame([(s,) for s in (SCHOLARLY, GRANTS, CUSTOM)], "scope string")
    rates = match_rate(rows)
    return scopes.join(rates, "scope", "left").select(
        "scope", F.coalesce("internal_rows", F.lit(0)).cast("long").alias("internal_rows"),
        F.coalesce("resolved_rows", F.lit(0)).cast("long").alias("resolved_rows"), "rate")




def directory_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory emails that carry more than one user id over time.

    One row per normalised email with several distinct ids: the ids in
    ascending order, how many directory rows carry the email, and the id that
    resolution uses (the highest ``seq``).  Monitoring for identity drift.
    """
    d = Catalogue(spark, tables_dir).directory_users.where(~blank("email") & ~blank("userid"))
    agg = d.groupBy(email_key(F.col("email")).alias("email_key")).agg(
        F.sort_array(F.collect_set("userid")).alias("userids"),
        F.count(F.lit(1)).alias("rows"), F.max_by("userid", "seq").alias("faculty_id"))
    return agg.where(F.size("userids") > 1)


def unresolved_internal_authors(spark: SparkSession, tables_dir: str,
                                tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Internal contributors of changed research outputs left without a target-system id.

    ``reason`` is ``no_person`` (the person is not in the catalogue),
    ``no_email`` (the person has no email) or ``no_directory_match``.
    """
    cat = Catalogue(spark, tables_dir)
    rows = research_output_author_rows(cat, tenant).where((F.col("internal") == 1) & blank("faculty_id"))
    known = cat.persons.select(F.col("uuid").alias("person_uuid"), F.lit(True).alias("_known"))
    rows = rows.join(known, "person_uuid", "left")
    reason = (F.when(F.col("_known").isNull(), "no_person").when(blank("email"), "no_email")
               .otherwise("no_directory_match"))
    return rows.select("uuid", "sort_order", "person_uuid", "email", reason.alias("reason"))


__all__ = [
    "enrich_research_output", "enrich_research_output_authors", "enrich_activities",
    "explode_participants", "directory_index", "resolve_identity", "composite_record_id",
    "internal_faculty_filter", "author_string", "attach_dimensions", "yearly_metric_lookup",
    "resolve_org_names", "client_name", "classify_subtype", "link_project_to_award",
    "link_award_to_project", "pair_grants", "enrich_grant_participants", "identity_match_rate",
    "directory_conflicts", "unresolved_internal_authors",
]
