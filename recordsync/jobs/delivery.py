"""End-to-end delivery of one scope: enrich once, then every template, sample and file."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.config import (ACTIVITY_EXPORT_TYPES, CUSTOM, DEFAULT_TENANT, RESEARCH_EXPORT_TYPES,
                               SCHOLARLY, SCOPES, Tenant)
from recordsync.functions.text import blank, term
from recordsync.jobs.changes import compacted, new_run_dir
from recordsync.jobs.enrichment import (activity_rows, activity_subtype, changed_research_outputs, grant_pairs,
                                        grant_participant_rows, research_output_author_rows, research_output_main)
from recordsync.jobs.exports import deliver, type_slug, write_enriched_research_outputs
from recordsync.jobs.grants import grant_rows
from recordsync.operators import changes as ch
from recordsync.operators import grants as gr
from recordsync.operators.identity import resolve_persons
from recordsync.operators.participants import explode_participants
from recordsync.plans import enrich as en
from recordsync.plans import exports as ex
from recordsync.plans.enrich import storage_ready
from recordsync.sources.csv_files import write_deletes_csv, write_routed_csv
from recordsync.sources.tables import Catalogue

SUMMARY_SCHEMA = "scope string, status string, type string, count bigint"


def _save(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def _status_counts(rows: DataFrame, scope: str, type_col) -> DataFrame:
    status = F.when(F.col("changetype") == "CREATE", "new").when(F.col("changetype") == "UPDATE", "update")
    return (rows.select(type_col.alias("type"), status.alias("status")).where(F.col("status").isNotNull())
                .groupBy("status", "type").agg(F.count(F.lit(1)).alias("count"))
                .select(F.lit(scope).alias("scope"), "status", "type", "count"))


def deliver_scope(spark: SparkSession, tables_dir: str, scope: str = SCHOLARLY,
                  tenant: Tenant = DEFAULT_TENANT, per_type_sample: int = 50) -> DataFrame:
    """Deliver one scope (or ``ALL``) and return its run summary (scope, status, type, count).

    The enriched tables are written once and every template reads them back,
    so the change compaction, record joins and identity resolution run once
    per scope however many export types there are.  The export input is
    partitioned by export type, so each template scans only its own rows.
    """
    if scope == "ALL":
        parts = [deliver_scope(spark, tables_dir, s, tenant, per_type_sample) for s in SCOPES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.orderBy("scope", "status", "type")
    if scope not in SCOPES:
        raise ValueError(f"unknown scope {scope!r}")
    cat = Catalogue(spark, tables_dir)
    run_dir = new_run_dir(spark, "deliver_scope")
    summaries = []
    if scope == SCHOLARLY:
        write_enriched_research_outputs(spark, tables_dir, run_dir, tenant)
        main = spark.read.parquet(os.path.join(run_dir, "main"))
        authors = spark.read.parquet(os.path.join(run_dir, "authors"))
        joined = _save(spark, ex.research_export_input(main, authors), os.path.join(run_dir, "export_input"),
                       partition_by="export_type")
        templates = ex.research_templates(tenant)
        keys = []
        for export_type, tpl in templates.items():
            if not tenant.delivers(export_type):
                continue
            rows = ex.render(joined.where(F.col("export_type") == export_type), tpl, distinct=False)
            saved = deliver(spark, rows, tpl, run_dir, type_slug(export_type))
            summaries.append(_status_counts(saved, scope, F.lit(export_type)))
            keys.append(saved.select(F.lit(export_type).alias("export_type"), "uuid_output", "faculty_id",
                                     "faculty_role"))
        if keys:
            all_keys = keys[0]
            for k in keys[1:]:
                all_keys = all_keys.unionByName(k)
            _save(spark, ex.review_sample(all_keys, per_type_sample), os.path.join(run_dir, "samples"),
                  partition_by="export_type")
            collab = ex.collaborators(authors, all_keys, main)
            write_routed_csv(_save(spark, collab, os.path.join(run_dir, "results", "collaborators")),
                             os.path.join(run_dir, "csv", "collaborators"), "changetype", "gzip")
    elif scope == CUSTOM:
        rows = _save(spark, ex.custom_export_input(activity_rows(cat, tenant)),
                     os.path.join(run_dir, "custom_sections"))
        keys = []
        for subtype, tpl in ex.custom_templates(tenant).items():
            if not tenant.delivers(subtype):
                continue
            saved = deliver(spark, ex.custom_export(rows, subtype, tenant), tpl, run_dir,
                            ACTIVITY_EXPORT_TYPES[subtype])
            summaries.append(_status_counts(saved, scope, F.lit(subtype)))
            keys.append(saved.select(F.lit(subtype).alias("export_type"), "uuid_output", "faculty_id").distinct())
        if keys:
            sample = ex.review_sample(reduce(DataFrame.unionByName, keys), per_type_sample, key_cols=("uuid_output", "faculty_id"))
            _save(spark, sample, os.path.join(run_dir, "samples"), partition_by="export_type")
    else:
        grants = _save(spark, storage_ready(grant_rows(cat, tenant)), os.path.join(run_dir, "grants"))
        people = _save(spark, grant_participant_rows(cat, tenant), os.path.join(run_dir, "grants_authors"))
        tpl = ex.grant_template(tenant)
        saved = deliver(spark, ex.grant_export(grants, people, tenant), tpl, run_dir, "grants")
        summaries.append(_status_counts(saved, scope, F.lit("Award")))
        keys = saved.select("uuid_output", "faculty_id", "faculty_role").distinct()
        _save(spark, ex.review_sample(keys.withColumn("export_type", F.lit("Award")), per_type_sample),
              os.path.join(run_dir, "samples"), partition_by="export_type")
        collab = ex.grant_collaborators(people, saved.select("uuid_output"), grants)
        write_routed_csv(_save(spark, collab, os.path.join(run_dir, "results", "grant_collaborators")),
                         os.path.join(run_dir, "csv", "grant_collaborators"), "changetype", "gzip")
    deletes = ch.tombstones(ch.last_events(ch.with_scope(cat.change_log, scope)))
    write_deletes_csv(deletes, os.path.join(run_dir, "deletes"))
    summaries.append(deletes.groupBy("scope").agg(F.count(F.lit(1)).alias("count")).select(
        "scope", F.lit("delete").alias("status"), F.lit("(n/a)").alias("type"), "count"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return _save(spark, out, os.path.join(run_dir, "summary")).orderBy("scope", "status", "type")


def _export_keys(cat: Catalogue, resolved: DataFrame, tenant: Tenant) -> DataFrame:
    """``export_type, uuid_output, faculty_id, changetype, now`` of the rows that the templates give with either directory.

    A record's type and people decide which rows it has, so nothing else is
    enriched.  ``resolved`` has each person's id in both directories, told
    apart by ``now``.
    """
    ids = resolved.where(~blank("faculty_id")).select("person_uuid", "faculty_id", "now")

    def people(records: DataFrame, listed: str) -> DataFrame:
        rows = explode_participants(records.where("export_type is not null"), listed, tenant.locale, keep=("export_type", "uuid", "changeType"))
        return rows.where("internal = 1").join(ids, "person_uuid").select(
            "export_type", F.col("uuid").alias("uuid_output"), "faculty_id", F.col("changeType").alias("changetype"), "now")

    named = term("type", tenant.locale)
    research = changed_research_outputs(cat).withColumn("subtype", named).withColumn("export_type", ex.export_type_of())
    subtype = activity_subtype(F.col("typeDiscriminator"), named)
    activities = en.fetch_records(en.changed_keys(cat.change_log, ["Activity"]), cat.activities)
    custom = activities.withColumn("export_type", F.when(subtype.isin(list(ACTIVITY_EXPORT_TYPES)), subtype))
    grants = gr.grant_participant_list(gr.grant_records(grant_pairs(cat), cat.projects, cat.awards))
    grants = grants.withColumnRenamed("grant_uuid", "uuid").withColumn("export_type", F.lit("Award"))
    return people(research, "contributors").unionByName(people(custom, "persons")).unionByName(people(grants, "people"))


def deliver_directory_update(cat: Catalogue, earlier_directory: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Deliver the export rows that a directory update makes possible, and list those it makes wrong.

    The people of changed records are resolved with the directory of the last
    delivery and with today's.  A record and faculty id found with one of them
    only is returned as ``add`` or ``withdraw``.  Records with additions are
    then enriched, and the added template rows are delivered.
    """
    spark = cat.spark
    run_dir = new_run_dir(spark, "directory_update")
    cat = compacted(cat, os.path.join(run_dir, "last_events"))
    both = resolve_persons(cat.persons, cat.directory_users).withColumn("now", F.lit(True)).unionByName(
        resolve_persons(cat.persons, earlier_directory).withColumn("now", F.lit(False)))
    resolved = _save(spark, both, os.path.join(run_dir, "resolved_persons"))
    found = _export_keys(cat, resolved, tenant).groupBy("export_type", "uuid_output", "faculty_id").agg(
        F.bool_or("now").alias("now"), F.bool_and("now").alias("only_now"), F.min("changetype").alias("changetype"))
    action = F.when(F.col("only_now"), "add").when(~F.col("now"), "withdraw")
    changes = _save(spark, found.select(action.alias("action"), "export_type", "uuid_output", "faculty_id", "changetype")
                    .where(F.col("action").isNotNull()), os.path.join(run_dir, "changes"))

    added = changes.where(F.col("action") == "add").select("export_type", "uuid_output", "faculty_id")
    types = {r["export_type"] for r in added.select("export_type").distinct().collect()}
    today = resolved.where("now").drop("now")

    def with_additions(records: DataFrame) -> DataFrame:
        return records.join(added.select(F.col("uuid_output").alias("uuid")), "uuid", "left_semi")

    def deliver_added(rows: DataFrame, template: list, export_type: str) -> None:
        keys = added.where(F.col("export_type") == export_type).drop("export_type")
        new = rows.join(keys, ["uuid_output", "faculty_id"], "left_semi").select(*rows.columns)
        deliver(spark, new, template, run_dir, type_slug(export_type))

    if research_types := types.intersection(RESEARCH_EXPORT_TYPES.values()):
        records = with_additions(changed_research_outputs(cat))
        research = _save(spark, ex.research_export_input(research_output_main(cat, tenant, records), research_output_author_rows(cat, tenant, records, today)),
                         os.path.join(run_dir, "research_outputs"))
        for export_type in research_types:
            template = ex.research_templates(tenant, export_type)[export_type]
            deliver_added(ex.research_export(research, export_type, tenant, template), template, export_type)
    if custom_types := types.intersection(ACTIVITY_EXPORT_TYPES):
        changed = cat.replacing(activities=with_additions(cat.activities))
        custom = _save(spark, ex.custom_export_input(activity_rows(changed, tenant, today)), os.path.join(run_dir, "custom_sections"))
        for export_type in custom_types:
            deliver_added(ex.custom_export(custom, export_type, tenant), ex.custom_templates(tenant)[export_type], export_type)
    if "Award" in types:
        deliver_added(ex.grant_export(grant_rows(cat, tenant), grant_participant_rows(cat, tenant, today), tenant), ex.grant_template(tenant), "Award")
    return changes


__all__ = ["deliver_scope"]
