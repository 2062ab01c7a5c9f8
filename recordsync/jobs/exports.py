"""Delivery jobs: per-type export rows, routed CSV files, samples and run summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.config import (ACTIVITY_EXPORT_TYPES, CUSTOM, DEFAULT_TENANT,
                               RESEARCH_EXPORT_TYPES, SCHOLARLY, Tenant)
from recordsync.functions.text import term
from recordsync.jobs.changes import compacted, new_run_dir
from recordsync.jobs.enrichment import (activity_rows, activity_subtype, changed_research_outputs, research_output_author_rows,
                                        research_output_main)
from recordsync.operators import changes as ch
from recordsync.operators.identity import internal_resolved, resolve_persons
from recordsync.plans import enrich as en
from recordsync.plans import exports as ex
from recordsync.sources.csv_files import write_routed_csv
from recordsync.sources.run_tables import write_counted
from recordsync.sources.tables import Catalogue


def type_slug(type_name: str) -> str:
    """File and table suffix of an export type."""
    if type_name in ACTIVITY_EXPORT_TYPES:
        return ACTIVITY_EXPORT_TYPES[type_name]
    return type_name.lower().replace(":", "").replace(" ", "_").replace("-", "_")


def deliver(spark: SparkSession, rows: DataFrame, template, run_dir: str, slug: str) -> DataFrame:
    """Write the result table, then the routed CSV with delivered headers, as gzip files; return the table."""
    table = os.path.join(run_dir, "results", slug)
    rows.write.mode("errorifexists").option("compression", "zstd").parquet(table)
    saved = spark.read.parquet(table)
    headers = ex.csv_headers(template)
    write_routed_csv(saved.toDF(*headers), os.path.join(run_dir, "csv", slug), "changetype", "gzip")
    return saved


def write_enriched_research_outputs(spark: SparkSession, tables_dir: str, out_dir: str,
                                    tenant: Tenant = DEFAULT_TENANT) -> str:
    """Write the run's enriched research outputs (``main``) and their authors (``authors``).

    Export jobs given ``enriched_dir=out_dir`` read these tables instead of
    enriching again, so a run enriches once however many types it delivers.
    """
    from recordsync.plans.enrich import storage_ready
    cat = Catalogue(spark, tables_dir)
    recs = changed_research_outputs(cat)
    storage_ready(research_output_main(cat, tenant, recs)).write.mode("errorifexists").option("compression", "zstd").parquet(
        os.path.join(out_dir, "main"))
    research_output_author_rows(cat, tenant, recs).write.mode("errorifexists").option("compression", "zstd").parquet(
        os.path.join(out_dir, "authors"))
    return out_dir


def research_input(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT, enriched_dir: str | None = None) -> DataFrame:
    """Export input of the changed research outputs; both branches share one record fetch.

    With ``enriched_dir`` the enriched tables written for the run are read instead.
    """
    if enriched_dir is not None:
        spark = cat.spark
        return ex.research_export_input(spark.read.parquet(os.path.join(enriched_dir, "main")),
                                        spark.read.parquet(os.path.join(enriched_dir, "authors")))
    recs = changed_research_outputs(cat)
    return ex.research_export_input(research_output_main(cat, tenant, recs),
                                    research_output_author_rows(cat, tenant, recs))


def _research_job(export_type: str):
    def job(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT,
            enriched_dir: str | None = None) -> DataFrame:
        cat = Catalogue(spark, tables_dir)
        tpl = ex.research_templates(tenant, export_type)[export_type]
        rows = ex.research_export(research_input(cat, tenant, enriched_dir), export_type, tenant, tpl)
        return deliver(spark, rows, tpl, new_run_dir(spark, f"export_{type_slug(export_type)}"),
                       type_slug(export_type))
    job.__name__ = f"export_{type_slug(export_type)}"
    job.__doc__ = (f"{export_type} rows of changed research outputs, one per resolved internal "
                   "faculty author; writes the result table and the routed CSV files.  With "
                   "``enriched_dir`` it reads the run's enriched tables instead of enriching again.")
    return job


export_journal_articles = _research_job("Journal")
export_books = _research_job("Book")
export_chapters = _research_job("Chapter")
export_proceedings = _research_job("Proceeding")
export_other_outputs = _research_job("Other")
export_patents = _research_job("Patent")
export_editorials = _research_job("Editorial")


def _custom_job(subtype: str):
    def job(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
        cat = Catalogue(spark, tables_dir)
        rows = ex.custom_export(ex.custom_export_input(activity_rows(cat, tenant)), subtype, tenant)
        tpl = ex.custom_templates(tenant)[subtype]
        return deliver(spark, rows, tpl, new_run_dir(spark, f"export_{type_slug(subtype)}"),
                       type_slug(subtype))
    job.__name__ = f"export_{type_slug(subtype)}"
    job.__doc__ = (f"'{subtype}' activity rows, one per resolved internal faculty participant; "
                   "writes the result table and the routed CSV files.")
    return job


export_service_professional = _custom_job("Service: Professional")
export_service_university = _custom_job("Service: University - other than Committees")
export_memberships = _custom_job("Other: Professional Membership")
export_consulting = _custom_job("Other: Consulting")


def export_collaborators(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """All authors of research outputs that produced export rows; routed CSV by change type."""
    run_dir = new_run_dir(spark, "export_collaborators")
    cat = compacted(Catalogue(spark, tables_dir), run_dir)
    records = changed_research_outputs(cat)
    main = records.select("uuid", "systemId", "changeType", term("type", tenant.locale).alias("subtype"))
    authors, _ = write_counted(research_output_author_rows(cat, tenant, records), os.path.join(run_dir, "authors"))
    delivered = ex.all_research_exports(ex.research_export_input(main, authors), tenant)
    rows = ex.collaborators(authors, delivered, main)
    table = os.path.join(run_dir, "results", "collaborators")
    rows.write.mode("errorifexists").parquet(table)
    saved = spark.read.parquet(table)
    write_routed_csv(saved, os.path.join(run_dir, "csv", "collaborators"), "changetype", "gzip")
    return saved


def review_sample(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT,
                  per_type: int = 50) -> DataFrame:
    """Reproducible sample of up to ``per_type`` export rows per research-output type."""
    cat = Catalogue(spark, tables_dir)
    rows = ex.all_research_exports(research_input(cat, tenant), tenant)
    sample = ex.review_sample(rows, per_type).select("export_type", "uuid_output", "faculty_id",
                                                     "faculty_role")
    path = os.path.join(new_run_dir(spark, "review_sample"), "samples")
    sample.write.mode("errorifexists").partitionBy("export_type").parquet(path)
    return spark.read.parquet(path).select("export_type", "uuid_output", "faculty_id", "faculty_role")


def enriched_research_keys(cat: Catalogue) -> DataFrame:
    keys = ch.changed_records(cat.change_log, ["ResearchOutput"]).select("uuid", "changeType")
    return keys.join(cat.research_outputs.select("uuid", F.col("title").getField("value").alias("title"),
                                                 F.col("type")), "uuid", "inner")


def undelivered_records(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Changed research outputs that were enriched but produced no export row."""
    cat = Catalogue(spark, tables_dir)
    delivered = ex.all_research_exports(research_input(cat, tenant), tenant).select(
        F.col("uuid_output").alias("uuid"))
    return enriched_research_keys(cat).join(delivered, "uuid", "left_anti").select(
        "uuid", "changeType", "title")


def unmapped_subtypes(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Per scope, changed records whose subtype has no export template."""
    cat = Catalogue(spark, tables_dir)
    ro = enriched_research_keys(cat).select(F.lit(SCHOLARLY).alias("scope"),
                                            term("type", tenant.locale).alias("subtype"))
    ro = ro.withColumn("known", F.col("subtype").isin(list(RESEARCH_EXPORT_TYPES)))
    akeys = ch.changed_records(cat.change_log, ["Activity"]).select("uuid")
    act = cat.activities.join(akeys, "uuid", "inner").select(
        F.lit(CUSTOM).alias("scope"),
        activity_subtype(F.col("typeDiscriminator"), term("type", tenant.locale)).alias("subtype"))
    act = act.withColumn("known", F.col("subtype").isin(list(ACTIVITY_EXPORT_TYPES)))
    rows = ro.unionByName(act)
    unmapped = ~F.coalesce(F.col("known"), F.lit(False))
    agg = rows.groupBy("scope").agg(
        F.count_if(unmapped).alias("unmapped_rows"),
        F.sort_array(F.collect_set(F.when(unmapped, F.col("subtype")))).alias("subtypes"))
    scopes = spark.createDataFrame([(SCHOLARLY,), (CUSTOM,)], "scope string")
    return scopes.join(agg, "scope", "left").select(
        "scope", F.coalesce("unmapped_rows", F.lit(0)).cast("long").alias("unmapped_rows"),
        F.coalesce("subtypes", F.array().cast("array<string>")).alias("subtypes"))


def delivered_rows(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """``scope, type, changetype`` of every research-output and custom-section export row.

    The record, the faculty id and the role decide every cell of a row, so
    distinct keys stand for distinct rows and nothing else is enriched.
    """
    resolved = resolve_persons(cat.persons, cat.directory_users)

    def people(records: DataFrame, listed: str, subtype) -> DataFrame:
        rows = records.select("uuid", "changeType", listed, subtype.alias("subtype"))
        return internal_resolved(en.participants(rows, listed, cat.persons, cat.directory_users, tenant, keep=("uuid", "changeType", "subtype"),
                                                 with_email=False, resolved=resolved))

    named = term("type", tenant.locale)
    research = people(changed_research_outputs(cat), "contributors", named).withColumn("export_type", ex.export_type_of()).where("export_type is not null")
    activities = en.fetch_records(en.changed_keys(cat.change_log, ["Activity"]), cat.activities)
    custom = people(activities, "persons", activity_subtype(F.col("typeDiscriminator"), named)).where(F.col("subtype").isin(list(ACTIVITY_EXPORT_TYPES)))
    custom = custom.select("subtype", "uuid", "faculty_id", "changeType").distinct()
    return (ex.all_research_exports(research, tenant).select(F.lit(SCHOLARLY).alias("scope"), F.col("export_type").alias("type"), "changetype")
            .unionByName(custom.select(F.lit(CUSTOM).alias("scope"), F.col("subtype").alias("type"), F.col("changeType").alias("changetype"))))


def run_summary(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """``scope, status, type, count`` of delivered rows and deletes, and each scope's total where ``total`` holds.

    Detail and totals come from one pass over the delivered rows.
    """
    cat = compacted(cat, new_run_dir(cat.spark, "run_summary"))
    status = F.when(F.col("changetype") == "CREATE", "new").when(F.col("changetype") == "UPDATE", "update")
    deletes = ch.with_scope(cat.change_log).where(ch.is_delete()).select("scope", F.lit("delete").alias("status"), F.lit("(n/a)").alias("type"))
    rows = delivered_rows(cat, tenant).select("scope", status.alias("status"), "type").where("status is not null").unionByName(deletes)
    sets = [["scope", "status", "type"], ["scope"]]
    counts = rows.groupingSets([[F.col(c) for c in columns] for columns in sets], "scope", "status", "type")
    return counts.agg(F.count(F.lit(1)).alias("count"), (F.grouping("status") == 1).alias("total"))


def run_summary_rows(cat: Catalogue, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return run_summary(cat, tenant).where(~F.col("total")).drop("total")


def run_summary_detail(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Delivered rows per scope, status and type, plus one delete row per scope."""
    return run_summary_rows(Catalogue(spark, tables_dir), tenant).orderBy("scope", "status", "type")


def scope_subtotals(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Per-scope totals of the run summary, without a grand total."""
    return run_summary(Catalogue(spark, tables_dir), tenant).where("total").select("scope", F.col("count").alias("total"))


__all__ = [
    "export_journal_articles", "export_books", "export_chapters", "export_proceedings",
    "export_other_outputs", "export_patents", "export_editorials", "export_service_professional",
    "export_service_university", "export_memberships", "export_consulting", "export_collaborators",
    "review_sample", "undelivered_records", "unmapped_subtypes", "run_summary_detail",
    "scope_subtotals",
]
