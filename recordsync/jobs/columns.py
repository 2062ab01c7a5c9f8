"""Jobs that apply one export cell rule to a whole table.

They exist so each rule can be run, checked and timed on its own over full
tables; the export templates use the same functions inside their selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.config import DEFAULT_LOCALE
from recordsync.functions import formats as fm
from recordsync.functions.text import first_item, localized, term
from recordsync.sources.csv_files import csv_cells as _csv_cells
from recordsync.sources.tables import Catalogue


def _status_parts(ro: DataFrame) -> DataFrame:
    item = fm.status_item("publicationStatuses")
    date = item.getField("publicationDate")
    return ro.select("uuid", date.getField("year").alias("y"), date.getField("month").alias("m"),
                     date.getField("day").alias("d"))


def status_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status date ``MM/dd/yyyy`` of every research output."""
    p = _status_parts(Catalogue(spark, tables_dir).research_outputs)
    return p.select("uuid", fm.status_date("y", "m", "d").alias("status_date"))


def semester(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semester label of every research output's status date."""
    p = _status_parts(Catalogue(spark, tables_dir).research_outputs)
    return p.select("uuid", fm.semester("m", "d").alias("semester"))


def month_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Month yyyy`` label of every research output's status date."""
    p = _status_parts(Catalogue(spark, tables_dir).research_outputs)
    return p.select("uuid", fm.month_year("y", "m").alias("month_year"))


def academic_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Academic term label of every research output's status date."""
    p = _status_parts(Catalogue(spark, tables_dir).research_outputs)
    return p.select("uuid", fm.academic_term("y", "m").alias("academic_term"))


def canonical_doi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical DOI link of each research output's first electronic version."""
    ro = Catalogue(spark, tables_dir).research_outputs
    doi = first_item("electronicVersions").getField("doi")
    return ro.select("uuid", fm.canonical_doi(doi).alias("canonical_doi"))


def isbn_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISBN cell: first electronic and first print ISBN, cleaned and joined."""
    ro = Catalogue(spark, tables_dir).research_outputs
    return ro.select("uuid", fm.isbn_list(first_item("electronicISBNs"),
                                          first_item("printISBNs")).alias("isbn"))


def page_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page cell: number of pages, else the cleaned pages text."""
    ro = Catalogue(spark, tables_dir).research_outputs
    return ro.select("uuid", fm.page_field("numberOfPages", "pages").alias("page"))


def partial_iso_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO start and end dates of activities from partial date parts."""
    act = Catalogue(spark, tables_dir).activities

    def iso(which):
        p = F.col("period").getField(which)
        return fm.partial_iso_date(p.getField("year"), p.getField("month"), p.getField("day"))
    return act.select("uuid", iso("startDate").alias("start_date"), iso("endDate").alias("end_date"))


def person_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name ``Last, First Middle`` of every person."""
    p = Catalogue(spark, tables_dir).persons
    n = F.col("name")
    return p.select("uuid", fm.person_name(n.getField("firstName"), n.getField("middleName"),
                                           n.getField("lastName")).alias("display_name"))


def role_label(spark: SparkSession, tables_dir: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Target-system role label of every contributor and grant participant."""
    cat = Catalogue(spark, tables_dir)

    def roles(df, source, list_col, label_fn):
        ex = df.select("uuid", F.posexplode(list_col).alias("pos", "p"))
        raw = term(F.col("p").getField("role"), locale)
        return ex.select(F.lit(source).alias("source"), "uuid",
                         (F.col("pos") + 1).cast("int").alias("sort_order"),
                         raw.alias("raw"), label_fn(raw).alias("label"))
    return (roles(cat.research_outputs, "research_output", "contributors", fm.research_role_label)
            .unionByName(roles(cat.projects, "project", "participants", fm.grant_role_label))
            .unionByName(roles(cat.awards, "award", "awardHolders", fm.grant_role_label)))


def normalize_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical form of the directory's user ids."""
    d = Catalogue(spark, tables_dir).directory_users
    return d.select("seq", "userid", fm.normalize_id("userid").alias("id"))


def event_location(spark: SparkSession, tables_dir: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """``city, country`` of every event venue."""
    v = Catalogue(spark, tables_dir).venues.where(F.col("kind") == "event")
    return v.select("uuid", fm.event_location("city", term("country", locale)).alias("location"))


def public_flag(spark: SparkSession, tables_dir: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Public-display flag of research outputs from their visibility text."""
    ro = Catalogue(spark, tables_dir).research_outputs
    vis = localized(F.col("visibility").getField("description"), locale)
    return ro.select("uuid", fm.public_flag(vis).alias("public"))


def peer_review_label(spark: SparkSession, tables_dir: str, field: str = "peerReview") -> DataFrame:
    """Peer-review label of every research output from its peer-review field.

    Records without the field (the column is absent from the table) get a
    null label, as an unknown value does.
    """
    ro = Catalogue(spark, tables_dir).research_outputs
    value = F.col(field) if field in ro.columns else F.lit(None).cast("string")
    return ro.select("uuid", value.cast("string").alias("peer_review"),
                     fm.peer_review_label(value).alias("label"))


def display_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report display text of matched counts and match rates of the run counters."""
    rs = Catalogue(spark, tables_dir).run_summaries
    return rs.select("seq", fm.count_text("matched").alias("matched_text"),
                     fm.rate_text("matched", "total_source").alias("rate_text"))


def csv_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directory rendered as upload-ready text cells."""
    return _csv_cells(Catalogue(spark, tables_dir).directory_users)


def host_work_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title of the larger work, ``title: subtitle``, of every research output."""
    ro = Catalogue(spark, tables_dir).research_outputs
    return ro.select("uuid", fm.host_work_title(
        F.col("hostPublicationTitle").getField("value"),
        F.col("hostPublicationSubTitle").getField("value")).alias("host_work_title"))


__all__ = [
    "status_date", "semester", "month_year", "academic_term", "canonical_doi", "isbn_list",
    "page_field", "partial_iso_date", "person_name", "role_label", "normalize_id",
    "event_location", "public_flag", "peer_review_label", "display_numbers", "csv_cells",
    "host_work_title",
]
