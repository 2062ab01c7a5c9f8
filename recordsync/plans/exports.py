"""Export templates: enriched records x resolved internal faculty -> upload rows.

A template is an ordered list of ``(header, column)`` pairs evaluated in one
``select``.  Headers are the target system's display names; the delivered
CSV uses their normalised form (lower case, separators as ``_``) and result
tables use a storage-safe form of that.  Every cell is text and a null cell
is ''.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsync.config import (ACTIVITY_EXPORT_TYPES, DEFAULT_TENANT, PUBLICATION_STATUS_TEXT,
                               RESEARCH_EXPORT_TYPES, Tenant)
from recordsync.functions import formats as fm
from recordsync.functions.text import literal_map
from recordsync.operators.identity import internal_resolved
from recordsync.plans.authors import author_items, coauthor_cell


def csv_header(header: str) -> str:
    """Delivered header: lower case; white space and ``,;{}()=`` as ``_``, collapsed and trimmed."""
    h = re.sub(r"[\s,;{}()=]", "_", header.lower())
    return re.sub(r"_+", "_", h).strip("_")


def table_column(header: str) -> str:
    """Result-table column: the delivered header with every other symbol as ``_``."""
    return re.sub(r"_+", "_", re.sub(r"[^a-z0-9_]", "_", csv_header(header))).strip("_")


def text(c) -> Column:
    """Cell text; null becomes ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def _head(record_id: Column, status: Column, status_date: Column, role: Column):
    return [("Record ID", record_id), ("Faculty ID", text("faculty_id")),
            ("Faculty Percent Contribution", F.lit("")), ("Faculty Role", role),
            ("Status", status), ("Status Date", status_date)]


def _research_head():
    return _head(text("systemId"), text("status"),
                 text(fm.status_date("statusYear", "statusMonth", "statusDay")),
                 fm.research_role_label("role"))


def _research_tail(tenant: Tenant):
    return [("uuid_output", text("uuid")),
            ("Record ID (System_Faculty)", fm.composite_record_id(F.col("systemId").cast("string"),
                                                                  "faculty_id")),
            ("changeType", F.col("changeType")),
            ("Publication Status", F.lit(PUBLICATION_STATUS_TEXT)),
            ("Review", F.lit(tenant.review_text))]


def research_templates(tenant: Tenant = DEFAULT_TENANT, only: str | None = None) -> dict:
    """Ordered ``(header, column)`` lists of the seven research-output export types.

    ``only`` builds just that type's list (column objects are built on demand).
    """
    head, tail = _research_head(), _research_tail(tenant)
    EMPTY = F.lit("")
    PUBLISHER = [("Publisher", text("publisher_name")),
                 ("Publisher City and State", text("publisher_country"))]
    WEB = [("URL", text("url")), ("Description", text("abstract"))]
    CLS = [("<Activity Classification Name>", text("subtype"))]
    PAGES = fm.page_field("numberOfPages", "pages")
    DOI = text(fm.canonical_doi("doi"))
    COAUTHOR = text("coauthor")
    builders = {
        "Journal": lambda: head + [
            ("Semester", fm.semester("statusMonth", "statusDay")), ("Title", text("title")),
            ("Journal Title", text("journal_title")), ("Series Title", text("publicationSeries")),
            ("Month / Season", text("statusMonth")), ("Year", text("statusYear")),
            ("Date Published", EMPTY)] + PUBLISHER + [
            ("Volume", text("volume")), ("Issue Number / Edition", text("journalNumber")),
            ("Page Number", PAGES), ("ISSN", text("issn")), ("DOI", DOI), ("CoAuthor", COAUTHOR)]
            + WEB + [("Impact Factor", text("journal_impact_factor"))] + tail,
        "Book": lambda: head + [
            ("Title", text("title")), ("Series Title", text("publicationSeries")),
            ("Year", text("statusYear")), ("Date Publication", EMPTY)] + PUBLISHER + [
            ("Volume", text("volume")), ("Edition", text("edition")),
            ("Number of Pages", text("numberOfPages")),
            ("ISBN", text(fm.isbn_list("isbn_electronic", "isbn_print", case_insensitive_nan=True))),
            ("DOI", DOI), ("CoAuthor", COAUTHOR), ("CoEditor", text("hostPublicationEditors"))]
            + WEB + CLS + tail,
        "Chapter": lambda: head + [
            ("Chapter Title", text("title")), ("Book Title", text("host_title")),
            ("Series Title", text("publicationSeries")), ("Year", text("statusYear")),
            ("Date Published", EMPTY)] + PUBLISHER + [
            ("Edition", text("edition")), ("Page Number", PAGES), ("ISSN", text("issn")),
            ("DOI", DOI), ("CoAuthor", COAUTHOR), ("CoEditor", text("hostPublicationEditors"))]
            + WEB + CLS + tail,
        "Proceeding": lambda: head + [
            ("Title of Paper", text("title")), ("Title of Published Proceedings", text("host_title")),
            ("Title of Conference", text("event_title")),
            ("Conference Location", text(fm.event_location("event_city", "event_country"))),
            ("Month / Season", text("statusMonth")), ("Year", text("statusYear"))] + PUBLISHER + [
            ("Volume", text("volume")), ("Issue Number / Edition", text("journalNumber")),
            ("Page Number", PAGES), ("DOI", DOI), ("CoAuthor", COAUTHOR),
            ("CoEditor", text("hostPublicationEditors"))] + WEB + CLS + tail,
        "Other": lambda: head + [
            ("Title", text("title")), ("Journal Title", EMPTY),
            ("Series Title", text("publicationSeries")), ("Month", text("statusMonth")),
            ("Year", text("statusYear"))] + PUBLISHER + [
            ("Volume", text("volume")), ("Issue Number / Edition", text("journalNumber")),
            ("Page Number", PAGES), ("ISSN", text("issn")), ("Co-Contributor", COAUTHOR)]
            + WEB + CLS + tail,
        "Patent": lambda: head + [
            ("Title", text("title")), ("Year", text("statusYear")),
            ("Patent ID", text("patent_number")), ("Patent Type", EMPTY),
            ("Patent Nationality", text("country")),
            ("If Patent Cooperation Treaty, List Nations", EMPTY),
            ("Co-Contributor", COAUTHOR)] + WEB + CLS + tail,
        "Editorial": lambda: head + [
            ("Title", text("title")), ("Year", text("statusYear")),
            ("Journal", text("journal_title")), ("Page Numbers", PAGES),
            ("Publisher", text("publisher_name"))] + WEB + [
            ("Impact Factor", text("journal_impact_factor")), ("CoAuthor", COAUTHOR)] + tail,
    }
    names = [only] if only is not None else list(builders)
    return {n: builders[n]() for n in names}


def _custom_head():
    return [("Record ID", text("uuid")), ("Faculty ID", text("faculty_id")),
            ("Subtype", text("subtype")), ("Work Title", text("title"))]


def _dates():
    return [("Start Date", fm.partial_iso_date("start_date_year", "start_date_month", "start_date_day")),
            ("End Date", fm.partial_iso_date("end_date_year", "end_date_month", "end_date_day"))]


def custom_templates(tenant: Tenant = DEFAULT_TENANT) -> dict:
    """Ordered ``(header, column)`` lists of the four custom-section export types."""
    EMPTY = F.lit("")
    tail = [("Status", EMPTY), ("uuid_output", text("uuid")), ("changeType", F.col("changeType")),
            ("Review", F.lit(tenant.review_text))]
    service = (_custom_head() + [("Description", text("descriptions"))] + _dates()
               + [("Organization", text("managing_organization")), ("Num Participants", EMPTY),
                  ("Benefits to University", EMPTY)] + tail)
    consulting = (_custom_head() + [("Description of Engagement", text("descriptions"))] + _dates()
                  + [("Client Name", fm.client_name("member_of_name", "managing_organization")),
                     ("Estimated Hours", EMPTY)] + tail)
    return {
        "Service: Professional": service,
        "Service: University - other than Committees": service,
        "Other: Professional Membership": service,
        "Other: Consulting": consulting,
    }


def render(rows: DataFrame, template, distinct: bool = True) -> DataFrame:
    """One select of the template with result-table column names (distinct rows by default)."""
    cols = [c.alias(table_column(h)) for h, c in template]
    out = rows.select(*cols)
    return out.distinct() if distinct else out


def csv_headers(template) -> list[str]:
    return [csv_header(h) for h, _ in template]


def export_type_of(subtype_col: str = "subtype") -> Column:
    return F.try_element_at(literal_map(RESEARCH_EXPORT_TYPES), F.col(subtype_col))


def research_export_input(main: DataFrame, authors: DataFrame, by: tuple = ()) -> DataFrame:
    """Enriched records joined to their resolved internal authors, with the co-author cell.

    One aggregation per record yields both the co-author cell and the record's
    distinct (faculty id, role label) pairs; every template cell depends on
    the record and that pair only, so the joined rows are already unique.
    Records without a resolved internal author vanish (inner join).  ``by``
    names key columns besides ``uuid``, such as the run's date.
    """
    key = [*by, "uuid"]
    faculty = internal_resolved(authors)
    label = fm.research_role_label("role")
    per_record = faculty.groupBy(*key).agg(
        coauthor_cell(F.collect_list(author_items())).alias("coauthor"),
        F.collect_set(F.struct(F.col("faculty_id").alias("faculty_id"), label.alias("role"))).alias("_keys"))
    keys = per_record.select(*key, "coauthor", F.explode("_keys").alias("_k")).select(*key, "coauthor", "_k.faculty_id", "_k.role")
    rec = main.withColumn("export_type", export_type_of()).where(F.col("export_type").isNotNull())
    return rec.join(keys, key, "inner")


def research_export(joined: DataFrame, export_type: str, tenant: Tenant = DEFAULT_TENANT,
                    template=None) -> DataFrame:
    """Rows of one research-output export type from ``research_export_input``."""
    tpl = template or research_templates(tenant, export_type)[export_type]
    return render(joined.where(F.col("export_type") == export_type), tpl, distinct=False)


def all_research_exports(joined: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Key columns of every research-output export row with its type.

    Every template cell is a function of the record, the faculty id and the
    role label, so the distinct keys equal the distinct rendered rows; one
    projection serves all seven types instead of seven renders.
    """
    return joined.select(
        "export_type", text("uuid").alias("uuid_output"), text("faculty_id").alias("faculty_id"),
        fm.research_role_label("role").alias("faculty_role"),
        F.col("changeType").alias("changetype")).distinct()


def custom_export_input(activity_rows: DataFrame) -> DataFrame:
    """Custom-section rows whose participant is internal and resolved."""
    act_map = {k: k for k in ACTIVITY_EXPORT_TYPES}
    return internal_resolved(activity_rows).withColumn(
        "export_type", F.try_element_at(literal_map(act_map), F.col("subtype")))


def custom_export(rows: DataFrame, subtype: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    tpl = custom_templates(tenant)[subtype]
    return render(rows.where(F.col("subtype") == subtype), tpl)


def collaborators(authors: DataFrame, delivered_keys: DataFrame, main: DataFrame, by: tuple = ()) -> DataFrame:
    """Every author, external included, of records with at least one export row."""
    rec = main.select(*by, "uuid", F.col("systemId").cast("string").alias("record_id"))
    keys = delivered_keys.select(*by, F.col("uuid_output").alias("uuid")).distinct()
    a = authors.join(keys, [*by, "uuid"], "left_semi").join(rec, [*by, "uuid"], "inner")
    null = F.lit(None).cast("string")
    return a.select(*by, "record_id", "faculty_id", "first_name", null.alias("middle_initial"), "last_name",
                    "role", null.alias("percent_effort"), "sort_order",
                    null.alias("custom_coauthor_classifications"), F.col("record_id").alias("system_id"),
                    "uuid", F.col("changeType").alias("changetype")).distinct()


def review_sample(rows: DataFrame, per_type: int = 50, type_col: str = "export_type",
                  key_cols=("uuid_output", "faculty_id", "faculty_role")) -> DataFrame:
    """Up to ``per_type`` rows per type, chosen by a hash of the row's key.

    The choice depends only on row content, so reruns and repartitioning give
    the same sample.  ``row_number() <= n`` lets Spark keep a per-partition
    top-n before the shuffle, so no task ever holds a whole type.
    """
    from pyspark.sql.window import Window
    h = F.xxhash64(*[F.col(c) for c in key_cols])
    w = Window.partitionBy(type_col).orderBy(h, *[F.col(c) for c in key_cols])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_type).drop("_rn")


def grant_template(tenant: Tenant = DEFAULT_TENANT):
    """Ordered ``(header, column)`` list of the grant export (co-investigators left out)."""
    return [
        ("Record ID", text("uuid")), ("Faculty ID", text("faculty_id")),
        ("Faculty Percent Contribution", F.lit("")), ("Faculty Role", fm.grant_role_label("role")),
        ("Status", text("awardStatus")), ("Status Date", text("awardStatusDate")),
        ("Title", text("title")), ("Sponsor", text("sponsor")),
        ("Grant ID / Contract ID", text("contractid")), ("Award Date", text("awardDate")),
        ("Start Date", text("startDate")), ("End Date", text("endDate")),
        ("Type of Funding", text("fundingType")), ("Total Funding", text("totalAwardAmount")),
        ("Currency", text("currency")), ("Abstract", text("abstract")),
        ("Description", text("description")), ("URL", text("url")),
        ("Type of Grant", text("grantType")), ("uuid_output", text("uuid")),
        ("Record ID (System_Faculty)", fm.composite_record_id(F.col("uuid"), "faculty_id")),
        ("changeType", F.col("changeType")), ("Review", F.lit(tenant.review_text)),
    ]


def grant_export(grants: DataFrame, participants: DataFrame, tenant: Tenant = DEFAULT_TENANT, by: tuple = ()) -> DataFrame:
    """Grant rows, one per distinct (grant, resolved internal participant); ``by`` columns come last."""
    fac = internal_resolved(participants).select(
        *by, F.col("grant_uuid").alias("uuid"), F.col("award_uuid").alias("_award"), "faculty_id", "role")
    g = grants.withColumnRenamed("award_uuid", "_own").join(fac, [*by, "uuid"]).where(F.col("_own").eqNullSafe(F.col("_award")))
    return render(g, [*grant_template(tenant), *((c, F.col(c)) for c in by)])


def grant_collaborators(participants: DataFrame, delivered_keys: DataFrame, grants: DataFrame, by: tuple = ()) -> DataFrame:
    """Every participant, external included, of grants with at least one export row."""
    rec = grants.select(*by, F.col("uuid").alias("grant_uuid"), F.col("award_uuid").alias("_award"),
                        F.col("systemId").cast("string").alias("record_id")).distinct()
    keys = delivered_keys.select(*by, F.col("uuid_output").alias("grant_uuid")).distinct()
    p = participants.join(keys, [*by, "grant_uuid"], "left_semi").join(rec, [*by, "grant_uuid"])
    p = p.where(F.col("award_uuid").eqNullSafe(F.col("_award")))
    null = F.lit(None).cast("string")
    return p.select(*by, "record_id", "faculty_id", "first_name", null.alias("middle_initial"), "last_name",
                    "role", null.alias("percent_effort"), "sort_order",
                    null.alias("custom_coauthor_classifications"), F.col("record_id").alias("system_id"),
                    F.col("grant_uuid").alias("uuid"), F.col("changeType").alias("changetype")).distinct()
