"""The flat fields that exports read, selected from nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsync.functions.formats import clean_name, status_item
from recordsync.functions.text import blank, first_item, join_nn, localized, term


def joined(items: str, value=lambda x: x, distinct: bool = False) -> Column:
    """The non-blank values of a list's items, joined with ``; ``; null if none."""
    values = F.filter(F.transform(items, value), lambda v: ~blank(v))
    return F.nullif(F.array_join(F.array_distinct(values) if distinct else values, "; "), F.lit(""))


def unless_blank(value: Column) -> Column:
    return F.when(~blank(value), value)


def research_output_fields(records: DataFrame, locale: str) -> DataFrame:
    """One flat row per research output; its contributors stay a list."""
    status = status_item("publicationStatuses")
    date = status["publicationDate"]
    journal = F.col("journalAssociation")
    scopus = first_item(F.filter("identifiers", lambda i: i["idSource"] == "Scopus"))
    keys = [c for c in ("run_date", "uuid", "systemId", "createdDate", "changeType", "contributors") if c in records.columns]
    return records.select(
        *keys,
        F.col("title.value").alias("title"), F.col("subTitle.value").alias("subTitle"),
        term("type", locale).alias("subtype"), localized("abstract", locale).alias("abstract"),
        term("country", locale).alias("country"), localized("visibility.description", locale).alias("visibility"),
        localized("workflow.description", locale).alias("workflow"),
        # When and how it was published
        term(status["publicationStatus"], locale).alias("status"),
        *(date[part].alias(f"status{part.capitalize()}") for part in ("year", "month", "day")),
        F.col("publisher.uuid").alias("publisher_uuid"), F.col("event.uuid").alias("event_uuid"),
        journal["journal"]["uuid"].alias("journal_id"), journal["title"]["title"].alias("journal_title"),
        journal["issn"]["issn"].alias("issn"),
        F.col("hostPublicationTitle.value").alias("host_title"), F.col("hostPublicationSubTitle.value").alias("host_subtitle"),
        "volume", "edition", "journalNumber", "pages", "numberOfPages", F.col("patentNumber").alias("patent_number"),
        # Identifiers and lists in one cell
        scopus["value"].alias("scopus_id"),
        joined("electronicVersions", lambda v: v["doi"], distinct=True).alias("doi"),
        joined("electronicISBNs", clean_name).alias("isbn_electronic"), joined("printISBNs", clean_name).alias("isbn_print"),
        joined("links", lambda v: v["url"]).alias("url"), joined("organizations", lambda v: v["uuid"]).alias("organizations"),
        joined("publicationSeries", lambda v: v["name"]["value"]).alias("publicationSeries"),
        joined("hostPublicationEditors", lambda v: join_nn(" ", unless_blank(v["firstName"]), unless_blank(v["lastName"])))
        .alias("hostPublicationEditors"))


def activity_fields(records: DataFrame, locale: str) -> DataFrame:
    """One flat row per activity, without its participants."""
    keys = [c for c in ("run_date", "uuid", "systemId", "changeType") if c in records.columns]
    dates = [F.col(f"period.{side}Date.{part}").alias(f"{side}_date_{part}")
             for side in ("start", "end") for part in ("year", "month", "day")]
    return records.select(
        *keys, localized("title", locale).alias("title"),
        join_nn(": ", unless_blank(F.col("typeDiscriminator")), unless_blank(term("type", locale))).alias("subtype"),
        first_item("prettyUrlIdentifiers").alias("url"), joined("descriptions", lambda d: localized(d["value"], locale)).alias("descriptions"),
        F.col("managingOrganization.uuid").alias("managing_organization_uuid"),
        F.coalesce("memberOf.externalOrganization.uuid", "memberOf.organization.uuid").alias("member_of_uuid"), *dates)
