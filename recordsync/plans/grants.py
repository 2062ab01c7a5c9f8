"""Grant enrichment: merge each project with its award, normalise, deliver.

The merge suffixes fields present on both sides (``title_project``,
``title_award``) and keeps one-sided fields under their own names, decided
per record.  The grant fields are then selected from the merged record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsync.config import (AWARD_STATUS_DEFAULT, AWARD_STATUS_MAP, DEFAULT_TENANT,
                               FUNDING_TYPE_GROUP, GRANT_TYPE_MAP, PROJECT_STATUS_GROUP, Tenant)
from recordsync.functions.text import first_item, literal_map, localized, strip, term

PAIR_COLUMNS = ["run_date", "project_uuid", "award_uuid", "changeType", "trigger_family"]


def suffix_merge(with_records: DataFrame, suffix: str = "shared") -> DataFrame:
    """Merge the ``project`` and ``award`` structs of each pair into one flat record.

    ``suffix='shared'``: a field present (non-null) on both sides becomes
    ``<field>_project`` and ``<field>_award``; otherwise it keeps its name
    with whichever side has it.  ``suffix='always'`` suffixes every shared
    field on every record.
    """
    pf = with_records.schema["project"].dataType.fieldNames()
    af = with_records.schema["award"].dataType.fieldNames()
    shared = [f for f in pf if f in af]
    p, a = F.col("project"), F.col("award")
    cols = [F.col(c) for c in PAIR_COLUMNS if c in with_records.columns]
    for f in shared:
        pv, av = p.getField(f), a.getField(f)
        if suffix == "always":
            cols += [pv.alias(f"{f}_project"), av.alias(f"{f}_award")]
            continue
        both = pv.isNotNull() & av.isNotNull()
        cols += [F.when(both, pv).alias(f"{f}_project"), F.when(both, av).alias(f"{f}_award"),
                 F.when(~both, F.coalesce(pv, av)).alias(f)]
    cols += [p.getField(f).alias(f) for f in pf if f not in shared]
    cols += [a.getField(f).alias(f) for f in af if f not in shared]
    return with_records.select(*cols)


GRANT_FIELDS = ["uuid", "project_uuid", "award_uuid", "changeType", "trigger_family", "systemId",
                "title", "contractid", "awardStatus", "awardStatusDate", "awardDate", "startDate",
                "endDate", "totalAwardAmount", "currency", "funder_uuid", "sponsor", "fundingType",
                "grantType", "internal_external", "abstract", "visible", "typeDisc", "url", "description"]


def group_term(groups: str, name: str, locale: str) -> Column:
    """The first classification of the keyword group with this name."""
    group = first_item(F.filter(groups, lambda g: localized(g["name"], locale) == name))
    return term(first_item(group["classifications"]), locale)


def recoded(value: Column, mapping: dict, otherwise: Column) -> Column:
    return F.coalesce(F.try_element_at(literal_map(mapping), value), otherwise)


def normalize_grant(merged: DataFrame, organisations: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Grant fields from merged records; the sponsor is the funder's external-organisation name.

    What a project and its award both have is read from the side that answers
    for it, the project unless said otherwise; dates and money come from
    whichever record holds them.
    """
    at = tenant.locale
    sponsors = (organisations.where(F.col("kind") == "external").groupBy(F.col("uuid").alias("funder_uuid"))
                .agg(F.max(localized("name", at)).alias("sponsor")))
    funding = first_item("fundings")
    funded = merged.withColumn("funder_uuid", funding["funder"]["uuid"]).join(sponsors, "funder_uuid", "left")

    def text(field: str) -> Column:
        return F.coalesce(localized(f"{field}_project", at), localized(f"{field}_award", at))

    def either(field: str) -> Column:
        """The field under whichever names the merge gave it."""
        return F.coalesce(*(c for c in (field, f"{field}_project", f"{field}_award") if c in merged.columns))

    about = F.coalesce("descriptions_project", "descriptions_award")
    kind = F.coalesce(term("type_award", at), term("type_project", at))
    starts = F.coalesce("period.startDate", "actualPeriod.startDate")
    fields = {
        "uuid": either("uuid"),
        "systemId": either("systemId").cast("string"),
        "title": F.coalesce(F.nullif(text("title"), F.lit("")), F.lit("None")),
        "contractid": text("shortTitle"),
        "abstract": localized(first_item(F.filter(about, lambda d: d["type"]["uri"] == tenant.abstract_uri))["value"], at),
        "typeDisc": F.when(F.col("typeDiscriminator_project") != "", "Project").otherwise("Award"),
        "grantType": recoded(kind, GRANT_TYPE_MAP, kind),
        "awardStatus": recoded(group_term("keywordGroups_project", PROJECT_STATUS_GROUP, at), AWARD_STATUS_MAP, F.lit(AWARD_STATUS_DEFAULT)),
        "internal_external": group_term("keywordGroups_award", FUNDING_TYPE_GROUP, at),
        "visible": strip(F.lower(localized("visibility_award.description", at))),
        "startDate": starts, "endDate": F.coalesce("period.endDate", "actualPeriod.endDate"),
        "awardStatusDate": F.coalesce(F.col("awardDate"), starts),
        "totalAwardAmount": funding["awardedAmount"]["value"],
        "currency": F.coalesce(funding["awardedAmount"]["currency"], F.lit(tenant.default_currency)),
        "fundingType": recoded(F.col("sponsor"), tenant.funding_type_map, F.col("sponsor")),
        # The catalogue has neither; the delivery has a column for each.
        "url": F.lit(None).cast("string"), "description": F.lit(None).cast("string"),
    }
    run = [c for c in ("run_date",) if c in merged.columns]
    return funded.select(*run, *(fields[name].alias(name) if name in fields else F.col(name) for name in GRANT_FIELDS))
