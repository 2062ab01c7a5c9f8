"""Dimension lookups: venues, organisation names and yearly journal metrics.

Each lookup is reduced to one row per join key before it is joined, so the
joins never multiply record rows.  These tables are dimension-sized; the
optimizer broadcasts them when their measured size is under the broadcast
threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import localized, term


def publisher_lookup(venues: DataFrame, locale: str) -> DataFrame:
    """``publisher_uuid, publisher_name, publisher_country`` of publisher venues."""
    countries = F.filter(F.transform("countries", lambda t: term(t, locale)), lambda v: v.isNotNull())
    return venues.where(F.col("kind") == "publisher").select(
        F.col("uuid").alias("publisher_uuid"),
        F.col("name").alias("publisher_name"),
        F.nullif(F.array_join(countries, "; "), F.lit("")).alias("publisher_country"))


def event_lookup(venues: DataFrame, locale: str) -> DataFrame:
    """``event_uuid`` and six ``event_*`` attributes of event venues."""
    return venues.where(F.col("kind") == "event").select(
        F.col("uuid").alias("event_uuid"),
        term("type", locale).alias("event_type"),
        localized("title", locale).alias("event_title"),
        F.col("city").alias("event_city"),
        term("country", locale).alias("event_country"),
        F.col("lifecycle").getField("startDate").alias("event_start"),
        F.col("lifecycle").getField("endDate").alias("event_end"))


def org_names(organisations: DataFrame, locale: str) -> DataFrame:
    """``org_uuid, org_name``; an external row wins over an internal one."""
    pri = F.when(F.col("kind") == "external", 1).otherwise(0)
    return organisations.groupBy(F.col("uuid").alias("org_uuid")).agg(
        F.max_by(localized("name", locale), pri).alias("org_name"))


def yearly_metric(metrics: DataFrame, metric_id: str = "impactFactor") -> DataFrame:
    """``journal_id, year, value``: the first ``metric_id`` entry of the lowest-position row.

    Only rows that carry the metric compete, and the metric id must match
    exactly.  Rows without a year never match a record.
    """
    ex = metrics.where(F.col("year").isNotNull()).select(
        "journal_id", "year", "item_pos",
        F.posexplode("metricValues").alias("entry_pos", "mv"))
    hits = ex.where(F.col("mv").getField("metricId") == metric_id)
    return hits.groupBy("journal_id", "year").agg(
        F.min_by(F.col("mv").getField("decimalValue"),
                 F.struct("item_pos", "entry_pos")).alias("value"))
