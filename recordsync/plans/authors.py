"""Author lists and identity match rates over participant rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.functions.formats import person_name, research_role_label
from recordsync.functions.text import blank


def author_items(label_fn=research_role_label) -> F.Column:
    """Sortable struct of one author row whose ``text`` is ``Last, First |Role|`` (null if nameless)."""
    name = person_name("first_name", F.lit(None).cast("string"), "last_name")
    item = F.concat(name, F.lit(" |"), label_fn(F.col("role")), F.lit("|"))
    return F.struct(F.col("sort_order").isNull().alias("a"), F.col("sort_order").alias("b"),
                    F.col("last_name").isNull().alias("c"), F.col("last_name").alias("d"),
                    F.col("first_name").isNull().alias("e"), F.col("first_name").alias("f"),
                    item.alias("text"))


def coauthor_cell(items: F.Column) -> F.Column:
    """Join sorted author items: nameless skipped, repeated (name, role) kept once; null if none."""
    texts = F.filter(F.transform(F.sort_array(items), lambda s: s.getField("text")), lambda t: t.isNotNull())
    return F.nullif(F.array_join(F.array_distinct(texts), "; "), F.lit(""))


def author_string(authors: DataFrame, key: str = "uuid", label_fn=research_role_label) -> DataFrame:
    """Per record, ``Last, First |Role|`` items joined with ``'; '``.

    Items are ordered by ``sort_order`` (nulls last), last name and first
    name; nameless rows are skipped and a repeated (name, role) pair is kept
    only at its first place.  Null when every row was skipped.  The grouping
    gathers one record's authors, which the record itself already held in a
    single row.
    """
    grouped = authors.groupBy(key).agg(F.collect_list(author_items(label_fn)).alias("_items"))
    return grouped.select(key, coauthor_cell(F.col("_items")).alias("coauthor"))


def match_rate(rows: DataFrame, group: str = "scope") -> DataFrame:
    """Resolved internal rows over internal rows; null (not 0) without internal rows."""
    internal = F.col("internal") == 1
    resolved = internal & ~blank("faculty_id")
    return rows.groupBy(group).agg(
        F.count_if(internal).alias("internal_rows"),
        F.count_if(resolved).alias("resolved_rows")).select(
        group, "internal_rows", "resolved_rows",
        F.try_divide(F.col("resolved_rows").cast("double"), F.col("internal_rows")).alias("rate"))
