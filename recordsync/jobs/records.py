"""Record-shape jobs: nested records as flat rows, and a transform spec over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.config import DEFAULT_TENANT, Tenant
from recordsync.operators.spec import apply_spec, flatten_records as flatten_op, locales_of
from recordsync.plans.enrich import storage_ready
from recordsync.sources.tables import Catalogue

RECORD_TABLES = ("research_outputs", "activities", "projects", "awards")


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the catalogue as one flat row, its table in ``source``.

    Each dotted leaf path is a column, with one for every locale that occurs;
    lists stay whole, as JSON text.  Paths that a record's table lacks are null.
    """
    cat = Catalogue(spark, tables_dir)
    flat = []
    for name in RECORD_TABLES:
        records = getattr(cat, name)
        flat.append(storage_ready(flatten_op(records, locales_of(records))).withColumn("source", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), flat)


def card_spec(locale: str) -> list:
    """A short description of any record: what it is, what it is called, who takes part."""
    people = {"type": "join_from_list", "value_paths": [["name", "firstName"], ["name", "lastName"]], "to": "people"}
    return [
        ("kind", [{"type": "add"}, {"type": "fill_from", "source": f"type.term.{locale}"}, {"type": "fill_null", "value": "Unknown"},
                  {"type": "map_values", "mapping": {"article": "Article"}, "default": "__SELF__"}]),
        ("title.value", [{"type": "add"}, {"type": "fill_from", "source": f"title.{locale}"}, {"type": "strip"},
                         {"type": "rename", "to": "name"}]),
        ("people_list", [{"type": "add"}, people, {"type": "drop"}]),
    ]


def apply_transform_spec(spark: SparkSession, tables_dir: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Add a short description to every flattened record with one declarative spec.

    Returns ``source, uuid, kind, name, people`` and all flattened fields, lists
    included, as JSON in ``fields``.
    """
    cat = Catalogue(spark, tables_dir)
    people = {"research_outputs": "contributors", "activities": "persons", "projects": "participants", "awards": "awardHolders"}
    cards = []
    for name in RECORD_TABLES:
        records = getattr(cat, name)
        flat = flatten_op(records, locales_of(records))
        flat = flat.withColumn("people_list", F.col(people[name]))
        for path in (f"title.{tenant.locale}", f"type.term.{tenant.locale}"):
            if path not in flat.columns:
                flat = flat.withColumn(path, F.lit(None).cast("string"))
        out = apply_spec(flat, card_spec(tenant.locale))
        cards.append(out.select(F.lit(name).alias("source"), "uuid", "kind", "name", "people",
                                F.to_json(F.struct(*(F.col(f"`{c}`") for c in out.columns))).alias("fields")))
    return reduce(DataFrame.unionByName, cards)


__all__ = ["flatten_records", "apply_transform_spec"]
