"""Metrics and reports reconcile with the rows they summarise; profiles match a brute-force walk."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import recordsync.jobs as jobs
from recordsync.config import CUSTOM, SCHOLARLY
from recordsync.functions.formats import peer_review_label


def metric_map(df):
    return {(r.scope, r.metric, r.dimension): r.value for r in df.collect()}


def test_metrics_pivot_fills_every_expected_key(spark, sf001):
    pivot = jobs.metrics_pivot(spark, sf001)
    keys = {(s, m, d) for s, m, d, _ in jobs.metrics.expected_metric_keys()}
    got = metric_map(pivot)
    assert set(got) == keys
    long = metric_map(jobs.delivery_metrics(spark, sf001))
    for k, v in got.items():
        assert v == long.get(k, None if k[1] == "faculty_match_rate" else 0.0)


def test_deletions_report_counts_deletes(spark, sf001):
    rep = jobs.deletions_report_table(spark, sf001).collect()
    deletes = {r.scope: r["count"] for r in jobs.tombstones(spark, sf001).groupBy("scope").count().collect()}
    per = {r.item: (r["count"], r.pct) for r in rep if r.section == "deletions"}
    shown = {s: deletes[s] for s in (SCHOLARLY, CUSTOM) if s in deletes}
    top = max(shown.values())
    assert per == {s: (n, round(n * 100 / top)) for s, n in shown.items()}
    assert [r["count"] for r in rep if r.item == "deleted"] == [sum(shown.values())]




def test_flattened_records_hold_every_leaf_and_locale(spark, sf001):
    """Filled values per column, counted again in plain Python over one table."""
    flat = jobs.flatten_records(spark, sf001).where(F.col("source") == "research_outputs")
    t = pq.read_table(os.path.join(sf001, "research_outputs.parquet"))
    counts = {}
    for row in t.to_pylist():
        for name, value in row.items():
            walk(value, t.schema.field(name).type, name, counts)
    assert counts["abstract.en_US"] > 0 and counts["contributors"] > 0
    found = flat.agg(*[F.count(f"`{path}`").alias(str(k)) for k, path in enumerate(counts)]).first()
    assert dict(zip(counts, found)) == counts


def walk(value, typ, path, counts):
    import pyarrow as pa
    if pa.types.is_struct(typ):
        for i in range(typ.num_fields):
            f = typ.field(i)
            walk(None if value is None else value.get(f.name), f.type, f"{path}.{f.name}", counts)
    elif pa.types.is_map(typ):
        d = dict(value) if value is not None else {}
        for locale in ("en_GB", "en_US"):
            counts[f"{path}.{locale}"] = counts.get(f"{path}.{locale}", 0) + (d.get(locale) is not None)
    else:
        counts[path] = counts.get(path, 0) + (value is not None)


def test_transform_spec_describes_every_record_and_keeps_its_lists(spark, sf001):
    out = jobs.apply_transform_spec(spark, sf001)
    by = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    for name in ("research_outputs", "activities", "projects", "awards"):
        assert by[name] == spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).count()
    lists = out.where(F.col("source") == "research_outputs").where(F.col("fields").contains('"contributors":[{'))
    assert lists.count() > 0 and lists.where("people is null").count() < lists.count()


def test_peer_review_labels(spark):
    vals = [" TRUE ", "1", "y", "No", "0", "n", "maybe", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.l for r in df.select(peer_review_label("v").alias("l")).collect()]
    assert got == ["Blind Peer Reviewed"] * 3 + ["Not Peer-reviewed"] * 3 + [None, None]
