"""Dimension syncs: expected rows, incremental refresh and upsert laws."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from recordsync.jobs import dimensions as jd
from recordsync.operators import dimensions as dm
from tests.compare import assert_same


def test_person_sync_full_load(spark, sf001):
    out = jd.sync_persons(spark, sf001)
    assert_same(out.drop("ingest_ts"), sf001, jd.PERSON_DIMENSION_SQL)


def test_venue_and_organisation_sync(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(jd.sync_venues(spark, d).drop("ingest_ts"), d, jd.VENUE_DIMENSION_SQL)
        assert_same(jd.sync_organisations(spark, d).drop("ingest_ts"), d, jd.ORGANISATION_DIMENSION_SQL)


def test_keyed_upsert_rows(spark, sf001, odd):
    for d in (sf001, odd):
        out = jd.keyed_upsert(spark, d)
        assert_same(out.drop("ingest_ts"), d, jd.KEYED_UPSERT_SQL)
        kept = out.where(~F.col("from_batch")).join(
            spark.read.parquet(os.path.join(d, "persons.parquet")).select("uuid", "createdDate"), "uuid")
        assert kept.where(F.col("ingest_ts") != F.col("createdDate")).count() == 0


def test_incremental_sync_is_idempotent_and_resumes(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="dim-"), "persons")
    first = jd.sync_persons(spark, sf001, dimension_dir=root)
    table = dm.VersionedTable(spark, root)
    assert table.current_version() == 1
    n = first.count()
    # A second run only re-reads persons created within a day of the newest
    # ingest time; they replace themselves, so the rows stay the same.
    second = jd.sync_persons(spark, sf001, dimension_dir=root)
    assert second.count() == n
    assert second.select("uuid").distinct().count() == n
    assert second.drop("ingest_ts").exceptAll(first.drop("ingest_ts")).count() == 0


def identity(df):
    return df


def test_empty_batch_commits_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="dim-"), "t")
    table = dm.VersionedTable(spark, root)
    src = spark.createDataFrame([("a", 1, dt.datetime(2026, 1, 1))], "uuid string, v int, createdDate timestamp")
    dm.sync_dimension(table, src, identity, ["uuid"], dt.datetime(2025, 1, 1))
    assert table.current_version() == 1
    dm.sync_dimension(table, src, identity, ["uuid"], dt.datetime(2025, 1, 1),
                      run_ts=dt.datetime(2030, 1, 1))
    assert table.current_version() == 1


def test_upsert_replaces_matches_and_never_deletes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "uuid string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "uuid string, v int")
    out = {r.uuid: r.v for r in dm.upsert(target, batch, ["uuid"]).collect()}
    assert out == {"a": 1, "b": 20, "c": 30}
    again = {r.uuid: r.v for r in dm.upsert(dm.upsert(target, batch, ["uuid"]), batch, ["uuid"]).collect()}
    assert again == out
    empty = batch.limit(0)
    assert sorted(dm.upsert(target, empty, ["uuid"]).collect()) == sorted(target.collect())


def test_high_water_mark_default_when_empty(spark):
    default = dt.datetime(2026, 1, 1)
    empty = spark.createDataFrame([], "ingest_ts timestamp")
    assert dm.high_water_mark(empty, default).first()["since"] == default
    one = spark.createDataFrame([(dt.datetime(2026, 3, 5, 12),)], "ingest_ts timestamp")
    assert dm.high_water_mark(one, default).first()["since"] == dt.datetime(2026, 3, 4, 12)


def test_commit_survives_leftovers_of_a_failed_attempt(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="dim-"), "t")
    # A folder left behind by an attempt that failed before committing.
    os.makedirs(os.path.join(root, "version=1-failed"))
    with open(os.path.join(root, "version=1-failed", "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    table = dm.VersionedTable(spark, root)
    assert table.read() is None
    df = spark.createDataFrame([("a", 1)], "uuid string, v int")
    assert table.commit(df) == 1
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_full_reload_upserts_and_never_deletes(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="dim-"), "t")
    table = dm.VersionedTable(spark, root)
    first = spark.createDataFrame([("a", 1, dt.datetime(2026, 1, 1)), ("b", 2, dt.datetime(2026, 1, 1))],
                                  "uuid string, v int, createdDate timestamp")
    dm.sync_dimension(table, first, identity, ["uuid"], dt.datetime(2025, 1, 1))
    second = spark.createDataFrame([("b", 20, dt.datetime(2020, 1, 1))], "uuid string, v int, createdDate timestamp")
    out = dm.sync_dimension(table, second, identity, ["uuid"], dt.datetime(2025, 1, 1), incremental=False)
    assert {r.uuid: r.v for r in out.collect()} == {"a": 1, "b": 20}
