"""Restart, replay, determinism and plan properties of whole runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import recordsync.jobs as jobs
from recordsync.config import SCHOLARLY
from recordsync.operators import changes as ch
from recordsync.plans import exports as ex
from recordsync.sources.csv_files import CSV_OPTIONS, write_routed_csv
from recordsync.sources.run_tables import latest_run, read_run_table, write_run_table
from recordsync.sources.tables import Catalogue


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def expected_ingest(ev):
    return ch.apply_allow_lists(ch.last_events(ch.with_scope(ev))).select(
        "scope", "uuid", "changeType", "familySystemName", "version", "seq")


def grown_feed(ev):
    """The first half of the feed, then all of it, as two landed table folders."""
    mid = ev.approxQuantile("seq", [0.5], 0.0)[0]
    early, late = fresh("feed-"), fresh("feed-")
    ev.where(F.col("seq") <= mid).write.parquet(os.path.join(early, "change_log.parquet"))
    ev.write.parquet(os.path.join(late, "change_log.parquet"))
    return early, late, mid


def test_stream_restart_on_a_grown_feed_matches_one_batch(spark, sf001):
    ev = Catalogue(spark, sf001).change_log
    early, late, _ = grown_feed(ev)
    state = fresh("stream-")
    for tables in (early, late, late):
        got = jobs.ingest_changes_streaming(spark, tables, state_dir=state, files_per_trigger=2)
    want = expected_ingest(ev)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_second_ingest_of_a_day_returns_only_its_own_rows(spark, sf001):
    ev = Catalogue(spark, sf001).change_log
    early, late, mid = grown_feed(ev)
    state = fresh("ingest-")
    first = jobs.ingest_changes(spark, early, "2026-07-30", state_dir=state)
    second = jobs.ingest_changes(spark, late, "2026-07-30", state_dir=state)
    assert sorted(first.collect()) == sorted(expected_ingest(ev.where(F.col("seq") <= mid)).collect())
    assert sorted(second.collect()) == sorted(expected_ingest(ev.where(F.col("seq") > mid)).collect())
    assert jobs.ingest_changes(spark, late, "2026-07-30", state_dir=state).count() == 0


def test_rerun_of_a_batch_replaces_it(spark):
    path = os.path.join(fresh("runs-"), "t")
    df = spark.createDataFrame([("a",), ("b",)], "uuid string")
    write_run_table(df, path, "2026-07-01", "b1")
    write_run_table(df, path, "2026-07-01", "b1")
    write_run_table(df.limit(1), path, "2026-07-01", "b2")
    assert read_run_table(spark, path, "uuid STRING").count() == 3


def test_an_empty_rerun_leaves_no_rows_and_a_failed_one_the_earlier_rows(spark):
    path = os.path.join(fresh("runs-"), "t")
    df = spark.createDataFrame([("a",), ("b",)], "uuid string")
    write_run_table(df, path, "2026-07-01", "b1")
    write_run_table(df, path, "2026-07-02", "b1")
    failing = df.select(F.when(F.col("uuid") == "b", F.raise_error(F.lit("lost"))).otherwise(F.col("uuid")).cast("string").alias("uuid"))
    with pytest.raises(Exception, match="lost"):
        write_run_table(failing, path, "2026-07-01", "b1")
    assert read_run_table(spark, path, "uuid STRING", run_date="2026-07-01").count() == 2
    write_run_table(df.where("uuid = 'c'"), path, "2026-07-02", "b1")
    assert read_run_table(spark, path, "uuid STRING", run_date="2026-07-02").count() == 0
    assert read_run_table(spark, path, "uuid STRING").count() == 2
    assert latest_run(spark, path, "uuid STRING").count() == 0
    assert latest_run(spark, os.path.join(path, "absent"), "uuid STRING").columns == ["uuid", "run_date", "batch_id"]


def test_review_sample_is_reproducible(spark, sf001):
    a = jobs.review_sample(spark, sf001).collect()
    b = jobs.review_sample(spark, sf001).collect()
    assert sorted(a) == sorted(b)
    keys = ex.all_research_exports(jobs.exports.research_input(Catalogue(spark, sf001)))
    shuffled = ex.review_sample(keys.repartition(13)).select("export_type", "uuid_output", "faculty_id",
                                                             "faculty_role").collect()
    assert sorted(shuffled) == sorted(a)
    per_type = {r.export_type: r["count"] for r in keys.groupBy("export_type").count().collect()}
    got = {}
    for r in a:
        got[r.export_type] = got.get(r.export_type, 0) + 1
    assert got == {t: min(50, n) for t, n in per_type.items()}


def test_approximate_daily_counts_are_close(spark, sf001):
    approx = jobs.changed_records_per_day_approx(spark, sf001)
    ev = Catalogue(spark, sf001).change_log
    exact = ev.groupBy(F.to_date("ts").alias("day"), "familySystemName").agg(
        F.countDistinct("uuid").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["day", "familySystemName"]).collect()
    assert len(rows) == exact.count() == approx.count()
    assert all(r.events == r.n for r in rows)
    close = sum(abs(r.approx_records - r.exact) <= 0.05 * r.exact for r in rows)
    assert close >= 0.95 * len(rows)


def test_delivered_and_undelivered_partition_enriched(spark, sf001):
    cat = Catalogue(spark, sf001)
    enriched = {r.uuid for r in jobs.enrich_research_output(spark, sf001).select("uuid").collect()}
    undelivered = {r.uuid for r in jobs.undelivered_records(spark, sf001).collect()}
    delivered = {r.uuid_output for r in ex.all_research_exports(jobs.exports.research_input(cat)).collect()}
    assert delivered | undelivered == enriched and not (delivered & undelivered)


def test_deliver_scope_agrees_with_run_summary(spark, sf001):
    summary = jobs.deliver_scope(spark, sf001, SCHOLARLY)
    detail = jobs.run_summary_detail(spark, sf001).where(F.col("scope") == SCHOLARLY)
    assert sorted(summary.collect()) == sorted(detail.collect())


def test_routed_csv_round_trip(spark):
    base = fresh("csv-")
    # Made-up cell values with quotes, separators, padding and missing values.
    rows = [("a", 'say "hi", then', "CREATE"), ("b", "  padded  ", "UPDATE"), ("c", None, "UPDATE"),
            ("d", "nan", "DELETE")]
    df = spark.createDataFrame(rows, "k string, v string, changetype string")
    path = os.path.join(base, "out")
    write_routed_csv(df, path, "changetype")
    assert sorted(n for n in os.listdir(path) if not n.startswith(("_", "."))) == ["new", "updates"]
    raw = ""
    for root, _, files in os.walk(os.path.join(path, "new")):
        for f in files:
            if f.endswith(".csv"):
                raw += open(os.path.join(root, f), encoding="utf-8").read()
    assert raw == 'k,v\na,"say ""hi"", then"\n'
    got = sorted((r.k, r.v, route) for route in ("new", "updates")
                 for r in spark.read.options(**CSV_OPTIONS).csv(os.path.join(path, route)).collect())
    assert got == [("a", 'say "hi", then', "new"), ("b", "  padded  ", "updates"), ("c", None, "updates")]


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf0001):
    bad = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
    cat = Catalogue(spark, sf0001)
    frames = [ex.research_export(jobs.exports.research_input(cat), "Journal"),
              jobs.identity_match_rate(spark, sf0001), jobs.metrics_pivot(spark, sf0001),
              jobs.deletions_report_table(spark, sf0001), jobs.apply_transform_spec(spark, sf0001),
              jobs.pair_grants(spark, sf0001), jobs.ingest_summary(spark, sf0001)]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(b in plan for b in bad), plan[:2000]


def test_day_boundaries_do_not_depend_on_session_time_zone(spark, sf001):
    from recordsync.jobs.expected_sql import statements
    from tests.compare import assert_same
    sql = statements()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for name in ("latest_run_scan", "retention_clamped_scan", "high_water_mark"):
            assert_same(getattr(jobs, name)(spark, sf001), sf001, sql[name])
        a = jobs.changed_records_per_day_approx(spark, sf001).select("day", "events").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    b = jobs.changed_records_per_day_approx(spark, sf001).select("day", "events").collect()
    assert sorted(a) == sorted(b)


def test_exports_from_written_enrichment_match(spark, sf001):
    out = os.path.join(fresh("enriched-"), "run")
    jobs.write_enriched_research_outputs(spark, sf001, out)
    for job in (jobs.export_books, jobs.export_journal_articles):
        a = job(spark, sf001)
        b = job(spark, sf001, enriched_dir=out)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_deliver_all_scopes_covers_each_scope(spark, sf001):
    allrows = jobs.deliver_scope(spark, sf001, "ALL")
    assert {r.scope for r in allrows.collect()} <= {"Scholarly Activities", "Grants", "Custom Sections"}
    sa = jobs.deliver_scope(spark, sf001, SCHOLARLY)
    assert sorted(allrows.where(F.col("scope") == SCHOLARLY).collect()) == sorted(sa.collect())


def test_missing_run_table_reads_empty_but_other_errors_raise(spark):
    from pyspark.errors import AnalysisException

    from recordsync.sources.run_tables import read_run_table, read_table_or_empty
    base = fresh("tables-")
    empty = read_run_table(spark, os.path.join(base, "absent"), "uuid STRING", run_date="2026-07-01")
    assert empty.count() == 0 and "uuid" in empty.columns
    bad = os.path.join(base, "bad")
    os.makedirs(bad)
    # A deliberately corrupt file, made up for the test.
    with open(os.path.join(bad, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception) as err:
        read_table_or_empty(spark, bad, "uuid STRING").count()
    assert not isinstance(err.value, AnalysisException) or "PATH_NOT_FOUND" not in str(err.value)


def test_deletes_delivery_writes_one_folder_per_scope_without_the_scope_column(spark):
    from recordsync.sources.csv_files import write_deletes_csv
    path = os.path.join(fresh("deletes-"), "deletes")
    rows = spark.createDataFrame([("Grants", "a", "DELETE", 3), ("Grants", "b", "DELETE", None),
                                  ("Custom Sections", "c", "DELETE", 1)],
                                 "scope string, uuid string, changeType string, version long")
    write_deletes_csv(rows, path)
    folders = sorted(n for n in os.listdir(path) if n.startswith("scope="))
    assert folders == ["scope=Custom Sections", "scope=Grants"]
    data = []
    for root, _, files in os.walk(os.path.join(path, "scope=Grants")):
        for f in files:
            if f.endswith(".csv"):
                lines = open(os.path.join(root, f), encoding="utf-8").read().splitlines()
                if lines:
                    assert lines[0] == "uuid,changeType,version"
                    data += lines[1:]
    assert sorted(data) == ["a,DELETE,3", "b,DELETE,"]


def test_changed_keys_either_miss_or_join_exactly_one_record(spark, sf001):
    from recordsync.operators import changes as chg
    cat = Catalogue(spark, sf001)
    tables = {"ResearchOutput": cat.research_outputs, "Activity": cat.activities,
              "Project": cat.projects, "Award": cat.awards}
    missing = jobs.records_by_key(spark, sf001)
    for fam, table in tables.items():
        keys = chg.changed_records(cat.change_log.where(F.col("familySystemName") == fam), [fam]).select("uuid")
        found = keys.join(table.select("uuid"), "uuid", "inner")
        gone = missing.where(F.col("familySystemName") == fam).select("uuid")
        assert found.count() + gone.count() == keys.count()
        assert found.groupBy("uuid").count().where(F.col("count") != 1).count() == 0


def test_participant_rows_per_record_equal_the_list_length(spark, sf001):
    ro = Catalogue(spark, sf001).research_outputs
    rows = jobs.explode_participants(spark, sf001).groupBy("uuid").count()
    sizes = ro.select("uuid", F.size("contributors").alias("n")).where(F.col("n") > 0)
    joined = sizes.join(rows, "uuid", "full_outer")
    assert joined.where(F.col("n").isNull() | F.col("count").isNull() | (F.col("n") != F.col("count"))).count() == 0


def test_directory_index_ignores_email_case_and_padding(spark, sf001):
    from recordsync.operators.identity import directory_index
    d = Catalogue(spark, sf001).directory_users
    shouted = d.withColumn("email", F.concat(F.lit(" \t"), F.upper("email"), F.lit(" ")))
    assert sorted(directory_index(shouted).collect()) == sorted(directory_index(d).collect())
