"""Physical-plan properties the jobs rely on at scale."""

import recordsync.jobs as jobs
from recordsync.plans import exports as ex
from recordsync.sources.tables import Catalogue


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_compaction_reduces_before_the_shuffle(spark, sf001):
    p = plan(jobs.last_event_per_key(spark, sf001))
    partial, exchange = p.find("partial_max_by"), p.find("Exchange hashpartitioning")
    assert partial > exchange > 0  # the plan string lists the partial step below (after) the exchange


def test_sample_keeps_a_top_n_per_partition(spark, sf001):
    keys = ex.all_research_exports(jobs.exports.research_input(Catalogue(spark, sf001)))
    p = plan(ex.review_sample(keys))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(jobs.scope_filter(spark, sf001, scope="Grants"))
    assert "PushedFilters: [IsNotNull(familySystemName), In(familySystemName, [Award,Project])]" in p or \
        "In(familySystemName, [Award,Project])" in p
    assert "ReadSchema: struct<seq:bigint,uuid:string,changeType:string,familySystemName:string,version:bigint>" in p
    p = plan(jobs.created_since_count(spark, sf001))
    assert "GreaterThan(createdDate" in p
    p = plan(jobs.status_date(spark, sf001))
    assert "ReadSchema: struct<uuid:string,publicationStatuses:" in p and "contributors" not in p


def test_the_feed_and_the_activities_are_read_once_for_a_run_summary(spark, sf001):
    """Everything after the compaction reads its small table instead of the feed."""
    for job in (jobs.run_summary_detail, jobs.scope_subtotals):
        read = [path for path in job(spark, sf001).inputFiles()]
        assert not [path for path in read if "/change_log.parquet/" in path or path.endswith("/change_log.parquet")]
        assert [path for path in read if "/changes/" in path]
        assert plan(job(spark, sf001)).count("activities.parquet") == 1


def test_counts_come_with_the_write(spark):
    from tempfile import mkdtemp

    from pyspark.sql import functions as F

    from recordsync.sources.run_tables import write_counted
    rows = spark.range(100).repartition(7)
    table, counts = write_counted(rows, mkdtemp(prefix="counted-") + "/t", n=F.count(F.lit(1)), even=F.count_if(F.col("id") % 2 == 0))
    assert (table.count(), counts) == (100, {"n": 100, "even": 50})
    table, counts = write_counted(rows.where("id < 0"), mkdtemp(prefix="counted-") + "/t", n=F.count(F.lit(1)))
    assert (table.count(), counts) == (0, {"n": 0})
    _, counts = write_counted(spark.createDataFrame([], "id long"), mkdtemp(prefix="counted-") + "/t", n=F.count(F.lit(1)))
    assert counts == {"n": 0}
