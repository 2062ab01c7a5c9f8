"""Grant pairing, snapshot merge and delivery decisions on small made-up frames."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import recordsync.jobs as jobs
from recordsync.operators import changes as ch
from recordsync.operators.grants import grant_records, pair_grants
from recordsync.plans import exports as ex
from recordsync.plans.grants import normalize_grant, suffix_merge
from recordsync.sources.tables import Catalogue


def schema_of(spark, tables_dir, name):
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).schema


def frame(spark, schema, rows):
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return spark.createDataFrame(full, schema)


def grant_tables(spark, sf001):
    # Made-up projects and awards for the test.
    ps, aws = schema_of(spark, sf001, "projects"), schema_of(spark, sf001, "awards")
    projects = frame(spark, ps, [
        {"uuid": "P1", "systemId": 1, "title": {"en_GB": "Linked project"}, "typeDiscriminator": "Project",
         "awardClusters": [{"uuid": "C1", "containedAwards": [{"uuid": "A1"}]}]},
        {"uuid": "P2", "systemId": 2, "title": {"en_GB": "Lone project"}, "typeDiscriminator": "Project",
         "awardClusters": []}])
    awards = frame(spark, aws, [
        {"uuid": "A1", "systemId": 10, "title": {"en_GB": "Linked award"}, "typeDiscriminator": "Award",
         "cluster": {"uuid": "C1"}}])
    orgs = frame(spark, schema_of(spark, sf001, "organisations"), [])
    return projects, awards, orgs


def changed(spark, rows):
    return spark.createDataFrame(rows, "uuid string, changeType string, familySystemName string")


def test_award_change_pairs_with_its_project(spark, sf001):
    projects, awards, orgs = grant_tables(spark, sf001)
    pairs = pair_grants(changed(spark, [("A1", "UPDATE", "Award")]), projects, awards)
    assert [tuple(r) for r in pairs.collect()] == [("P1", "A1", "UPDATE", "Award")]
    g = normalize_grant(suffix_merge(grant_records(pairs, projects, awards)), orgs).first()
    assert (g.uuid, g.changeType, g.title, g.typeDisc) == ("P1", "UPDATE", "Linked project", "Project")


def test_project_change_wins_when_both_changed(spark, sf001):
    projects, awards, _ = grant_tables(spark, sf001)
    pairs = pair_grants(changed(spark, [("A1", "UPDATE", "Award"), ("P1", "CREATE", "Project")]),
                        projects, awards)
    assert [tuple(r) for r in pairs.collect()] == [("P1", "A1", "CREATE", "Project")]


def test_lone_project_keeps_placeholder_title(spark, sf001):
    projects, awards, orgs = grant_tables(spark, sf001)
    pairs = pair_grants(changed(spark, [("P2", "CREATE", "Project")]), projects, awards)
    g = normalize_grant(suffix_merge(grant_records(pairs, projects, awards)), orgs).first()
    assert (g.uuid, g.award_uuid, g.title, g.typeDisc, g.awardStatus) == ("P2", None, "None", "Award", "Completed")


def test_external_only_record_is_not_exported(spark):
    # Made-up records and author names for the test.
    main = spark.createDataFrame([("r1", "Article", "UPDATE"), ("r2", "Article", "UPDATE")],
                                 "uuid string, subtype string, changeType string")
    authors = spark.createDataFrame(
        [("r1", 1, 1, "Ann", "Lee", "Author", "7"), ("r2", 1, 0, "Bo", "Kim", "Author", None)],
        "uuid string, sort_order int, internal int, first_name string, last_name string, role string, "
        "faculty_id string")
    keys = ex.all_research_exports(ex.research_export_input(main, authors)).collect()
    assert [(r.uuid_output, r.faculty_id, r.export_type) for r in keys] == [("r1", "7", "Journal")]


EVENTS = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["CREATE", "UPDATE", "DELETE", None, "MERGE"]),
                            st.sampled_from(["ResearchOutput", "Award", "Project", "Activity", "Person"])),
                  max_size=25)


@settings(max_examples=20, deadline=None)
@given(EVENTS)
def test_compaction_and_allow_lists_match_brute_force(spark, events):
    rows = [(seq, f"k{k}", t, fam, seq) for seq, (k, t, fam) in enumerate(events)]
    rows += rows[:3]
    df = spark.createDataFrame(rows, "seq long, uuid string, changeType string, familySystemName string, "
                                     "version long")
    got = {(r.scope, r.uuid): r.changeType
           for r in ch.apply_allow_lists(ch.last_events(ch.with_scope(df))).collect()}
    scope = {"ResearchOutput": "Scholarly Activities", "Award": "Grants", "Project": "Grants",
             "Activity": "Custom Sections"}
    last = {}
    for seq, k, t, fam, _ in sorted(rows):
        if fam in scope:
            last[(scope[fam], k)] = t
    allowed = {"Grants": {"CREATE", "UPDATE", "DELETE"}}
    want = {key: t for key, t in last.items() if t in allowed.get(key[0], {"DELETE"})}
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=" \t  　ab7.0-", max_size=8))
def test_strip_and_ids_match_python(spark, s):
    from recordsync.functions.formats import normalize_id
    from recordsync.functions.text import strip
    row = spark.range(1).select(strip(F.lit(s)).alias("a"), normalize_id(F.lit(s)).alias("b")).first()
    assert row.a == s.strip()
    t = s.strip()
    want = None
    if t:
        try:
            f = float(t)
            want = str(int(f)) if f == int(f) else t
        except ValueError:
            want = t
    assert row.b == want


def test_other_locale_and_keep_all_allow_lists(spark, sf001):
    import pyarrow.parquet as pq

    import recordsync.jobs as jobs
    from recordsync.config import GRANTS, SCHOLARLY, Tenant
    tenant = Tenant(locale="en_US", allow_lists={SCHOLARLY: None, GRANTS: None})
    out = {r.uuid: r.subtype for r in jobs.enrich_research_output(spark, sf001, tenant=tenant).collect()}
    raw = pq.read_table(os.path.join(sf001, "research_outputs.parquet"), columns=["uuid", "type"]).to_pylist()
    us = {r["uuid"]: dict(r["type"]["term"] or []).get("en_US") if r["type"] else None for r in raw}
    assert out and all(out[u] == us[u] for u in out)
    kept = jobs.change_type_filter(spark, sf001, allow_lists=tenant.allow_lists)
    last = jobs.last_event_per_key(spark, sf001).where(F.col("scope").isin(SCHOLARLY, GRANTS))
    assert kept.count() == last.count()


def test_tenant_can_limit_delivered_types(spark, sf001):
    import recordsync.jobs as jobs
    from recordsync.config import SCHOLARLY, Tenant
    summary = jobs.deliver_scope(spark, sf001, SCHOLARLY, tenant=Tenant(export_types=("Book",)))
    assert {r.type for r in summary.collect()} <= {"Book", "(n/a)"}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from recordsync.jobs.enrichment import all_author_rows
    from recordsync.operators.identity import internal_resolved
    from recordsync.plans.authors import author_string
    from recordsync.sources.tables import Catalogue
    cat = Catalogue(spark, sf001)
    ev = cat.change_log
    for shaped in (ev.repartition(13), ev.repartition(3, "uuid"), ev.coalesce(1)):
        a = ch.last_events(ch.with_scope(shaped)).collect()
        b = ch.last_events(ch.with_scope(ev)).collect()
        assert sorted(a) == sorted(b)
        assert sorted(ch.ingest_summary(shaped).collect()) == sorted(ch.ingest_summary(ev).collect())
    rows = internal_resolved(all_author_rows(cat))
    assert sorted(author_string(rows.repartition(7)).collect()) == sorted(author_string(rows).collect())


def test_always_suffix_gives_lone_projects_their_title(spark, sf001):
    projects, awards, orgs = grant_tables(spark, sf001)
    pairs = pair_grants(changed(spark, [("P2", "CREATE", "Project")]), projects, awards)
    merged = suffix_merge(grant_records(pairs, projects, awards), suffix="always")
    g = normalize_grant(merged, orgs).first()
    assert (g.uuid, g.title, g.typeDisc) == ("P2", "Lone project", "Project")
