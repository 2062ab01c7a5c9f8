"""First ingest, records entered twice and the full comparison with the target."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

import recordsync.jobs as jobs
from recordsync.config import GRANTS, SCHOLARLY
from recordsync.operators.components import connected_components


def test_next_run_resumes_from_the_cursor_whatever_the_cutoffs(spark):
    """Only grants have changed at first; the other scope was begun all the same."""
    tables, later, state = (tempfile.mkdtemp(prefix="ingest-") for _ in range(3))
    rows = [(1, "2026-06-01", "old", "Project"), (2, "2026-07-20", "new", "Project"), (3, "2026-07-01", "late", "Award")]
    more = [(4, "2026-05-01", "later", "ResearchOutput"), (5, "2026-05-02", "last", "Award")]
    for folder, part in ((tables, rows), (later, rows + more)):
        df = spark.createDataFrame(part, "seq long, ts string, uuid string, familySystemName string")
        df.select("seq", F.lit(1).cast("long").alias("page_no"), F.col("ts").cast("timestamp").alias("ts"), "uuid", F.lit(None).cast("string").alias("changeType"),
                  "familySystemName", F.lit(1).cast("long").alias("version")).write.parquet(os.path.join(folder, "change_log.parquet"))
    first = jobs.first_ingest(spark, tables, state_dir=state).collect()
    assert [(r.scope, r.uuid, r.changeType, r.start_date) for r in first] == [(GRANTS, "new", None, dt.date(2026, 7, 2))]
    lost = {r.scope: r.lost_days for r in spark.read.parquet(os.path.join(state, "lost_days")).collect()}
    assert lost == {SCHOLARLY: 0, GRANTS: 7}
    again = jobs.first_ingest(spark, later, run_date=dt.date(2026, 8, 1), state_dir=state).collect()
    assert {r.uuid for r in again} == {"later", "last"}


def groups_of(links):
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_match_repeated_minimums(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (203, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), tempfile.mkdtemp(prefix="groups-") + "/g")
    assert {r.node: r.component for r in found.collect()} == groups_of(links)
