"""Matching-run counters for every scope and day present, against plain Python."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq

import recordsync.jobs as jobs
from recordsync.sources.tables import RUN_SUMMARY_COUNTERS

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_day(text):
    s = (text or "").strip()
    for fmt in ("%Y-%m-%d", "%Y%m%d"):
        try:
            if fmt == "%Y%m%d" and not re.fullmatch(r"[0-9]{8}", s):
                continue
            return dt.datetime.strptime(s, fmt).date()
        except ValueError:
            pass
    return None


def number(text):
    s = (text or "").strip()
    return float(s) if NUM.match(s) else 0.0


def test_totals_for_every_scope_and_day(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "run_summaries.parquet")).to_pylist()
    combos = {((r["scope"] or "").strip(), parse_day(r["run_date"])) for r in rows}
    combos = {(s, d) for s, d in combos if s and d}
    assert combos
    for scope, day in sorted(combos):
        mine = [r for r in rows if (r["scope"] or "").strip().casefold() == scope.casefold()
                and parse_day(r["run_date"]) == day]
        got = jobs.match_summary_totals(spark, sf001, scope=scope, day=day).first()
        for c in RUN_SUMMARY_COUNTERS:
            assert got[c] == int(sum(number(r[c]) for r in mine)), (scope, day, c)
        total = sum(number(r["total_source"]) for r in mine)
        want_rate = sum(number(r["matched"]) for r in mine) / total if total else None
        assert (got.match_rate is None) == (want_rate is None)
        if want_rate is not None:
            assert abs(got.match_rate - want_rate) < 1e-12
        thresholds = [r["threshold_used"] for r in sorted(mine, key=lambda r: r["seq"])
                      if r["threshold_used"] is not None]
        assert got.threshold_used == (thresholds[0] if thresholds else None)
        seqs = {r.seq for r in jobs.run_summary_filter(spark, sf001, scope=scope, day=day).collect()}
        assert seqs == {r["seq"] for r in mine}
        report = jobs.deletions_report_table(spark, sf001, scope=scope, day=day).collect()
        evaluated = [r["count"] for r in report if r.item == "evaluated"]
        assert evaluated == [int(sum(number(r["total_source"]) for r in mine))]
