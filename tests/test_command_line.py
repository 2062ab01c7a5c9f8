"""The command-line entry point runs a job with typed options and writes its result."""

import datetime as dt
import os
import tempfile

import pytest

from recordsync.__main__ import job_options, main
from recordsync.jobs import retention_clamped_scan


def test_options_take_the_type_of_their_defaults():
    opts = job_options(retention_clamped_scan, ["cutoff=2026-06-20", "retention_days=10"])
    assert opts == {"cutoff": dt.date(2026, 6, 20), "retention_days": 10}
    with pytest.raises(SystemExit):
        job_options(retention_clamped_scan, ["nope=1"])


def test_runs_a_job_and_writes_its_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["scope_filter", sf001, out, "--set", "scope=Grants"]) == 0
    got = spark.read.parquet(out)
    assert got.count() > 0 and {r.scope for r in got.select("scope").distinct().collect()} == {"Grants"}
