"""Deliveries by run: each day from its own changes, reruns, and the named files."""

import csv
import datetime as dt
import gzip
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

import recordsync.jobs as jobs
from recordsync.jobs.delivery import deliver_directory_update
from recordsync.jobs.exports import deliver
from recordsync.operators.changes import with_arrival_date
from recordsync.sources.csv_files import count_csv_rows, write_named_csv, write_routed_csv
from recordsync.sources.tables import Catalogue

DAY = dt.date(2026, 7, 14)


def tables_with(spark, tables_dir, events):
    """The given tables with another change feed."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(tables_dir):
        if name != "change_log.parquet":
            os.symlink(os.path.join(tables_dir, name), os.path.join(folder, name))
    events.write.parquet(os.path.join(folder, "change_log.parquet"))
    return folder


def listed(rows, date):
    return Counter({(r.scope, r.folder, r.export_type): r.row_count for r in rows if r.run_date == date})


def file_names(state_dir, attempt):
    root = os.path.join(state_dir, "files", f"attempt={attempt}")
    return {name for _, _, names in os.walk(root) for name in names if name.endswith((".csv", ".csv.gz")) and not name.startswith(".")}


def test_late_events_belong_to_the_day_they_turn_up(spark):
    rows = [(1, "2026-07-02 10:00"), (2, "2026-07-01 09:00"), (5, "2026-07-04 00:00"), (6, "2026-07-03 23:59"), (3, "2026-07-02 11:00"), (5, "2026-07-04 00:00"), (9, "2026-07-04 01:00")]
    events = spark.createDataFrame(rows, "seq long, ts string").withColumn("ts", F.col("ts").cast("timestamp"))
    got = sorted((r.seq, r.run_date.day) for r in with_arrival_date(events).collect())
    assert got == sorted((s, max(int(ts[8:10]) for other, ts in rows if other <= s)) for s, _ in rows)
    assert with_arrival_date(events.limit(0)).count() == 0


def test_one_named_file_whatever_its_cells_hold(spark):
    """Made-up cells with line breaks, quotes, commas, nulls and the text nan."""
    base = tempfile.mkdtemp(prefix="csv-")
    rows = [("a", k, v) for k, v in enumerate(['x\n"y", z\r\n', "nan", None, " padded ", ""] * 20)] + [("b", 1, "w")]
    df = spark.createDataFrame(rows, "part string, k int, v string").repartition(7)
    names = write_named_csv(df, f"{base}/written", ["part"], lambda part: f"{base}/named/{part}.csv")
    assert sorted(names) == [f"{base}/named/a.csv", f"{base}/named/b.csv"]
    counts = {os.path.basename(r.path): r.row_count for r in count_csv_rows(spark, names).collect()}
    assert counts == {"a.csv": 100, "b.csv": 1}
    with open(names[0] if names[0].endswith("a.csv") else names[1], encoding="utf-8", newline="") as file:
        header, *cells = csv.reader(file)
    assert header == ["k", "v"] and sorted(cells) == sorted([str(k), "" if v in (None, "nan") else v] for p, k, v in rows if p == "a")
    assert write_named_csv(df.limit(0), f"{base}/none", ["part"], str) == []
    assert count_csv_rows(spark, []).count() == 0


def test_large_named_file_is_shared_by_many_tasks(spark, tmp_path):
    # Text made up for the test, with line breaks and quotes inside cells.
    rows = spark.range(0, 4000, 1, 8).select(F.lit("a").alias("part"), F.col("id").alias("k"), F.concat(F.lit('say "x",\n'), F.sha2(F.col("id").cast("string"), 512)).alias("v"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.files.maxPartitionBytes": "50000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        names = write_named_csv(rows, f"{tmp_path}/written", ["part"], lambda part: f"{tmp_path}/named/{part}.csv")
        # A file that a single task wrote keeps Spark's checksum file beside it.
        assert os.listdir(f"{tmp_path}/named") == ["a.csv"] and os.listdir(f"{tmp_path}/written/part=a") == []
        counted = count_csv_rows(spark, names)
        assert [r.row_count for r in counted.collect()] == [4000]
        assert spark.read.text(names).rdd.getNumPartitions() > 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    with open(names[0], newline="") as file:
        header, *cells = csv.reader(file)
    assert header == ["k", "v"] and sorted(cells) == sorted([str(r.k), r.v] for r in rows.collect())


def test_routed_rows_stay_in_their_task(spark, tmp_path):
    """Each part of a table becomes a file of its own, and one without such rows becomes none."""
    change = F.when(F.col("id") < 10, "UPDATE").otherwise("CREATE").alias("changetype")
    write_routed_csv(spark.range(0, 40, 1, 4).select("id", change), f"{tmp_path}/out")
    files = {route: [open(f"{tmp_path}/out/{route}/{f}").read().split() for f in sorted(os.listdir(f"{tmp_path}/out/{route}")) if f.endswith(".csv")]
             for route in ("new", "updates")}
    assert files["updates"] == [["id", *map(str, range(10))]]
    assert files["new"] == [["id", *map(str, range(start, start + 10))] for start in (10, 20, 30)]


def test_compressed_named_file_is_whole(spark, tmp_path):
    """Many tasks write it in pieces; its header comes once, and repeated texts take little room."""
    # Text made up for the test, with line breaks and quotes inside cells.
    text = F.concat(F.lit('say "x",\n' * 50), F.sha2((F.col("id") / 100).cast("int").cast("string"), 512))
    rows = spark.range(0, 4000, 1, 8).select(F.lit("a").alias("part"), F.col("id").alias('k "1"'), text.alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "8k")
        names = write_named_csv(rows, f"{tmp_path}/written", ["part"], lambda part: f"{tmp_path}/named/{part}.csv.gz", compressed=True)
    finally:
        spark.conf.set(size, before)
    assert os.listdir(f"{tmp_path}/named") == ["a.csv.gz"] and os.listdir(f"{tmp_path}/written/part=a") == []
    with gzip.open(names[0], "rt", newline="") as file:
        header, *cells = csv.reader(file)
    assert header == ['k "1"', "v"] and sorted(cells) == sorted([str(r[1]), r.v] for r in rows.collect())
    assert os.path.getsize(names[0]) < sum(len(c[1]) for c in cells) / 10


def test_routed_files_keep_repeated_texts_small(spark, tmp_path):
    """One made-up text stands in the row of every faculty member."""
    text = " ".join(str(k * k) for k in range(500))
    template = [("Faculty ID", None), ("Description", None), ("changeType", None)]
    rows = spark.range(0, 400, 1, 4).select(F.col("id").cast("string").alias("faculty_id"), F.lit(text).alias("description"),
                                            F.when(F.col("id") < 300, "CREATE").otherwise("UPDATE").alias("changetype"))
    deliver(spark, rows, template, str(tmp_path), "made_up")
    for route, ids in (("new", range(300)), ("updates", range(300, 400))):
        files = [f"{tmp_path}/csv/made_up/{route}/{f}" for f in os.listdir(f"{tmp_path}/csv/made_up/{route}") if f.startswith("part-")]
        cells = [list(csv.reader(gzip.open(f, "rt", newline=""))) for f in files]
        assert all(header == ["faculty_id", "description"] and found for header, *found in cells)
        assert sorted(int(row[0]) for _, *found in cells for row in found) == list(ids) and {row[1] for _, *found in cells for row in found} == {text}
        assert sum(map(os.path.getsize, files)) < len(ids) * len(text) / 10


def test_directory_update_enriches_only_records_with_additions(spark, sf0001):
    cat = Catalogue(spark, sf0001)
    changes = deliver_directory_update(cat, cat.directory_users.where("seq % 5 != 0"))
    run_dir = os.path.dirname(os.path.dirname(changes.inputFiles()[0]))
    added = {r.uuid_output for r in changes.where("action = 'add'").collect()}
    enriched = {r.uuid for r in spark.read.parquet(f"{run_dir}/research_outputs").collect()}
    every = {r.uuid for r in cat.research_outputs.select("uuid").collect()}
    assert enriched == added & every != set() and enriched < every
