"""Readers for the landed catalogue tables.

Every table is one Parquet dataset named after the table inside a folder.
The change feed, directory and run summaries are read with declared schemas,
so their column types are fixed by the code: a file whose column has another
type fails the scan instead of changing the plan's types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordsync.sources.run_tables import read_table_or_empty

CHANGE_LOG_SCHEMA = (
    "seq BIGINT, page_no BIGINT, ts TIMESTAMP, uuid STRING, changeType STRING, "
    "familySystemName STRING, version BIGINT"
)
DIRECTORY_SCHEMA = "seq BIGINT, email STRING, userid STRING, status STRING"
RUN_SUMMARY_COUNTERS = (
    "total_source", "total_target", "matched", "unmatched", "no_facultyid_skipped",
    "cross_type_removed", "cross_type_matched", "had_candidate_below_threshold",
    "no_candidate", "initial_step3", "exported_step3",
)
RUN_SUMMARY_SCHEMA = (
    "seq BIGINT, scope STRING, run_date STRING, type STRING, "
    + ", ".join(f"{c} STRING" for c in RUN_SUMMARY_COUNTERS)
    + ", threshold_used DOUBLE"
)

BASE_SNAPSHOT_SCHEMA = (
    "uuid STRING, scope STRING, systemId BIGINT, subtype STRING, title STRING, statusYear INT, "
    "journal_id STRING, journal_impact_factor STRING, sponser STRING, shortTitle STRING, startDate STRING, "
    "authors ARRAY<STRUCT<seq: BIGINT, primary_id: DOUBLE, internal_flag: INT, first_name: STRING, "
    "last_name: STRING, role: STRING>>"
)
# Tables a tenant may not have; an absent one reads as empty.
OPTIONAL = {"base_snapshot"}

DECLARED = {
    "change_log": CHANGE_LOG_SCHEMA,
    "directory_users": DIRECTORY_SCHEMA,
    "run_summaries": RUN_SUMMARY_SCHEMA,
    "base_snapshot": BASE_SNAPSHOT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; declared schemas apply where they exist.

    An optional table that is absent reads as an empty table of its schema.
    """
    path = table_path(tables_dir, name)
    if name in OPTIONAL:
        return read_table_or_empty(spark, path, DECLARED[name])
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(path)


class Catalogue:
    """Lazy access to the landed tables of one folder.

    A table is read (listed and its schema taken) once per catalogue; every
    later access returns the same DataFrame, so one job's plans share one
    relation per table.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._tables: dict[str, DataFrame] = {}

    def replacing(self, **tables: DataFrame) -> Catalogue:
        """The same catalogue with other rows for some tables, such as one run's ``change_log``."""
        other = Catalogue(self.spark, self.tables_dir)
        other._tables = {**self._tables, **tables}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables_dir, name)
        return self._tables[name]
