"""Reading the shared tables and keeping intermediate tables of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from recordsync.session import output_path
from recordsync.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the folder that the cluster shares."""
    return output_path(spark, job, uuid.uuid4().hex)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and read it back, so that later steps do not compute it again."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, base: str) -> str:
    """A column name that the table does not use, whatever columns it came with."""
    taken = {c.lower() for c in df.columns}
    while base in taken:
        base += "_"
    return base
