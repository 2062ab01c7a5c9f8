"""CSV deliveries: upload-ready text cells, routed new/update files and deletes.

Options mirror a pandas-style CSV: quotes doubled inside quoted cells, nulls
and empty strings written as nothing, and white space kept as it is.  Routing
and per-scope splitting use ``partitionBy``, so each delivery is one
distributed write and empty halves produce no folder.  Deliveries go to new
folders; writing into an existing one is refused rather than replacing it.

Rows of results repeat a record's texts for each of its people.  Such files can
be written with gzip, which any CSV reader opens and which takes the repeats
out of storage.
"""

from __future__ import annotations

import csv
import gzip
import io
import os
import shutil
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ROUTES = {"CREATE": "new", "UPDATE": "updates"}


def csv_cells(df: DataFrame) -> DataFrame:
    """Every column as text; null and the exact text ``nan`` become ''."""
    return df.select([
        F.coalesce(F.nullif(F.col(f"`{c}`").cast("string"), F.lit("nan")), F.lit("")).alias(c)
        for c in df.columns
    ])


def route_of(change_type: str = "changetype"):
    """``new`` for CREATE, ``updates`` for UPDATE, null for anything else."""
    return (F.when(F.col(change_type) == "CREATE", "new")
             .when(F.col(change_type) == "UPDATE", "updates"))


def file_system(spark: SparkSession, folder: str):
    """The storage's own file system, and the type of its paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark._jsc.hadoopConfiguration()), path


def header_bytes(store, file) -> int:
    """Length of a CSV file's first line."""
    stream = store.open(file)
    try:
        return len(stream.readLine()) + 1
    finally:
        stream.close()


def only_header(store, file) -> bool:
    """Whether a CSV file, compressed or not, ends with its first line."""
    jvm = SparkSession.active()._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(store.getConf()).getCodec(file)
    stream = store.open(file)
    try:
        lines = jvm.java.io.DataInputStream(codec.createInputStream(stream) if codec else stream)
        lines.readLine()
        return lines.read() < 0
    finally:
        stream.close()


def write_routed_csv(df: DataFrame, path: str, change_type: str = "changetype", compression: str = "none") -> None:
    """Write rows to the folders ``path/new`` and ``path/updates``.

    Other change types are not written, the change-type column is dropped and
    an empty half creates no folder.  Each half reads ``df`` again, so pass a
    table that is already written; its rows go to the files without a shuffle.
    """
    for route in ("new", "updates"):
        half = df.where(route_of(change_type) == route)
        if not half.isEmpty():
            folder = f"{path}/{route}"
            csv_cells(half.drop(change_type)).write.mode("errorifexists").options(**CSV_OPTIONS, compression=compression).csv(folder)
            # Spark's first task writes a header even if it has no rows.
            store, hadoop_path = file_system(df.sparkSession, folder)
            for first in store.globStatus(hadoop_path(f"{folder}/part-00000-*")) or []:
                if only_header(store, first.getPath()):
                    store.delete(first.getPath(), False)


def write_deletes_csv(deletes: DataFrame, path: str) -> None:
    """One CSV folder per scope with ``uuid, changeType, version``; no scope column."""
    (csv_cells(deletes.select("scope", "uuid", "changeType", "version")).write.mode("errorifexists")
        .options(**CSV_OPTIONS).partitionBy("scope").csv(path))


def write_named_csv(rows: DataFrame, staging: str, parts: list[str], address: Callable[..., str], compressed: bool = False) -> list[str]:
    """Write one CSV file for each combination of the ``parts`` columns, under a name of its own; returns the names.

    ``address`` gets a combination's values and gives the file's full path.
    The values must be plain enough for folder names.  Spark writes the rows
    below ``staging``, a new folder, and the storage's own file system then
    moves the files.  On a mounted file system many tasks share a large file:
    each writes a piece, and the pieces are then copied side by side into
    their places.  Other storages can't write into the middle of a file, so
    there one task writes it.  Combinations without rows have no file.
    ``compressed`` files are gzip files.
    """

    def copy_piece(piece: tuple[bytes, str, int, str, int]) -> None:
        """Put ``head`` and a file from its byte ``skipped`` on to the byte ``start`` of another, which may hold more already."""
        head, source, skipped, target, start = piece
        with open(source, "rb") as read, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as write:
            read.seek(skipped)
            write.seek(start)
            write.write(head)
            shutil.copyfileobj(read, write, 1 << 20)

    spark = rows.sparkSession
    store, path = file_system(spark, staging)
    mounted = store.getUri().getScheme() == "file"
    cells = csv_cells(rows)
    dealt = cells.hint("rebalance", *parts) if mounted else cells.repartition(*parts)
    options, heading = CSV_OPTIONS | {"compression": "gzip" if compressed else "none"}, b""
    if compressed and mounted:
        # No line can be cut off a compressed piece, but such pieces can follow each other, so the header becomes one too.
        line = io.StringIO()
        csv.writer(line, lineterminator="\n").writerow([c for c in cells.columns if c not in parts])
        options, heading = options | {"header": "false"}, gzip.compress(line.getvalue().encode())
    dealt.write.mode("errorifexists").options(**options).partitionBy(*parts).csv(staging)
    pieces: dict[str, list] = {}
    for found in store.globStatus(path(staging + "/*=*" * len(parts) + "/part-*")) or []:
        folders = found.getPath().toString().split("/")[-1 - len(parts):-1]
        pieces.setdefault(address(*[folder.split("=", 1)[1] for folder in folders]), []).append(found)
    copies = []
    for target, files in pieces.items():
        store.mkdirs(path(target).getParent())
        if heading or len(files) > 1:
            header, end = 0 if heading else header_bytes(store, files[0].getPath()), 0
            for file in files:
                head, skipped = (b"", header) if end else (heading, 0)
                copies.append((head, file.getPath().toUri().getPath(), skipped, path(target).toUri().getPath(), end))
                end += len(head) + file.getLen() - skipped
        elif not store.rename(files[0].getPath(), path(target)):
            raise OSError(f"could not name the file {target}")
    if copies:
        spark.sparkContext.parallelize(copies, len(copies)).foreach(copy_piece)
        for files in pieces.values():
            for file in files if heading or len(files) > 1 else []:
                store.delete(file.getPath(), False)
    return list(pieces)


def count_csv_rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, row_count`` of CSV files as read back, headers left out; line breaks inside cells do not count.

    Many tasks read a large file.  A block may start inside a quoted cell, so
    its lines are counted for both cases, and the quotes before it tell which holds.
    """
    if not paths:
        return spark.createDataFrame([], "path string, row_count long")

    def line_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per run of lines of one block: how many end outside quotes if it starts outside (``closed``) or inside (``opened``)."""
        step = 0
        for lines in batches:
            for (path, block), run in lines.groupby(["path", "block"], sort=False):
                inside = run["quotes"].cumsum() % 2
                yield pd.DataFrame({"path": [path], "block": [block], "step": [step], "quotes": [run["quotes"].sum()],
                                    "closed": [(inside == 0).sum()], "opened": [(inside == 1).sum()]})
                step += 1

    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), quotes.alias("quotes"))
    runs = lines.mapInPandas(line_ends, "path string, block long, step long, quotes long, closed long, opened long")
    before = Window.partitionBy("path").orderBy("block", "step").rowsBetween(Window.unboundedPreceding, -1)
    starts_inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1
    ends = runs.select("path", F.when(starts_inside, F.col("opened")).otherwise(F.col("closed")).alias("ends"))
    return ends.groupBy("path").agg((F.sum("ends") - 1).alias("row_count"))
