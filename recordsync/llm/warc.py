"""Web archives: a writer that stores equal payloads once, and a sequential reader.

A file is a chain of gzip members, one for each WARC/1.1 record.  The reader
decompresses step by step, takes each record's extent from its Content-Length
and checks its digests, so it needs memory for one record only.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.files import open_input, open_output
from recordsync.llm.tables import run_folder, table, written

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 18


def header_block(first: str, fields: dict[str, str]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()


def parse_header(block: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.split(":", 1) for line in lines if ":" in line)
    return first, {k.strip().lower(): v.strip() for k, v in fields.items()}


def encode_record(record_id: str, uri: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member; a revisit holds the response's header without its payload."""
    block = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha256:{digest}"}
    if uri:
        fields["WARC-Target-URI"] = quote(uri, safe="".join(map(chr, range(33, 127))))
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    fields |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(header_block(VERSION, fields)) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member; a file that ends within one raises ValueError."""
    data = stream.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def read_archive(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record's header, its HTTP header and its payload; wrong lengths or digests raise ValueError."""
    for content in members(stream):
        head, found, rest = content.partition(b"\r\n\r\n")
        version, fields = parse_header(head)
        length = int(fields.get("content-length", -1))
        block = rest[:length]
        if not found or version != VERSION or length < 0 or rest[length:] != b"\r\n\r\n":
            raise ValueError("not one framed record in its own gzip member")
        if fields.get("warc-block-digest", f"sha256:{hashlib.sha256(block).hexdigest()}") != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError("block digest differs")
        http, _, payload = block.partition(b"\r\n\r\n")
        http_fields = parse_header(http)[1]
        if fields["warc-type"] == "response" and (len(payload) != int(http_fields["content-length"])
                                                  or fields["warc-payload-digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}"):
            raise ValueError("payload digest or length differs")
        yield fields, http_fields, payload


def with_first_copy(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the payload, its digest, and the smallest page_id of its equals (null for the page that has it).

    Only digests are grouped; pages without an equal meet no partner in the join.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    copies = (pages.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1 and first_id is not null").select("digest", "first_id"))
    return (pages.join(copies, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``page_id, url, html``; returns the table of files.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest ``page_id`` is stored and the others refer to it; repeated rows of
    that page are all stored.  A null html is an empty payload.  Rows without a
    ``page_id`` get a record without a number and are never referred to.  Other
    columns are ignored.  An empty table gives no files.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        out, n = None, 0
        for page_id, url, payload, digest, refers_to in rows:
            if out is None:
                name, out = open_output(folder, ".warc.gz")
            first = None if refers_to is None else record_name(refers_to)
            out.write(encode_record(record_name(page_id), url, date, payload, digest, first))
            n += 1
        if out is not None:
            out.close()
            yield TaskContext.get().partitionId(), name, n

    chosen = with_first_copy(pages, min_revisit_bytes).select("page_id", "url", "payload", "digest", "refers_to")
    return written(map_rows(chosen, write, "part int, file string, n_records long"), f"{folder}/files")


def record_name(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def page_number(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives, one task reading a file from start to end."""

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (file,) in rows:
            with open_input(file) as stream:
                for fields, http, payload in read_archive(stream):
                    yield (page_number(fields["warc-record-id"]), fields.get("warc-target-uri"), payload,
                           int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:"),
                           fields["warc-type"], page_number(fields.get("warc-refers-to")))

    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_rows(files.select("file").repartition(spread), read,
                    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                    "record_type string, refers_to long", lambda row: 200 + len(row[2]))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back."""
    files = write_archives(table(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    return read_archives(files).drop("payload", "url")
