"""Token ids in length-delimited binary record files with a separate offset index.

Layout of a record file: for each record the payload's length (unsigned 64
bits), the masked checksum of those eight bytes, the payload, and the payload's
masked checksum (32 bits each, all little-endian).  A payload is one flag byte
(1: the document has an id), the id (signed 64 bits) and the token ids, two or
four bytes each as the vocabulary needs.  The index file holds the offset of
each record and the file's end as unsigned 64-bit numbers, so that a reader can
fetch records in any order.  Checksums are CRC-32, rotated and shifted as is
usual for checksums that are stored beside what they cover.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.files import open_input, open_output, open_random
from recordsync.llm.tables import run_folder, table, written
from recordsync.llm.tokens import default_tokenizer, encoder, tokenizer_definition

MANIFEST_SCHEMA = "part int, records_file string, index_file string, n_records long, n_tokens long, id_bytes int"
DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def unframe(data: bytes) -> bytes:
    """The payload of one framed record; a damaged or cut record raises ValueError."""
    if len(data) < 16 or struct.unpack_from("<I", data, 8)[0] != masked_checksum(data[:8]):
        raise ValueError("damaged record length")
    payload = data[12:-4]
    if struct.unpack_from("<Q", data)[0] != len(payload) or struct.unpack("<I", data[-4:])[0] != masked_checksum(payload):
        raise ValueError("damaged record payload")
    return payload


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order; returns the manifest, one row per file.

    Null ids come first.  Documents that share an id stand together, ordered by
    a hash of their text, so that even an id on very many rows is spread over
    several files.  A null or empty text is written with the end id alone.
    Other columns are ignored.  An empty table gives an empty manifest.
    """
    definition, end = tokenizer_definition(tokenizer_path), end_id.to_bytes(4, "little")

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        coder, out = encoder(definition), None
        width = 2 if max(coder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        offsets, tokens = [0], 0
        for doc_id, ids in coder.encode_rows(rows):
            if out is None:
                name, out = open_output(folder, ".records")
            ids += end
            data = frame(struct.pack("<?q", doc_id is not None, doc_id or 0)
                         + (np.frombuffer(ids, "<u4").astype("<u2").tobytes() if width == 2 else ids))
            out.write(data)
            offsets.append(offsets[-1] + len(data))
            tokens += len(ids) // 4
        if out is not None:
            out.close()
            index_name, index = open_output(folder, ".index")
            index.write(np.array(offsets, dtype="<u8").tobytes())
            index.close()
            yield TaskContext.get().partitionId(), name, index_name, len(offsets) - 1, tokens, width

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ordered = (docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    return written(map_rows(ordered, write, MANIFEST_SCHEMA), f"{folder}/manifest")


def read_records(records_file: str, index_file: str, id_bytes: int, order: np.ndarray | None = None):
    """Yield (doc_id or None, ids as unsigned 32-bit numbers), in file order or in a given order of record numbers."""
    with open_input(index_file) as file:
        offsets = np.frombuffer(file.read(), "<u8").astype(np.int64)
    if order is None:
        with open_input(records_file) as file:
            for size in np.diff(offsets):
                yield _decoded(unframe(file.read(int(size))), id_bytes)
    else:
        with open_random(records_file) as file:
            for k in order:
                file.seek(int(offsets[k]))
                yield _decoded(unframe(file.read(int(offsets[k + 1] - offsets[k]))), id_bytes)


def _decoded(payload: bytes, id_bytes: int) -> tuple[int | None, np.ndarray]:
    known, doc_id = struct.unpack_from("<?q", payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{id_bytes}", offset=9).astype("<u4")


def record_digests(manifest: DataFrame) -> DataFrame:
    """Read the files back: per document its first token's place among all tokens, its length and checksum."""

    def digest(files: Iterator[tuple]) -> Iterator[tuple]:
        for records_file, index_file, id_bytes, start in files:
            for doc_id, ids in read_records(records_file, index_file, id_bytes):
                yield doc_id, start, len(ids), zlib.crc32(ids.tobytes())
                start += len(ids)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    first = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    files = manifest.select("records_file", "index_file", "id_bytes", first.alias("first_token"))
    spread = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_rows(files.repartition(spread), digest, DIGEST_SCHEMA)


def token_records(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token records and report every document as read from the files."""
    folder = run_folder(spark, "token_records")
    return record_digests(write_token_records(table(spark, tables_dir, "documents"), folder, tokenizer_path or default_tokenizer()))
