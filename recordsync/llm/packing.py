"""Packing documents into sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as
many whole sequences as fit, then one piece for each binary digit of the rest.
Every piece is a sequence of its own, so no sequence crosses documents and none
needs padding.  Training takes its batches from one length bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.tables import run_folder, table
from recordsync.llm.tokens import default_tokenizer, encoder, tokenizer_definition

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary"


def piece_lengths(n: int, longest: int) -> list[int]:
    """Lengths of a document's pieces, longest first; ``longest`` is a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per sequence: its document, where it starts there, and its ids.

    ``token_ids`` holds little-endian unsigned 32-bit ids.  ``sequence_id`` is
    unique but has gaps.  A null or empty text has the end id as its only
    token.  Repeated rows and null or repeated ``doc_id`` are packed row by
    row; other columns are ignored.  An empty table gives no sequences.
    """
    if sequence_length & (sequence_length - 1) or sequence_length < 1:
        raise ValueError("sequence_length must be a power of two")
    definition = tokenizer_definition(tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, ids in encoder(definition).encode_rows(rows):
            ids += end
            start, n = 0, len(ids) // 4
            for length in piece_lengths(n, sequence_length):
                yield doc_id, start, length, n, ids[4 * start:4 * (start + length)]
                start += length

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (map_rows(texts, pieces, PIECE_SCHEMA, lambda row: 100 + len(row[4]))
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_length_buckets(packed: DataFrame, folder: str) -> None:
    """Write the sequences with one folder per length (``bucket=2048`` ... ``bucket=1``)."""
    (packed.withColumn("bucket", F.col("length"))
     .write.partitionBy("bucket").option("compression", "zstd").parquet(folder))


def read_length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{PIECE_SCHEMA}, sequence_id long, bucket long").parquet(folder)


def piece_digests(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into length buckets and report every piece as stored there."""
    folder = run_folder(spark, "packed_sequences")
    write_length_buckets(pack_documents(table(spark, tables_dir, "documents"), tokenizer_path or default_tokenizer()), folder)
    return piece_digests(read_length_buckets(spark, folder))
