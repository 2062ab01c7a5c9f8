"""From raw documents to packed training sequences, one stage after the other.

Each stage gets the documents that its predecessor kept, works on all of them
and returns a table; every table is written before the next stage reads it.

Run it with ``spark-submit corpus_pipeline.py TABLES_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from recordsync.llm import mixing, near_duplicates, packing, quality_rules, surrogates
from recordsync.llm.tables import run_folder, table, written
from recordsync.llm.tokens import default_tokenizer

#: Shares of all tokens after mixing; poor documents are gone by then.
TARGETS = {"clean": 0.98, "toxic": 0.02}


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trees = quality_rules.fit_quality(docs, table(spark, tables_dir, "labels"))
    return quality_rules.keep_quality(docs, trees)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs, run_folder(spark, "near_duplicates"))


def replace_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    columns = docs.columns
    return surrogates.replace_personal_data(docs, surrogates.DEFAULT_KEY, run_folder(spark, "personal_data")).select(columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the target shares ask for."""
    labelled = mixing.label_domains(table(spark, tables_dir, "labels"))
    return mixing.take_mixture(docs, labelled, TARGETS, run_folder(spark, "mixed_documents"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into sequences of power-of-two lengths."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [("quality rules", keep_good), ("near duplicates", drop_copies), ("personal data", replace_private),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; returns the packed sequences."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, tables_dir), f"{folder}/{k}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("length").count().show()
