"""Near-duplicate documents by order min-hash and banded alignment.

Documents are sequences of five-word shingles, numbered where they recur.  A
sketch takes the few shingles with the smallest hashes and keeps them in text
order, so it agrees for texts that share shingles in the same order, as edited
copies do.  Texts that agree in a sketch are aligned; links join into groups.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.tables import run_folder, spare_name, table, written
from recordsync.operators.components import connected_components

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
N_SKETCHES = 12
#: Texts of a bucket that are compared at once with as many others.
BLOCK_ROWS = 256
#: Shingles in a sketch.
ORDERED = 3
#: Odd numbers; a product's size orders the shingles anew for each.
SEEDS = np.random.default_rng(5).integers(0, 1 << 63, N_SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's shingles in order, a recurring one with its number; a shorter text is one shingle."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    w = np.fromiter((zlib.crc32(x.encode("utf-8", "surrogatepass")) for x in words), np.uint64, len(words))
    w = np.pad(w, (0, max(0, SHINGLE_WORDS - len(w))))
    n = len(w) - SHINGLE_WORDS + 1
    found = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        found = mix(found + w[k:k + n] + np.uint64(k + 1))
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if not new.all():
        at = np.arange(n)
        number = np.empty(n, np.uint64)
        number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        found = np.where(number > 0, mix(found + number), found)
    return found


def sketches(found: np.ndarray) -> list[int]:
    """One key per hash function: the smallest shingles, combined in text order."""
    if not len(found):
        return []
    if len(found) > ORDERED:
        least = np.stack([np.argpartition(found * seed, ORDERED)[:ORDERED] for seed in SEEDS])
        least.sort(axis=1)
    else:
        least = np.broadcast_to(np.arange(len(found)), (N_SKETCHES, len(found)))
    keys = np.arange(N_SKETCHES, dtype=np.uint64)
    for shingle in found[least].T:
        keys = mix(keys + shingle)
    return keys.astype(np.int64).tolist()


def aligned_similarity(a: np.ndarray, b: np.ndarray, at_least: float) -> float:
    """Shingles aligned in order, as a share of all shingles of both texts.

    Numbered shingles are unique in a text, so the best alignment is the
    longest increasing run of matching places.  Matches outside the diagonal
    band cannot belong to an alignment that reaches ``at_least`` and are left
    out; the result is exact from there on and 0 where it cannot be reached.
    """
    if not len(a) or not len(b):
        return 0.0
    order = np.argsort(b)
    place = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    j = order[place]
    i = np.flatnonzero(b[j] == a)
    needed = at_least / (1 + at_least) * (len(a) + len(b))
    band = max(len(a), len(b)) - needed
    j = j[i]
    j = j[np.abs(j - i) <= band + 1]
    if len(j) < needed - 1e-9:
        return 0.0
    if np.all(j[1:] > j[:-1]):
        run = len(j)
    else:
        ends: list[int] = []
        for x in j.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        run = len(ends)
    return run / (len(a) + len(b) - run)


def text_key() -> F.Column:
    """Equal for equal texts; a null text equals an empty one."""
    return F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each text on the left has in common with each on the right."""
    values = np.concatenate(left)
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(left)), [len(x) for x in left])[order]
    shared = np.zeros((len(right), len(left)), np.int64)
    for k, text in enumerate(right):
        low, high = np.searchsorted(values, text, "left"), np.searchsorted(values, text, "right")
        times = high - low
        places = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        shared[k] = np.bincount(owner[places], minlength=len(left))
    return shared.T


def link_block(left: list[tuple], right: list[tuple], at_least: float) -> Iterator[tuple]:
    """Links that connect what the texts ``(node, sequence)`` of two blocks connect; the same block twice is fine.

    Shared shingles bound the alignment from above, so only pairs with enough
    of them are aligned, and only while other links don't connect them already.
    """
    x, y = ([np.frombuffer(r[1], np.uint32) for r in side] for side in (left, right))
    shared = shared_shingles(x, y)
    total = np.array([len(t) for t in x])[:, None] + np.array([len(t) for t in y])[None, :]
    root = {node: node for node, _ in (*left, *right)}

    def find(node: str) -> str:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    for i, j in np.argwhere(shared >= at_least * (total - shared) - 1e-9).tolist():
        a, b = find(left[i][0]), find(right[j][0])
        if a != b and aligned_similarity(x[i], y[j], at_least) >= at_least:
            root[max(a, b)] = min(a, b)
            yield left[i][0], right[j][0]


def group_duplicates(docs: DataFrame, folder: str, at_least: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, text_key, group_id, kept``.

    ``group_id`` is the smallest ``doc_id`` of the documents that links connect
    (itself where there are none), and one row of each group is kept.  Equal
    texts, repeated rows among them, always share a group; null texts count as
    empty.  Texts without a word link with equal ones only, and texts of under
    five words with those of the same words.  Null ids come last in a group.
    Other columns are ignored; an empty table gives an empty one.

    All texts of a bucket are compared, in blocks that spread over tasks, so no
    link is lost.  A task passes on the links that connect its texts, not one
    for each pair.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_key().alias("node"))

    def sketch(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, node in rows:
            yield doc_id, node, sketches(shingles(text))

    rows = written(map_rows(texts, sketch, "doc_id long, node string, keys array<long>", lambda row: 250)
                   .withColumn("row_id", F.monotonically_increasing_id()), f"{folder}/sketches")
    nodes = rows.groupBy("node").agg(F.min_by("keys", "row_id").alias("keys"), F.min("doc_id").alias("doc_id"))
    members = nodes.select("node", "doc_id", F.explode("keys").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("n"))
    members = written(members.join(sizes.where("n > 1").drop("n"), "bucket"), f"{folder}/members")

    def sequence(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, text in rows:
            yield node, (shingles(text) >> np.uint64(32)).astype(np.uint32).tobytes()

    linked = members.select("node", F.coalesce("doc_id", F.lit(0)).alias("id")).distinct()
    one_each = (texts.withColumn("id", F.coalesce("doc_id", F.lit(0))).join(linked, ["node", "id"], "left_semi").select("node", "text"))
    sequences = written(map_rows(one_each, sequence, "node string, sequence binary", lambda row: 100 + len(row[1]))
                        .dropDuplicates(["node"]), f"{folder}/sequences")

    # Every pair of a bucket's blocks meets once: the row's own block stands on one side, each other block on the other.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = (members.join(sequences, "node").withColumn("own", own)
                .select("bucket", "node", "sequence", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "sequence"))
    key = ["bucket", "low", "high"]

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, low, high), block in groupby(rows, itemgetter(0, 1, 2)):
            sides: dict[int, list[tuple]] = {low: [], high: []}
            for row in block:
                sides[row[3]].append(row[4:])
            if len(sides[low]) + len(sides[high]) > 1 and sides[low] and sides[high]:
                yield from link_block(sides[low], sides[high], at_least)

    links = map_rows(meetings.repartition(*key).sortWithinPartitions(*key), compare, "a string, b string")
    groups = connected_components(links, f"{folder}/groups")
    part = F.coalesce("component", "node")

    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    grouped = rows.select("doc_id", "node", "row_id").join(groups, "node", "left").withColumn("part", part)
    kept = grouped.groupBy("part").agg(F.min(first).alias("first"))
    return grouped.join(kept, "part").select("doc_id", F.col("node").alias("text_key"), F.col("first.doc_id").alias("group_id"),
                                             (F.col("row_id") == F.col("first.row_id")).alias("kept"))


def drop_duplicates(docs: DataFrame, folder: str, at_least: float = 0.8) -> DataFrame:
    """The table with one document of each group, all columns kept."""
    kept = group_duplicates(docs, folder, at_least).where("kept")
    kept = written(kept.select(F.coalesce("doc_id", F.lit(0)).alias("kept_id"), "text_key"), f"{folder}/kept")
    key, number = spare_name(docs, "text_key"), spare_name(docs, "number")
    docs = docs.withColumns({key: text_key(), number: F.coalesce(F.col("doc_id").cast("long"), F.lit(0))})
    one_each = docs.join(kept, (docs[key] == kept["text_key"]) & (docs[number] == kept["kept_id"]), "left_semi")
    return one_each.dropDuplicates([key, number]).drop(key, number)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate group of every document."""
    return group_duplicates(table(spark, tables_dir, "documents"), run_folder(spark, "near_duplicates"))
