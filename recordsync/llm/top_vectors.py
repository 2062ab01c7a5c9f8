"""Exact nearest vectors by inner product, read from sorted lists.

For each dimension of a block of vectors there is a list sorted by component.
A query reads all lists from its better ends, a stretch at a time, and adds up
what it sees: a lower and an upper bound for every vector.  It stops when few
vectors can still be among the best, and resolves their scores in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.tables import run_folder, table, written

#: Vectors whose lists are sorted together.
BLOCK_ROWS = 4096
#: Queries that one pass over the vectors answers; bounds what the tasks are sent.
QUERIES_AT_ONCE = 8192
#: Queries that read the lists of a block together.
QUERY_ROWS = 512
#: The first stretch of every list is one part in so many; each further stretch doubles what has been read.
FIRST_STRETCH = 8
#: Sums up to here are exact in double precision.
EXACT = 1 << 53


def whole_numbers(values: list[float | None] | None) -> np.ndarray | None:
    """The components as floor(256 * x); None for vectors with null or non-finite ones."""
    if values is None or None in values:
        return None
    x = np.floor(256 * np.array(values, dtype=float))
    return x if np.isfinite(x).all() else None


class SortedLists:
    """The vectors of a block with a sorted list for each dimension."""

    def __init__(self, ids: list[int], vectors: list[np.ndarray]):
        order = np.argsort(ids, kind="stable")
        self.ids, self.x = np.array(ids, np.int64)[order], np.stack(vectors)[order]
        self.rising = np.argsort(self.x, axis=0, kind="stable").T
        self.largest = float(np.abs(self.x).max(initial=0))

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """What the lists show down to an entry: the most and the least that each component can be worth.

        The first half of the rows reads from the largest components down, for
        queries that are positive there, the second half from the smallest up.
        """
        most, least = [], []
        for order in (self.rising[:, ::-1], self.rising):
            seen = np.zeros(self.x.T.shape, bool)
            np.put_along_axis(seen, order[:, :depth], True, axis=1)
            # A component not seen yet is no better than the last entry read and no worse than the list's final one.
            for bound, entry in ((most, depth - 1), (least, -1)):
                bound.append(np.where(seen, self.x.T, np.take_along_axis(self.x.T, order[:, entry][:, None], axis=1)))
        return np.concatenate(most), np.concatenate(least)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int, at_least: np.ndarray) -> Iterator[tuple[int, list[tuple[float, int]]]]:
        """For each query's place the ``k`` best ``score, id`` of at least its ``at_least``, equal scores by id."""
        n = len(self.ids)
        if self.largest * np.abs(queries).sum(axis=1).max() >= EXACT:
            raise OverflowError("the components are too large for exact scores")
        sides = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
        own = np.stack([np.searchsorted(self.ids, query_ids, side) for side in ("left", "right")], axis=1)
        reading, depth = np.arange(len(queries)), -(-n // FIRST_STRETCH)
        while len(reading):
            most, least = self.read(depth)
            upper, lower = sides[reading] @ most, sides[reading] @ least
            for at, (first, end) in enumerate(own[reading].tolist()):
                upper[at, first:end] = lower[at, first:end] = -np.inf
            if n > k:
                at_least[reading] = np.maximum(at_least[reading], np.partition(lower, n - k, axis=1)[:, n - k])
            can_qualify = (upper >= at_least[reading, None]) & (upper > -np.inf)
            # Few enough are left once their full scores cost less than reading on.
            done = (can_qualify.sum(axis=1) <= depth) | (depth == n)
            for at in np.flatnonzero(done).tolist():
                place, left = int(reading[at]), np.flatnonzero(can_qualify[at])
                scores = self.x[left] @ queries[place]
                chosen = np.argsort(-scores, kind="stable")[:k]
                yield place, [hit for hit in zip(scores[chosen].tolist(), self.ids[left[chosen]].tolist()) if hit[0] >= at_least[place]]
            reading, depth = reading[~done], min(n, 2 * depth)


def search_blocks(rows: Iterator[tuple], queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple]:
    """``query_id, vec_id, score`` of the best vectors among the rows of a task; what is found raises the bar for later blocks."""
    found = {size: [[] for _ in ids] for size, (ids, _) in queries.items()}
    bars = {size: np.full(len(ids), -np.inf) for size, (ids, _) in queries.items()}
    while chunk := list(islice(rows, BLOCK_ROWS)):
        vectors = [(vec_id, x) for vec_id, values in chunk if (x := whole_numbers(values)) is not None]
        for size in {len(x) for _, x in vectors} & queries.keys():
            lists = SortedLists(*zip(*[v for v in vectors if len(v[1]) == size]))
            ids, asked = queries[size]
            for first in range(0, len(ids), QUERY_ROWS):
                part = slice(first, first + QUERY_ROWS)
                for place, new in lists.best(ids[part], asked[part], k, bars[size][part]):
                    best = found[size][first + place]
                    best[:] = sorted([*best, *new], key=lambda hit: (-hit[0], hit[1]))[:k]
                    if len(best) == k:
                        bars[size][first + place] = best[-1][0]
    for size, (ids, _) in queries.items():
        for query_id, best in zip(ids.tolist(), found[size]):
            for score, vec_id in best:
                yield query_id, vec_id, int(score)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query.

    Both tables hold ``vec_id, embedding``.  Scores are exact inner products of
    the components times 256, rounded down; equal scores rank by ``vec_id``.  A
    query does not find rows of its own id.  Vectors without an id, and those
    that are null or hold null or non-finite components, take no part; only
    vectors of one length are compared, and empty ones score 0.  Repeated rows
    are ranked one by one; of queries with one id the smallest vector counts.
    Other columns are ignored; without queries or vectors nothing is found.
    Components so large that a score could lose digits raise an error.

    The queries go to the tasks in groups of ``QUERIES_AT_ONCE``, each of which
    reads the vectors once; a task returns ``k`` rows for each query.
    """
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    vectors, asked = (df.select(*columns).where("vec_id is not null") for df in (vectors, queries))
    asked = written(asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), f"{folder}/queries")
    groups = -(-asked.count() // QUERIES_AT_ONCE)
    number = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, groups)))
    found = [vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")]
    for group in range(groups):
        asked_now = [(query_id, x) for query_id, values in asked.where(number == group).collect() if (x := whole_numbers(values)) is not None]
        of_size = {size: (np.array([i for i, x in asked_now if len(x) == size]), np.stack([x for _, x in asked_now if len(x) == size]))
                   for size in {len(x) for _, x in asked_now}}
        hits = map_rows(vectors, lambda rows, queries=of_size: search_blocks(rows, queries, k), "query_id long, vec_id long, score long")
        found.append(written(hits, f"{folder}/hits-{group}"))
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best vectors for every fiftieth one, among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), run_folder(spark, "top_vectors"))
