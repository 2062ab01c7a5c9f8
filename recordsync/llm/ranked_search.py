"""Ranked word search over an inverted index in blocks of documents.

The index lists for each term the documents of a block that hold it.  For the
terms that queries use in pairs, pair lists store the greatest score that a
document of the block can gain from both together, which is less than the sum
of what the two terms can give alone.  Added up over a query's pairs, these
bounds skip whole blocks, and inside a block all documents that cannot reach
the ranking.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.tables import run_folder, table, written

#: Terms in the UTF-8 bytes of lower-cased texts: letters, digits and whatever is not ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Documents in a block, at most; a block also ends after so many entries.
BLOCK_DOCUMENTS = 4096
BLOCK_ENTRIES = 2_000_000
#: Queries answered in one pass over the index; bounds what the tasks are sent.
QUERIES_AT_ONCE = 1000
INDEX = "block long, term binary, places binary, counts binary, n_docs long, n_terms long"
HITS = "item_id long, doc_id long, score long"


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in a text; only A to Z are lower-cased."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    return Counter(match[0] for match in TERM.finditer(raw)) if len(raw) > 1 << 20 else Counter(TERM.findall(raw))


def index_documents(docs: DataFrame, folder: str) -> DataFrame:
    """The written index of ``doc_id, text``: a row per block and term, and one without a term for the block's documents.

    ``places`` are the documents' numbers in the block and ``counts`` the
    term's occurrences there; without a term, they are all ids and lengths.
    Rows without a ``doc_id`` are left out.
    """

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        context, number, ended = TaskContext.get(), count(), False
        while not ended:
            terms: defaultdict[bytes, int] = defaultdict(count().__next__)
            ids, lengths, sizes, codes, times, ended = [], [], [], [], [], True
            for doc_id, text in rows:
                found = term_counts(text)
                ids.append(doc_id)
                lengths.append(found.total())
                sizes.append(len(found))
                codes.extend(map(terms.__getitem__, found))
                times.extend(found.values())
                if len(ids) == BLOCK_DOCUMENTS or len(codes) > BLOCK_ENTRIES:
                    ended = False
                    break
            if not ids:
                return
            block = context.partitionId() << 32 | next(number)
            yield block, None, np.array(ids, "<i8").tobytes(), np.array(lengths, "<i8").tobytes(), int(np.count_nonzero(lengths)), sum(lengths)
            code = np.array(codes, np.int64)
            order = np.argsort(code, kind="stable")
            places = np.repeat(np.arange(len(ids), dtype="<u2"), sizes)[order].tobytes()
            counts = np.array(times, "<u4")[order].tobytes()
            ends = np.cumsum(np.bincount(code, minlength=len(terms))).tolist()
            for term, first, end in zip(terms, [0, *ends], ends):
                yield block, term, places[2 * first:2 * end], counts[4 * first:4 * end], end - first, None

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(map_rows(texts, blocks, INDEX, lambda row: 150 + 2 * len(row[2])), f"{folder}/index")


class Block:
    """A block's lists of the terms that queries hold, with each document's gain from a term."""

    def __init__(self, rows: Iterator[tuple], weights: dict[bytes, int], n_docs: int, n_terms: int):
        """``rows`` are ``term, places, counts``, the documents first."""
        _, ids, lengths = next(rows)
        self.ids = np.frombuffer(ids, "<i8")
        share = 10 + 90 * np.frombuffer(lengths, "<i8") * n_docs // n_terms
        self.lists = {}
        for term, places, counts in rows:
            at, times = np.frombuffer(places, "<u2").astype(np.int64), np.frombuffer(counts, "<u4").astype(np.int64)
            self.lists[term] = at, weights[term] * (1_000_000_000 * times // (1000 * times + 8 * share[at]))

    def pair_bounds(self, pair: tuple[bytes, ...]) -> tuple[int, int]:
        """The greatest gain from both terms where they meet (0 if nowhere), and from one alone."""
        gains = np.zeros(len(self.ids), np.int64)
        held = [self.lists[term] for term in pair if term in self.lists]
        for at, gain in held:
            gains[at] += gain
        both = np.intersect1d(held[0][0], held[1][0], assume_unique=True) if len(held) == 2 else []
        return int(gains[both].max()) if len(both) else 0, max((int(gain.max()) for _, gain in held), default=0)

    def best(self, bounded: list[tuple[int, tuple[bytes, ...]]], k: int, at_least: int) -> list[tuple[int, int]]:
        """The ``k`` best ``doc_id, score`` of at least ``at_least`` for a query's pairs and their bounds."""
        bounded = sorted(bounded, reverse=True)
        rest = np.cumsum([0, *[bound for bound, _ in bounded[::-1]]])[::-1].tolist()
        scores, candidates = np.zeros(len(self.ids), np.int64), None
        for (_, pair), still, after in zip(bounded, rest, rest[1:]):
            if candidates is None and still < at_least:
                # Documents that hold none of the terms so far cannot qualify any more.
                candidates = np.flatnonzero(scores)
            for at, gain in (self.lists[term] for term in pair if term in self.lists):
                if candidates is None:
                    scores[at] += gain
                else:
                    place = np.minimum(np.searchsorted(at, candidates), len(at) - 1)
                    scores[candidates] += np.where(at[place] == candidates, gain[place], 0)
            if candidates is not None:
                candidates = candidates[scores[candidates] + after >= at_least]
        found = np.flatnonzero(scores) if candidates is None else candidates
        found = found[scores[found] >= max(1, at_least)]
        order = np.lexsort((self.ids[found], -scores[found]))[:k]
        return [(int(self.ids[at]), int(scores[at])) for at in found[order]]


def answer(index: DataFrame, queries: dict[int, list[bytes]], n_docs: int, n_terms: int, k: int, folder: str) -> DataFrame:
    """``item_id, doc_id, score``: the ``k`` best documents of each query, and some of the next ones."""
    spark = index.sparkSession
    asked = spark.createDataFrame([(term,) for term in {t for terms in queries.values() for t in terms}], "term binary")
    lists = written(index.where("term is not null").join(F.broadcast(asked), "term", "left_semi")  # at most the terms of QUERIES_AT_ONCE
                    .unionByName(index.where("term is null")).select("block", "term", "places", "counts", "n_docs"), f"{folder}/lists")
    held = {bytes(term): n for term, n in lists.where("term is not null").groupBy("term").agg(F.sum("n_docs")).collect()}
    weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in held.items()}
    # Neighbours by weight make a pair; every term is in one pair of its query.
    pairs = {item: list(batched(sorted((t for t in terms if t in held), key=lambda t: (-weights[t], t)), 2)) for item, terms in queries.items()}
    numbers = {pair: number for number, pair in enumerate(sorted({pair for found in pairs.values() for pair in found}))}
    of_number = list(numbers)

    def store_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, group in groupby(rows, itemgetter(0)):
            found = Block((row[1:4] for row in group), weights, n_docs, n_terms)
            for pair, number in numbers.items():
                both, alone = found.pair_bounds(pair)
                if alone:
                    yield block, number, both, alone

    by_block = lists.select("block", "term", "places", "counts").repartition("block").sortWithinPartitions("block", "term")
    pair_lists = written(map_rows(by_block, store_pairs, "block long, pair long, both long, alone long"), f"{folder}/pairs")
    used = spark.createDataFrame([(item, numbers[pair]) for item, found in pairs.items() for pair in found], "item_id long, pair long")
    bound = F.greatest("both", "alone")
    bounds = written(pair_lists.join(F.broadcast(used), "pair").groupBy("item_id", "block")
                     .agg(F.sum(bound).alias("bound"), F.collect_list(F.struct(bound.alias("bound"), "pair")).alias("pairs")), f"{folder}/bounds")

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            wanted, listed = [], []
            for row in group:
                (listed if row[1] is None else wanted).append(row)
            found = Block((row[2:5] for row in listed), weights, n_docs, n_terms)
            for _, item, *_, at_least, bounded in wanted:
                for doc_id, score in found.best([(b["bound"], of_number[b["pair"]]) for b in bounded], k, at_least):
                    yield item, doc_id, score

    def search_blocks(wanted: DataFrame, name: str) -> DataFrame:
        """Search the blocks for the queries in ``item_id, block, at_least, pairs``."""
        needed = lists.join(wanted.select("block").distinct(), "block", "left_semi")
        rows = needed.select("block", F.lit(None).cast("long").alias("item_id"), "term", "places", "counts").unionByName(
            wanted.select("block", "item_id", "at_least", "pairs"), allowMissingColumns=True)
        order = ["block", F.col("item_id").isNull(), "term"]
        return written(map_rows(rows.repartition("block").sortWithinPartitions(*order), search, HITS), f"{folder}/{name}")

    # The most promising block of each query sets the bar for all others.
    first = bounds.groupBy("item_id").agg(F.max(F.struct("bound", "block")).getField("block").alias("block"))
    opening = search_blocks(bounds.join(first, ["item_id", "block"]).withColumn("at_least", F.lit(1).cast("long")), "opening")
    bars = opening.groupBy("item_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))
    others = (bounds.join(first, ["item_id", "block"], "left_anti").join(bars, "item_id", "left")
              .withColumn("at_least", F.coalesce("bar", F.lit(1))).where("bound >= at_least"))
    return opening.unionByName(search_blocks(others, "others"))


def search_documents(index: DataFrame, queries: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each of ``item_id, text`` best, in whole numbers.

    A document gains from each of the query's terms that it holds: more for
    rare terms and for many occurrences, less in long documents.  Documents
    with a score of 0 are not returned, equal scores rank by ``doc_id``, and
    repeated rows are ranked one by one.  Null or empty texts find nothing and
    are not found; rows with one ``item_id`` make one query, those without are
    left out.  Other columns are ignored; without documents or queries nothing
    is found.

    Queries are answered in groups of ``QUERIES_AT_ONCE``, each in a pass over
    the index.
    """

    def terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in rows:
            for term in term_counts(text):
                yield item_id, term

    spark = index.sparkSession
    texts = queries.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    asked = written(map_rows(texts, terms, "item_id long, term binary").distinct(), f"{folder}/queries")
    groups = -(-asked.select("item_id").distinct().count() // QUERIES_AT_ONCE)
    n_docs, n_terms = index.where("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    hits = spark.createDataFrame([], HITS)
    for group in range(groups if n_docs else 0):
        of_item = defaultdict(list)
        for item_id, term in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            of_item[item_id].append(bytes(term))
        hits = hits.unionByName(answer(index, of_item, n_docs, n_terms, k, f"{folder}/group-{group}"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    folder = run_folder(spark, "ranked_search")
    index = index_documents(table(spark, tables_dir, "documents"), folder)
    return search_documents(index, table(spark, tables_dir, "benchmark"), folder)
