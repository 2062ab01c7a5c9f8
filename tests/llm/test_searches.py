"""Exact searches against brute force, over small rows made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from recordsync.llm import ranked_search, top_vectors
from recordsync.llm.tables import run_folder

VECTORS = "vec_id long, embedding array<double>, score int, rank string"


def found_vectors(spark, rows, query_rows, k=5):
    vectors, queries = (spark.createDataFrame([(*r, 1, "x") for r in part], VECTORS) for part in (rows, query_rows))
    return sorted(tuple(r) for r in top_vectors.nearest_vectors(vectors, queries, run_folder(spark, "t"), k).collect())


def best_vectors(rows, query_rows, k=5):
    """Every score, in whole numbers."""
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows]
    found = []
    for query_id, query in query_rows:
        query = [int(np.floor(256 * x)) for x in query]
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != query_id and len(v) == len(query))
        found += [(query_id, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, spread):
    """Clustered and scattered vectors, many ties, and more blocks and groups of queries than one."""
    monkeypatch.setattr(top_vectors, "QUERIES_AT_ONCE", 15)
    rng = np.random.default_rng(4)
    x = np.round(np.repeat(rng.standard_normal((40, 12)), 30, axis=0) + spread * rng.standard_normal((1200, 12)), 1)
    rows = [(k - 100, list(map(float, v))) for k, v in enumerate(x)]
    assert found_vectors(spark, rows, rows[::31]) == best_vectors(rows, rows[::31])


def test_lists_in_small_blocks(monkeypatch):
    """What an earlier block found raises the bar for the next one and loses nothing."""
    monkeypatch.setattr(top_vectors, "BLOCK_ROWS", 64)
    monkeypatch.setattr(top_vectors, "QUERY_ROWS", 7)
    rng = np.random.default_rng(6)
    rows = [(k, list(map(float, v))) for k, v in enumerate(np.round(rng.standard_normal((500, 6)), 1))]
    ids, asked = np.array([r[0] for r in rows[::25]]), np.stack([top_vectors.whole_numbers(r[1]) for r in rows[::25]])
    hits = list(top_vectors.search_blocks(iter(rows), {6: (ids, asked)}, 3))
    assert sorted((q, i, s) for q, i, s in hits) == sorted((q, i, s) for q, _, i, s in best_vectors(rows, rows[::25], 3))


def test_odd_vectors(spark):
    """Nulls, infinities and rows without an id take no part; repeated rows rank one by one; lengths do not mix."""
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, -1.0]), (2, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [-0.001, 0.0]), (4, [2.0]), (5, []), (6, [])]
    bad = [(7, None), (8, [None, 1.0]), (9, [nan, 1.0]), (10, [inf, 1.0]), (None, [9.0, 9.0])]
    once = [r for k, r in enumerate(good) if k != 2]
    assert found_vectors(spark, good + bad, good + bad) == best_vectors(good, once)
    assert found_vectors(spark, [], good) == found_vectors(spark, good, []) == []
    with pytest.raises(OverflowError):
        list(top_vectors.search_blocks(iter([(1, [1e12])]), {1: (np.array([2]), np.array([[1e12]]))}, 1))


TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(TERMS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))


def best_documents(docs, queries, k):
    """Every document scored for every query, with plain integers."""
    counts = [(doc_id, terms_of(text)) for doc_id, text in docs if doc_id is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held, found = Counter(term for _, c in counts for term in c), []
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            gains = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if c[t]]
            scores += [(-sum(gains), doc_id)] if sum(gains) else []
        found += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def found_documents(spark, docs, queries, k):
    folder = run_folder(spark, "t")
    texts = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, block int")
    index = ranked_search.index_documents(texts, folder)
    asked = spark.createDataFrame([(*q, 2) for q in queries], "item_id long, text string, pair int")
    return sorted(tuple(r) for r in ranked_search.search_documents(index, asked, folder, k).collect())


def test_ranking_matches_brute_force(spark):
    """Blocks with and without good matches, common and rare words, copies, and passages of the queries."""
    rng = np.random.default_rng(8)
    words = np.array([f"w{k}" for k in range(400)] + ["Über", "ÜBER", "naïve", "x_y", "日本", "42"])
    shares = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=shares / shares.sum()))
    queries = [(k, text(12)) for k in range(25)]
    docs = [(k * 3, text(int(n))) for k, n in enumerate(rng.integers(1, 60, 1500))]
    docs += [(5000 + k, f"{text(5)}, {queries[k % 25][1]}!") for k in range(60)] + [(9000 + k, docs[7][1]) for k in range(40)]
    assert found_documents(spark, docs, queries, 4) == best_documents(docs, queries, 4)


def test_blocks_are_skipped_without_loss(spark, monkeypatch):
    """A bar from one document's block rules out documents, and equal scores still rank by id."""
    block = ranked_search.Block(iter([(None, np.arange(6, dtype="<i8")[::-1].tobytes(), np.full(6, 4, "<i8").tobytes()),
                                      (b"a", np.array([0, 2, 5], "<u2").tobytes(), np.ones(3, "<u4").tobytes()),
                                      (b"b", np.array([0, 3], "<u2").tobytes(), np.ones(2, "<u4").tobytes()),
                                      (b"c", np.array([1, 2, 3, 5], "<u2").tobytes(), np.ones(4, "<u4").tobytes())]), {b"a": 5, b"b": 4, b"c": 1}, 6, 24)
    unit = 1_000_000_000 // 1800
    pairs = [(b"a", b"b"), (b"c",)]
    assert [block.pair_bounds(p) for p in pairs] == [(9 * unit, 5 * unit), (0, unit)]
    bounded = [(max(block.pair_bounds(p)), p) for p in pairs]
    everything = [(5, 9 * unit), (0, 6 * unit), (3, 6 * unit), (2, 5 * unit), (4, unit)]
    assert block.best(bounded, 9, 1) == everything and block.best(bounded, 2, 1) == everything[:2]
    for bar in (unit, 2 * unit, 5 * unit, 6 * unit, 9 * unit, 10 * unit, 11 * unit):
        assert block.best(bounded, 9, bar) == [hit for hit in everything if hit[1] >= bar]


def test_odd_texts(spark):
    """Nulls, empty and very long texts, repeated rows and ids; items with one id make one query."""
    docs = [(1, None), (2, ""), (3, "..."), (4, "cat dog"), (4, "cat dog"), (None, "cat"), (5, "cat " * 400_000), (6, "Dog bird"), (7, "fish " * 9)]
    queries = [(1, "CAT, cat"), (2, None), (3, "nothing"), (None, "cat"), (4, "dog")]
    assert found_documents(spark, docs, [*queries, (4, "bird")], 3) == best_documents(docs, [*queries[:3], (4, "dog bird")], 3)
    assert found_documents(spark, [], queries, 3) == found_documents(spark, docs[:3], queries, 3) == found_documents(spark, docs, [], 3) == []
