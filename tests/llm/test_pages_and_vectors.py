"""Operators on pages and embeddings, over small rows made up for the tests."""

import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordsync.llm import near_vectors, url_filters, warc
from recordsync.llm.tables import run_folder
from recordsync.operators.components import connected_components


def test_components_match_union_find(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(k, k + 1) for k in range(400, 440)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), run_folder(spark, "t")).collect()}
    assert found == {n: r for n, r in root.items() if n in found} and all(root[n] == n for n in root.keys() - found.keys())


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    x = [*rng.standard_normal((500, 16)), *np.repeat(centres, 8, axis=0) + 0.08 * rng.standard_normal((240, 16)), *[centres[0]] * 50]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(k, list(map(float, v))) for k, v in enumerate(x)] + [(1000 + k, v) for k, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), run_folder(spark, "t")).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    links = np.array([found[k].n_links for k in range(len(x))])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum() > 0
    assert all(found[1000 + k].n_links == 0 and found[1000 + k].kept for k in range(len(odd)))
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), run_folder(spark, "t")).count() == 0


def test_archives_round_trip(spark):
    same = "<p>é</p>" * 40
    pages = [(5, "http://a/ü x", same), (3, "http://b/", same), (0, None, same), (7, "u", None), (8, "u\r\nX: y", "short"), (9, "u", "short"), (None, "u", same)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), run_folder(spark, "t"))
    found = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = html == same and page_id != 0
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 0) if revisit else ("response", None))
        assert bytes(row.payload) == (b"" if revisit else payload)


def test_damaged_archives_are_noticed():
    payload = bytes(range(256)) * 3000
    record = warc.encode_record("urn:page:1", "http://a/", "2024-01-01T00:00:00Z", payload, hashlib.sha256(payload).hexdigest(), None)
    assert [p for *_, p in warc.read_archive(io.BytesIO(record * 2))] == [payload] * 2
    for bad in (record[:-20], gzip.compress(gzip.decompress(record).replace(b"\x05\x06\x07", b"\x05\x00\x07", 1)), gzip.compress(b"WARC/1.1\r\n\r\n")):
        with pytest.raises(ValueError):
            list(warc.read_archive(io.BytesIO(bad)))


def test_urls_follow_rules_then_the_link_graph(spark):
    """A trusted host links to friend.org; spam.example links to a blocked one.

    The rules judge one page of good.test itself and block it, so its other page is blocked too.
    """
    rules = spark.createDataFrame([("good.test", "/", "allow"), ("good.test", "/ads/", "block"), ("bad.test", "/", "block")], "host string, path string, verdict string")
    link = '<a href="http://{}/x">x</a>'
    pages = [(1, "HTTP://Sub.Good.TEST/a?b#c", link.format("friend.org")), (2, "http://good.test/ads/1", ""), (3, "http://bad.test/", ""),
             (4, "http://spam.example/p", link.format("bad.test")), (5, "http://friend.org/q", None), (6, None, ""), (7, "no host", ""), (8, "x://good.test?/ads/", "")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
             url_filters.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, run_folder(spark, "t")).collect()}
    assert found == {1: ("sub.good.test", "/a", "good.test/", "allow"), 2: ("good.test", "/ads/1", "good.test/ads/", "block"),
                     3: ("bad.test", "/", "bad.test/", "block"), 4: ("spam.example", "/p", None, "block"), 5: ("friend.org", "/q", None, "allow"),
                     6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("good.test", "", None, "block")}
    assert url_filters.filter_urls(spark.createDataFrame([], "page_id long, url string, html string"), rules, run_folder(spark, "t")).count() == 0


def test_ranks_settle_however_far_the_seeds_are(spark):
    """Fifteen hosts lead one to the next to a blocked one; the ranks equal a plain power iteration's."""
    edges = [(f"h{k}", f"h{k + 1}", 1.0) for k in range(15)] + [("h3", "h0", 2.0), ("good", "h20", 1.0), ("h20", "h21", 1.0)]
    seeds = [("h15", 0.0, 2.0), ("good", 1.0, 0.0)]
    found = url_filters.propagate(spark.createDataFrame(edges, "src string, dst string, weight double"),
                                  spark.createDataFrame(seeds, "host string, trusted double, blocked double"), run_folder(spark, "t"))
    found = {r.host: (r.trust, r.distrust) for r in found.collect()}
    for side, start in enumerate(("good", "h15")):
        walk = [(a, b, w) if side == 0 else (b, a, w) for a, b, w in edges]
        rank = {start: 1.0}
        for _ in range(300):
            new = {start: 0.15}
            for a, b, w in walk:
                new[b] = new.get(b, 0) + 0.85 * rank.get(a, 0) * w / sum(x[2] for x in walk if x[0] == a)
            rank = new
        assert all(abs(found.get(h, (0, 0))[side] - r) < 1e-3 for h, r in rank.items())
    assert all(found[f"h{k}"][1] > found[f"h{k}"][0] for k in range(16))


def test_many_pivots_are_chosen_within_partitions(spark, monkeypatch):
    """No task ranks the whole table, however many pivots are wanted."""
    vectors = spark.range(3000).select(F.encode(F.lpad(F.col("id").cast("string"), 16, "0"), "utf-8").alias("vector"))
    plans, collect = [], type(vectors).collect
    monkeypatch.setattr(type(vectors), "collect", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or collect(df))
    pivots = near_vectors.choose_pivots(vectors, 3000 ** 2, 4096)
    assert {size: len(v) for size, v in pivots.items()} == {16: 1500}
    assert any("TakeOrderedAndProject(limit=1500" in p for p in plans) and not any("Window" in p for p in plans)
