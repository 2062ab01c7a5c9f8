"""Landed pages and files read as tables."""

import json
import os
import tempfile

import pytest

from recordsync.operators.identity import directory_index
from recordsync.sources.landed import page_events, parse_landings, read_change_pages, read_directory_csv, read_paged_collection


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_change_pages_keep_arrival_order(spark):
    d = tempfile.mkdtemp(prefix="pages-")
    pages = [{"page_no": 2, "items": [{"uuid": "a", "changeType": "DELETE", "familySystemName": "Award",
                                       "version": 1}]},
             {"page_no": 1, "items": [{"uuid": "a", "changeType": "CREATE", "familySystemName": "Award",
                                       "version": 9},
                                      {"uuid": "b", "changeType": "UPDATE", "familySystemName": "Project",
                                       "version": 1}]}]
    write(os.path.join(d, "p.json"), "\n".join(json.dumps(p) for p in pages))
    rows = read_change_pages(spark, d).orderBy("seq").collect()
    assert [(r.uuid, r.changeType) for r in rows] == [("a", "CREATE"), ("b", "UPDATE"), ("a", "DELETE")]


def test_paged_collection_shapes(spark):
    d = tempfile.mkdtemp(prefix="coll-")
    write(os.path.join(d, "1.json"), json.dumps({"items": [{"uuid": "x"}, {"uuid": "y"}]}))
    write(os.path.join(d, "2.json"), json.dumps({"users": [{"uuid": "z"}]}))
    write(os.path.join(d, "3.json"), json.dumps([{"uuid": "w"}]))
    got = sorted(r.uuid for r in read_paged_collection(spark, d, "STRUCT<uuid: STRING>").collect())
    assert got == ["w", "x", "y", "z"]


def test_directory_csv(spark):
    d = tempfile.mkdtemp(prefix="dir-")
    # Made-up directory rows for the test.
    write(os.path.join(d, "users.csv"), "seq,Email,facultyid\n1, A@Example.org ,7\n2,a@example.org,8\n")
    rows = {r.email_key: r.faculty_id for r in directory_index(read_directory_csv(spark, d)).collect()}
    assert rows == {"a@example.org": "8"}
    bad = tempfile.mkdtemp(prefix="dir-")
    write(os.path.join(bad, "users.csv"), "seq,mail,facultyid\n1,a,7\n")
    with pytest.raises(ValueError):
        read_directory_csv(spark, bad)


@pytest.mark.parametrize("page", ['{"page_no": 1, "items": [{"uuid": "a"}', '{"page_no": 1}', "<html>error</html>"])
def test_unreadable_change_page_fails_the_job(spark, page):
    """A page cut off, without items, or of another kind, next to a good one."""
    d = tempfile.mkdtemp(prefix="pages-")
    write(os.path.join(d, "p.json"), '{"page_no": 2, "items": [{"uuid": "b"}]}\n' + page)
    with pytest.raises(Exception):
        read_change_pages(spark, d).collect()


def test_collection_pages_with_leading_white_space_and_damage(spark):
    d = tempfile.mkdtemp(prefix="coll-")
    write(os.path.join(d, "1.json"), '\n\t [{"uuid": "w"}]')
    assert [r.uuid for r in read_paged_collection(spark, d, "STRUCT<uuid: STRING>").collect()] == ["w"]
    write(os.path.join(d, "2.json"), '{"items": [{"uuid": "x"}, {"uu')
    with pytest.raises(Exception):
        read_paged_collection(spark, d, "STRUCT<uuid: STRING>").collect()


def test_landings_are_readable_only_as_one_whole_page(spark):
    """Bodies made up for the test: whole pages first, then damaged ones."""
    good = ['{"items": []}', ' {"n": {"x": [1]}, "items": [{"uuid": "a", "z": 1}]}\n', '{"items": [{}]}']
    bad = [None, "", "  ", "null", "oops", "[]", '[{"uuid": "a"}]', "{}", '{"items": null}', '{"items": {"uuid": "a"}}',
           '{"items": [{"uuid": "a"}, 3]}', '{"items": [null]}', '{"items": [{"uuid": "a"}', '{"items": []} {"items": []}',
           '{"items": []}, {"items": []}', '{"items": []}]', '{"items": []} x', '{"items": [{"uuid": "a"},]}']
    rows = spark.createDataFrame([(i, i, b) for i, b in enumerate(good + bad)], "landing_no long, page_no long, body string")
    parsed = {r.page_no: r.readable for r in parse_landings(rows).collect()}
    assert [parsed[i] for i in range(len(good + bad))] == [True] * len(good) + [False] * len(bad)


def test_last_readable_landing_of_a_page_counts(spark):
    rows = [(1, 1, '{"items": [{"uuid": "a"}, {"uuid": "a"}]}'), (2, 1, '{"items": [{"uuid": "b"}, {"uuid": "c"}]}'), (3, 1, '{"items": ['),
            (4, 2, "lost")]
    events = page_events(parse_landings(spark.createDataFrame(rows, "landing_no long, page_no long, body string")))
    assert sorted((r.page_no, r.item_pos, r.landing_no, r.uuid) for r in events.collect()) == [(1, 1, 2, "b"), (1, 2, 2, "c")]
