"""Hand-written edge cases of the operators, on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordsync.functions import formats as fm
from recordsync.operators import changes as ch
from recordsync.operators.grants import first_linked_award
from recordsync.operators.identity import directory_index, email_key
from recordsync.operators.participants import explode_participants
from recordsync.operators.spec import apply_spec, flatten_records
from recordsync.plans.authors import author_string, match_rate
from recordsync.plans.exports import csv_header, table_column

EVENT = "seq long, uuid string, changeType string, familySystemName string, version long"


def test_last_event_uses_arrival_order_not_version(spark):
    ev = spark.createDataFrame([(1, "a", "UPDATE", "ResearchOutput", 9),
                                (2, "a", "DELETE", "ResearchOutput", 2)], EVENT)
    last = ch.last_events(ch.with_scope(ev)).collect()
    assert [(r.changeType, r.version) for r in last] == [("DELETE", 2)]


def test_last_event_is_idempotent_and_replays_count_once(spark):
    rows = [(1, "a", "CREATE", "Award", 1), (1, "a", "CREATE", "Award", 1), (3, "a", None, "Award", None),
            (2, "b", "update", "Project", 1), (5, "c", "MERGE", "Activity", 7)]
    once = ch.last_events(ch.with_scope(spark.createDataFrame(rows, EVENT)))
    twice = ch.last_events(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 3


def test_allow_list_applies_after_compaction(spark):
    ev = spark.createDataFrame([(1, "a", "DELETE", "ResearchOutput", 1),
                                (2, "a", "CREATE", "ResearchOutput", 2)], EVENT)
    assert ch.apply_allow_lists(ch.last_events(ch.with_scope(ev))).count() == 0


def test_null_and_lower_case_types_are_not_deletes(spark):
    ev = spark.createDataFrame([(1, "a", None, "Activity", 1), (2, "b", "delete", "Activity", 1),
                                (3, "c", "DELETE", "Activity", 1)], EVENT)
    out = {r.uuid: r.is_delete for r in ch.split_deletes(ch.last_events(ch.with_scope(ev))).collect()}
    assert out == {"a": False, "b": False, "c": True}


def test_retention_clamp(spark):
    assert ch.retention_start(dt.date(2026, 6, 11), dt.date(2026, 7, 23)) == dt.date(2026, 6, 24)
    assert ch.retention_start(dt.date(2026, 7, 1), dt.date(2026, 7, 23)) == dt.date(2026, 7, 1)


def spec_frame(spark, rows, ddl):
    return spark.createDataFrame(rows, ddl)


def test_fill_from_keeps_empty_string(spark):
    df = spec_frame(spark, [("", "x"), (None, "y")], "f string, s string")
    out = apply_spec(df, [("f", [{"type": "fill_from", "source": "s"}])]).collect()
    assert [r.f for r in out] == ["", "y"]


def test_extract_match_null_value_gives_default_without_later_items(spark):
    ddl = "l array<struct<k:string,v:string>>"
    df = spec_frame(spark, [([("a", None), ("a", "later")],), ([("b", "first")],)], ddl)
    spec = [("l", [{"type": "extract_from_list", "match": {"path": ["k"], "equals": "a",
                                                           "fallback": "first_item"},
                    "value_path": ["v"], "default": "D", "to": "out"}])]
    assert [r.out for r in apply_spec(df, spec).collect()] == ["D", "first"]


def test_join_from_list_dedupe_keeps_first_and_skips_blanks(spark):
    df = spec_frame(spark, [(["b", " ", "a", "b"],)], "l array<string>")
    spec = [("l", [{"type": "join_from_list", "value_path": [], "dedupe": True, "to": "out"}])]
    assert apply_spec(df, spec).first().out == "b; a"


def test_map_values_default_applies_to_null(spark):
    df = spec_frame(spark, [(None,), ("Award Active",), ("x",)], "s string")
    spec = [("s", [{"type": "map_values", "mapping": {"Award Active": "Funded - In Progress"},
                    "default": "Completed"}])]
    assert [r.s for r in apply_spec(df, spec).collect()] == ["Completed", "Funded - In Progress", "Completed"]


def test_spec_errors(spark):
    df = spec_frame(spark, [("a",)], "s string")
    with pytest.raises(ValueError):
        apply_spec(df, [("missing", [{"type": "strip"}])])
    with pytest.raises(ValueError):
        apply_spec(df, [("s", [{"type": "explode"}])])


def test_rename_replaces_existing_target(spark):
    df = spec_frame(spark, [("a", "b")], "s string, t string")
    out = apply_spec(df, [("s", [{"type": "rename", "to": "t"}])])
    assert out.columns == ["t"] and out.first().t == "a"


def test_flatten_keeps_lists_and_expands_locales(spark):
    df = spec_frame(spark, [({"en_GB": "x"}, ("v", [1, 2]))], "m map<string,string>, s struct<a:string,l:array<int>>")
    flat = flatten_records(df, locales=("en_GB",))
    assert flat.columns == ["m.en_GB", "s.a", "s.l"]
    assert flat.first()["s.l"] == [1, 2]


PART = ("uuid string, contributors array<struct<person:struct<uuid:string>,externalPerson:struct<uuid:string>,"
        "name:struct<firstName:string,lastName:string>,role:struct<term:map<string,string>>>>")


def test_explode_participants_empty_and_null_items(spark):
    df = spark.createDataFrame([("a", []), ("b", [None]), ("c", None)], PART)
    rows = explode_participants(df, "contributors", "en_GB").collect()
    assert [(r.uuid, r.sort_order, r.internal, r.person_uuid) for r in rows] == [("b", 1, 0, None)]


def test_directory_index_normalises_emails_and_last_wins(spark):
    # Made-up addresses for the test.
    d = spark.createDataFrame([(1, " A@Example.org ", "1", None), (2, "a@example.org\t", "2", None),
                               (3, "", "3", None), (4, "b@example.org", " ", None)],
                              "seq long, email string, userid string, status string")
    out = {r.email_key: r.faculty_id for r in directory_index(d).collect()}
    assert out == {"a@example.org": "2"}
    assert spark.range(1).select(email_key(F.lit(" X@Y.org　")).alias("k")).first().k == "x@y.org"


def test_first_linked_award_skips_empty_clusters(spark):
    df = spark.createDataFrame([([("c1", []), ("c2", [("a2",), ("a3",)])],)],
                               "awardClusters array<struct<uuid:string,containedAwards:array<struct<uuid:string>>>>")
    assert df.select(first_linked_award().alias("a")).first().a == "a2"


def test_author_string_dedupes_pairs_and_orders(spark):
    # Made-up author names for the test.
    rows = [("r", 3, "Ann", "Lee", "author"), ("r", 1, "Ann", "Lee", "Author"), ("r", 2, None, " ", "editor"),
            ("r", None, "Bo", "Kim", "GUEST_EDITOR"), ("s", 1, None, None, "Author")]
    df = spark.createDataFrame(rows, "uuid string, sort_order int, first_name string, last_name string, role string")
    out = {r.uuid: r.coauthor for r in author_string(df).collect()}
    assert out == {"r": "Lee, Ann |Author|; Kim, Bo |Editor|", "s": None}


def test_match_rate_is_null_without_internal_rows(spark):
    df = spark.createDataFrame([("x", 0, None), ("y", 1, " "), ("y", 1, "7")],
                               "scope string, internal int, faculty_id string")
    out = {r.scope: r.rate for r in match_rate(df).collect()}
    assert out == {"x": None, "y": 0.5}


def cell(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_cell_formats(spark):
    lit = F.lit
    assert cell(spark, fm.status_date(lit(2024), lit(None), lit(None))) == "01/01/2024"
    assert cell(spark, fm.status_date(lit(2023), lit(2), lit(30))) is None
    assert cell(spark, fm.partial_iso_date(lit(2023), lit(2), lit(31))) == "2023-02-31"
    assert cell(spark, fm.partial_iso_date(lit(2023), lit(13), lit(1))) == ""
    assert cell(spark, fm.semester(lit(5), lit(1))) == "Summer"
    assert cell(spark, fm.semester(lit(6), lit(15))) == ""
    assert cell(spark, fm.canonical_doi(lit("10.1/x"))) == "https://doi.org/10.1/x"
    assert cell(spark, fm.canonical_doi(lit("https://dx.doi.org/10.1/x"))) is None
    assert cell(spark, fm.normalize_id(lit(" 007 "))) == "7"
    assert cell(spark, fm.normalize_id(lit("12.0"))) == "12"
    assert cell(spark, fm.normalize_id(lit("A-1"))) == "A-1"
    assert cell(spark, fm.person_name(lit(" Ann "), lit(None), lit("Lee"))) == "Lee, Ann"
    assert cell(spark, fm.rate_text(lit("1"), lit("16"))) == "6.2%"
    assert cell(spark, fm.rate_text(lit("3"), lit("0"))) == "n/a"
    assert cell(spark, fm.count_text(lit("1234567.0"))) == "1,234,567"
    assert cell(spark, fm.research_role_label(lit("Guest editor"))) == "Author"


def test_header_normalisation():
    assert csv_header("Grant ID / Contract ID") == "grant_id_/_contract_id"
    assert csv_header("Month / Season") == "month_/_season"
    assert csv_header("<Activity Classification Name>") == "<activity_classification_name>"
    assert table_column("If Patent Cooperation Treaty, List Nations") == "if_patent_cooperation_treaty_list_nations"
    assert table_column("Record ID (System_Faculty)") == "record_id_system_faculty"


def test_long_ids_and_exact_rates(spark):
    from recordsync.functions.formats import normalize_id, rate_text
    ids = {"12345678901234567": "12345678901234567", "007": "7", "12.0": "12", "1.5": "1.5", " a1 ": "a1", " ": None, "1e3": "1000"}
    df = spark.createDataFrame([(v,) for v in ids], "v string")
    assert {r.v: r.id for r in df.select("v", normalize_id("v").alias("id")).collect()} == ids
    rates = {("123499999", "1000000000"): "12.3%", ("1", "8"): "12.5%", ("25", "1000"): "2.5%", ("1245", "10000"): "12.4%",
             ("1255", "10000"): "12.6%", ("3", "0"): "n/a", (None, "4"): "n/a", ("7", "7.0"): "100.0%", ("0", "5"): "0.0%"}
    df = spark.createDataFrame(list(rates), "a string, b string")
    assert {(r.a, r.b): r.t for r in df.select("a", "b", rate_text("a", "b").alias("t")).collect()} == rates


def test_books_skip_each_missing_isbn(spark):
    from recordsync.functions.formats import clean_name
    from recordsync.plans.fields import joined
    df = spark.createDataFrame([([" 978-1 ", "nan", None, "", "978-2"],)], "isbns array<string>")
    assert df.select(joined("isbns", clean_name).alias("c")).first().c == "978-1; 978-2"


def test_numbers_keep_every_digit(spark):
    ids = {"12.0000001": "12.0000001", "0.0000001": "0.0000001", "007": "7", "12.0": "12", "+5.": "5", "-0": "0", "-07.00": "-7", "1e3": "1000", ".0": "0",
           " 123456789012345678901234567890123456789012 ": "123456789012345678901234567890123456789012", "1.5e0": "1.5e0", "x1": "x1", "1d": "1d", "\u00a0": None}
    df = spark.createDataFrame([(k, v) for k, v in ids.items()], "value string, expected string")
    rows = df.select("*", fm.normalize_id("value").alias("id"), fm.composite_record_id(F.lit("r"), "value").alias("composite")).collect()
    assert [r.id for r in rows] == [r.expected for r in rows]
    assert [r.composite for r in rows] == ["r" if r.expected is None else f"r_{r.expected}" for r in rows]
    counts = {"12345678901234567": "12,345,678,901,234,567", "9007199254740993.0": "9,007,199,254,740,993", "7.0": "7", "7.5": "0", "1e3": "1,000", None: "0"}
    rows = spark.createDataFrame(list(counts.items()), "value string, expected string").select("*", fm.count_text("value").alias("text")).collect()
    assert [r.text for r in rows] == [r.expected for r in rows]


def test_cast_reads_each_type_and_gives_null_for_the_rest(spark):
    texts = [" 12345678901234567 ", "7.0", "1.5", "1d", "NaN", "2024-02-30", "2024-02-29", "2024-02-29 10:11:12", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, value string")

    def cast(to_type, **target):
        out = apply_spec(df, [("value", [{"type": "cast", "to_type": to_type, **target}])]).orderBy("k")
        return [r[target.get("to", "value")] for r in out.collect()]

    none = [None] * len(texts)
    assert cast("int") == [12345678901234567, 7, *none[2:]]
    assert cast("float", to="number") == [12345678901234567.0, 7.0, 1.5, *none[3:]]
    assert cast("string") == cast("str", to="text") == texts
    assert [str(d) if d else None for d in cast("date")][5:8] == [None, "2024-02-29", "2024-02-29"]
    moments = apply_spec(df, [("value", [{"type": "cast", "to_type": "datetime", "to": "ignored"}])]).orderBy("k")
    assert moments.columns == ["k", "value"]
    assert [str(r.value) for r in moments.collect()][5:8] == ["None", "2024-02-29 00:00:00", "2024-02-29 10:11:12"]
    with pytest.raises(ValueError):
        cast("money")


def test_lookup_raises_on_a_repeated_key(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    names = spark.createDataFrame([("a", "one"), ("c", "x"), (None, "y"), (None, "z")], "id string, name string")
    action = {"type": "lookup_from_dataframe", "reference": "names", "lookup_key": "id", "value_column": "name", "to": "name"}

    def names_of(table, **more):
        return {r.k: r.name for r in apply_spec(df, [("k", [{**action, **more}])], {"names": table}).collect()}

    assert names_of(names) == {"a": "one", "b": None, None: None}
    twice = names.union(spark.createDataFrame([("a", "two")], names.schema))
    with pytest.raises(Exception, match="names repeats the key a"):
        names_of(twice)
    assert names_of(twice, repeated="greatest", default="?") == {"a": "two", "b": "?", None: "?"}
    for missing in ({"reference": "absent"}, {"value_column": "absent"}):
        with pytest.raises(ValueError):
            names_of(names, **missing)
