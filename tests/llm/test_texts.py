"""Operators on documents, over small rows made up for the tests."""

import json
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordsync.llm import cotraining, features, mixing, near_duplicates, packing, quality_rules, records, surrogates, tokens
from recordsync.llm.tables import run_folder
from recordsync.llm.tokens import TokenCounter, WordEncoder, default_tokenizer, encoder, tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, text_key string, N_entities int"
RANDOM = random.Random(3)
VOCABULARY = ["".join(RANDOM.choice("abcdefghijklmnop") for _ in range(RANDOM.randint(2, 7))) for _ in range(900)]


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(n))


#: A null, an empty and a very long text, a null id, rows that repeat, and columns whose names operators use too.
ODD = [(1, None, None, None, "k", 1), (2, "", "en", "s", None, 2), (None, "one two", "en", "s", "k", 3), (4, prose(40_000, 4), "en", "s", "k", 4),
       (5, "same text " * 30, "en", None, "k", 5), (5, "same text " * 30, "en", None, "k", 5), (2 ** 62 + 1, prose(80, 6), "de", "s", "k", 6)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 0, 0), (None, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")


def test_repeated_windows_match_a_plain_count():
    draw = random.Random(1)
    for _ in range(300):
        words = [draw.choice("abc") for _ in range(draw.randint(0, 14))]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_document_counts():
    counts = quality_rules.document_stats("a b\x0bc\n\n a# \nx\n a# \n\u00a0")
    assert counts[:5] == (7, 9, 2, 1, 0)  # a no-break space is a word here


def test_trees_learn_and_keep_to_monotonic_directions():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (x[:, 0] - x[:, 1] + 0.1 * rng.standard_normal(3000) > 0).astype(float)
    trees = quality_rules.fit_trees(x[:2000], y[:2000], [1, -1, 0])
    assert ((trees.margin(x[2000:]) > 0) == (y[2000:] > 0)).mean() > 0.9
    for feature, sign in ((0, 1), (1, -1)):
        grid = np.repeat(rng.random((40, 3)), 50, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 50), 40)
        assert (sign * np.diff(trees.margin(grid).reshape(40, 50), axis=1) >= -1e-9).all()


def test_quality_of_odd_rows(spark, odd_docs, labels):
    trees = quality_rules.fit_quality(odd_docs, labels)
    rows = quality_rules.judge_quality(odd_docs, trees).collect()
    assert len(rows) == len(ODD) and {r.doc_id for r in rows if r.base_failed} == {None, 1, 2, 5}
    kept = quality_rules.keep_quality(odd_docs, trees)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.kept for r in rows)
    assert quality_rules.judge_quality(odd_docs.limit(0), trees).count() == 0


def test_aligned_similarity_is_the_best_increasing_match():
    draw = random.Random(2)
    for _ in range(200):
        a = draw.sample(range(30), draw.randint(1, 20))
        b = a[:] if draw.random() < 0.7 else draw.sample(range(30), draw.randint(1, 20))
        for _ in range(draw.randint(0, 2)):
            b.insert(draw.randrange(len(b) + 1), b.pop(draw.randrange(len(b))))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        true = best[-1][-1] / (len(a) + len(b) - best[-1][-1])
        found = near_duplicates.aligned_similarity(np.array(a, np.uint32), np.array(b, np.uint32), 0.5)
        assert found == pytest.approx(true) if true >= 0.5 else found < 0.5


def test_near_copies_are_grouped_and_clean_texts_left_alone(spark):
    rows = []
    for k in range(12):
        words = prose(300, 100 + k).split()
        rows.append((10 * k, " ".join(words)))
        for copy in range(1, 4):
            edited = words[:]
            edited[20 * copy] = "changed"
            edited.insert(150 + copy, "added")
            rows.append((10 * k + copy, " ".join(edited)))
        rows.append((10 * k + 9, " ".join(words[:60] + prose(240, 500 + k).split())))  # shares a passage only
    rows += [(500, rows[0][1])] * 300  # more copies than a block holds
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.group_duplicates(docs, run_folder(spark, "t")).collect()}
    assert groups.pop(500) == 0
    assert groups == {i: i if i % 10 == 9 else i - i % 10 for i in groups}


def test_duplicates_of_odd_rows(spark, odd_docs):
    kept = near_duplicates.drop_duplicates(odd_docs, run_folder(spark, "t"))
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 2 ** 62 + 1]  # null and empty texts are equal
    assert near_duplicates.drop_duplicates(odd_docs.limit(0), run_folder(spark, "t")).count() == 0


#: Personal data made up for the test.
PRIVATE = ("Frau Anna Weber (anna.weber@mail.example.org, +1 (203) 555-8282) met Mr. JOHN Smith; Smith and г-жа Анна Петрова "
           "use 4111 1111 1111 1111, 10.1.200.7 and password=3f9a77c01b. Anna.Weber@mail.example.org again.")


def test_surrogates_keep_form_and_coreference(spark):
    def stand_in(kind, value):
        return surrogates.surrogate(b"key", kind, value)

    text, n = surrogates.replace_entities(PRIVATE, stand_in)
    assert n == 13 and not [x for x in ("Weber", "JOHN", "Smith", "Петрова", "8282", "4111 1111", "10.1.200.7", "3f9a", "anna.") if x in text]
    assert text.startswith("Frau ") and "a " in text.split("(")[0] and "Mr. " in text and "@" in text
    card = next(text[a:b] for a, b, kind in surrogates.entities(text) if kind == "card")
    assert [len(x) for x in card.split(" ")] == [4] * 4 and surrogates.luhn_digit(card.replace(" ", "")[:-1]) == card[-1]
    mails = [text[a:b].lower() for a, b, kind in surrogates.entities(text) if kind == "email"]
    assert len(mails) == 2 and mails[0] == mails[1]
    assert surrogates.replace_entities("Plain words, 12.5 percent of 2024-01-02.", stand_in)[1] == 0


#: Numbers and addresses made up for the test.
WRITTEN = {"phone": ["(743) 555 3824", "743 555 3824", "1-743-555-3824", "1 (743) 555-3824", "020 7946 0958", "01 42 68 53 00", "(030) 123456 78",
                     "0171/1234567", "07911 123456", "07911123456", "+33 1 42 68 53 00", "0049 30 1234567", "743-555-3824", "+1 (743) 555-3824"],
           "ipv6": ["2001:db8:0:12:a:b:c:1", "2001:db8::8a2e:370:7334", "fe80::1", "::ffff:10.1.2.3"],
           "iban": ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034", "NO93 8601 1117 947"]}


@pytest.mark.parametrize("kind, value", [(kind, v) for kind, values in WRITTEN.items() for v in values])
def test_ways_of_writing_are_found_whole(kind, value):
    for text in (f"Use {value} or write.", f"({value})", f"At {value}, BIC follows", f"{value} BIC", f"IP:{value}: up"):
        at = text.index(value)
        assert surrogates.entities(text) == [(at, at + len(value), kind)]
    for attempt in range(12):
        new = surrogates.surrogate(b"key", kind, value, attempt)
        assert new != value and (attempt > 1 or [(0, len(new), kind)] == surrogates.entities(new))


def test_other_numbers_are_left_alone():
    text = ("On 01.02.2024 12:30:45 and 2024-01-02T03:04:05.123456, 1 234 567 890 of 007 or 01-02-2024; std::vector, a::b, 00:1a:2b:3c:4d:5e, "
            "10:20:30, ISBN-10: 0306406152, DE12 3456, MODEL AB12 3456 7890 1234, 05.1234567 and 0.123456789 at 100 200 3000.")
    assert [text[a:b] for a, b, _ in surrogates.entities(text)] == []


def test_colliding_surrogates_draw_again(spark):
    """Addresses of single digits leave few stand-ins, so many collide."""
    rows = [(k, f"host {a}.{b}.1.1 up") for k, (a, b) in enumerate((a, b) for a in range(1, 10) for b in range(1, 10))]
    docs = spark.createDataFrame([*rows * 2, (None, None), (7, "")], "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, b"key", run_folder(spark, "t")).collect()
    new = {r.doc_id: r.text for r in found if r.n_entities}
    assert len(found) == 164 and len(new) == 81 == len(set(new.values())) and not set(new.values()) & {t for _, t in rows}


def test_short_forms_do_not_run_out_of_surrogates(spark):
    """Addresses, numbers, names and masked passwords made up for the test: more than their forms have values."""
    entities = [f"{a}@{b}.com" for a in "abcdefgh" for b in "abcdefghijklmnopqrstuvwxyz"] + [f"{a}@firm{b}.de" for a in "xyz" for b in range(9)]
    entities += [f"Mr. {a}{b}" for a in "BCDFGHKLMN" for b in "aeiou"] + [f"Mr. {chr(0x4e00 + k)}{chr(0x4e01 + k)}" for k in range(31)]
    entities += ["password=******", "password=######"]
    docs = spark.createDataFrame(list(enumerate(entities)), "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, b"key", run_folder(spark, "t")).collect()
    new = {r.text.lower() for r in found}
    assert {r.n_entities for r in found} == {1} and len(new) == len(entities) and not new & {e.lower() for e in entities}


def test_surrogates_in_odd_rows(spark, odd_docs):
    found = surrogates.replace_personal_data(odd_docs, b"key", run_folder(spark, "t"))
    assert found.columns == [*odd_docs.columns, "n_entities_"]
    assert sorted(map(str, (r.text for r in found.collect()))) == sorted(str(r[1]) for r in ODD)


def test_word_encoder_equals_the_tokenizer():
    coder = encoder(tokenizer_definition(default_tokenizer()))
    draw = random.Random(5)
    odd = "ΟΔΟΣ. İstanbul <|endoftext|> x́ \x1c \x85\xa0 \t\r\n it's DON'T, '' ... 12. ½ ﬁ ß. नमस्ते. 你好, 😀. Ñ ẞ "
    for text in [odd, "", " ", *("".join(draw.choice(odd + "  ..,,") for _ in range(50)) for _ in range(500))]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_tokenizer_that_joins_across_spaces_gets_whole_texts():
    """One made for the test, with a token for a space and the letter after it."""
    definition = json.dumps({"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "post_processor": None, "decoder": None,
                             "pre_tokenizer": None, "model": {"type": "BPE", "vocab": {c: k for k, c in enumerate([*" abcdefghijklmnopqrstuvwxyz", " a"])},
                                                              "merges": [[" ", "a"]]}})
    coder, counts = WordEncoder(definition), TokenCounter(definition)
    assert not coder.by_word
    for text in ("a cat and a dog", " a  a", "", "b a"):
        ids = coder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids and counts.count(text) == len(ids)


def test_long_runs_are_counted_but_not_remembered():
    definition = tokenizer_definition(default_tokenizer())
    for coder, encode in ((WordEncoder(definition), "encode"), (TokenCounter(definition), "count")):
        getattr(coder, encode)("The end of it.")
        known = len(coder.known)
        for k in range(50):
            text = "".join(chr(0x4E00 + (7 * k + n) % 3000) for n in range(500)) + " " + "Ab" * 40 + str(k) + " " + "Cd" * 30 + "."
            expected = coder.tokenizer.encode(text, add_special_tokens=False).ids
            found = getattr(coder, encode)(text)
            assert (found if encode == "count" else np.frombuffer(found, "<u4").tolist()) == (len(expected) if encode == "count" else expected)
        assert len(coder.known) <= known + 2


def test_rows_are_encoded_together_and_each_word_once(monkeypatch):
    """Texts made for the test; runs of letters reach the model once, whatever their case and closing marks."""
    coder, looked_up, spelled = WordEncoder(tokenizer_definition(default_tokenizer())), [], []
    word_ids, run_ids = coder.word_ids, coder._run_ids
    monkeypatch.setattr(coder, "word_ids", lambda words: looked_up.extend(words) or word_ids(words))
    monkeypatch.setattr(coder, "_run_ids", lambda runs: spelled.extend(runs) or run_ids(runs))
    texts = ["The fox, the FOX. ", None, "", " the fox\x1cthe fox", *200 * ["Fox the\tNa\u00efve fox, 12 don't 12"]]
    found = list(coder.encode_rows(enumerate(texts)))
    assert [k for k, _ in found] == list(range(len(texts)))
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in found] == [coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(looked_up) == len(set(looked_up)) and len(spelled) == len(set(spelled)) == len({"", "the", "fox", "na\u00efve"})


def test_forgotten_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    coder = WordEncoder(tokenizer_definition(default_tokenizer()))
    for text in ("one two three four 1 2 3 4", "two five", "one 2 5 six", "two two 7"):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(coder.known_runs) <= 3 and len(coder.known) <= 3


def test_packing_and_records_hold_every_token_once(spark, odd_docs):
    tokenizer = default_tokenizer()
    whole = encoder(tokenizer_definition(tokenizer)).tokenizer
    ids = [np.array(whole.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4") for r in ODD]
    packed = packing.pack_documents(odd_docs, tokenizer, 256)
    folder = run_folder(spark, "t") + "/buckets"
    packing.write_length_buckets(packed, folder)
    rows = packing.read_length_buckets(spark, folder).collect()
    assert all(r.length == len(r.token_ids) // 4 <= 256 and r.length & r.length - 1 == 0 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows) and sum(r.length for r in rows) == sum(map(len, ids))
    long = sorted((r.start, r.token_ids) for r in rows if r.doc_id == 4)
    assert b"".join(x for _, x in long) == bytes(ids[3].tobytes())

    manifest = records.write_token_records(odd_docs, run_folder(spark, "t"), tokenizer)
    found = sorted(records.record_digests(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 4, 5, 5, 2 ** 62 + 1]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    assert sorted(r.ids_crc32 for r in found) == sorted(zlib.crc32(x.tobytes()) for x in ids)
    file = manifest.first()
    in_order = list(records.read_records(file.records_file, file.index_file, file.id_bytes))
    shuffled = list(records.read_records(file.records_file, file.index_file, file.id_bytes, np.arange(len(in_order))[::-1]))
    assert [i for i, _ in shuffled[::-1]] == [i for i, _ in in_order]
    assert records.record_digests(records.write_token_records(odd_docs.limit(0), run_folder(spark, "t"), tokenizer)).count() == 0


def test_damaged_records_are_noticed():
    good = records.frame(b"payload")
    assert records.unframe(good) == b"payload"
    for bad in (good[:-1], good[:14] + b"x" + good[15:], b"\x01" + good[1:], b""):
        with pytest.raises(ValueError):
            records.unframe(bad)


@pytest.fixture(scope="module")
def labelled_corpus(spark):
    """Clean prose, shouted junk and prose with an insult that is made up for the test; half of it labelled."""
    rows = []
    for k in range(900):
        text = prose(80, 2000 + k)
        kind = ("clean", "clean", "poor", "toxic")[k % 4]
        text = " ".join(w.upper() + "!!" for w in text.split()) if kind == "poor" else f"{text} zzgrumbler" if kind == "toxic" else text
        rows.append((k, text, "en", "s", kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kind string").persist()
    known = docs.where("doc_id % 8 < 4")
    labels = known.select("doc_id", F.when(F.col("kind") == "poor", 0).otherwise(1).alias("quality"), (F.col("kind") == "toxic").cast("int").alias("toxic"))
    return docs, labels


def test_cotraining_on_held_out_documents(spark, labelled_corpus, odd_docs):
    docs, labels = labelled_corpus
    scored = cotraining.score_quality(docs, labels, run_folder(spark, "t")).join(docs, "doc_id").where("doc_id % 8 >= 4")
    assert scored.where("kept = (kind != 'poor')").count() >= 0.97 * scored.count()
    assert cotraining.score_quality(odd_docs, labels, run_folder(spark, "t")).count() == len(ODD)
    assert cotraining.score_quality(odd_docs.limit(0), labels.limit(0), run_folder(spark, "t")).count() == 0


def test_the_sides_teach_each_other(spark):
    """Half of the words stand in unlabelled documents only, whose source tells their quality; the last ones have no source."""
    rows, labels = [], []
    for k in range(1600):
        good, part = k % 2, k // 2 % 4
        word = ("old", "new")[part > 0] + ("poor", "good")[good]
        rows.append((k, " ".join(f"{word}{(k * 7 + n) % 40}" for n in range(30)), "en", None if part == 3 else ("b", "a")[good]))
        labels += [(k, good)] if part == 0 else []
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")

    def right(rounds: int) -> float:
        scored = cotraining.score_quality(docs, known, run_folder(spark, "t"), rounds, sure=0.9).where("doc_id div 2 % 4 = 3").collect()
        return sum(r.kept == (r.doc_id % 2 == 1) for r in scored) / len(scored)

    assert right(2) > 0.95 > 0.7 > right(0)


def test_mixture_reaches_its_targets(spark, labelled_corpus, odd_docs):
    docs, labels = labelled_corpus
    targets = {"clean": 0.8, "poor": 0.1, "toxic": 0.1}
    mixed = mixing.mix_documents(docs, mixing.label_domains(labels), targets, run_folder(spark, "t"))
    tokens = mixed.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.col("posterior")[k]) for k in range(3)]).first()
    assert np.allclose(np.array(tokens) / sum(tokens), [0.8, 0.1, 0.1], atol=0.005) and mixed.where("rate < 0").count() == 0
    taken = mixing.take_mixture(docs, mixing.label_domains(labels), targets, run_folder(spark, "t"))
    counts = {r.kind: r["count"] for r in taken.groupBy("kind").count().collect()}
    assert taken.columns == docs.columns and counts["clean"] >= 430 and counts["toxic"] < 110 > counts["poor"]
    assert mixing.mix_documents(odd_docs, mixing.label_domains(labels), targets, run_folder(spark, "t")).count() == len(ODD)
    assert mixing.take_mixture(odd_docs.limit(0), mixing.label_domains(labels), targets, run_folder(spark, "t")).count() == 0


def test_domains_with_small_rates_do_not_vanish(spark, monkeypatch):
    """A third of the tokens is toxic and a fiftieth is wanted: a rate of 0.04."""
    toxic = (F.col("id") % 3 == 0).cast("double")
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("text_hash"), F.lit(100).cast("long").alias("n_tokens"),
                                      F.array(1 - toxic, toxic).alias("posterior"))
    monkeypatch.setattr(mixing, "domain_posteriors", lambda *_: rows)
    copies = mixing.mix_documents(rows, rows, {"clean": 0.98, "toxic": 0.02}, "").groupBy(F.col("posterior")[1].alias("toxic")).agg(F.sum("copies"))
    taken = dict(copies.collect())
    assert taken[1] / sum(taken.values()) == pytest.approx(0.02, abs=0.003) and taken[0] == pytest.approx(20_000, rel=0.01)


@pytest.mark.parametrize("letters, gap, telling", [(range(0x4e00, 0x4f00), "", "\u6bd2\u8349\u836f"), (range(0x0e01, 0x0e2f), "", "\u0e40\u0e41\u0e42\u0e43\u0e44"),
                                                   (range(0x61, 0x7b), " ", " internally ")])
def test_passages_anywhere_in_a_text_are_learnt(letters, gap, telling):
    """Texts of random letters made up for the test; half hold a telling passage in their middle."""
    draw = random.Random(8)
    texts = [gap.join("".join(chr(draw.choice(letters)) for _ in range(6)) for _ in range(12)) for _ in range(600)]
    texts = [t[:40] + (telling if k % 2 else " international " if gap else "") + t[40:] for k, t in enumerate(texts)]
    rows = [features.text_features(t).tobytes() for t in texts]
    found = features.predict(rows[400:], *features.fit_softmax(rows[:400], np.arange(400) % 2, 2))
    assert (found.argmax(axis=1) == np.arange(400, 600) % 2).mean() > 0.95


def test_mixture_counts_the_tokens_that_packing_makes(spark, labelled_corpus):
    texts = ["\u4f60\u597d\u4e16\u754c" * 50, "Two words.", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    mixed = mixing.mix_documents(docs, mixing.label_domains(labelled_corpus[1]), {"clean": 0.9, "toxic": 0.1}, run_folder(spark, "t"))
    whole = encoder(tokenizer_definition(default_tokenizer())).tokenizer
    assert {r.doc_id: r.n_tokens for r in mixed.collect()} == {k: len(whole.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_texts_read_together_share_the_work_on_their_words(monkeypatch):
    """Odd white space, marks and scripts, made up for the test, count as in each text by itself."""
    texts = ["The cat, the CAT...", " It's\u00a0na\u00efve\tthe\x1ccat\u3000x~y ~ ", "\u4f60\u597d\u4e16\u754c" * 20 + " the", "", "a<|endoftext|>b \u0130x \u03a3\u0391\u03a3.", "z" * 70]
    words = TokenCounter(tokenizer_definition(default_tokenizer()))
    looked_at = []
    monkeypatch.setattr(mixing, "word_features", lambda word: looked_at.append(word) or features.word_features(word))
    found = [(n, places.tolist()) for n, places in mixing.read_texts(texts * 3, words)]
    assert found == 3 * [(len(words.tokenizer.encode(t, add_special_tokens=False).ids), features.text_features(t).tolist()) for t in texts]
    assert sorted(set(looked_at) - {""}) == sorted({w for t in texts for w in t.split()}) and len(looked_at) == len(set(looked_at))
    assert [words.encode(t) for t in texts] == [np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
