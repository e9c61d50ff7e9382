"""Toxicity, benchmark leaks and personal data on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from cardstream.llm import decontamination, pii, toxicity

WORDS = "river stone light garden window paper music table summer winter bread water green house road".split()


def _text(rng, n=40):
    return " ".join(rng.choices(WORDS, k=n))


def test_training_memory():
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice(WORDS)}{rng.randrange(10000)}" for _ in range(300)) for _ in range(2000)]
    rows = pa.table({"text": texts, "label": pa.array([i % 2 for i in range(2000)], pa.int32())})
    tracemalloc.start()
    toxicity._fit(rows, toxicity.Training(passes=1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 14 * rows.nbytes, peak / rows.nbytes


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        words, toxic = _text(rng).split(), i % 4 == 0
        if toxic:
            words.insert(rng.randrange(40), rng.choice(["grumbleworth!", "Snarkfish", "blatherskite,"]))
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.filter("doc_id < 900"))
    assert len(model.features) < 200
    got = toxicity.score(df.filter("doc_id >= 900"), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in got)


def test_a_word_of_two_toxic_texts_has_a_weight(spark):
    rng = random.Random(10)
    rows = [(i, _text(rng, 8) + (" snarkfish" if i < 2 else ""), int(i < 2)) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    plain, toxic = toxicity.score_texts(pa.array(["river", "river snarkfish"]), model)
    assert toxic > 2 * plain


QUESTION = "Suppose that Alice buys 12 apples for 30 dollars and then Alice sells 5 of them to Robert. How many apples are left for the market on the next morning?"


def test_changed_questions_are_found(spark):
    rng = random.Random(5)
    docs = {
        1: f"{_text(rng)}. {QUESTION} {_text(rng)}",
        2: f"{_text(rng)}. {QUESTION.replace('Alice', 'Maria').replace('12', '48').replace('dollars', 'euros')} {_text(rng)}",
        3: _text(rng, 400),
        4: QUESTION[:60],
        # Alice is two people here, so this is another question
        5: QUESTION.replace("Alice sells", "Maria sells"),
    }
    items = spark.createDataFrame([(7, QUESTION), (8, "too short"), (9, None)], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in decontamination.find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), items).collect()}
    assert {i: [(x.item_id, x.changed_slots) for x in leaks] for i, leaks in got.items()} == {1: [(7, 0)], 2: [(7, 3)], 3: [], 4: [], 5: []}


APPLES = "Tom has 5 apples. Anna gives Tom 3 more apples. How many apples does Tom have now?"


def _leaks(spark, item, docs):
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), items).collect()
    return [[x.changed_slots for x in r.leaks] for r in sorted(got, key=lambda r: r.doc_id)]


def test_names_are_slots_at_any_place_and_in_any_case(spark):
    renamed = APPLES.replace("Tom", "Omar").replace("Anna", "Ines")
    docs = [renamed, renamed.lower(), APPLES.upper(), f"river stone {renamed} light", APPLES.replace("Tom has", "Omar has")]
    assert _leaks(spark, APPLES, docs) == [[2], [2], [0], [2], []]
    assert _leaks(spark, "Name the longest river that crosses Norway", ["quiz name the longest river that crosses norway", "we like the longest river"]) == [[0], []]


def test_names_are_not_pronouns(spark):
    assert _leaks(spark, "Did Tom beat Anna twice?", ["did you beat him twice", "did omar beat ines twice"]) == [[], [2]]


def test_versions_of_a_question_in_a_row_are_found(spark):
    other = APPLES.replace("Tom", "Omar").replace("5", "8")
    third = APPLES.replace("Anna", "Ines").replace("3", "6")
    assert _leaks(spark, APPLES, [f"{APPLES} {other}", f"{other} {third}", f"{other} {APPLES} {third}"]) == [[0], [2], [0]]


def test_short_items_are_found_only_as_whole_texts(spark):
    assert _leaks(spark, "Name three primes.", ["name three primes", "Name three primes. Then name a fourth one.", "Name three", "", None]) == [[0], [], [], [], []]


@pytest.mark.parametrize("limit", ["ITEMS_AT_ONCE", "BYTES_AT_ONCE"])
def test_blocks_of_items_find_the_same(spark, monkeypatch, limit):
    rng = random.Random(6)
    texts = [_text(rng, 30) for _ in range(7)]
    docs, items = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "item_id long, text string")
    monkeypatch.setattr(decontamination, limit, {"ITEMS_AT_ONCE": 2, "BYTES_AT_ONCE": 400}[limit])
    assert all([x.item_id for x in r.leaks] == [r.doc_id] for r in decontamination.find_leaks(docs, items).collect())


def test_contexts_reveal_unknown_identifiers(spark):
    rng = random.Random(7)
    # all numbers are made up; 192.0.2.x is reserved for examples
    rows = [(i, f"{_text(rng, 5)} reach member at 192.0.2.{i} since {_text(rng, 5)}") for i in range(60)]
    rows += [(100, f"{_text(rng, 5)} reach member at QX-8841907 since {_text(rng, 5)}"), (101, "we counted 8841907 stones")]
    got = {r.id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s.kind for s in got[i]] == ["ip"] for i in range(60))
    assert [(s.kind, rows[60][1][s.start : s.end]) for s in got[100]] == [("context", "QX-8841907")]
    assert got[101] == []


def test_texts_are_searched_once_for_each_pattern(spark, monkeypatch):
    rng, searched, search = random.Random(7), [], pii._fillers
    monkeypatch.setattr(pii, "_fillers", lambda texts, known, share: searched.extend(known) or search(texts, known, share))
    # all numbers are made up; 192.0.2.x is reserved for examples
    rows = [(i, f"{_text(rng, 5)} reach member at 192.0.2.{i} since {_text(rng, 5)}") for i in range(60)]
    rows += [(100, f"{_text(rng, 5)} reach member at QX-8841907 since {_text(rng, 5)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(pii.trusted_patterns(docs.select("text"), pii.scan(docs))) == sorted(set(searched)) == sorted(searched) != []


def test_contexts_reveal_identifiers_of_any_form(spark):
    rng = random.Random(9)
    # all identifiers are made up; 192.0.2.x is reserved for examples
    unknown = ["123 45 6789", "GB00 TEST 0000 1111 2222 33", "AB1234", "jdoe"]
    rows = [(i, f"{_text(rng, 5)} reach member at 192.0.2.{i} since {_text(rng, 5)}") for i in range(60)]
    rows += [(100 + i, f"{_text(rng, 5)} reach member at {x} since {_text(rng, 5)}") for i, x in enumerate(unknown)]
    # many other things stand after this address's words, so they reveal nothing
    rows += [(200 + i, f"we live near 192.0.2.{i} now") for i in range(9)] + [(300 + i, f"we live near {w} now") for i, w in enumerate(WORDS)]
    got = {r.id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert [[texts[100 + i][s.start : s.end] for s in got[100 + i]] for i in range(4)] == [[x] for x in unknown]
    assert not any(got[300 + i] for i in range(len(WORDS)))


def test_numbers_next_to_an_address_are_candidates():
    assert [o["value"] for o in pii.scan_text("at 10.0.0.7 8841907 since")[1]] == ["10.0.0.7", "8841907"]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
        "card": 16 <= len(digits) <= 19 and pii.luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_formats_equal_plain_search():
    # made-up addresses and test card numbers, joined at random
    rng = random.Random(13)
    parts = ["a@b.com", "_x@c.de", "u@v", "é😀", " ", " ", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 123-4567", "+", "10.0.0.256", "1.2.3.4", ".", "007", "-", "x"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 8)))
        want = [(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if _valid(kind, m[0])]
        assert pii.formats(text)[0] == want, text


def test_a_text_with_many_addresses(spark):
    # the addresses are made up for the test
    text = " ".join(f"user{i}@example.org" for i in range(100_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = pii.redact(df)
    assert found.first().text == " ".join(["<email>"] * 100_000)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
