from __future__ import annotations

import re

from conftest import as_documents
from pyspark.sql import functions as F

from patronage.llm.entities import HINT, _is_card, _luhn, find_entities, surrogate
from patronage.llm.surrogates import assign_surrogates, replace_personal_data

# All names, addresses and numbers here are made up for the tests.
TEXTS = [
    (1, "Ask Mr. Johan Larsen at j.larsen@firm.example or +1 (212) 555-0147."),
    (2, "Mr Larsen paid with 4111 1111 1111 1111 from 10.20.30.40; J.LARSEN@firm.example knows."),
    (3, "Frau Anna Berg und Госпожа Анна Петрова, call (212) 555-0147 or 212-555-0199."),
    (4, "Not personal: 1234 5678 9012 3456, version 1.2.3, 999.1.1.1 and user@host"),
    (5, None), (6, ""), (6, ""), (None, "mail a@b.example"), (7, "x" * 50_000 + " a@b.example"),
]


def test_stand_ins_are_consistent_and_of_the_same_kind(spark):
    docs = as_documents(spark, TEXTS).withColumn("n_replaced", F.lit("old"))
    found = replace_personal_data(docs, "key").collect()
    assert len(found) == len(TEXTS)
    text = {r["doc_id"]: r["text"] for r in found if r["doc_id"] is not None}
    assert text[4] == TEXTS[3][1] and text[5] is None and text[6] == ""
    for secret in ("Larsen", "Johan", "firm", "555-0147", "4111 1111", "10.20.30.40", "Анна", "Петрова"):
        assert not any(secret in (t or "") for t in text.values())
    first = re.fullmatch(r"Ask Mr\. (\w+) (\w+) at (\S+) or \+1 (\(\d{3}\) \d{3}-\d{4})\.", text[1])
    second = re.fullmatch(r"Mr (\w+) paid with (\d{4} \d{4} \d{4} \d{4}) from (\S+); (\S+) knows\.", text[2])
    third = re.fullmatch(r"Frau (\w+) (\w+) und Госпожа ([А-я]+) ([А-я]+), call (\(.*\d) or (\d{3}-\d{3}-\d{4})\.", text[3])
    assert first[2] == second[1] and first[3].lower() == second[4].lower()
    assert _luhn(second[2].replace(" ", "")) == 0
    assert third and third[5] == first[4]
    # The long text and the one without an id name the same address.
    mails = [r["text"].split()[-1] for r in found if r["doc_id"] in (None, 7)]
    assert mails[0] == mails[1] != "a@b.example"


def test_another_key_gives_others(spark):
    docs = as_documents(spark, TEXTS[:1])
    one, again, other = (replace_personal_data(docs, key).first()["text"] for key in ("a", "a", "b"))
    assert one == again != other


def test_distinct_entities_keep_distinct_stand_ins(spark):
    # Far more women than there are names to give, so that draws collide.
    names = [("given latin f", f"name{i}") for i in range(300)] + [("given latin f", "emma"), ("given latin f", "emma")]
    found = assign_surrogates(spark.createDataFrame(names, "kind string, value string"), "key").collect()
    assert len(found) == 301 == len({r["surrogate"] for r in found})
    assert not {r["surrogate"] for r in found} & {v for _, v in names}


def test_entity_positions():
    text = "Herr Emil Kurz, 4111-1111-1111-1111 a.b@c.example."
    assert [(e.kind, text[e.start : e.end]) for e in find_entities(text)] == [
        ("given latin m", "Emil"), ("surname latin", "Kurz"), ("card", "4111-1111-1111-1111"), ("email", "a.b@c.example")
    ]


def test_whole_names_and_later_mentions():
    # All names are made up for the test.
    texts = {
        "Mr John Smith came. Smith said so, and SMITH's dog": ["John", "Smith", "Smith", "SMITH"],
        "Señora María García López vive": ["María", "García", "López"],
        "Mr Smith-Jones and Mr O'Brien": ["Smith-Jones", "O'Brien"],
        "Mr J. Smith, Dr Weber, Herr Prof. Dr. Emil von Kurz": ["J.", "Smith", "Weber", "Emil", "Kurz"],
        "Herr über allem": [],
    }
    for text, names in texts.items():
        assert [text[e.start : e.end] for e in find_entities(text)] == names
    first, again = [e for e in find_entities("Mr John Smith came. Smith said") if e.value == "smith"]
    assert first.kind == again.kind


def test_phone_and_card_forms():
    # All numbers are made up for the test or come from the schemes' public test cards.
    phones = {
        "+12125550147": "2125550147", "(212) 555-0147": "2125550147", "+49 30 1234567": "301234567", "030 1234567": "301234567",
        "+49 (0)30 1234567": "301234567", "+33 1 23 45 67 89": "123456789", "01 23 45 67 89": "123456789",
        "+34 912 345 678": "912345678", "912 34 56 78": "912345678",
    }
    for written, value in phones.items():
        assert [(e.kind, e.value) for e in find_entities(f"call {written}, please")] == [("phone", value)], written
        assert re.search(HINT, written)
    cards = (
        "2223 0031 2200 3222", "3782 822463 10005", "3056 930902 5904", "3530 1113 3330 0000", "6200 0000 0000 0005", "4111111111111111",
    )
    for written in cards:
        assert [(e.kind, e.value) for e in find_entities(f"paid {written}.")] == [("card", written.replace(" ", ""))], written
        value = written.replace(" ", "")
        assert _is_card(surrogate(b"key", "card", value, 0))
    assert [e.value for e in find_entities("4111 1111 1111 1111 200 items")] == ["4111111111111111"]
    assert not list(find_entities("1234 5678 9012 3456, 2024-01-15, 10 000 and 1.2.3"))


def test_empty_table(spark):
    assert replace_personal_data(as_documents(spark, []), "key").count() == 0


def test_ordinary_words_stay(spark):
    # All names are made up for the test.
    texts = [
        (1, "Mr Will Young said: wait for Will. Will you come? Young people do."),
        (2, "Als Herr Weber Chef wurde, kam der neue Chef. Da lachte Weber."),
        (3, "Mr J. Smith and Mr J.-P. Smith"),
        (4, "Mr John, Mr John Smith, Dr John Smith and Mrs Smith"),
    ]
    text = {r["doc_id"]: r["text"] for r in replace_personal_data(as_documents(spark, texts), "key").collect()}
    young = re.fullmatch(r"Mr ([\w-]+) ([\w-]+) said: wait for ([\w-]+)\. Will you come\? Young people do\.", text[1])
    assert young and young[1] == young[3] != "Will" and young[2] != "Young"
    weber = re.fullmatch(r"Als Herr ([\w-]+) Chef wurde, kam der neue Chef\. Da lachte ([\w-]+)\.", text[2])
    assert weber and weber[1] == weber[2] != "Weber"
    smith = re.fullmatch(r"Mr [A-Z]\. ([\w-]+) and Mr [A-Z]\.-[A-Z]\. ([\w-]+)", text[3])
    assert smith and smith[1] == smith[2] != "Smith"
    john = re.fullmatch(r"Mr ([\w-]+), Mr ([\w-]+) ([\w-]+), Dr ([\w-]+) ([\w-]+) and Mrs ([\w-]+)", text[4])
    assert john[1] == john[2] == john[4] != john[3] == john[5] == john[6] == smith[1]
