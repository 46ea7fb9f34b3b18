"""All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib

from conftest import as_documents, prose

from patronage.llm.secrets import find_candidates, scan_secrets

# What stands before a made-up value, its length, what stands after it, and whether it is a credential.
SHAPES = [
    ('token = "', 40, '"', True), ("api_key: ", 32, "", True), ("password=", 24, "", True),
    ("commit ", 40, "", False), ("sha256 checksum ", 64, "", False), ("/static/app.", 20, ".js", False),
]


def finding(i: int) -> tuple[str, bool]:
    before, length, after, secret = SHAPES[i % len(SHAPES)]
    words = prose(i, 16).split()
    value = hashlib.sha256(f"made up {i}".encode()).hexdigest()[:length]
    return " ".join([*words[:8], before + value + after, *words[8:]]), secret


def test_held_out_findings(spark, odd_texts):
    taught = spark.createDataFrame([finding(i) for i in range(600)], "text string, secret boolean")
    asked = [finding(i) for i in range(1000, 1300)]
    docs = as_documents(spark, [*((1000 + i, t) for i, (t, _) in enumerate(asked)), *odd_texts])
    found = [r for r in scan_secrets(docs, taught).collect() if r["doc_id"] is not None and r["doc_id"] >= 1000]
    right = [r["is_secret"] == asked[r["doc_id"] - 1000][1] for r in found]
    assert {r["doc_id"] for r in found} == set(range(1000, 1300))
    assert sum(right) / len(right) > 0.97


def test_candidates_and_their_places(spark):
    value = "a1b2c3d4e5f6a7b8c9d0"
    texts = [(1, f"  one two\tkey={value}, end"), (2, value), (3, "averyverylongordinaryword"), (4, None), (5, ""), (6, f"{value} {value}")]
    found = find_candidates(as_documents(spark, texts), "doc_id").collect()
    assert sorted((r["doc_id"], r["position"], r["before"], r["candidate"]) for r in found) == [
        (1, 2, "one two", f"key={value}"), (2, 0, "", value), (6, 0, "", value), (6, 1, value, value)
    ]


def test_values_of_credential_names(spark):
    texts = [
        (1, "password: Tr0ub4dor3 and more"), (2, 'the pwd="p!w@d", then'), (3, "api_key = 'x7' now"), (4, "a token of thanks: none"),
        (5, "token:"), (6, 'password=""'), (7, "client_secret=a1b2c3d4e5f6a7b8c9d0;"),
    ]
    found = find_candidates(as_documents(spark, texts), "doc_id").collect()
    assert sorted((r["doc_id"], r["position"], r["candidate"], r["announced"]) for r in found) == [
        (1, 1, "Tr0ub4dor3", True), (2, 1, "p!w@d", True), (3, 2, "x7", True), (7, 0, "a1b2c3d4e5f6a7b8c9d0", True)
    ]


def test_empty_table(spark):
    taught = spark.createDataFrame([finding(i) for i in range(60)], "text string, secret boolean")
    assert scan_secrets(as_documents(spark, []), taught).count() == 0
