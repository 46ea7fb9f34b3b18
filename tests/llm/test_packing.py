from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from conftest import as_documents, prose
from tokenizers import Tokenizer

from patronage.llm.packing import cut_lengths, pack_documents


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def check_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    held = 0
    room = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
        held += end
        room += end if end & (end - 1) == 0 else capacity
    return held / room if room else 1.0


def test_pieces_hold_every_token_once(spark, odd_texts, odd_documents, encode):
    pieces = pack_documents(odd_documents.withColumnRenamed("lang", "start").repartition(3), 2048, 1).collect()
    documents = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        ids = np.frombuffer(p["ids"], dtype="<u4").tolist()
        assert len(ids) == p["length"]
        documents[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
    once = [(i, t) for i, t in odd_texts if [x for x, _ in odd_texts].count(i) == 1]
    for doc, text in once:
        ids = [*encode(text or ""), 1]
        assert [n for _, _, n in documents[doc]] == [len(ids)] * len(documents[doc])
        assert sum((part for _, part, _ in documents[doc]), []) == ids
        assert [s for s, _, _ in documents[doc]] == np.cumsum([0, *(len(p) for _, p, _ in documents[doc])])[:-1].tolist()
    everything = sum(len(encode(t or "")) + 1 for _, t in odd_texts)
    assert sum(p["length"] for p in pieces) == everything
    check_sequences(pieces, 2048)


def test_little_padding(spark):
    pieces = pack_documents(as_documents(spark, [(i, prose(i, 20 + 7 * i)) for i in range(300)]).coalesce(2), 2048, 1)
    assert check_sequences(pieces.collect(), 2048) > 0.985


def test_lengths_fall_into_classes():
    for tokens in range(1, 5000, 7):
        lengths = cut_lengths(tokens, 2048, 20)
        assert sum(lengths) == tokens
        assert all(2048 - (2048 // n) * n <= 20 or 2048 // n > 20 for n in lengths)


def test_empty_table(spark):
    assert pack_documents(as_documents(spark, [])).count() == 0
