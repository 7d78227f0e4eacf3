"""Byte-pair encoding against the tokenizer's own library."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.byte_pairs import BytePairs, Encoder, decode_ids, encode_texts

tokenizers = pytest.importorskip("tokenizers")

ODD = [None, "", " ", "aaaaaaa aaaa", "Don't, they'll STOP 1234½²", "Σίσυφος İstanbul é é ﬁ", "日本語 한국어 😀👩‍👧", "a\x1cb\x00c\x85d\xa0e"]
ODD += ["a<|endoftext|>b <|startoftext|>", "word gap", "x" * 5000, "Many words, " * 120_000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(path):
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(BytePairs(path), list, lambda parts: [i for part in parts for i in part], most=50)


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text("aab"), st.text("the in,.'s\nÉñ", min_size=20)))
def test_ids_equal_the_librarys(encoder, plain, text):
    assert encoder.text(text) == plain.encode(text, add_special_tokens=False).ids


def test_round_trip_of_odd_texts(spark, path, plain):
    docs = spark.createDataFrame([*enumerate(ODD), (None, "no id"), (1, "repeated id")], "doc_id long, text string")
    clashing = docs.selectExpr("*", "'x' as ids", "1 as n_tokens", "2 as decoded")
    results = ("ids", "decoded", "ids_sha256", "decoded_sha256")
    rows = encode_texts(clashing, path, results).collect()
    assert len(rows) == len(ODD) + 2
    said = {(i, t or "") for i, t in [*enumerate(ODD), (None, "no id"), (1, "repeated id")]}
    whole = {(i, tuple(plain.encode(t, add_special_tokens=False).ids)) for i, t in said}
    assert {(r.doc_id, tuple(r.ids)) for r in rows} == whole
    for r in rows:
        assert r.n_tokens == len(r.ids) and r.decoded == plain.decode(r.ids, skip_special_tokens=False)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    back = decode_ids(encode_texts(docs, path), path).where("doc_id = 4").first()
    assert back.decoded == plain.decode(back.ids, skip_special_tokens=False)
    assert encode_texts(docs.where("false"), path).count() == 0
    with pytest.raises(ValueError, match="unknown"):
        encode_texts(docs, path, ("letters",))
