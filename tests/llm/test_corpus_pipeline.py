"""Stages of the corpus pipeline on rows that repeat an id or have none."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import cut_repeated_text, drop_near_copies, mix
from tidemark.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(name: str) -> str:
    return " ".join(f"{name}{i}" for i in range(60))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_of_copies_stays_whole(spark):
    stored_twice, unnamed, both, alone = map(text, "abcd")
    rows = [(1, stored_twice), (1, stored_twice), (None, unnamed), (None, unnamed), (None, both), (7, both), (5, both)]
    docs = table(spark, [*rows, (1, alone), (None, None)])
    left = cut_repeated_text(spark, drop_near_copies(spark, docs, ""), "")
    got = Counter((r.doc_id, r.text or "") for r in left.collect())
    assert got == Counter([(1, stored_twice), (None, unnamed), (5, both), (1, alone), (None, "")])


def test_mix_takes_each_row_as_often_as_planned(spark):
    docs = table(spark, [(1, text("a")), (1, text("b")), (1, text("c")), (None, text("d")), (None, text("e")), (2, text("f"))])
    assert {r.copies for r in mix_sources(docs).collect()} == {1}
    assert Counter(r.text for r in mix(spark, docs, "").collect()) == Counter(r.text for r in docs.collect())
