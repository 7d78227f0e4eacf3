"""Packing, vectors and preference formatting on small invented rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.nearest_vectors import nearest_vectors
from tidemark.llm.packing import _pack, deal, pack_documents
from tidemark.llm.preferences import format_preferences
from tidemark.llm.vector_groups import similar_vectors
from tidemark.llm.words import kept_in_worker

ODD = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    x = random.normal(size=(300, 8))
    x[1::3] = x[::3] + random.normal(size=(100, 8)) * 0.05
    x[5] = x[6] = x[7]
    rows = [(i, v.tolist(), int(i // 30 % 3) if i % 11 else None) for i, v in enumerate(x)]
    rows += [(300 + i, v, 1) for i, v in enumerate(ODD)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_similar_vectors(vectors):
    rows, table = vectors
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:300] if label is not None}
    label = {i: b for i, _, b in rows}
    links = {i: {j for j in unit if i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    component = {i: i for i, _, _ in rows}
    for _ in range(5):
        for i in links:
            component[i] = min([component[i], *(component[j] for j in links[i])])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table).collect()}
    assert got == {i: (len(links.get(i, ())), component[i], component[i] == i) for i, _, _ in rows}


def test_similar_vectors_in_a_crowd(spark):
    """Pairs just above the threshold among thousands of vectors just below it, one vector of another width, and repeated ids."""
    random = np.random.default_rng(8)
    centre = random.normal(size=64)
    centre /= np.linalg.norm(centre)
    x = centre + random.normal(size=(6000, 64)) * np.sqrt(1 / 0.95 - 1) / 8
    x[1:400:2] = x[:400:2] + random.normal(size=(200, 64)) * 0.195 / 8
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    assert near.any(axis=1).sum() > 200
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(6000, [1.0] * 80, 1), (6001, [1.0] * 80, 1)]
    rows += [(6002, [1.0, 2.0], 1)] * 3
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = similar_vectors(table).collect()
    assert len(found) == len(rows)
    got = {r.vec_id: r.n_links for r in found}
    assert [got[i] for i in range(6000)] == near.sum(axis=1).tolist()
    assert got[6000] == got[6001] == 1 and got[6002] == 2


def test_nearest_vectors(vectors):
    rows, table = vectors
    x = np.array([v for _, v, _ in rows[:300]])
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert found.keys() == set(range(0, 300, 20))
    hits = 0
    for q, near in found.items():
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:20]
        hits += len({i for i, _ in near.values()} & set(best))
        assert [*near] and sorted(near) == list(range(1, 21))
        assert all(s == pytest.approx(score[i]) for i, s in near.values())
    assert hits >= 0.9 * 20 * len(found)
    few = table.where("vec_id < 5")
    assert nearest_vectors(few, few.where("vec_id = 0")).count() == 4
    assert nearest_vectors(table.where("false"), table.where("false")).count() == 0
    assert similar_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_recall_with_unequal_lengths(spark, spread):
    random = np.random.default_rng(4)
    x = random.normal(size=(20_000, 32))
    x *= np.exp(spread * random.normal(size=(20_000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 200 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, near in found.items():
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(near & set(np.argsort(-score)[:20].tolist()))
    assert hits >= 0.9 * 20 * 100


def test_packing_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "Hello, WORLD it's 12 3", "word " * 5000, *("text number %d " % i * (i % 40) for i in range(300))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    whole = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces = pack_documents(docs.repartition(2), path).collect()
    back: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(back.setdefault(p.doc_id, [])) and p.doc_tokens == len(whole[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids)
        back[p.doc_id] += p.ids
    assert back == whole
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048 and len(filled) <= sum(map(len, whole.values())) / 2048 + 2


def test_packing_with_a_small_memory_for_words():
    pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(f"w{i * k}x, the" for i in range(500)) for k in range(1, 9)]
    docs = pa.record_batch({"doc_id": [*range(8)], "text": texts, "part": [0] * 8})
    small, large = ([b.to_pydict() for b in _pack(path, 2048, 4000, True, words)(iter([docs]))] for words in (50, 100_000))
    assert small == large and len(small) > 1
    list(_pack(path, 2048, 4000, True, 50)(iter([docs])))
    held = kept_in_worker(("packing", path, 50), dict).words
    assert 0 < len(held) + len(held.older) <= 100


def test_longest_pieces_go_to_the_cheapest_sequence():
    assert deal([6, 5, 3, 2], room=8) == [(0, 0, 6, 0, 0), (1, 0, 5, 1, 0), (2, 0, 3, 1, 5), (3, 0, 2, 0, 6)]


def test_preferences_share_the_common_turns(spark):
    """Chat turns made up for the test."""
    said = [("user", "hi"), ("assistant", "hello"), ("user", "more")]
    rows = [(1, s, i, r, t) for s in ("chosen", "rejected") for i, (r, t) in enumerate(said)]
    rows += [(1, "chosen", 3, "assistant", "yes <|end|>"), (1, "rejected", 3, "assistant", None), (2, "chosen", 0, None, "x")]
    rows += [(None, "chosen", 0, "user", "left out"), (3, "other", 0, "user", "left out")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    got = {r.pair_id: r for r in format_preferences(turns).collect()}
    assert got.keys() == {1, 2}
    one = got[1]
    assert one.n_shared == 3 and one.prompt == "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in said)
    assert one.chosen == "<|assistant|>\nyes < |end|><|end|>\n" and one.rejected == "<|assistant|>\n<|end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_trained] == ["yes < |end|><|end|>\n"]
    assert got[2].rejected == "" and got[2].n_shared == 0
    assert format_preferences(turns.where("false")).count() == 0
