"""Text operators against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tidemark.llm import blocks
from tidemark.llm.bwt import repeated_starts
from tidemark.llm.jaccard_join import jaccard_components
from tidemark.llm.language_id import identify_languages, learn_languages
from tidemark.llm.language_model import backoff_scores
from tidemark.llm.mixing import fit_lengths, mix_sources, targets
from tidemark.llm.repeated_text import _block_grams, remove_repeated_text
from tidemark.llm.text import split_words
from tidemark.llm.toxicity import learn_examples, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, id string, block int"
words_of = re.compile(r"[^\x20\x09-\x0D]+").findall


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, empty, null, blank, one-word and long ones."""
    draw = random.Random(4)
    stock = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    make = lambda n: " ".join(draw.choice(stock) for _ in range(n))
    long = make(4000)
    base = make(120)
    passage = make(70)
    near = [" ".join([*base.split()[:k], "Changed", *base.split()[k + 1 :]]) for k in (3, 50, 90)]
    out = [base, base, *near, None, "", " \t\n", "one", "ONE", "a b c", "a b c d", long, long[:9000] + " end"]
    out += [make(20) + " " + passage + " " + make(20) for _ in range(4)] + [make(60) for _ in range(5)] + ["ab" * 300]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def plain_words(text: str | None) -> list[str]:
    return words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_bwt_finds_repeated_substrings():
    draw = random.Random(1)
    for _ in range(200):
        length = draw.choice([1, 2, 5, 9])
        strings = [bytes(draw.choice(b"abc\0") for _ in range(draw.randint(0, 40))) for _ in range(draw.randint(1, 5))]
        weights = np.array([draw.choice([1, 2]) for _ in strings])
        held = Counter()
        for s, w in zip(strings, weights, strict=True):
            held.update({s[i : i + length]: 0 for i in range(len(s) - length + 1)})
            for i in range(len(s) - length + 1):
                held[s[i : i + length]] += int(w)
        want = [[held[s[i : i + length]] > 1 for i in range(len(s) - length + 1)] for s in strings]
        assert [x.tolist() for x in repeated_starts(strings, weights, length)] == want


def test_counted_strings_spread_over_all_buckets():
    draw = random.Random(2)
    text = ["".join(draw.choices("abcdefgh ", k=5_000)) for _ in range(40)]
    keys, _ = _block_grams(200)(pa.table({"text": text}))
    held = np.bincount(blocks.bucket_of(keys, 16), minlength=16)
    assert held.max() < 2 * held.mean()


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_repeated_text_is_removed_exactly(docs, texts, crowd):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    held = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    got = {r.doc_id: r for r in remove_repeated_text(docs, crowd=crowd, carry=("lang",)).collect()}
    assert got.keys() == raw.keys()
    for i, t in raw.items():
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - 199):
            if held[t[at : at + 200]] > 1:
                gone[at : at + 200] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(t), int(gone.sum()), runs)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert (got[i].text, got[i].lang) == (kept.decode("utf-8", "ignore"), "en")


def test_jaccard_components(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = plain_words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("keys", [[0], [5], [0, 1], [3, 4, 1 << 20, (1 << 48) - 1], range(7, 90_000, 11)])
def test_keys_survive_their_way(keys):
    held = np.array(keys, np.uint64)
    assert blocks.from_low_bits(blocks.low_bits(held)).tolist() == list(keys)
    assert blocks.from_steps(blocks.steps(held << np.uint64(16))).tolist() == list(keys)


@pytest.mark.parametrize("order", [1, 3])
def test_backoff_scores(docs, texts, order):
    split = {i: plain_words(t) for i, t in texts.items()}
    grams = lambda w: Counter(tuple(w[i : i + k]) for k in range(1, order + 1) for i in range(len(w) - k + 1))
    total = sum((grams(w) for w in split.values()), Counter())
    size = sum(map(len, split.values()))
    for r in backoff_scores(docs, order=order).collect():
        w, want = split[r.doc_id], 0.0
        rest = total - grams(w)
        for i in range(len(w)):
            factor = 1.0
            for k in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - k + 1 : i + 1])
                if k == 1 or rest[gram]:
                    over = rest[gram[:-1]] if k > 1 else size - len(w)
                    want += math.log(factor * max(rest[gram], 0.4) / over)
                    break
                factor *= 0.4
        assert r.n_words == len(w) and r.log_score == pytest.approx(want)


def test_mix_meets_targets_and_repeats(docs, texts):
    first, again = (sorted(map(tuple, mix_sources(docs).collect())) for _ in range(2))
    assert first == again and [r[0] for r in first] == sorted(texts)
    for r in mix_sources(docs).collect():
        assert r.size == len(words_of(texts[r.doc_id] or "")) and r.taken == r.copies * r.size <= 3 * r.size


def test_targets_share_the_excess():
    got = targets({"a": 10, "b": 1000, None: 990})
    assert got["a"] == 30 and got["b"] == pytest.approx(1970 * 2 / 3) and sum(got.values()) == pytest.approx(2000)


def test_lengths_fill_the_budget():
    lengths, counts = np.array([3, 5, 8, 13]), np.array([40, 30, 20, 10])
    for budget in range(0, 560, 7):
        taken = fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and 0 <= budget - (taken * lengths).sum() <= (2 if budget < 560 else 20)


def test_toxicity_and_language_on_held_out_texts(spark):
    """Made-up words stand for insults and for two languages."""
    draw = random.Random(3)
    rows = []
    for i in range(600):
        lang, toxic = ("aa", "bb")[i % 2], i % 5 == 0
        stock = ["lorem", "ipsum", "dolor"] if lang == "aa" else ["привет", "мир", "день"]
        words = [draw.choice(stock) for _ in range(30)] + (["grumblefoo"] * 2 if toxic else [])
        rows.append((i, " ".join(words), lang, int(toxic)))
    both = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "123 ...")], "doc_id long, text string")
    docs = both.select("doc_id", "text").unionByName(odd)
    index = learn_examples(docs, both.where("doc_id < 400").select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in score_toxicity(docs, index).collect()}
    assert all(scored[i].predicted == toxic for i, _, _, toxic in rows)
    assert all(0 <= r.score <= 1 for r in scored.values()) and scored[1000].predicted == 0
    found = {r.doc_id: r for r in identify_languages(docs, learn_languages(both.where("doc_id < 400"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert {found[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}
    mixed = spark.createDataFrame([(1, "lorem ipsum dolor lorem привет мир день привет мир")], "doc_id long, text string")
    spans = identify_languages(mixed, learn_languages(both)).first().spans
    assert [(s.start, s.end, s.lang) for s in spans] == [(0, 4, "aa"), (4, 9, "bb")]


def test_rare_insults_and_whole_texts_count(spark):
    """Made-up words stand for insults; each is in a few toxic examples only."""
    draw = random.Random(6)
    stock, insults = [f"word{chr(97 + i)}" for i in range(26)], ["grumblefoo", "snarkbaz", "mudquux"]
    rows = []
    for i in range(240):
        toxic = i % 8 == 0
        words = [draw.choice(stock) for _ in range(20)] + ([insults[i // 8 % 3]] if toxic else [])
        rows.append((i, " ".join(words), int(toxic)))
    both = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = learn_examples(both.select("doc_id", "text"), both.where("doc_id < 160").select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in score_toxicity(both.select("doc_id", "text"), index).collect()}
    assert all(scored[i].predicted == toxic for i, _, toxic in rows)
    vectors = np.zeros((len(index.ids), len(index.terms)))
    vectors[np.repeat(np.arange(len(index.ids)), np.diff(index.start)), index.term] = index.value
    assert len(index.terms) == len(stock) + len(insults)
    for place, i in enumerate(index.ids):
        best = np.sort(vectors @ vectors[place])[::-1][:15]
        assert [e.cosine for e in scored[i].evidence] == pytest.approx(best, abs=1e-5)


def test_workers_get_the_examples_apart_from_the_function(docs, monkeypatch):
    """A worker keeps the bytes of each function it gets, so examples inside would take their memory twice."""
    index = learn_examples(docs, docs.selectExpr("doc_id", "doc_id % 2 as toxic"))
    index.best = np.zeros(1 << 20)
    sent = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, work, schema: sent.append(work))
    score_toxicity(docs, index)
    assert len(cloudpickle.dumps(sent[0])) < 1 << 20


def test_hashing_words_takes_little_memory():
    words = [f"w{i % 5000}" for i in range(180_000)] + ["x" * 200_000, "w7"]
    found = split_words(pa.array([" ".join(words)]))
    tracemalloc.start()
    hashes = found.hashes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
    alone = split_words(pa.array(["w7", "x" * 200_000])).hashes()
    assert hashes[7] == hashes[5007] == hashes[-1] == alone[0] and hashes[-2] == alone[1]
    assert len(set(hashes.tolist())) == len(set(words))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for job in (remove_repeated_text, jaccard_components, backoff_scores, mix_sources):
        assert job(none).count() == 0
    index = learn_examples(none, none.selectExpr("doc_id", "1 as toxic"))
    assert score_toxicity(none, index).count() == 0 and score_toxicity(docs, index).count() == docs.count()
    assert identify_languages(none, learn_languages(none)).count() == 0
