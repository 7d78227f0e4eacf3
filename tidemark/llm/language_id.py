"""Language of texts, word by word.

Every word gets a score for each language, from the letter triples and words of
documents whose language is known. The scripts of its letters narrow the
languages it may belong to. The best labelling of a text then follows from the
Viterbi algorithm: each change of language between words costs a penalty, so
that a foreign passage is labelled as such and a stray word is not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import batched
from tidemark.llm.text import Words, split_words

#: Documents of each language that are learned from, about; chosen by the hash of their id.
EXAMPLES = 3000
SWITCH = 12.0
UNKNOWN = "und"
_BUCKETS = 1 << 16
#: First code points of the blocks of scripts; a script reaches to the next one's start.
SCRIPTS = (0x00, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1E00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xD7B0, 0x10000)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each letter's triple, first triple of each word, bucket of each word)."""
    size = words.end - words.start
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) - np.repeat(first, size) + np.repeat(words.start, size)
    data = np.concatenate((words.data, np.zeros(1, np.uint8))).astype(np.uint32)
    middle, before, after = data[at], data[at - 1], data[at + 1]
    before[first] = 0
    after[first + size - 1] = 0
    triple = (before << 16 | middle << 8 | after) * np.uint32(2654435761) >> np.uint32(16)
    return triple.astype(np.int64), first, (words.hashes() >> np.uint64(48)).astype(np.int64) + _BUCKETS


def _scripts(words: Words) -> np.ndarray:
    """The scripts in each word, one bit each."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    b = np.concatenate((words.data, np.zeros(3, np.uint8))).astype(np.int64)
    lead, next1, next2 = b[:-3], b[1:-2] & 63, b[2:-1] & 63
    point = np.where(lead < 0x80, lead, np.where(lead < 0xE0, (lead & 31) << 6 | next1, np.where(lead < 0xF0, (lead & 15) << 12 | next1 << 6 | next2, 0x10000)))
    bit = 1 << (np.searchsorted(SCRIPTS, point, side="right") - 1)
    bit[(lead & 0xC0) == 0x80] = 0  # later bytes of a character
    ends = np.column_stack((words.start, words.end)).ravel()
    return np.bitwise_or.reduceat(np.append(bit, 0), ends)[::2]


@dataclass
class Languages:
    names: list[str]
    scores: np.ndarray  # log likelihood of each bucket in each language
    scripts: np.ndarray  # bits of the scripts that each language is written in

    def of_words(self, words: Words) -> np.ndarray:
        """Score of each word in each language; impossible scripts rule languages out."""
        if not len(words.start):
            return np.zeros((0, len(self.names)))
        triple, first, whole = _features(words)
        score = np.add.reduceat(self.scores[triple], first, axis=0) + self.scores[whole]
        missing = _scripts(words)[:, None] & ~self.scripts[None, :]
        ruled_out = missing != 0
        ruled_out[ruled_out.all(axis=1)] = False
        return np.where(ruled_out, score - 1e4, score)


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH) -> np.ndarray:
    """The best language of every word of each row, when changes within a row cost the penalty."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, longest = first[:-1][order], int(size.max()) if len(size) else 0
    active = np.searchsorted(-size[order], -np.arange(longest), side="left")
    came = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(size), scores.shape[1]))
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(longest):
        n = active[step]
        here = begin[:n] + step
        top = best[:n].argmax(axis=1)
        changed = best[np.arange(n), top] - penalty
        stay = best[:n] >= changed[:, None]
        came[here] = np.where(stay, own, top[:, None])
        best[:n] = np.where(stay, best[:n], changed[:, None]) + scores[here]
    label = np.zeros(len(scores), np.int64)
    now = best.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        here = begin[:n] + step
        label[here] = now[:n]
        now[:n] = came[here, now[:n]]
    return label


def learn_languages(docs: DataFrame, examples: int = EXAMPLES) -> Languages:
    """Learn from doc_id, text and lang; rows without a text or lang are left out."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("docs"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("docs") < F.lit(1_000_000 * examples)
    chosen = known.join(F.broadcast(sizes), "lang").where(drawn)  # one row for each language

    def count(rows: pa.Table) -> pa.Table:
        words = split_words(rows["text"], letters=True)
        if not len(words.start):
            return pa.table({"lang": pa.array([], pa.string()), "bucket": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        name = rows["lang"].combine_chunks().dictionary_encode()
        of_word = name.indices.to_numpy()[words.row]
        triple, _, whole = _features(words)
        script = _scripts(words)
        bits, held = [], []
        for s in range(len(SCRIPTS)):
            some = np.flatnonzero(script >> s & 1)
            held.append(of_word[some])
            bits.append(np.full(len(some), 2 * _BUCKETS + s))
        lang = np.concatenate((np.repeat(of_word, words.end - words.start), of_word, *held))
        pair, n = np.unique(lang * (4 * _BUCKETS) + np.concatenate((triple, whole, *bits)), return_counts=True)
        return pa.table({"lang": name.dictionary.take(pa.array(pair // (4 * _BUCKETS))), "bucket": pair % (4 * _BUCKETS), "n": n})

    counted = chosen.mapInArrow(batched(count, "text"), "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(counted["lang"].unique().to_pylist())
    table = np.zeros((2 * _BUCKETS + len(SCRIPTS), max(1, len(names))))
    if names:
        place = {name: i for i, name in enumerate(names)}
        table[counted["bucket"].to_numpy(), [place[x] for x in counted["lang"].to_pylist()]] = counted["n"].to_numpy()
    words = table[_BUCKETS : 2 * _BUCKETS].sum(axis=0)
    written = table[2 * _BUCKETS :] > 0.001 * words
    halves = [table[:_BUCKETS], table[_BUCKETS : 2 * _BUCKETS]]
    scores = np.concatenate([np.log((h + 0.1) / (h.sum(axis=0) + 0.1 * _BUCKETS)) for h in halves])
    return Languages(names, scores, (1 << np.arange(len(SCRIPTS))) @ written)


def identify_languages(docs: DataFrame, languages: Languages, penalty: float = SWITCH) -> DataFrame:
    """Language of every text and of its passages.

    Returns for each input row: doc_id, lang_pred (the language of most letters,
    'und' for a text without any letter or a null one), score (that language's
    share of the letters) and spans (passages as word numbers from start up to end,
    with their language; words are runs of letters). Null and repeated ids are
    allowed. An empty table gives an empty result; other columns are ignored.
    """
    kinds = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))])

    def predict(rows: pa.Table) -> pa.Table:
        words = split_words(rows["text"], letters=True)
        label = label_words(languages.of_words(words), words.first, penalty)
        held = np.zeros((rows.num_rows, max(1, len(languages.names))))
        np.add.at(held, (words.row, label), words.end - words.start)
        fresh = np.ones(len(label), bool)
        fresh[1:] = label[1:] != label[:-1]
        fresh[words.first[:-1][np.diff(words.first) > 0]] = True
        start = np.flatnonzero(fresh)
        end = np.append(start[1:], len(label))
        cut = np.searchsorted(start, words.first)
        plain = np.isin(words.data, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8))
        letters = np.concatenate(([0], np.cumsum(np.add.reduceat(np.append(plain, False), np.column_stack((words.start, words.end)).ravel())[::2]))) if len(label) else np.zeros(1)
        texts = rows["text"]
        out = []
        for i, name in enumerate(rows["doc_id"].to_pylist()):
            a, b = words.first[i], words.first[i + 1]
            if a == b or not languages.names or letters[a] == letters[b] and not any(c.isalpha() for c in texts[i].as_py()):
                out.append({"doc_id": name, "lang_pred": UNKNOWN, "score": 0.0, "spans": []})
                continue
            top = int(held[i].argmax())
            spans = [{"start": s - a, "end": e - a, "lang": languages.names[label[s]]} for s, e in zip(start[cut[i] : cut[i + 1]], end[cut[i] : cut[i + 1]], strict=True)]
            out.append({"doc_id": name, "lang_pred": languages.names[top], "score": held[i, top] / held[i].sum(), "spans": spans})
        return pa.Table.from_pylist(out, schema=kinds)

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(batched(predict, "text"), "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")
