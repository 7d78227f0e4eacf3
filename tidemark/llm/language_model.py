"""Stupid-backoff scores of documents under the n-gram counts of the corpus.

Every n-gram of every length up to the order is counted over the whole corpus,
in tables partitioned by hash, and joined back to the n-grams of each document.
A document's own occurrences are taken off the counts first, so that text is
judged by what the rest of the corpus holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks as B
from tidemark.llm.text import ngram_hashes, row_chunks, split_words

ORDER = 3
BACKOFF = 0.4
_TOP = ~np.uint64(0xFFFF)  # n-grams are told apart by 48 bits of their hash


def _grams(docs: pa.Table, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to order: hashes of the n-grams, and the bounds of each row."""
    each, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for rows in row_chunks(docs, "text"):
        words = split_words(rows["text"])
        each.append(words.hashes())
        sizes.append(np.diff(words.first))
    hashes, first = np.concatenate(each), np.cumsum(np.concatenate(sizes))
    grams = [ngram_hashes(hashes, first, n) for n in range(1, order + 1)]
    return [(found & _TOP, bounds) for found, bounds in grams]


def _count(order: int):
    def run(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([g for g, _ in _grams(docs, order)]), return_counts=True)

    return run


def _elsewhere(grams: list[tuple[np.ndarray, np.ndarray]], answers: pa.Table, n: int) -> list[np.ndarray]:
    """For each length: how often each n-gram occurs in all other documents."""
    keys, at, counts = np.unique(np.concatenate([g for g, _ in grams]), return_inverse=True, return_counts=True)
    totals = np.maximum(B.totals_of(keys, answers, n), counts)
    row = np.concatenate([np.repeat(np.arange(len(b) - 1), np.diff(b)) for _, b in grams])
    own = np.ones(len(at), np.int64)
    again = np.flatnonzero(counts[at] > 1)
    _, pair, many = np.unique(at[again] * len(grams[0][1]) + row[again], return_inverse=True, return_counts=True)
    own[again] = many[pair]
    return np.split(totals[at] - own, np.cumsum([len(g) for g, _ in grams])[:-1])


def _score(n: int, order: int, backoff: float, words: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _grams(docs, order)
        held = _elsewhere(grams, answers, n)
        first = grams[0][1]
        size = np.diff(first)
        place = np.arange(first[-1]) - np.repeat(first[:-1], size)
        rest = np.repeat(np.maximum(words - size, 1), size)
        best = np.log(np.maximum(held[0], backoff) / rest)
        seen = np.where(held[0] > 0, 1, 0)
        for k in range(2, order + 1):
            ends = np.flatnonzero(place >= k - 1)  # last word of each k-gram, in order
            best[ends] += np.log(backoff)
            bounds, shorter = grams[k - 1][1], grams[k - 2][1]
            before = held[k - 2][np.arange(bounds[-1]) + np.repeat(shorter[:-1] - bounds[:-1], np.diff(bounds))]
            known = held[k - 1] > 0
            best[ends[known]] = np.log(held[k - 1][known] / before[known])
            seen[ends[known]] = k
        run_of = np.concatenate(([0.0], np.cumsum(best)))
        full = np.concatenate(([0], np.cumsum(seen == order)))
        total = run_of[first[1:]] - run_of[first[:-1]]
        return pa.table(
            {
                "doc_id": docs["id"],
                "n_words": size,
                "log_score": total,
                "per_word": pa.array(total / np.maximum(size, 1), mask=size == 0),
                "n_full_context": full[first[1:]] - full[first[:-1]],
            }
        )

    return run


def backoff_scores(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Score every document by stupid backoff over the n-grams of all other documents.

    A word scores its longest known n-gram's count over its context's count;
    each step to a shorter one costs the factor backoff. A word that no other document
    holds counts as backoff occurrences. Returns for each input row: doc_id,
    n_words, log_score (sum of natural logarithms), per_word (its mean; null
    without words) and n_full_context (words scored at full order). Words are lower-cased
    in A-Z only. A null or empty text has no words and scores 0. Null and
    repeated ids are allowed. An empty table gives an empty result, and other
    columns are ignored.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    n = B.block_count(plain, "text")
    parts = plain.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int"))

    def count(rows: pa.Table) -> pa.Table:
        return pa.table({"words": [len(split_words(rows["text"]).start)]})

    words = plain.select("text").mapInArrow(B.batched(count, "text"), "words long").agg(F.sum("words")).first()[0] or 0
    answers = B.corpus_totals(parts, n, _count(order), short=True)
    return (
        parts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score(n, order, backoff, words),
            "doc_id long, n_words long, log_score double, per_word double, n_full_context long",
        )
    )
