"""Exact Jaccard join on word shingles, filtered under several token orders.

A document's set holds its distinct runs of five words. Two sets that reach the
threshold must share a token in the prefix of every global token order, so a
pair is a candidate only if it shares a prefix token under the first order
*and* under the second. Both orders put rare tokens first.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import blocks as B
from tidemark.llm.components import connected_components
from tidemark.llm.text import mix64, ngram_hashes, row_chunks, split_words
from tidemark.sources.tables import cut_lineage

SHINGLE = 5
PERCENT = 80

_SET = "id long, n_shingles long, print1 long, print2 long"
_LIVE = "id long, n long, shared binary, first array<long>, second array<long>, own long"


def shingle_sets(text: pa.ChunkedArray, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of each row, bounds of the rows).

    A text with fewer than k words has its whole word sequence as its one
    shingle; a text without words has an empty set.
    """
    words = split_words(text)
    each = words.hashes()
    size = np.diff(words.first)
    grams, bounds = ngram_hashes(each, words.first, k)
    row = np.repeat(np.arange(len(size)), np.diff(bounds))
    for n in range(1, k):
        some = np.flatnonzero(size == n)
        if len(some):
            whole, at = ngram_hashes(each, words.first, n)
            grams, row = np.concatenate((grams, whole[at[some]])), np.concatenate((row, some))
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[fresh], row[fresh]
    return grams, np.searchsorted(row, np.arange(len(size) + 1))


def set_prints(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit fingerprints of each row's set; 0 and 0 for an empty set."""
    sums = []
    for salt in (3, 5):
        run = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(grams + np.uint64(salt)), dtype=np.uint64)))
        sums.append((run[bounds[1:]] - run[bounds[:-1]]).view(np.int64))
    return sums[0], sums[1]


def _describe(table: pa.Table) -> pa.Table:
    """Size and fingerprints of each document's set."""
    grams, bounds = shingle_sets(table["text"])
    one, two = set_prints(grams, bounds)
    return pa.table({"id": table["id"], "n_shingles": np.diff(bounds), "print1": one, "print2": two})


def _distinct_sets(table: pa.Table, copies: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, tokens, bounds) of a block's sets, without the ids in copies and empty sets."""
    copied = pc.is_in(table["id"], value_set=copies.combine_chunks())
    table = table.filter(pc.and_(pc.is_valid(table["id"]), pc.invert(copied)))
    ids, tokens, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for rows in row_chunks(table, "text"):
        grams, bounds = shingle_sets(rows["text"])
        ids.append(rows["id"].to_numpy())
        tokens.append(grams)
        sizes.append(np.diff(bounds))
    return np.concatenate(ids), np.concatenate(tokens), np.cumsum(np.concatenate(sizes))


def _send_tokens(n: int):
    def run(docs: pa.Table, copies: pa.Table) -> pa.Table:
        keys, counts = np.unique(_distinct_sets(docs, copies["copy"])[1], return_counts=True)
        return B.send_keys(docs["block"][0].as_py(), keys, counts, n)

    return run


def _prefixes(n: int, percent: int):
    """A function giving the shared tokens and the prefixes of a block's sets.

    Tokens of one set alone come first in both orders, and no pair can share
    them. The rest of the prefix is taken by frequency in the first order, and by
    magnitude of the frequency and another hash in the second.
    """

    def run(docs: pa.Table, reply: pa.Table) -> pa.Table:
        copy = pc.is_valid(reply["copy"])
        ids, tokens, bounds = _distinct_sets(docs, reply.filter(copy)["copy"])
        keys, back = np.unique(tokens, return_inverse=True)
        total = B.totals_of(keys, reply.filter(pc.invert(copy)), n)[back]
        out = {c: [] for c in ("id", "n", "shared", "first", "second", "own")}
        for i, name in enumerate(ids):
            a, b = bounds[i], bounds[i + 1]
            live = total[a:b] > 1
            size, own = int(b - a), int(b - a - live.sum())
            prefix = size - -(-percent * size // 100) + 1 - own
            if prefix <= 0 or own == size:
                continue
            mine, often = tokens[a:b][live], total[a:b][live]
            other = mix64(mine + np.uint64(11))
            out["id"].append(int(name))
            out["n"].append(size)
            out["own"].append(own)
            out["shared"].append(mine.tobytes())
            out["first"].append(mine[np.lexsort((mine, often))[:prefix]].view(np.int64))
            out["second"].append(mine[np.lexsort((other, np.log2(often).astype(np.int64)))[:prefix]].view(np.int64))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64())
        return pa.table({c: pa.array(v, t) for (c, v), t in zip(out.items(), kinds, strict=True)})

    return run


@F.pandas_udf(T.LongType())
def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of common values of two sorted lists of distinct 64-bit values."""
    return pd.Series(
        [
            np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True).size
            for x, y in zip(a, b, strict=True)
        ],
        dtype="int64",
    )


def _may_reach(percent: int, x: Column, y: Column) -> Column:
    """Whether two sets can still be alike when at most x and y tokens of them are in common."""
    return (100 + percent) * F.least(x, y) >= percent * (F.col("x.n") + F.col("y.n"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among candidate pairs: both orders' filters, then the exact similarity."""
    each = F.struct("n", "second", "shared")
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), each.alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), each.alias("y")), "b")
        .where(F.arrays_overlap("x.second", "y.second"))
        .withColumn("common", _overlap("x.shared", "y.shared"))
    )
    return both.where(
        100 * F.col("common") >= percent * (F.col("x.n") + F.col("y.n") - F.col("common"))
    ).select("a", "b")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that link, from their prefixes.

    First each token's most central holder is compared with all others; that
    joins large groups of near copies with one comparison a member. What is
    left in one component needs no further comparison; every other pair that
    shares prefix tokens is compared in the second step. There, a pair's first
    common token in the order bounds what can follow it, so the pair is kept
    only where enough tokens follow in both.
    """
    holders = cut_lineage(
        sets.select("id", "n", "own", F.posexplode("first").alias("at", "token")).select(
            "token", "id", "n", (F.col("n") - F.col("own") - F.col("at")).alias("rest")
        )
    )
    centre = (
        holders.groupBy("token")
        .agg(F.max(F.struct("rest", -F.col("id"))).alias("centre"), F.count("*").alias("holders"))
        .where("holders > 1")
        .select("token", (-F.col("centre.col2")).alias("centre"))
    )
    stars = holders.join(centre, "token").where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))
    links = cut_lineage(_verified(stars.distinct(), sets, percent))
    joined = cut_lineage(connected_components(links))
    placed = holders.join(joined, F.col("id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    divided = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = cut_lineage(placed.join(divided.where("low < high"), "token"))
    pairs = (
        rest.alias("x")
        .join(rest.alias("y"), "token")
        .where(F.col("x.component") < F.col("y.component"))
        .where(_may_reach(percent, F.col("x.rest"), F.col("y.rest")))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )
    return connected_components(links.unionByName(_verified(cut_lineage(pairs.distinct()), sets, percent)))


def jaccard_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT
) -> DataFrame:
    """Group documents whose word-shingle sets are alike.

    Two documents link when 100 * common shingles >= percent * all shingles of
    both. Returns doc_id, n_shingles and component_id, the smallest id reachable
    by links, for each input row. Texts are lower-cased in A-Z only. A null,
    empty or all-space text has no shingles and links with nothing. A row without
    an id keeps a null component. Rows that repeat an id count as copies. An
    empty table gives an empty result. Other columns are ignored.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = cut_lineage(plain.mapInArrow(B.batched(_describe, "text"), _SET))
    full = sets.where("id is not null and n_shingles > 0")
    classes = full.groupBy("print1", "print2").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    placed = cut_lineage(sets.join(classes.where("copies > 1"), ["print1", "print2"], "left"))

    n = B.block_count(plain, "text")
    parts = B.in_blocks(plain, "id", "text", n).groupBy("block")
    copies = placed.where("class < id").select(B.block_of("id", n).alias("block"), F.col("id").alias("copy"))
    sent = parts.cogroup(copies.groupBy("block")).applyInArrow(_send_tokens(n), B.SENT)
    reply = sent.groupBy("bucket").applyInArrow(B.add_up, B.ANSWERED).unionByName(copies, allowMissingColumns=True)
    live = cut_lineage(parts.cogroup(reply.groupBy("block")).applyInArrow(_prefixes(n, percent), _LIVE))
    joined = similar_sets(live, percent)
    return (
        placed.withColumn("class", F.coalesce("class", "id"))
        .join(joined, F.col("class") == F.col("node"), "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "class").alias("component_id"))
    )
