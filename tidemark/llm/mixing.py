"""Mix sources to target weights by fitting document lengths to a word budget.

Each source has a budget of words. Whole passes over the source come first.
What remains is fitted from the counts of documents by exact length: the same
share of every length, then a bounded knapsack over the lengths that are left
picks how many more documents of each length fill the budget best. Seeded
hashes choose which documents of a length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import batched
from tidemark.llm.text import split_words
from tidemark.sources.tables import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 17
#: Documents of one length that are ranked together.
_RANKED = 10_000


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words for each source: its weight's share of all words, at most ``most`` times its size.

    Sources take the weights in turn, by code point and null last. What a source
    cannot take is shared among the others by weight until none is above its limit.
    """
    named = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(named)}
    out: dict[str | None, float] = {}
    free, left = set(named), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in free}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return out


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to budget as they can.

    No more than counts of a length are taken, and never more words than budget.
    The knapsack runs over what an equal share of every length leaves, which the
    longest lengths cut down to a few times the longest one.
    """
    lengths, counts = lengths.astype(np.int64), counts.astype(np.int64)
    whole = int((lengths * counts).sum())
    if budget >= whole:  # also where there is nothing to take
        return counts.copy()
    take = np.maximum((counts * (budget / whole)).astype(np.int64) - 1, 0)
    left = budget - int((lengths * take).sum())
    order = [i for i in np.argsort(-lengths, kind="stable") if lengths[i] > 0]
    small = 4 * int(lengths.max())
    for i in order:
        if left <= small:
            break
        more = min(int(counts[i] - take[i]), (left - small) // int(lengths[i]))
        take[i] += more
        left -= more * int(lengths[i])
    reach, steps = 1, []
    for i in order:
        spare, part = int(min(counts[i] - take[i], left // lengths[i])), 1
        while spare > 0 and not reach >> left & 1:
            some = min(part, spare)
            after = (reach | reach << some * int(lengths[i])) & ((1 << left + 1) - 1)
            steps.append((i, some, reach))
            reach, spare, part = after, spare - some, part * 2
    best = reach.bit_length() - 1
    for i, some, before in reversed(steps):
        if not before >> best & 1:
            take[i] += some
            best -= some * int(lengths[i])
    return take


def _size(rows: pa.Table) -> pa.Table:
    words = np.diff(split_words(rows["text"], lower=False).first)
    return pa.table({"doc_id": rows["doc_id"], "key": rows["key"], "source": rows["source"], "size": words})


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Say how often each document is taken so that sources meet their target weights.

    A document's size is its number of words; a null or empty text has none.
    Returns for each input row: doc_id, size, source_size and target (its
    source's words and budget), copies (how often it is taken) and taken
    (copies * size). Documents without words are taken as often as their source
    is repeated in full. Null sources form a source of their own.
    Rows that repeat an id are separate documents; to tell them apart, name a column
    of whole numbers as key, and the result has it as key. An empty table gives an empty
    result, and other columns are ignored. Equal inputs and seeds give equal mixes.
    """
    named = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.col(text).cast("string").alias("text"),
        (F.col(key) if key else F.lit(None)).cast("long").alias("key"),
    )
    sized = cut_lineage(named.mapInArrow(batched(_size, "text"), "doc_id long, key long, source string, size long"))
    by_length = cut_lineage(sized.groupBy("source", "size").agg(F.count("*").alias("docs")))
    found = by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("docs"))).collect()
    sizes = {name: words for name, words in found}
    goals = targets(sizes, weights, most)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], goals[s], int(goals[s] // sizes[s]) if sizes[s] else 1) for s in sizes],
        "source string, source_size long, target double, passes long",
    )

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        row = lengths.iloc[0]
        budget = round(row["target"]) - int(row["passes"] * row["source_size"])
        size = lengths["size"].to_numpy()
        return lengths.assign(more=fit_lengths(size, lengths["docs"].to_numpy() * (size > 0), max(0, budget)))

    def with_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
        same = left["source"].eqNullSafe(right["source"])
        for c in also:
            same &= left[c] == right[c]
        return left.join(right, same).drop(right["source"], *(right[c] for c in also))

    lengths = with_source(by_length, plan)
    fitted = lengths.groupBy("source").applyInPandas(fit, lengths.withColumn("more", F.lit(0).cast("long")).schema)
    # Documents of a common length are ranked in parts, dealt by hash: all of a part
    # goes in before any of the next.
    parts = F.ceil(F.col("docs") / _RANKED)
    drawn = cut_lineage(
        with_source(sized, fitted, "size")
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("part", F.pmod("order", parts))
    )
    in_part = drawn.groupBy("source", "size", "part").agg(F.count("*").alias("here"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = in_part.select("source", "size", "part", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    ranked = drawn.repartition("source", "size", "part").withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "doc_id", "key"))
    )
    chosen = F.when(F.col("before") + F.col("rank") <= F.col("more"), 1).otherwise(0)
    return (
        with_source(ranked, before, "size", "part")
        .withColumn("copies", F.col("passes") + chosen)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), *(["key"] if key else []))
    )
