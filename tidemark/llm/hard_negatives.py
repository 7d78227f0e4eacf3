"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Rows are dealt into blocks that hold their numbers by dimension. Each anchor reads
the dimensions in the order of its own largest numbers. After every few dimensions,
the smallest and largest values of the unread ones bound each row's final score, and
rows that can no longer matter are struck out. The few that remain have exact scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import cut_lineage

#: Rows and anchors that meet in one task, about.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 16, 1 << 13
#: Blocks are smaller where there are idle cores, but not below this.
LEAST_ROWS = 1 << 12
#: Dimensions read between two looks at the bounds.
STEP = 8
#: Scaled numbers are clipped to this, so that scores fit into 64 bits.
LARGEST = 1 << 22

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block:
    """Rows of one width by dimension, with the range of each dimension."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.columns = np.ascontiguousarray(_numbers(rows["v"], rows.num_rows).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)
        labels = rows["label"].combine_chunks().dictionary_encode()
        self.labels = labels.indices.to_numpy()
        self.codes = {name: code for code, name in enumerate(labels.dictionary.to_pylist())}

    def candidates(self, anchor_id: int, label: str, same: bool) -> np.ndarray:
        """Places of the rows that share the label, or of those that don't, without the anchor."""
        alike = self.labels == self.codes.get(label, -1)
        return np.flatnonzero((alike if same else ~alike) & (self.ids != anchor_id))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the rows that keep leaves, given bounds of their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        unread = ends.sum(axis=1)
        score = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            for d in read:
                score += self.columns[d, rows] * anchor[d]
            unread = unread - ends[:, at : at + STEP].sum(axis=1)
            left = keep(score + unread[0], score + unread[1])
            if not left.all():
                rows, score = rows[left], score[left]
            if not len(rows):
                break
        return self.ids[rows], score


def _numbers(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1).astype(np.int64)


def best(k: int) -> Keep:
    """Keep rows that can be among the k with the highest scores."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)

    return keep


def best_in_windows(k: int, positives: list[int], percent: int) -> Keep:
    """Keep rows that can be among the k highest from percent of a positive's score up to that score."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        left = np.zeros(len(low), bool)
        for p in positives:
            inside = (100 * high >= percent * p) & (low <= p)
            sure = (100 * low >= percent * p) & (high <= p)
            if np.count_nonzero(sure) > k:
                inside &= high >= np.partition(low[sure], -k)[-k]
            left |= inside
        return left

    return keep


def _positives(k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            block = Block(rows)
            vectors = _numbers(anchors["v"], anchors.num_rows)
            for name, label, v in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), vectors, strict=True):
                ids, scores = block.scan(v, block.candidates(name, label, True), best(k))
                order = np.lexsort((ids, -scores))[:k]
                found += [(name, i, s) for i, s in zip(ids[order].tolist(), scores[order].tolist(), strict=True)]
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    return run


def _negatives(k: int, percent: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            block = Block(rows)
            vectors = _numbers(anchors["v"], anchors.num_rows)
            several = zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "positives")), vectors, strict=True)
            for name, label, positives, v in several:
                keep = best_in_windows(k, sorted({p["positive_score"] for p in positives}), percent)
                ids, scores = block.scan(v, block.candidates(name, label, False), keep)
                order = np.lexsort((ids, -scores))
                ids, scores = ids[order], scores[order]
                for p in positives:
                    top = p["positive_score"]
                    near = np.flatnonzero((100 * scores >= percent * top) & (scores <= top))[:k]
                    pair = name, p["positive_id"], top
                    found += [(*pair, i, s) for i, s in zip(ids[near].tolist(), scores[near].tolist(), strict=True)]
        return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    return run


def _table(rows: list[tuple[int, ...]], names: tuple[str, ...]) -> pa.Table:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.table(dict(zip(names, columns, strict=True)))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest vectors of the same label.

    A component x counts as floor(scale * x), and the score of two vectors is their inner
    product. An anchor's positives are the highest scores of its label. For each of them
    the negatives are the highest scores of other labels, from percent of the positive's
    score up to that score. Ties go to the smaller id. Returns anchor_id, positive_id,
    rank from 1, negative_id, positive_score and negative_score; anchors without a
    positive or a fitting negative have no rows.

    Rows without an id, a label or a vector, and vectors that are empty or hold null or
    non-finite numbers take no part. Of rows that repeat an id, the one with the least
    label and vector counts. Vectors of different widths never meet. Scaled numbers
    beyond 2 ** 22 count as that. An empty table gives an empty result, and other
    columns are ignored.

    Anchors meet every row: blocks of rows and of anchors are joined by number.
    """
    session = vectors.sparkSession
    scaled = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(x * scale))
    near = F.transform(scaled, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    finite = F.forall(F.col(embedding).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & (F.size(embedding) > 0) & finite
    named = vectors.where(good).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.struct(F.col(label).cast("string").alias("label"), near.alias("v"), is_anchor.alias("is_anchor")).alias("row"),
    )
    rows = cut_lineage(named.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.v").alias("width")))
    n, asked = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    cores = int(session.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-n // BLOCK_ROWS), min(cores, n // LEAST_ROWS))
    groups = max(1, -(-asked // BLOCK_ANCHORS))
    place, cell = F.xxhash64("vec_id"), ("width", "block", "group")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = rows.drop("is_anchor").withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("group", every(groups))

    def meet(anchors: DataFrame, search, found: str) -> DataFrame:
        sent = anchors.withColumn("group", F.pmod(place, F.lit(groups)).cast("int")).withColumn("block", every(blocks))
        return sent.groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInArrow(search, found)

    def first(found: DataFrame, by: list[str], name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = rows.where("is_anchor")
    kinds = "anchor_id long, positive_id long, positive_score long"
    pairs = first(meet(anchors, _positives(positives), kinds), ["anchor_id"], "positive", positives)
    lists = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = cut_lineage(anchors.join(lists, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    mined = meet(paired, _negatives(negatives, percent), f"{kinds}, negative_id long, negative_score long")
    ranked = first(mined, ["anchor_id", "positive_id"], "negative", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
