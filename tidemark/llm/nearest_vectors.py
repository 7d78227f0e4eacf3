"""Nearest vectors by inner product with multiprobe p-stable hashing.

One more coordinate gives all vectors the same length, which turns the largest
inner product into the smallest distance. A table hashes a vector to the cells
that its projections on random normal directions fall in. A query visits its own bucket and
then buckets with some cells moved by one, in order of how likely they hold near
vectors, until a share of the likelihood is covered. How far off near vectors lie is
estimated for each query on a sample, so short and long vectors are found alike. All
tables' candidates are merged and ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import matrix, usable_vectors
from tidemark.sources.tables import cut_lineage

NEAREST = 20
TABLES = 2
HASHES = 4
#: Width of a cell, in lengths of the longest vector.
CELL = 1.2
#: Likelihood of holding a near vector that the visited buckets of a table cover.
COVER = 0.7
#: Vectors with the smallest hashes, on which the distance of a query's last neighbour is estimated.
SAMPLE = 4096
#: Distances are taken to be this much longer than estimated.
MARGIN = 1.05
#: Vectors of a bucket that are searched together.
_CHUNK = 4096


class Table:
    """One hash table: random directions and offsets that depend only on seed, number and width."""

    def __init__(self, number: int, width: int, longest: float, seed: int):
        random = np.random.default_rng([seed, number, width])
        self.longest = longest
        self.direction = random.normal(size=(width + 1, HASHES))
        self.offset = random.uniform(0, CELL, size=HASHES)

    def places(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Position of each vector on every direction, in cells."""
        x = x / self.longest
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
        if query:
            x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
        return (np.column_stack((x, rest)) @ self.direction + self.offset) / CELL

    def probes(self, x: np.ndarray, near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, bucket cells) by falling likelihood that a vector so near fell there, until COVER is reached."""
        place = self.places(x, True)
        cell = np.floor(place)
        step = np.arange(-2, 3)
        cells = CELL / near[:, None, None]
        edge = (cell[:, :, None] + step - place[:, :, None]) * cells
        chance = _normal(edge + cells) - _normal(edge)
        moves = np.array(list(product(range(len(step)), repeat=HASHES)))
        likely = np.prod([chance[:, h, moves[:, h]] for h in range(HASHES)], axis=0)
        order = np.argsort(-likely, axis=1, kind="stable")
        ranked = np.take_along_axis(likely, order, axis=1)
        visited = np.cumsum(ranked, axis=1) - ranked < COVER
        who, nth = np.nonzero(visited)
        return who, (cell[who] + step[moves[order[who, nth]]]).astype(np.int64)


def _normal(x: np.ndarray) -> np.ndarray:
    """Share of a normal distribution below x, to about four digits."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * x + 0.07056 * x**3, -60, 60)))


def _bucket(cells: np.ndarray) -> np.ndarray:
    return ((cells + (1 << 11)) @ (1 << 12 * np.arange(HASHES))).astype(np.int64)


def near_distances(x: np.ndarray, sample: list[bytes], share: float, k: int, longest: float) -> np.ndarray:
    """Distance of each query's k-th neighbour, in lengths of the longest vector, estimated on a share of all vectors."""
    like = [s for s in sample if len(s) == 8 * x.shape[1]]
    if not like:
        return np.full(len(x), np.sqrt(2))
    rank = min(len(like), max(1, round(k * share)))
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    rows = np.frombuffer(b"".join(like)).reshape(len(like), -1) / longest
    products = unit @ rows.T
    products[products >= np.linalg.norm(rows, axis=1) * (1 - 1e-12)] = -1  # the query itself
    return MARGIN * np.sqrt(np.maximum(2 - 2 * np.partition(products, -rank, axis=1)[:, -rank], 0.01))


def _hashed(longest: float, seed: int, near=None):
    """Vectors with their bucket in every table; with near, which gives their near distances, the buckets to visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(r) // 8 for r in batch["raw"].to_pylist()], np.int64)
            for width in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == width))
                x = matrix(rows["raw"], int(width))
                distance = near(x) if near else None
                for number in range(TABLES):
                    table = Table(number, int(width), longest, seed)
                    who, cells = table.probes(x, distance) if near else (np.arange(len(x)), np.floor(table.places(x, False)).astype(np.int64))
                    picked = rows.take(pa.array(who))
                    part = pa.array(np.full(len(who), number * 100_000 + width), pa.int64())
                    yield pa.record_batch({"part": part, "bucket": pa.array(_bucket(cells)), "vec_id": picked["vec_id"], "raw": picked["raw"]})

    return run


def _search(k: int):
    """The k nearest candidates of a bucket for every query that visits it."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {c: [] for c in ("query_id", "vec_id", "score")}
        if queries.num_rows and rows.num_rows:
            width = len(rows["raw"][0].as_py()) // 8
            rows = rows.sort_by("vec_id")
            x, ids = matrix(rows["raw"], width), rows["vec_id"].to_numpy()
            asked, names = matrix(queries["raw"], width), queries["vec_id"].to_numpy()
            for a in range(0, len(names), 512):
                rough = asked[a : a + 512] @ x.T
                rough[names[a : a + 512, None] == ids[None, :]] = -np.inf
                least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -np.inf)
                for i, (row, low) in enumerate(zip(rough, least, strict=True)):
                    near = np.flatnonzero((row >= low - 1e-9 * (1 + abs(low))) if np.isfinite(low) else row > -np.inf)
                    exact = (x[near] * asked[a + i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out["query_id"].append(names[a + i])
                    out["vec_id"].append(ids[near[best]])
                    out["score"].append(exact[best])
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
        return pa.table({c: pa.array(v, t) for (c, v), t in zip(out.items(), kinds, strict=True)})

    return run


def _merge(k: int):
    def run(found: pd.DataFrame) -> pd.DataFrame:
        ids, first = np.unique(np.concatenate(found["vec_id"].to_numpy()), return_index=True)
        score = np.concatenate(found["score"].to_numpy())[first]
        best = np.lexsort((ids, -score))[:k]
        query = found["query_id"].iloc[0]
        return pd.DataFrame({"query_id": query, "rank": np.arange(1, len(best) + 1), "vec_id": ids[best], "score": score[best]})

    return run


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEAREST,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    seed: int = 5,
) -> DataFrame:
    """The k vectors with the largest inner product for each query vector.

    Both tables have vec_id and embedding; a vector with the query's own id is
    no candidate. Returns query_id, rank from 1, vec_id and score, nearest first,
    ties to the smaller id. A query that meets fewer than k candidates in its
    buckets is compared with all rows. Vectors that are null, zero or
    hold null or non-finite numbers take no part, nor do rows without an id; ids
    must be unique. Vectors of different widths are never compared. An empty
    table gives an empty result. Other columns are ignored.
    """
    rows = cut_lineage(usable_vectors(vectors, vec_id, embedding).drop("print"))
    asked = cut_lineage(usable_vectors(queries, vec_id, embedding).drop("print"))

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"size": [float(np.linalg.norm(np.frombuffer(r))) for r in batch["raw"].to_pylist()]})

    most, n = rows.select("raw").mapInArrow(longest, "size double").agg(F.max("size"), F.count("*")).first()
    most = most or 1.0
    sample = [r["raw"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("raw").collect()]
    share = len(sample) / max(n, 1)
    schema = "part long, bucket long, vec_id long, raw binary"
    index = rows.mapInArrow(_hashed(most, seed), schema)
    probes = asked.mapInArrow(_hashed(most, seed, lambda x: near_distances(x, sample, share, k, most)), schema)
    sizes = cut_lineage(index.groupBy("part", "bucket").agg(F.ceil(F.count("*") / _CHUNK).alias("chunks")))
    key = ["part", "bucket", "chunk"]
    parts = sizes.select(F.col("part").alias("part"), F.col("bucket").alias("bucket"), F.col("chunks").alias("parts"))
    dealt = index.join(parts, ["part", "bucket"]).select(
        "part", "bucket", F.pmod(F.xxhash64("vec_id"), "parts").alias("chunk"), "vec_id", "raw"
    )
    found = "query_id long, vec_id array<long>, score array<double>"

    def visit(probes: DataFrame) -> DataFrame:
        each = probes.join(sizes, ["part", "bucket"]).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        return each.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(_search(k), found)

    first = cut_lineage(visit(probes))
    met = first.select("query_id", F.explode("vec_id").alias("v")).groupBy("query_id").agg(F.countDistinct("v").alias("met"))
    short = asked.join(met, F.col("vec_id") == F.col("query_id"), "left").where(F.coalesce("met", F.lit(0)) < k)
    whole = sizes.where(F.col("part") < 100_000).select("part", "bucket")
    everywhere = short.withColumn("part", (F.octet_length("raw") / 8).cast("long")).join(whole, "part").select("part", "bucket", "vec_id", "raw")
    both = first.unionByName(visit(everywhere))
    return both.groupBy("query_id").applyInPandas(_merge(k), "query_id long, rank int, vec_id long, score double")
