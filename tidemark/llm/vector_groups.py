"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a code of concatenated random hashes and sorts the
vectors of a label by it, so that near vectors tend to stand close together.
Each is compared with its neighbours in a bounded window, and the pairs of all
passes are joined. In a crowd of like vectors a window holds only a part of those that
are near enough. So the windows join what is roughly alike, and every neighbourhood so
found is then compared in full, chunk by chunk, for links that reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.vectors import matrix, unit_rows, usable_vectors
from tidemark.sources.tables import cut_lineage

COSINE = 0.98
#: Neighbours in a window belong to one neighbourhood from this cosine on.
ALIKE = 0.9
PASSES = 12
WINDOW = 48
BITS = 60
#: Members of a neighbourhood that are compared together.
_CHUNK = 1024


def _codes(passes: int, seed: int):
    """Each vector's sort code in every pass: the signs of random projections, most significant first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(r) // 8 for r in batch["raw"].to_pylist()], np.int64)
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                x = matrix(rows["raw"], int(width))
                for k in range(passes):
                    plane = np.random.default_rng([seed, k, int(width)]).normal(size=(int(width), BITS))
                    code = (x @ plane > 0) @ (1 << np.arange(BITS - 1, -1, -1))
                    turn = pa.array(np.full(len(x), k), pa.int32())
                    yield pa.record_batch({"turn": turn, "code": pa.array(code), **{c: rows[c] for c in rows.schema.names}})

    return run


def _leaders(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first place that each of n places is joined with by the pairs (a, b)."""
    first = np.arange(n)
    while True:
        after = first.copy()
        np.minimum.at(after, b, first[a])
        np.minimum.at(after, a, first[b])
        after = after[after]
        if (after == first).all():
            return first
        first = after


def _links(window: int, cosine: float):
    """Links between sorted neighbours: each vector to the first one that it is joined with in its run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            held = table.slice(max(0, table.num_rows - window))
            sizes = np.array([len(r) // 8 for r in table["raw"].to_pylist()], np.int64)
            for width in np.unique(sizes):
                rows = table.filter(pa.array(sizes == width))
                x, ids = unit_rows(matrix(rows["raw"], int(width))), rows["vec_id"].to_numpy()
                turn, label = rows["turn"].to_numpy(), rows["label"].to_numpy()
                pairs = [np.zeros((2, 0), np.int64)]
                for step in range(1, min(window, len(x) - 1) + 1):
                    near = np.einsum("ij,ij->i", x[:-step], x[step:]) >= cosine
                    near &= (turn[:-step] == turn[step:]) & (label[:-step] == label[step:])
                    at = np.flatnonzero(near)
                    pairs.append(np.stack((at, at + step)))
                first = _leaders(len(x), *np.concatenate(pairs, axis=1))
                led = np.flatnonzero(first != np.arange(len(x)))
                yield pa.record_batch({"a": ids[led], "b": ids[first[led]]})

    return run


def _compare(cosine: float):
    """For each member of one chunk, how many vectors of another chunk it links with, and one that it is joined with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, other = np.array(row["ids"]), np.array(row["other_ids"])
                width = len(row["raws"][0]) // 8
                x = unit_rows(matrix(pa.array(row["raws"], pa.binary()), width))
                y = unit_rows(matrix(pa.array(row["other_raws"], pa.binary()), width))
                near = (x @ y.T >= cosine) & (ids[:, None] != other[None, :])
                if near.any():
                    both = np.concatenate((ids, other))
                    a, b = np.nonzero(near)
                    first = both[_leaders(len(both), a, b + len(ids))]
                    links = np.concatenate((near @ np.array(row["other_copies"], np.int64), np.zeros(len(other), np.int64)))
                    yield pa.record_batch({"vec_id": both, "links": links, "joined": first})

    return run


def similar_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = COSINE,
    passes: int = PASSES,
    window: int = WINDOW,
    seed: int = 7,
) -> DataFrame:
    """Group vectors of equal label whose cosine reaches the threshold.

    Returns a row for each input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable) and kept (whether that is
    its own). Vectors that are null, zero or hold null or non-finite numbers, and
    vectors without a label, link with nothing; a row without an id has no
    component. Rows that repeat an id share the most links and the smallest component
    of any of them. Vectors of different widths never link. An empty table gives an empty
    result, and other columns are ignored. A link is missed only if no chain of window
    neighbours that are roughly alike joins its two vectors in any pass.
    """
    named = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).cast("string").alias("name"))
    labelled = named.where("name is not null").withColumn("label", F.xxhash64("name", F.size("embedding")))
    good = cut_lineage(usable_vectors(labelled, "vec_id", "embedding", "label"))
    classes = cut_lineage(
        good.groupBy("label", "print").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("raw").alias("raw"))
    )
    coded = classes.select("vec_id", "label", "raw").mapInArrow(
        _codes(passes, seed), "turn int, code long, vec_id long, label long, raw binary"
    )
    ordered = ["turn", "label", "code", "vec_id"]
    alike = cut_lineage(
        coded.repartitionByRange(*ordered).sortWithinPartitions(*ordered).mapInArrow(_links(window, min(ALIKE, cosine)), "a long, b long").distinct()
    )
    near = cut_lineage(connected_components(alike))

    members = classes.join(near, F.col("vec_id") == F.col("node"))
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / _CHUNK).alias("chunks"))
    packed = cut_lineage(
        members.join(sizes, "component")
        .groupBy("component", F.pmod(F.xxhash64("vec_id"), "chunks").alias("chunk"))
        .agg(F.collect_list(F.struct("vec_id", "raw", "copies")).alias("m"))
        .select("component", F.col("m.vec_id").alias("ids"), F.col("m.raw").alias("raws"), F.col("m.copies").alias("copies"))
    )
    others = packed.select("component", *(F.col(c).alias(f"other_{c}") for c in ("ids", "raws", "copies")))
    compared = cut_lineage(packed.join(others, "component").mapInArrow(_compare(cosine), "vec_id long, links long, joined long"))
    counted = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    links = compared.where("vec_id <> joined").select(F.col("vec_id").alias("a"), F.col("joined").alias("b")).distinct()
    groups = cut_lineage(connected_components(links))

    told = (
        classes.select("label", "print", "copies", F.col("vec_id").alias("class"))
        .join(groups, F.col("class") == F.col("node"), "left")
        .join(counted.withColumnRenamed("vec_id", "counted"), F.col("class") == F.col("counted"), "left")
        .where("copies > 1 or links > 0")
    )
    linked = good.select("vec_id", "label", "print").join(told, ["label", "print"]).select(
        F.col("vec_id").alias("member"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component"),
    )
    linked = linked.groupBy("member").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return named.join(linked, F.col("vec_id") == F.col("member"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
