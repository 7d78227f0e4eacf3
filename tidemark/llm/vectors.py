"""Embedding columns as matrices inside a task."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str, *more: str) -> DataFrame:
    """(vec_id, more columns, raw, print) of vectors with an id, only finite numbers and a length above 0.

    raw holds the numbers as 64-bit floats and print is a digest of them; equal
    vectors have equal digests.
    """
    plain = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("e"), *more)
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = plain.where(F.col("vec_id").isNotNull() & F.col("e").isNotNull() & finite & F.exists("e", lambda x: x != 0))

    def pack(batches):
        for batch in batches:
            rows = [(np.array(x) + 0.0).tobytes() for x in batch["e"].to_pylist()]
            prints = [hashlib.blake2b(r, digest_size=16).digest() for r in rows]
            columns = {c: batch[c] for c in batch.schema.names if c != "e"}
            yield pa.record_batch({**columns, "raw": pa.array(rows, pa.binary()), "print": pa.array(prints, pa.binary())})

    kinds = [f"{c} {t}" for c, t in good.dtypes if c != "e"]
    return good.mapInArrow(pack, ", ".join([*kinds, "raw binary", "print binary"]))


def matrix(raw: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix; those of another width become zero rows."""
    fits = pc.equal(pc.binary_length(raw), 8 * width)
    parts = [r if ok else bytes(8 * width) for r, ok in zip(raw.to_pylist(), fits.to_pylist(), strict=True)]
    return np.frombuffer(b"".join(parts), np.float64).reshape(len(parts), width)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow; zero rows stay."""
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300) if len(x) else x
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
