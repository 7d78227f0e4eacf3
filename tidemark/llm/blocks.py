"""Count keys over a whole corpus and answer every block of documents.

Documents are dealt into blocks by a hash of their id. Each block sends every
distinct key once, with its count in the block, to the bucket that owns the
key; the bucket adds up and answers the blocks. A key that a third of all
documents hold therefore costs one entry a block, however common it is, and
no group grows with the number of its holders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import row_chunks

BLOCK_BYTES = 6 << 20
_LOW = np.uint64((1 << 48) - 1)

SENT = "bucket int, block int, keys binary, counts binary"
ANSWERED = "block int, bucket int, places binary, totals binary"


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks keep about block_bytes of text each.

    Smaller inputs are spread over the session's shuffle partitions, as long
    as a block has 256 kB.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(spread, total >> 18), -(-total // block_bytes))


def block_of(doc_id: str, n: int) -> Column:
    return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(n)).cast("int")


def in_blocks(docs: DataFrame, doc_id: str, text: str, n: int, *more: str) -> DataFrame:
    """(block, id, text, more columns) with a block number from 0 to n-1 for each document."""
    return docs.select(
        block_of(doc_id, n).alias("block"),
        F.col(doc_id).cast("long").alias("id"),
        F.col(text).cast("string").alias("text"),
        *more,
    )


def low_bits(keys: np.ndarray) -> bytes:
    """The low 48 bits of each key; the bucket tells the rest."""
    return (keys & _LOW).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def from_low_bits(raw: bytes) -> np.ndarray:
    return _widened(raw, 6)


def steps(keys: np.ndarray) -> bytes:
    """The top 48 bits of sorted keys, each as its distance from the one before: about four bytes a key in a full block."""
    top = keys >> np.uint64(16)
    step = np.diff(top)
    width = max(1, -(-int(step.max(initial=0)).bit_length() // 8))
    return bytes([width]) + top[:1].tobytes() + step.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def from_steps(raw: bytes) -> np.ndarray:
    return np.cumsum(np.concatenate((np.frombuffer(raw, np.uint64, 1, 1), _widened(raw[9:], raw[0]))), dtype=np.uint64)


def _widened(raw: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(raw) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(raw, np.uint8).reshape(-1, width)
    return wide.view(np.uint64).ravel()


def send_keys(
    block: int, keys: np.ndarray, counts: np.ndarray, n: int, pack: Callable[[np.ndarray], bytes] = low_bits
) -> pa.Table:
    """Rows for the buckets from a block's distinct keys, which must be sorted by (bucket, key)."""
    bucket = bucket_of(keys, n)
    cut = np.flatnonzero(np.diff(bucket, prepend=-1, append=n))
    rows = [(int(bucket[a]), pack(keys[a:b]), narrow(counts[a:b])) for a, b in zip(cut[:-1], cut[1:], strict=True)]
    return pa.table(
        {
            "bucket": pa.array([r[0] for r in rows], pa.int32()),
            "block": pa.array([block] * len(rows), pa.int32()),
            "keys": pa.array([r[1] for r in rows], pa.binary()),
            "counts": pa.array([r[2] for r in rows], pa.binary()),
        }
    )


def bucket_of(keys: np.ndarray, n: int) -> np.ndarray:
    """Bucket from 0 to n-1, rising with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def narrow(values: np.ndarray) -> bytes:
    """Counts as bytes: empty where all are 1, else in the smallest unsigned type that holds them."""
    most = int(values.max())
    return b"" if most == 1 else values.astype(np.min_scalar_type(most)).tobytes()


def widen(raw: bytes, n: int) -> np.ndarray:
    """The counts that narrow() wrote for n keys."""
    return np.frombuffer(raw, f"u{len(raw) // n}").astype(np.int64) if raw else np.ones(n, np.int64)


def add_up(sent: pa.Table) -> pa.Table:
    """Totals of one bucket's keys, told to each block for its keys that are counted more than once."""
    return _add_up(sent, from_low_bits)


def _add_up(sent: pa.Table, unpack: Callable[[bytes], np.ndarray]) -> pa.Table:
    parts = [unpack(raw) for raw in sent["keys"].to_pylist()]
    sizes = [len(part) for part in parts]
    keys = np.concatenate(parts)
    counts = np.concatenate([widen(c, n) for c, n in zip(sent["counts"].to_pylist(), sizes, strict=True)])
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    head = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    total = np.add.reduceat(counts[order], head)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(total, np.diff(np.append(head, len(keys))))
    places, answers, at = [], [], 0
    for n in sizes:
        mine = totals[at : at + n]
        many = np.flatnonzero(mine > 1)
        places.append(np.packbits(mine > 1).tobytes())
        answers.append(narrow(mine[many]) if len(many) else b"")
        at += n
    return pa.table(
        {
            "block": sent["block"],
            "bucket": sent["bucket"],
            "places": pa.array(places, pa.binary()),
            "totals": pa.array(answers, pa.binary()),
        }
    )


def totals_of(keys: np.ndarray, answers: pa.Table, n: int) -> np.ndarray:
    """Corpus total of each of a block's sorted distinct keys; 1 where it occurs once."""
    out = np.ones(len(keys), np.int64)
    edges = np.searchsorted(bucket_of(keys, n), np.arange(n + 1))
    for bucket, places, totals in zip(*(answers[c].to_pylist() for c in ("bucket", "places", "totals")), strict=True):
        a, b = edges[bucket], edges[bucket + 1]
        many = np.unpackbits(np.frombuffer(places, np.uint8), count=b - a).astype(bool)
        out[a:b][many] = widen(totals, int(many.sum())) if many.any() else 1
    return out


def corpus_totals(
    blocks: DataFrame, n: int, block_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], short: bool = False
) -> DataFrame:
    """Answers for every block: which of its keys occur more than once in the corpus, and how often.

    block_keys gets a block's table (block, id, text) and returns its sorted
    distinct 64-bit keys with their counts in the block. With short, only the
    top 48 bits of a key may be set, and keys take a third less room on their way.
    """
    pack, unpack = (steps, from_steps) if short else (low_bits, from_low_bits)

    def send(table: pa.Table) -> pa.Table:
        keys, counts = block_keys(table)
        return send_keys(table["block"][0].as_py(), keys, counts, n, pack)

    sent = blocks.groupBy("block").applyInArrow(send, SENT)
    return sent.groupBy("bucket").applyInArrow(lambda rows: _add_up(rows, unpack), ANSWERED)


def batched(work: Callable[[pa.Table], pa.Table], text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that applies work to runs of rows with a few MB of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(pa.Table.from_batches([batch]), text):
                yield from work(rows).to_batches()

    return run
