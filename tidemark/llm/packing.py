"""Pack tokenized documents into sequences of equal length and equal attention cost.

A batch of documents is tokenized, cut at the sequence length, and dealt out:
the longest piece first, each to the sequence with the lowest cost so far that
still has room for it. The cost of a piece is its tokens plus their attention,
which grows with the square. A piece that fits nowhere is cut to fill the
emptiest sequence, so a batch leaves less than one sequence of padding.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import WORDS, Encoder, Pieces
from tidemark.llm.words import kept_in_worker

SEQUENCE = 2048
END_ID = 1
#: Tokens dealt out together; bounds memory and the padding share.
BATCH_TOKENS = 1 << 20
#: Attention costs n * n / (6 * width) as much as the n tokens themselves in a layer of this width.
MODEL_WIDTH = 4096

_end = array("I", [END_ID]).tobytes()

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)

def _encoder(path: str, words: int) -> Encoder:
    return Encoder(Pieces(path), lambda ids: array("I", ids).tobytes(), b"".join, words)


def deal(sizes: list[int], room: int = SEQUENCE, width: int = MODEL_WIDTH) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of the given sizes out to sequences.

    Returns (document, start, length, sequence, offset) for each piece. Sizes
    are at least 1. Ties go to the earlier document and the lower sequence.
    """
    bins = -(-sum(sizes) // room)
    cost, left = np.zeros(bins), np.full(bins, room)
    waiting = [(-min(room, size - at), doc, at) for doc, size in enumerate(sizes) for at in range(0, size, room)]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        size, doc, start = heapq.heappop(waiting)
        size = -size
        fits = np.where(left >= size, cost, np.inf)
        to = int(fits.argmin())
        if fits[to] == np.inf:
            to = int(left.argmax())
            heapq.heappush(waiting, (int(left[to]) - size, doc, start + int(left[to])))
            size = int(left[to])
        pieces.append((doc, start, size, to, room - int(left[to])))
        left[to] -= size
        cost[to] += size + size * size / (6 * width)
    return pieces


def _pack(path: str, room: int, batch_tokens: int, with_ids: bool, words: int = WORDS):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_in_worker(("packing", path, words), lambda: _encoder(path, words)).text
        release = pa.default_memory_pool().release_unused  # else a worker keeps the room of all batches before
        release()
        names, ids, held, sequence, first = [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal names, ids, held, sequence
            pieces = deal([len(x) for x in ids], room)
            doc, start, size, to, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
            cut = [ids[d][s : s + z] for d, s, z, _, _ in pieces]
            out = pa.record_batch(
                {
                    "doc_id": pa.array([names[d] for d in doc], pa.int64()),
                    "start": start,
                    "length": size,
                    "ids_crc32": pa.array([zlib.crc32(c.tobytes()) for c in cut], pa.int64()),
                    "doc_tokens": np.array([len(x) for x in ids], np.int64)[doc],
                    "sequence_id": to + first + sequence,
                    "offset": offset,
                }
            )
            if with_ids:
                edges = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
                lists = pa.ListArray.from_arrays(edges, np.concatenate(cut).astype(np.int32))
                out = out.append_column("ids", lists)
            sequence += int(to.max()) + 1
            names, ids, held = [], [], 0
            return out

        for batch in batches:
            first = batch["part"][0].as_py() << 33 if batch.num_rows else 0
            for a in range(0, batch.num_rows, 256):
                rows = batch.slice(a, 256)
                for name, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
                    coded = np.frombuffer(encode(text) + _end, "<u4")
                    names.append(name)
                    ids.append(coded)
                    held += len(coded)
                    if held >= batch_tokens:
                        yield flush()
                        release()
        if ids:
            yield flush()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    room: int = SEQUENCE,
    batch_tokens: int = BATCH_TOKENS,
    with_ids: bool = True,
    words: int = WORDS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most room tokens.

    tokenizer is the path of a tokenizer file whose tokens do not span white
    space, readable on every executor. Each document is followed by the end id 1; a null or empty text is
    that id alone. Returns one row for each piece: doc_id, start (its document's
    tokens before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id, offset in the sequence and, unless with_ids is off, ids. Rows
    with null or repeated ids are packed like others. An empty table gives no
    piece. Other columns are ignored. Each partition packs its own sequences, so
    nothing is shuffled and a lost task is repeated alone. A worker remembers the
    ids of at most 2 * words words; fewer take less memory and more time, and change no result.
    """
    plain = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
        F.spark_partition_id().cast("long").alias("part"),
    )
    kinds = _PIECES + ", ids array<int>" * with_ids
    return plain.mapInArrow(_pack(tokenizer, room, batch_tokens, with_ids, words), kinds)
