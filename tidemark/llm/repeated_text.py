"""Remove byte strings that occur more than once anywhere in a corpus.

Every window of ``length`` bytes has an anchor: the 32-byte string inside it
with the smallest hash. Equal windows have equal anchors, so windows are
compared only within an anchor's bucket, and windows that hold a 32-byte
string seen once in the corpus are left out before. Each bucket sorts the suffixes of
its different strings, builds their Burrows-Wheeler transform and expands
intervals up to ``length`` bytes (see bwt.py) to find what repeats.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks as B
from tidemark.llm.bwt import repeated_starts
from tidemark.llm.text import mix64, multipliers, row_chunks, text_bytes
from tidemark.sources.tables import cut_lineage

LENGTH = 200
GRAM = 32
#: An anchor with more holders than this deals its windows out one by one, so that no bucket grows with it.
CROWD = 50_000

_PLACE = np.uint64(24)
_SAMPLE = np.uint64((1 << 64) // 32)
_CHUNK = 1 << 18

_SEGMENTS = "bucket int, block int, sizes binary, counts binary, text binary"
_REPLY = "block int, bucket int, places binary, totals binary, repeats binary"
_CLEAN = (
    "n_bytes long, n_removed long, n_spans long, text string, kept_sha256 string, "
    "removed array<struct<start:long,end:long>>"
)


@dataclass
class Windows:
    """A chunk's sampled strings, and its windows in runs that share an anchor."""

    data: np.ndarray
    at: np.ndarray
    sampled: np.ndarray  # where sampled strings begin, and their hashes
    sampled_gram: np.ndarray
    start: np.ndarray  # windows that lie inside a row
    size: np.ndarray  # windows of each run, the hash of its anchor and whether that is outside the sample
    anchor_gram: np.ndarray
    outside: np.ndarray

    @property
    def grams(self) -> np.ndarray:
        """Hashes to count: the sample, and anchors outside it."""
        return np.concatenate((self.sampled_gram, self.anchor_gram[self.outside]))


def _windows(rows: pa.Table, length: int) -> Windows:
    data, at = text_bytes(rows["text"])
    n = len(data)
    gram = multipliers(256, 21)[data]
    by = multipliers(5, 22)
    for k in range(5):
        step = 1 << k
        if n > step:
            gram[:-step] = gram[:-step] * by[k] + gram[step:]
    gram = mix64(gram)
    edge = np.repeat(at[1:], np.diff(at))
    place = np.arange(n)
    whole = place + GRAM <= edge
    sampled = np.flatnonzero(whole & (gram < _SAMPLE))
    start = np.flatnonzero(place + length <= edge)
    if not len(start):
        return Windows(data, at, sampled, mix64(gram[sampled]), start, start, gram[start], start > 0)
    least = np.empty(n, np.int64)
    span, piece = length - GRAM + 1, 1 << 23
    for a in range(0, n, piece):  # positions take 24 bits, whatever the length of a text
        b = min(n, a + piece + length)
        value = (gram[a:b] >> _PLACE << _PLACE) | np.arange(b - a, dtype=np.uint64)
        step = 1
        while 2 * step <= span:
            value[:-step] = np.minimum(value[:-step], value[step:])
            step *= 2
        if span > step and len(value) > span - step:
            value[: -(span - step)] = np.minimum(value[: -(span - step)], value[span - step :])
        keep = min(piece, n - a)
        least[a : a + keep] = (value[:keep] & np.uint64((1 << 24) - 1)).astype(np.int64) + a
    anchor = least[start]
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    size = np.diff(np.append(first, len(start)))
    start = start.astype(np.int32 if n < 1 << 31 else np.int64)
    held = gram[anchor[first]]
    # The sample and the anchors have small hashes; scrambled again, they spread over all buckets.
    return Windows(data, at, sampled, mix64(gram[sampled]), start, size, mix64(held), held >= _SAMPLE)


def _counted(windows: list[Windows]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.grams for w in windows)]), return_counts=True)


def _block_grams(length: int):
    def run(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _counted([_windows(rows, length) for rows in row_chunks(table, "text", _CHUNK)])

    return run


def _segments(docs: pa.Table, answers: pa.Table, n: int, length: int, crowd: int):
    """Runs of windows that may repeat.

    Returns the different byte strings of a block in order of bucket and
    content, with their buckets and counts, and for each chunk of rows its
    bytes, row offsets, where its runs start, their windows and which string
    each is. The strings do not depend on the order in which the rows arrive.
    """
    chunks = [_windows(rows, length) for rows in row_chunks(docs, "text", _CHUNK)]
    keys, _ = _counted(chunks)
    totals = B.totals_of(keys, answers, n)
    number: dict[bytes, int] = {}
    buckets, counts, places = [], [], []
    for w in chunks:
        once = np.zeros(len(w.data) + 1, np.int64)
        alone = w.sampled[totals[np.searchsorted(keys, w.sampled_gram)] == 1]
        np.add.at(once, np.maximum(alone - (length - GRAM), 0), 1)
        np.add.at(once, alone + 1, -1)
        held = np.repeat(totals[np.searchsorted(keys, w.anchor_gram)], w.size)
        run = np.repeat(np.arange(len(w.size)), w.size)
        maybe = (np.cumsum(once)[w.start] == 0) & (held > 1)
        start, run, held = w.start[maybe], run[maybe], held[maybe]
        fresh = np.ones(len(start), bool)
        fresh[1:] = (run[1:] != run[:-1]) | (start[1:] != start[:-1] + 1) | (held[1:] > crowd)
        first = np.flatnonzero(fresh)
        size = np.diff(np.append(first, len(start)))
        begin, owner = start[first], B.bucket_of(w.anchor_gram[run[first]], n)
        raw, which = w.data.tobytes(), np.empty(len(first), np.int64)
        for i, (s, z, bucket, many) in enumerate(
            zip(begin.tolist(), size.tolist(), owner.tolist(), held[first].tolist(), strict=True)
        ):
            piece = raw[s : s + z + length - 1]
            at = number.setdefault(piece, len(number))
            if at == len(buckets):
                alone = hashlib.blake2b(piece, digest_size=8).digest() if many > crowd else b""
                buckets.append(int.from_bytes(alone, "little") % n if alone else bucket)
                counts.append(0)
            counts[at] += 1
            which[i] = at
        places.append((w.data, w.at, begin, size, which))
    strings = list(number)
    order = np.array(sorted(range(len(strings)), key=lambda i: (buckets[i], strings[i])), np.int64)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return (
        [strings[i] for i in order],
        np.array(buckets, np.int64)[order],
        np.array(counts, np.int64)[order],
        [(*place, rank[which]) for *place, which in places],
    )


def _spans_of(buckets: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, first, end) of each run of equal buckets."""
    cut = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(buckets) else [0]
    return [(int(buckets[a]), int(a), int(b)) for a, b in zip(cut[:-1], cut[1:], strict=True)]


def _send_segments(n: int, length: int, crowd: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        strings, buckets, counts, _ = _segments(docs, answers, n, length, crowd)
        out = {c: [] for c in ("bucket", "block", "sizes", "counts", "text")}
        for bucket, a, b in _spans_of(buckets):
            out["bucket"].append(bucket)
            out["block"].append(docs["block"][0].as_py())
            out["sizes"].append(np.array([len(s) for s in strings[a:b]], np.int32).tobytes())
            out["counts"].append(counts[a:b].astype(np.int32).tobytes())
            out["text"].append(b"".join(strings[a:b]))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.table({c: pa.array(v, t) for (c, v), t in zip(out.items(), kinds, strict=True)})

    return run


def _judge(length: int):
    """Tell every block which windows of its strings repeat; one bit for each window."""

    def run(sent: pa.Table) -> pa.Table:
        number: dict[bytes, int] = {}
        weights, members = [], []
        for sizes, counts, text in zip(*(sent[c].to_pylist() for c in ("sizes", "counts", "text")), strict=True):
            at, mine = 0, []
            for size, count in zip(
                np.frombuffer(sizes, np.int32).tolist(), np.frombuffer(counts, np.int32).tolist(), strict=True
            ):
                i = number.setdefault(text[at : at + size], len(number))
                if i == len(weights):
                    weights.append(0)
                weights[i] += count
                mine.append(i)
                at += size
            members.append(mine)
        often = repeated_starts(list(number), np.array(weights), length)
        nothing = pa.array([None] * sent.num_rows, pa.binary())
        said = [np.packbits(np.concatenate([often[i] for i in mine])).tobytes() for mine in members]
        return pa.table(
            {
                "block": sent["block"],
                "bucket": sent["bucket"],
                "places": nothing,
                "totals": nothing,
                "repeats": pa.array(said, pa.binary()),
            }
        )

    return run


def _removed(data: np.ndarray, at: np.ndarray, hit: np.ndarray, length: int):
    """(whether each byte goes, starts and ends of the removed runs, split between rows)."""
    turn = np.zeros(len(data) + 1, np.int64)
    np.add.at(turn, hit, 1)
    np.add.at(turn, hit + length, -1)
    gone = np.cumsum(turn[:-1]) > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    joint = edge[1:-1] & gone[1:] & gone[:-1]
    step = np.diff(gone.astype(np.int8), prepend=0, append=0)
    step[1:-1][joint] = 2
    return gone, np.flatnonzero(step > 0), np.flatnonzero((step < 0) | (step == 2))


def _clean(n: int, length: int, crowd: int, carry: list[str]):
    """Cut the repeated bytes out of every document of a block."""

    def run(docs: pa.Table, reply: pa.Table) -> pa.Table:
        judged = pc.is_valid(reply["repeats"])
        strings, buckets, _, places = _segments(docs, reply.filter(pc.invert(judged)), n, length, crowd)
        windows = np.array([len(s) - length + 1 for s in strings], np.int64)
        begin = np.cumsum(windows) - windows
        bits = dict(zip(*(reply.filter(judged)[c].to_pylist() for c in ("bucket", "repeats")), strict=True))
        often = [
            np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=int(windows[a:b].sum())).astype(bool)
            for bucket, a, b in _spans_of(buckets)
        ]
        often = np.concatenate([np.zeros(0, bool), *often])
        out = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "text", "kept_sha256", "removed")}
        for data, at, start, size, which in places:
            each = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            hit = (each + np.repeat(start, size))[often[each + np.repeat(begin[which], size)]]
            gone, opens, closes = _removed(data, at, hit, length)
            cut = np.searchsorted(opens, at)
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                kept = data[a:b][~gone[a:b]].tobytes()
                x, y = (cut[i], cut[i + 1]) if b > a else (0, 0)
                out["n_bytes"].append(b - a)
                out["n_removed"].append(b - a - len(kept))
                out["n_spans"].append(int(y - x))
                out["text"].append(kept.decode("utf-8", "ignore"))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                out["removed"].append([{"start": s - a, "end": e - a} for s, e in zip(opens[x:y].tolist(), closes[x:y].tolist(), strict=True)])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), span)
        cleaned = pa.table({c: pa.array(v, t) for (c, v), t in zip(out.items(), kinds, strict=True)})
        for c in reversed(["id", *carry]):
            cleaned = cleaned.add_column(0, c, docs[c])
        return cleaned

    return run


def remove_repeated_text(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    crowd: int = CROWD,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Cut every byte that lies in a length-byte string occurring more than once in the corpus.

    Occurrences count in all documents and inside one document, overlapping
    ones too, and are judged on the texts as given; both copies go. Matches
    never cross documents. Returns a row for each input row: its id as doc_id,
    the columns named in carry, n_bytes, n_removed, n_spans (maximal removed
    runs), text (what remains, without characters that were cut in two),
    kept_sha256 (of all remaining bytes) and removed (the runs as byte offsets). A null text counts as empty. Null or repeated ids are allowed. An
    empty table gives an empty result. Other columns are ignored.
    """
    named = {f"carry_{i}": c for i, c in enumerate(carry)}
    plain = docs.select(
        F.col(doc_id).cast("long").alias("id"),
        F.col(text).cast("string").alias("text"),
        *(F.col(c).alias(name) for name, c in named.items()),
    )
    n = B.block_count(plain, "text")
    parts = B.in_blocks(plain, "id", "text", n)
    answers = cut_lineage(B.corpus_totals(parts, n, _block_grams(length)))
    sent = parts.groupBy("block").cogroup(answers.groupBy("block"))
    judged = sent.applyInArrow(_send_segments(n, length, crowd), _SEGMENTS).groupBy("bucket").applyInArrow(_judge(length), _REPLY)
    reply = judged.unionByName(answers.withColumn("repeats", F.lit(None).cast("binary")))
    whole = B.in_blocks(plain, "id", "text", n, *named)
    schema = ", ".join(["id long", *(f"{c} {plain.schema[c].dataType.simpleString()}" for c in named), _CLEAN])
    cleaned = whole.groupBy("block").cogroup(reply.groupBy("block")).applyInArrow(_clean(n, length, crowd, [*named]), schema)
    return cleaned.withColumnsRenamed({"id": "doc_id", **named})
