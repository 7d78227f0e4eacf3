"""Score texts for toxicity by their nearest labelled examples.

Examples and texts are TF-IDF vectors over all words of the examples. A word
counts the more, the more surely its use differs between toxic and clean
examples, so that an insult outweighs the topic of a text. Common words are kept as
a matrix and the others as an inverted index; the examples lie in blocks, with
each common word's largest weight in each block. Blocks are searched in order of
the best cosine they could hold, until none can beat the neighbours found; the
neighbours are thus exact. They vote with weights that fall with distance, and
a monotone map fitted on the examples turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import batched
from tidemark.llm.text import row_chunks, split_words, text_bytes

#: Labelled documents of each class that are learned from; a class with more gives those with the smallest hashes.
EXAMPLES = 6000
NEIGHBOURS = 15
BLOCK = 64
#: Blocks searched first.
FIRST = 8
#: Share of the examples that hold a common word.
COMMON = 0.04
#: Texts that are compared together.
_TOGETHER = 256

_SCORED = "score double, predicted int, evidence array<struct<doc_id:long,cosine:double,toxic:int>>"


def word_counts(text: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word hash, count) of the different words of each row, sorted by row and hash."""
    words = split_words(text, letters=True)
    row, key = words.row, words.hashes()
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    head = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (key[1:] != key[:-1])))) if len(row) else row
    return row[head], key[head], np.diff(np.append(head, len(row)))


def places(terms: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted terms, and whether it does."""
    if not len(terms):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(terms, keys), len(terms) - 1)
    return at, terms[at] == keys


def term_counts(text: pa.ChunkedArray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place in terms, count) of the different known words of each row, sorted by row and place."""
    words = split_words(text, letters=True)
    at, known = places(terms, words.hashes())
    found = words.row[known] * max(len(terms), 1) + at[known]
    found.sort()
    head = np.flatnonzero(np.diff(found, prepend=-1))
    return *np.divmod(found[head], max(len(terms), 1)), np.diff(np.append(head, len(found)))


def telling(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """How surely the use of each word differs between the classes: 1 plus the log-likelihood ratio.

    toxic and clean are the numbers of examples that hold the word. Every word
    counts, and one that only toxic examples hold needs no clean one to stand out.
    """
    everyone, holders = all_toxic + all_clean, toxic + clean
    ratio = np.zeros(len(holders))
    for seen, among, size in (
        (toxic, holders, all_toxic),
        (clean, holders, all_clean),
        (all_toxic - toxic, everyone - holders, all_toxic),
        (all_clean - clean, everyone - holders, all_clean),
    ):
        some = seen > 0
        ratio[some] += 2 * seen[some] * np.log(seen[some] * everyone / (among[some] * size))
    return 1 + np.maximum(ratio, 0)


@dataclass
class Examples:
    """Labelled examples as unit vectors: a matrix of common words with block maxima, an inverted index of the others."""

    terms: np.ndarray  # sorted word hashes
    power: np.ndarray  # weight of a word that occurs once
    ids: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray  # labelled documents that each example stands for
    start: np.ndarray  # of each example's entries
    term: np.ndarray
    value: np.ndarray
    blank: float  # toxic share of the examples without words
    steps: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    levels: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def __post_init__(self) -> None:
        example = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.start))
        held_by = np.bincount(self.term, minlength=len(self.terms))
        often = np.flatnonzero(held_by > COMMON * len(self.ids)).astype(np.int32)
        self.column = np.full(len(self.terms), -1)
        self.column[often] = np.arange(len(often))
        column = self.column[self.term]
        common = column >= 0
        blocks = -(-len(self.ids) // BLOCK)
        self.matrix = np.zeros((blocks * BLOCK, len(often)), np.float32)
        self.matrix[example[common], column[common]] = self.value[common]
        self.best = self.matrix.reshape(blocks, BLOCK, len(often)).max(axis=1) if blocks else self.matrix
        order = np.flatnonzero(~common)
        order = order[np.argsort(self.term[order], kind="stable")]
        self.holder, self.held = example[order], self.value[order]
        self.holders = np.searchsorted(self.term[order], np.arange(len(self.terms) + 1))

    def __getstate__(self) -> dict:
        """What scoring needs; the entries by example only serve to fit the map."""
        return {k: v for k, v in self.__dict__.items() if k not in ("start", "term", "value")}

    def vectors(self, text: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(terms, unit weights) of each text."""
        row, at, count = term_counts(text, self.terms)
        value = (1 + np.log(count)) * self.power[at]
        cut = np.searchsorted(row, np.arange(len(text) + 1))
        return [(at[a:b], value[a:b] / max(np.sqrt((value[a:b] ** 2).sum()), 1e-12)) for a, b in zip(cut[:-1], cut[1:], strict=True)]

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int, but: int | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the k examples with the highest positive cosine, nearest first, and their cosines.

        The most promising blocks are searched first. They give a cosine to beat,
        and only blocks that could beat it are searched then. With but, the texts are the
        examples from that place on, and none is its own neighbour.
        """
        out = []
        for a in range(0, len(texts), _TOGETHER):
            out += self._nearest(texts[a : a + _TOGETHER], k, None if but is None else but + a)
        return out

    def _nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int, but: int | None) -> list[tuple[np.ndarray, np.ndarray]]:
        if not len(self.ids):
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(texts)
        cosine = np.zeros((len(texts), len(self.matrix)), np.float32)
        asked = np.zeros((len(texts), self.matrix.shape[1]), np.float32)
        for i, (term, value) in enumerate(texts):
            column = self.column[term]
            asked[i, column[column >= 0]] = value[column >= 0]
            size = self.holders[term + 1] - self.holders[term]
            at = np.arange(size.sum()) + np.repeat(self.holders[term] - np.cumsum(size) + size, size)
            cosine[i] = np.bincount(self.holder[at], self.held[at] * np.repeat(value, size), len(self.matrix))
        inside = cosine.reshape(len(texts), -1, BLOCK)
        bound = inside.max(axis=2) + asked @ self.best.T
        searched = np.zeros(bound.shape, bool)
        first = np.argpartition(-bound, FIRST, axis=1)[:, :FIRST] if bound.shape[1] > FIRST else np.arange(bound.shape[1])[None, :]
        np.put_along_axis(searched, np.broadcast_to(first, (len(texts), first.shape[1])), True, axis=1)
        self._add_common(inside, asked, searched)
        if but is not None:
            cosine[np.arange(len(texts)), but + np.arange(len(texts))] = 0
        reached = np.take_along_axis(inside, np.broadcast_to(first, (len(texts), first.shape[1]))[:, :, None], axis=1).reshape(len(texts), -1)
        least = np.partition(reached, -k, axis=1)[:, -k] if reached.shape[1] > k else np.zeros(len(texts))
        more = ~searched & (bound > least[:, None] - 1e-5)
        self._add_common(inside, asked, more)
        if but is not None:
            cosine[np.arange(len(texts)), but + np.arange(len(texts))] = 0
        inside[~(searched | more)] = 0
        out = []
        for row, low in zip(cosine, least, strict=True):
            hit = np.flatnonzero(row > max(low - 1e-5, 0))
            near = np.round(row[hit], 6)  # the order of additions must not order equal examples
            best = np.lexsort((hit, -near))[:k]
            best = best[near[best] > 0]
            out.append((hit[best], near[best].astype(float)))
        return out

    def _add_common(self, inside: np.ndarray, asked: np.ndarray, wanted: np.ndarray) -> None:
        """Add the common words' part of the cosine in the wanted blocks of each text."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            who = np.flatnonzero(wanted[:, block])
            inside[who, block] += asked[who] @ self.matrix[block * BLOCK : (block + 1) * BLOCK].T

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """Share of the neighbours' votes for toxic; a vote falls with distance."""
        if not len(found):
            return self.blank
        votes = self.weight[found] * cosine / (1.05 - np.minimum(cosine, 1))
        prior = 0.5 * self.weight.mean()
        return float((votes @ self.toxic[found] + prior * self.blank) / (votes.sum() + prior))

    def calibrate(self, k: int) -> None:
        """Fit the monotone map from votes to the toxic share among examples with such votes."""
        texts = [(self.term[a:b], self.value[a:b]) for a, b in zip(self.start[:-1], self.start[1:], strict=True)]
        votes = np.array([self.vote(*near) for near in self.nearest(texts, k, but=0)])
        if not len(votes):
            return
        pools: list[list[float]] = []
        for i in np.argsort(votes, kind="stable"):
            pools.append([self.weight[i] * self.toxic[i], self.weight[i], votes[i], votes[i]])
            while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1] or pools[-2][3] == pools[-1][2]):
                last = pools.pop()
                pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2], last[3]]
        self.steps = np.array([x for p in pools for x in (p[2], p[3])])
        self.levels = np.array([(p[0] + 0.01) / (p[1] + 0.02) for p in pools for _ in range(2)])


def learn_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, neighbours: int = NEIGHBOURS) -> Examples:
    """Build the index from labelled documents.

    docs has doc_id and text, labels doc_id and toxic (0 or 1; null is no
    label). At most ``examples`` documents of each class are learned from.
    Document frequencies count all of docs.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    share = {t: n for t, n in known.groupBy("toxic").count().collect()}
    some = None
    for t in sorted(share):
        part = known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
        some = part if some is None else some.unionByName(part)
    if some is None:
        none = np.zeros(0, np.int64)
        return Examples(none.view(np.uint64), np.zeros(0), none, np.zeros(0), np.zeros(0), np.zeros(1, np.int64), none, np.zeros(0), 0.0)

    def count(rows: pa.Table) -> pa.Table:
        row, key, n = word_counts(rows["text"])
        cut = np.searchsorted(row, np.arange(rows.num_rows + 1))
        each = list(zip(cut[:-1], cut[1:], strict=True))
        words = pa.array([key[a:b].tobytes() for a, b in each], pa.binary())
        counts = pa.array([n[a:b].astype(np.int32).tobytes() for a, b in each], pa.binary())
        return pa.table({"doc_id": rows["doc_id"], "toxic": rows["toxic"], "words": words, "counts": counts})

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(some), "doc_id")  # at most 2 * examples ids
    rows = chosen.mapInArrow(batched(count, "text"), "doc_id long, toxic int, words binary, counts binary").toArrow()
    ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy()
    words, cut = text_bytes(rows["words"])
    size, words = np.diff(cut) // 8, words.view(np.uint64)
    terms = np.unique(words)
    term = np.searchsorted(terms, words).astype(np.int32)
    often = 1 + np.log(text_bytes(rows["counts"])[0].view(np.int32), dtype=np.float32)
    del rows, words  # the largest tables here

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for part in row_chunks(pa.Table.from_batches([batch]), "text"):
                held[:-1] += np.bincount(term_counts(part["text"], terms)[1], minlength=len(terms))
                held[-1] += part.num_rows
        some = np.flatnonzero(held)
        yield pa.record_batch({"place": some, "held": held[some]})

    counted = docs.select("text").mapInArrow(frequency, "place long, held long").groupBy("place").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(len(terms) + 1)
    held[counted["place"].to_numpy()] = counted["held"].to_numpy()
    bad = np.repeat(toxic == 1, size)
    hits, misses = (np.bincount(term[of], minlength=len(terms)) for of in (bad, ~bad))
    power = (np.log((1 + held[-1]) / (1 + held[:-1])) + 1) * telling(hits, misses, int((toxic == 1).sum()), int((toxic != 1).sum()))

    value, heaviest, first = often, np.full(len(ids), -1), np.cumsum(size) - size
    for i in np.flatnonzero(size):
        mine = slice(first[i], first[i] + size[i])
        weighed = often[mine] * power[term[mine]]
        value[mine] = weighed / np.sqrt((weighed**2).sum())
        heaviest[i] = term[mine][np.argmax(weighed)]
    scale = np.array([share[t] / min(share[t], examples) for t in toxic.tolist()])
    empty = size == 0
    order = np.lexsort((ids, heaviest))[int(empty.sum()) :]  # like examples share blocks
    entry = [slice(first[i], first[i] + size[i]) for i in order]
    index = Examples(
        terms,
        power,
        ids[order],
        toxic[order].astype(float),
        scale[order],
        np.concatenate(([0], np.cumsum(size[order]))),
        np.concatenate([term[:0], *(term[e] for e in entry)]),
        np.concatenate([value[:0], *(value[e] for e in entry)]),
        float(((scale * toxic)[empty].sum() + 0.01) / (scale[empty].sum() + 1)),
    )
    index.calibrate(neighbours)
    return index


def score_toxicity(docs: DataFrame, index: Examples, neighbours: int = NEIGHBOURS) -> DataFrame:
    """docs with score (0 to 1), predicted (1 from a score of 0.5) and evidence.

    evidence lists the nearest examples with cosine and label, nearest first. A
    text without any word of the examples, or a null or empty one, has no neighbours and
    gets the toxic share of examples without words. Existing columns of these names are
    replaced; all others stay. An empty table gives an empty result.
    """
    kept = docs.drop("score", "predicted", "evidence")
    kinds = pa.schema([("score", pa.float64()), ("predicted", pa.int32()), ("evidence", pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))])

    # A broadcast of plain arrays is read once by a worker, which keeps one copy. An index inside the function is kept twice, as bytes too.
    shared = docs.sparkSession.sparkContext.broadcast(index.__getstate__())

    def score(rows: pa.Table) -> pa.Table:
        index = Examples.__new__(Examples)
        index.__dict__ = shared.value
        out = []
        for found, cosine in index.nearest(index.vectors(rows["text"]), neighbours):
            share = float(np.interp(index.vote(found, cosine), index.steps, index.levels)) if len(found) else index.blank
            out.append((share, [{"doc_id": int(index.ids[i]), "cosine": min(float(c), 1.0), "toxic": int(index.toxic[i])} for i, c in zip(found, cosine, strict=True)]))
        scores = [s for s, _ in out]
        added = pa.table({"score": scores, "predicted": [int(s >= 0.5) for s in scores], "evidence": [e for _, e in out]}, schema=kinds)
        for name in kinds.names:
            rows = rows.append_column(name, added[name])
        return rows

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), _SCORED])
    return kept.mapInArrow(batched(score, "text"), schema)
