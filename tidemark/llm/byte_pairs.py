"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding merges the best ranked neighbours of a word again and again.
Its result has a useful property: each prefix of a word has one encoding, and
the encoding of a longer prefix only adds a last token to that of a shorter one.
So it is enough to find the last token of every prefix. An automaton over the
vocabulary lists the tokens that a prefix ends with. The right one is the token
that stays apart from the last token before it: no merge across their border
comes before the merges inside them. The tokens of a word are then read backwards.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import row_chunks
from tidemark.llm.words import WordMemory, kept_in_worker, white_words

#: Words that a worker remembers; each takes about 300 bytes.
WORDS = 400_000
#: Pairs of tokens that a worker remembers.
PAIRS = 2_000_000
NEVER = 1 << 40

_common_word = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)").fullmatch


class Pieces:
    """Cuts words into the pieces that a tokenizer file encodes apart, and encodes these by its library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        self.normalize, self.split = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        self.tokenize = whole.model.tokenize
        self.special = {t.content: i for i, t in whole.get_added_tokens_decoder().items()}
        self.find_special = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.latin = {c: "".join(p for p, _ in self.split(chr(c).lower())) for c in range(256) if chr(c).isalpha()}

    def pieces(self, word: str) -> list[str | int]:
        """Parts of a word that are encoded apart, in the characters that stand for bytes; special tokens as their id."""
        if common := _common_word(word):
            letters, marks = common.groups()
            return [letters.translate(self.latin), marks] if marks else [letters.translate(self.latin)]
        parts: list[str | int] = []
        at = 0
        for found in self.find_special.finditer(word):
            parts += [*self._plain(word[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return parts + self._plain(word[at:])

    def _plain(self, text: str) -> list[str]:
        return [piece for piece, _ in self.split(self.normalize(text))]

    def encode(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        return [token.id for token in self.tokenize(piece)]


class BytePairs(Pieces):
    """Encoder and decoder for a tokenizer file with a byte-pair model that marks the ends of words."""

    def __init__(self, path: str):
        import ahocorasick

        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        mark = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not mark:
            raise ValueError(f"{path} has no byte-pair model with a mark for the ends of words")
        vocabulary = model["vocab"]
        self.names = {i: t for t, i in (vocabulary | self.special).items()}
        self.width = max(self.names) + 1
        self.parts, self.ranks = {}, {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            a, b, both = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.parts[both] = a, b, rank
            self.ranks[a * self.width + b] = rank
        self.right, self.left = {}, {}
        self.apart: dict[int, bool] = {}
        self.ends = {t: chr(0x4000 + ord(t)) for t in vocabulary if len(t) == 1}
        self.automaton, self.sizes, reachable = ahocorasick.Automaton(), {}, {}
        for name, i in sorted(vocabulary.items(), key=lambda t: self.parts.get(t[1], (0, 0, -1))[2]):
            a, b, rank = self.parts.get(i, (None, None, -1))
            self.right[i] = [(i, NEVER)] + [(t, min(end, rank)) for t, end in self.right.get(a if a is None else b, [])]
            self.left[i] = [(i, NEVER)] + [(t, min(end, rank)) for t, end in self.left.get(a, [])]
            reachable[i] = a is None or reachable[a] and reachable[b] and self.stay_apart(a, b, a * self.width + b)
            if reachable[i]:
                units = name.removesuffix(mark)
                units = units[:-1] + self.ends[units[-1]] if len(units) < len(name) else name
                self.sizes[i] = len(units)
                self.automaton.add_word(units, (i, len(units)))
        self.automaton.make_automaton()

    def stay_apart(self, a: int, b: int, but: int = -1) -> bool:
        """Whether no merge (other than but) joins what stands on both sides of the border of tokens a and b.

        At the border stand ever larger pieces, each until a merge takes it up
        into the next. Of two equal merges the left one comes first.
        """
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                pair = x * self.width + y
                rank = self.ranks.get(pair, NEVER)
                if rank < x_ends and rank <= y_ends and pair != but:
                    return False
        return True

    def encode(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        apart, width = self.apart, self.width
        if len(apart) > PAIRS:
            apart.clear()
        last = [-1] * len(piece)
        for end, (token, size) in self.automaton.iter(piece[:-1] + self.ends[piece[-1]]):
            if last[end] < 0:
                if end >= size:
                    before = last[end - size]
                    pair = before * width + token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stay_apart(before, token)
                    if not fits:
                        continue
                last[end] = token
        ids, end = [], len(piece)
        while end:
            token = last[end - 1]
            ids.append(token)
            end -= self.sizes[token]
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """Text of token ids, as the model spells them; ids that it doesn't know are left out."""
        return " ".join([self.names[i] for i in ids if i in self.names])


class Encoder:
    """Texts to ids in any form that can be joined, with a memory for words and for their pieces."""

    def __init__(self, model: Pieces, form: Callable[[list[int]], Any], join: Callable[[list], Any], most: int = WORDS):
        self.model, self.form, self.join = model, form, join
        self.pieces = WordMemory(lambda piece: form(model.encode(piece)), most // 2)
        self.words = WordMemory(self._word, most)

    def _word(self, word: str) -> Any:
        pieces = self.model.pieces(word)
        coded = [self.form([p]) if isinstance(p, int) else self.pieces[p] for p in pieces]
        return coded[0] if len(coded) == 1 else self.join(coded)

    def text(self, text: str | None) -> Any:
        return self.join(list(map(self.words.__getitem__, white_words(text or ""))))


KINDS = {
    "n_tokens": ("long", pa.int64()),
    "ids": ("array<int>", pa.list_(pa.int32())),
    "decoded": ("string", pa.string()),
    "ids_sha256": ("string", pa.string()),
    "decoded_sha256": ("string", pa.string()),
}


def _joined(parts: list[tuple[bytes, bytes, bytes]]) -> tuple[bytes, bytes, bytes]:
    return b"".join([p[0] for p in parts]), b"".join([p[1] for p in parts]), b"".join([p[2] for p in parts])


def _results(path: str) -> Callable[[str | None, list[str]], Iterator[Any]]:
    """A function that gives the wanted results of a text."""
    model = BytePairs(path)

    def spell(ids: list[int]) -> tuple[bytes, bytes, bytes]:
        """The ids as numbers, as words and as text, the latter two with a space behind."""
        return array("i", ids).tobytes(), b"%s " % " ".join(map(str, ids)).encode(), b"%s " % model.decode(ids).encode()

    encoder = Encoder(model, spell, _joined)

    def of(text: str | None, wanted: list[str]) -> Iterator[Any]:
        ids, numbers, decoded = encoder.text(text)
        for name in wanted:
            if name == "n_tokens":
                yield len(ids) // 4
            elif name == "ids":
                yield np.frombuffer(ids, np.int32)
            elif name == "decoded":
                yield decoded[:-1].decode()
            else:
                yield hashlib.sha256((numbers if name == "ids_sha256" else decoded)[:-1]).hexdigest()

    return of


def encode_texts(
    docs: DataFrame, tokenizer: str, results: tuple[str, ...] = ("ids",), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of whole texts, exactly as the tokenizer's own merges give them.

    tokenizer is the path of a tokenizer file, readable on every executor. Returns doc_id,
    n_tokens and the results asked for: ids; decoded (the text that the ids spell);
    ids_sha256 (of the ids as decimal numbers with a space between) and decoded_sha256,
    which tell whether two corpora are encoded alike without moving the ids.

    Special tokens that are spelled out in a text get their own ids. A null text is
    empty and has no ids. Rows with null or repeated doc_ids are encoded like others,
    an empty table gives an empty result, and other columns are ignored.
    """
    if unknown := set(results) - KINDS.keys():
        raise ValueError(f"unknown results: {sorted(unknown)}")
    wanted = ["n_tokens", *results]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = kept_in_worker(("encoded texts", tokenizer), lambda: _results(tokenizer))
        for batch in batches:
            for rows in row_chunks(pa.Table.from_batches([batch]), "text"):
                made = zip(*(of(text, wanted) for text in rows["text"].to_pylist()), strict=True)
                columns = {name: pa.array(values, KINDS[name][1]) for name, values in zip(wanted, made, strict=True)}
                yield from pa.table({"doc_id": rows["doc_id"], **columns}).to_batches()

    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kinds = [f"doc_id {plain.schema['doc_id'].dataType.simpleString()}"]
    return plain.mapInArrow(run, ", ".join([*kinds, *(f"{n} {KINDS[n][0]}" for n in wanted)]))


def decode_ids(tokens: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """tokens with the text that each row's ids spell, in a further column.

    Null ids have no text, no ids are an empty text, and ids that the tokenizer doesn't know are left out.
    """

    @F.pandas_udf("string")
    def spell(column):
        decode = kept_in_worker(("decoder", tokenizer), lambda: BytePairs(tokenizer)).decode
        return column.map(lambda row: None if row is None else decode(row))

    return tokens.withColumn(text, spell(ids))
