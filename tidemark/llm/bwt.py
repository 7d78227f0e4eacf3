"""Repeated strings of a given length, from a sorted array of suffixes.

Suffixes are sorted by their first 8 bytes, then by twice as many, and so on up to
the wanted length: the order by the first h bytes, looked up at a place and
h bytes later, gives the order by 2h bytes. Suffixes that are still level at the
wanted length share that many bytes. Those that are told apart from all others,
or end too early, are left out of later rounds.
"""

from __future__ import annotations

import numpy as np


def _heads(ranked: np.ndarray) -> np.ndarray:
    """Whether each of some sorted values differs from the one before."""
    return np.concatenate(([True], ranked[1:] != ranked[:-1]))


def _level_suffixes(text: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Where suffixes start that share their first length bytes with another one.

    left is the distance of each position to the end of its string.
    """
    known = min(8, length)
    key = np.zeros(max(0, len(text) - known + 1), np.uint64)
    for k in range(known):
        key = (key << np.uint64(8)) | text[k : k + len(key)]
    live = np.flatnonzero(left >= known).astype(np.int32)
    key = key[live]
    rank = np.zeros(len(text), np.int32)  # of a suffix: how many come before it and those level with it
    base = np.zeros(len(live), np.int32)
    while len(live):
        by = np.argsort(key)
        live, key, base = live[by], key[by], base[by]
        place = np.arange(len(live), dtype=np.int32)
        head, group = _heads(key), _heads(base)
        first = np.maximum.accumulate(np.where(head, place, 0))
        rank[live] = base + first - np.maximum.accumulate(np.where(group, place, 0))
        live = live[~(head & np.append(head[1:], True))]
        if known == length:
            break
        more = min(known, length - known)
        known += more
        live = np.sort(live[left[live] >= known])
        base = rank[live]
        key = (base.astype(np.uint64) << np.uint64(32)) | rank[live + more].astype(np.uint64)
    return live


def repeated_starts(strings: list[bytes], weights: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string, whether each of its length-byte substrings occurs more than once.

    weights says how often each string counts, once at least; a substring's
    occurrences are the sum over all places where it starts. Strings shorter than
    length have no such substring.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(strings), np.uint8)
    left = (np.repeat(ends, sizes) - np.arange(len(text))).astype(np.int32)
    often = np.repeat(np.asarray(weights) > 1, sizes)
    often[_level_suffixes(text, left, length)] = True
    return [often[s : s + max(0, z - length + 1)] for s, z in zip(ends - sizes, sizes, strict=True)]
