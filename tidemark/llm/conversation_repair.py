"""Repair the turn structure of conversations at the lowest cost.

A repaired conversation is empty, or it has an optional system turn and then user and
assistant turns by turns. Each turn is kept, given another role or deleted, and turns
may be inserted. A turn matters to the search only by its role and fault, so a
conversation becomes runs of equal symbols. The cost of a run of n turns is the n-th
min-plus power of one small matrix, put together from cached powers of two. The runs
are gone through from the last to the first; the edits then follow from the first on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What the repaired part ends with: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: The turn that can be inserted, or that another can be turned into, after each of these.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INSERT_COST, ROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: Cost of completing a conversation that ends with each of these.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
OTHER = 4
#: The longest run that is unrolled at once.
RUN = 4096
NEVER = 1 << 60

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def _edits(symbol: tuple[int, int], state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn after a state: (initial of the edit, cost, state after it)."""
    role, fault = symbol
    yield "D", DELETE_COST, state
    if fault <= TRUNCATED:
        more = TRUNCATED_COST * (fault == TRUNCATED)
        if role in FOLLOWS[state]:
            yield "K", more, role
        yield "R", ROLE_COST + more, NEXT[state]


def _times(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product."""
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in range(len(b[0]))) for row in a)


@cache
def _power(symbol: tuple[int, int], exponent: int) -> Matrix:
    """Lowest cost from state to state over 2 ** exponent turns of a kind, with inserted turns before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _times(half, half)
    turn = [[NEVER] * len(STATES) for _ in STATES]
    insert = [[0 if i == j else NEVER for j in STATES] for i in STATES]
    for i in STATES:
        for _, cost, j in _edits(symbol, i):
            turn[i][j] = min(turn[i][j], cost)
        j = NEXT[i]
        insert[i][j] = INSERT_COST
        insert[i][NEXT[j]] = min(insert[i][NEXT[j]], 2 * INSERT_COST)
    return _times(tuple(map(tuple, insert)), tuple(map(tuple, turn)))


@lru_cache(1 << 16)
def _before(symbol: tuple[int, int], n: int, after: Vector) -> tuple[int, Vector]:
    """Cost of the rest from each state before n turns of a kind, given that after them: (lowest, cost above it)."""
    column: Matrix = tuple((cost,) for cost in after)
    for exponent in range(n.bit_length()):
        if n >> exponent & 1:
            column = _times(_power(symbol, exponent), column)
    low = min(column)[0]
    return low, tuple(cost - low for (cost,) in column)


@lru_cache(1 << 16)
def _choose(symbol: tuple[int, int], state: int, after: Vector) -> tuple[str, int]:
    """The least initials, among the cheapest, of the edits up to and with a turn, and the state after it."""
    low, before = _before(symbol, 1, after)
    edits = [(initial, to) for initial, cost, to in _edits(symbol, state) if cost + after[to] == low + before[state]]
    if INSERT_COST + before[NEXT[state]] == before[state]:
        edits.append(("I", NOTHING))
    initial, to = min(edits)
    if initial == "I":
        rest, to = _choose(symbol, NEXT[state], after)
        return initial + rest, to
    return initial, to


@lru_cache(1 << 16)
def cheapest_edits(roles: bytes, faults: bytes) -> tuple[int, str]:
    """(cost, initials of the edits in order) for a conversation's turns; ties go to the least initials."""
    runs = []
    for symbol, turns in groupby(zip(roles, faults, strict=True)):
        n = sum(1 for _ in turns)
        runs += [(symbol, RUN)] * (n // RUN) + [(symbol, n % RUN)] * (n % RUN > 0)
    total, after, rest = 0, AT_END, []
    for symbol, n in reversed(runs):
        rest.append(after)
        low, after = _before(symbol, n, after)
        total += low
    total += after[NOTHING]
    state, audit = NOTHING, []
    for (symbol, n), after in zip(runs, reversed(rest), strict=True):
        inside = [after]
        for _ in range(n - 1):
            inside.append(_before(symbol, 1, inside[-1])[1])
        for after_turn in reversed(inside):
            initials, state = _choose(symbol, state, after_turn)
            audit.append(initials)
    return total, "".join(audit) + "I" * (AT_END[state] // INSERT_COST)


_LEGAL = np.zeros((OTHER + 1, OTHER + 1), bool)
_LEGAL[SYSTEM, USER] = _LEGAL[USER, ASSISTANT] = _LEGAL[ASSISTANT, USER] = True


class _Seen:
    """What is kept of a conversation while its turns pass by: two bytes a turn."""

    def __init__(self):
        self.roles, self.faults, self.first, self.last, self.different = bytearray(), bytearray(), None, None, 0

    def add(self, turns: pa.Array, roles: np.ndarray, faults: np.ndarray) -> None:
        self.roles += roles.tobytes()
        self.faults += faults.tobytes()
        numbers = [n for n in turns.to_pylist() if n is not None]
        for n in numbers:
            self.different += n != self.last
            self.last = n
        self.first = self.first if self.first is not None or not numbers else numbers[0]

    def report(self) -> tuple[int, ...]:
        roles, faults = np.frombuffer(self.roles, np.uint8), bytes(self.faults)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        illegal = int(np.count_nonzero(~_LEGAL[roles[:-1], roles[1:]]))
        counts = [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
        if len(roles) > RUN:
            cheapest_edits.cache_clear()
        return gaps, *counts, illegal, *cheapest_edits(bytes(self.roles), faults)


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_report_names = [c.split()[0] for c in _REPORT.split(", ")]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Runs of rows of one conversation, from batches in the order of conversations."""
    for batch in batches:
        ids = batch["conv_id"].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1, append=ids[-1:] - 1)) if len(ids) else []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield int(ids[a]), batch.slice(a, b - a)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, now, seen = [], None, None

    def table() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=_report_names)

    for conversation, piece in _pieces(batches):
        if conversation != now:
            if seen:
                rows.append((now, *seen.report()))
            if len(rows) >= 10_000:
                yield table()
                rows.clear()
            now, seen = conversation, _Seen()
        seen.add(piece["turn"], *(piece[c].to_numpy().astype(np.uint8) for c in ("kind", "fault")))
    if seen:
        rows.append((now, *seen.report()))
        yield table()


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns with the kind of their role and their first fault; nulls in role and text read as one space."""
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(last == "", BLANK).when(again, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    plain = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    return plain.withColumns({"kind": kind.cast("int"), "fault": fault.cast("int")})


def _by_conversation(rows: DataFrame, *order: Column | str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order, F.col("turn").asc_nulls_first(), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend its structure.

    turns has conv_id, turn, role and text. Returns conv_id; gaps (numbers missing
    between the first and last turn); blank, duplicate and truncated turns (by their
    first fault); illegal (neighbours whose roles may not follow each other); cost; and
    audit, the initials of the edits in order: Keep, Rerole, Delete, Insert. Blank and
    duplicate turns must go. apply_repairs carries the edits out.

    Turns go by number, missing numbers first, then role and text. A null role or text
    reads as one space; only the first letter of a role counts. Turns without a conv_id
    belong to no conversation and are left out. An empty table gives an empty result,
    and other columns are ignored.

    Turns pass through a task in order and are never held: it keeps two bytes for each
    turn of the conversation at hand, and the audit has a letter for each.
    """
    ordered = _by_conversation(marked_turns(turns)).select("conv_id", "turn", "kind", "fault")
    return ordered.mapInArrow(_reports, _REPORT)


class _Mended:
    """Carries out the edits of a conversation on its turns as they pass by."""

    def __init__(self, audit: str):
        self.edits, self.state = iter(audit), NOTHING

    def _made(self) -> str:
        self.state = NEXT[self.state]
        return ROLE_NAMES[self.state]

    def turn(self, role: str, text: str, kind: int) -> Iterator[tuple[str, str]]:
        """The repaired turns up to and with this one."""
        for edit in self.edits:
            if edit == "I":
                yield self._made(), ""
                continue
            if edit == "K":
                self.state = kind
                yield role, text
            elif edit == "R":
                yield self._made(), text
            return

    def rest(self) -> Iterator[tuple[str, str]]:
        """Turns inserted at the end."""
        for _ in self.edits:
            yield self._made(), ""


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[str, str]]]]:
    """(conversation, its next repaired turns); each conversation begins with its audit."""
    now, mended = None, None
    for conversation, piece in _pieces(batches):
        for role, text, kind in zip(*(piece[c].to_pylist() for c in ("role", "text", "kind")), strict=True):
            if conversation != now:
                if mended:
                    yield now, mended.rest()
                now, mended = conversation, _Mended(text)
                yield now, iter(())
            else:
                yield now, mended.turn(role, text, kind)
    if mended:
        yield now, mended.rest()


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size, now, position = [], 0, None, 0

    def table() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["conv_id", "position", "role", "text"])

    for conversation, said in _mend(batches):
        position = position if conversation == now else 0
        now = conversation
        for role, text in said:
            rows.append((now, position, role, text))
            position, size = position + 1, size + len(text)
        if len(rows) >= 10_000 or size > 1 << 24:
            yield table()
            rows, size = [], 0
    if rows:
        yield table()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, digests, now, digest, parted = [], [], None, None, b""
    for conversation, said in _mend(batches):
        if conversation != now:
            if digest:
                ids.append(now)
                digests.append(digest.hexdigest())
            now, digest, parted = conversation, hashlib.sha256(), b""
        for role, text in said:
            digest.update(b"%s%s:%s" % (parted, role.encode(), text.encode()))
            parted = b"\n"
        if len(ids) >= 10_000:
            yield pa.record_batch({"conv_id": ids, "repaired_sha256": digests})
            ids, digests = [], []
    if digest:
        yield pa.record_batch({"conv_id": [*ids, now], "repaired_sha256": [*digests, digest.hexdigest()]})


def apply_repairs(turns: DataFrame, repairs: DataFrame, digests: bool = False) -> DataFrame:
    """Carry out the edits that repair_conversations found for the same turns.

    Returns conv_id, position from 0, role and text of the repaired turns. With digests,
    returns conv_id and repaired_sha256 instead: a digest of each repaired conversation
    as lines of role:text, also of those that end up empty.
    """
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    heads = audits.withColumns({"kind": F.lit(-1), "fault": F.lit(-1)})
    plain = marked_turns(turns).withColumn("fault", F.lit(0))
    rows = _by_conversation(heads.unionByName(plain), "fault").select("conv_id", "role", "text", "kind")
    if digests:
        return rows.mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    return rows.mapInArrow(_turns, "conv_id long, position long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """repair_conversations with repaired_sha256, for every conv_id in conversations, also without any turn."""
    repairs = repair_conversations(turns)
    named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    both = named.join(repairs, "conv_id", "left").join(apply_repairs(turns, repairs, digests=True), "conv_id", "left")
    return both.na.fill(0).na.fill("", ["audit"]).na.fill(hashlib.sha256().hexdigest(), ["repaired_sha256"])
