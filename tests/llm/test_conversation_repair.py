"""Repairs against a search through all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tidemark.llm import conversation_repair
from tidemark.llm.conversation_repair import apply_repairs, cheapest_edits, repair_conversations, repair_report

INITIALS = " sua?"
KINDS = "conv_id long, turn int, role string, text string"


def searched(roles: bytes, faults: bytes) -> tuple[int, str]:
    """The cheapest edits by going through partial ones in the order of cost, then initials."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, at, said = heapq.heappop(waiting)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        if (at, said[-1:]) in done or not re.fullmatch("(s?(ua)*u?)?", said):
            continue
        done.add((at, said[-1:]))
        for made in "ua":
            heapq.heappush(waiting, (cost + 2, audit + "I", at, said + made))
        if at < len(roles):
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, said))
            if faults[at] < 2:
                heapq.heappush(waiting, (cost + faults[at], audit + "K", at + 1, said + INITIALS[roles[at]]))
                for made in "ua":
                    heapq.heappush(waiting, (cost + 2 + faults[at], audit + "R", at + 1, said + made))
    raise AssertionError


def test_cheapest_edits_by_search(monkeypatch):
    monkeypatch.setattr(conversation_repair, "RUN", 3)
    pick = random.Random(3)
    for _ in range(3000):
        n = pick.randrange(9)
        roles = bytes(pick.choice([1, 2, 2, 3, 3, 4]) for _ in range(n))
        faults = bytes(pick.choice([0, 0, 0, 1, 2, 3]) for _ in range(n))
        if pick.random() < 0.5:
            roles, faults = roles[:1] * n, faults[:1] * n
        assert cheapest_edits(roles, faults) == searched(roles, faults)


def test_long_runs():
    assert cheapest_edits(bytes([2]) * 100_001, bytes(100_001))[0] == 100_002
    assert cheapest_edits(bytes([3]) * 50_000, bytes([3]) * 50_000) == (150_000, "D" * 50_000)


def test_report_and_repaired_turns(spark):
    said = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi!"),
        (2, 3, "user", "One."),
        (2, 3, "user", "One."),
        (2, 6, "assistant", " "),
        (2, 8, "user", "cut off"),
        (3, None, None, None),
        (3, None, "user", "No number."),
        (None, 0, "user", "No conversation."),
        (4, 0, "assistant", "Wrong role. "),
        (4, 1, "assistant", "Right."),
    ]
    turns = spark.createDataFrame(said, KINDS).selectExpr("*", "1 as kind", "2 as fault", "3 as cost")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 1, 9, "KDDR"),
        3: (0, 1, 0, 0, 1, 5, "DKI"),
        4: (0, 0, 0, 0, 1, 2, "RK"),
    }
    mended = {}
    for r in sorted(apply_repairs(turns, repair_conversations(turns)).collect()):
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert mended[2] == ["user:One.", "assistant:cut off"] and mended[3] == ["user:No number.", "assistant:"]
    wanted = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(turns, wanted).collect()}
    assert report.keys() == {1, 2, 3, 4, 5}
    assert tuple(report[5])[1:-1] == (0, 0, 0, 0, 0, 0, "")
    for i, r in report.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(mended.get(i, [])).encode()).hexdigest()
    assert repair_report(turns.where("false"), wanted.where("false")).count() == 0
