"""Hard negatives against a search that compares everything."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import mine_hard_negatives

KINDS = "vec_id long, embedding array<double>, label int"


def plain(rows, anchors, k=5):
    """The same by comparing each anchor with every row."""
    good = [(i, np.floor(256 * np.array(v)).astype(int), b) for i, v, b in rows]
    out = set()
    for a, x, mine in good:
        if a not in anchors:
            continue
        ranked = sorted((-int(x @ y), i, b) for i, y, b in good if i != a and len(y) == len(x))
        for p, i, _ in [r for r in ranked if r[2] == mine][:k]:
            fits = [r for r in ranked if r[2] != mine and 80 * -p <= 100 * -r[0] <= 100 * -p][:k]
            out |= {(a, i, n, j, -p, -s) for n, (s, j, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("blocks", [False, True])
def test_equals_a_full_comparison(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 20))
    x = centres[random.integers(12, size=900)] + random.normal(size=(900, 20)) * 0.4
    x[100:140] = x[100]
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)] + [(900 + i, [1.0, i / 9], i % 2) for i in range(30)]
    odd = [(2000, None, 1), (2001, [None] * 20, 1), (2002, [float("nan")] * 20, 1), (2003, [float("inf")] * 20, 0)]
    odd += [(2004, [1.0] * 20, None), (None, [1.0] * 20, 1), (2005, [], 1)]
    table = spark.createDataFrame([*rows, *odd, *rows[:50]], KINDS).selectExpr("*", "1 as width", "2 as rank", "3 as block")
    got = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == plain(rows, {i for i, _, _ in rows if i % 20 == 0})


def test_nothing_to_find(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)], KINDS)
    assert mine_hard_negatives(table, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
    huge = spark.createDataFrame([(0, [1e300], 1), (1, [1e300], 1), (2, [1e299], 2)], KINDS)
    assert [r.negative_id for r in mine_hard_negatives(huge, F.col("vec_id") == 0).collect()] == [2]
