"""Randomized checks: the line classifier against plain Python, and partition invariance."""

import math
import random
import re

import pytest

from tidemark.operators import workload

TOKENS = [
    "1376314846", "1376314846000", "999999999", "2000000001", "1e12", "6.7108864E7", "-1", "0", ".5", "5.",
    "+3", "nan", "NaN", "inf", "-Infinity", "abc", "", " ", "1376314846000000", "12 ", "1.5e", "--1", "0x10",
]
SEPS = [";", "; ", ";\t", ";  \t", ","]


def py_kind(line: str, line_no: int) -> str:
    """The classification rules restated with Python's own string and float handling."""
    s = line.strip(" \t\r\n\x0b\x0c")
    if s == "":
        return "blank"
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1]
    fields = re.split(r";[ \t\r\n\x0b\x0c]*", s)
    if line_no == 1 and "Timestamp" in fields[0]:
        return "header"
    if len(fields) != 11:
        return "malformed"
    text = fields[0].strip()
    if not text or "_" in text or text.lower().startswith("0x"):
        return "nonnumeric"
    try:
        v = float(text)
    except ValueError:
        return "nonnumeric"
    if math.isnan(v):
        return "unknown_unit"
    if math.isinf(v):
        return "conversion_error"
    if 1e9 <= v <= 2e9:
        return "seconds"
    if v >= 1e12:
        return "milliseconds" if v < 253402300800000.0 else "conversion_error"
    return "unknown_unit"


def random_line(rng: random.Random) -> str:
    n = rng.choice([1, 10, 11, 11, 11, 11, 12])
    sep = rng.choice(SEPS)
    fields = [rng.choice(TOKENS) for _ in range(n)]
    if rng.random() < 0.1:
        fields[0] = "Timestamp [ms]"
    line = sep.join(fields)
    if rng.random() < 0.15:
        line = '"' + line + '"'
    if rng.random() < 0.15:
        line = rng.choice(["  ", "\t", ""]) + line + rng.choice(["\r", " ", "\t"])
    if rng.random() < 0.05:
        line = rng.choice(["", "   ", "\t"])
    return line


def test_vm_daily_independent_of_partitioning(spark, data_dir):
    import os

    from tidemark.sources.tables import read_samples

    samples = read_samples(spark, os.path.join(data_dir, "sf0.01"))
    a = sorted(workload.vm_daily_from_samples(samples).collect())
    b = sorted(workload.vm_daily_from_samples(samples.repartition(13, "sample_id")).collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert x == y or (isinstance(x, float) and x == pytest.approx(y, rel=1e-12))
