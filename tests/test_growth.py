"""As-of joins, growth by member, retention and capacity needs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import capacity
from tidemark.operators.asof import asof_join
from tidemark.operators.clusters import cluster_daily_metrics
from tidemark.operators.growth import growth_attribution, retention_calibration
from tidemark.operators.topology import LABELS
from tidemark.operators.workload import DAILY_METRICS

START = dt.date(2023, 1, 20)
TB = 86_400 / 1024**3


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_asof_join_by_search(spark):
    pick = random.Random(4)
    events = [(pick.choice("aab") if pick.random() < 0.95 else None, day(pick.randrange(120)), float(i)) for i in range(80)]
    events.append(("a", None, 5.0))
    asked = [(pick.choice("abc"), day(pick.randrange(-10, 130)), i) for i in range(60)] + [(None, day(50), 60), ("a", None, 61)]
    left = spark.createDataFrame([*asked, asked[0]], "k string, on date, n int")
    right = spark.createDataFrame(events, "k string, seen date, v double")
    got = asof_join(left, right, "k", "on", "seen").collect()
    assert len(got) == len(asked) + 1
    for r in got:
        fits = [(s, v) for k, s, v in events if s and r.on and k == r.k and k is not None and s <= r.on]
        assert (tuple(r.found) if r.found else None) == max(fits, default=None)


@pytest.fixture(scope="module")
def joined(spark):
    """40 days of two VMs in cluster A and one in B; one rate is missing."""
    rows = [(vm, day(n), c, rate + n) for vm, c, rate in (("v1", "A", 1e6), ("v2", "A", 3e6), ("v3", "B", 0.0), ("v4", None, 9e9)) for n in range(40)]
    rows = [(vm, d, c, None if (vm, d) == ("v2", day(20)) else rate) for vm, d, c, rate in rows]
    table = spark.createDataFrame(rows, "vm_id string, date date, cluster_name string, avg_disk_write_kbps double")
    blank = {c: F.lit("x") for c in LABELS} | {m: F.lit(1.0) for m in DAILY_METRICS if m != "avg_disk_write_kbps"}
    return table.withColumns(blank | {"high_disk_spike_count": F.lit(1)})


@pytest.fixture(scope="module")
def pool_days(spark):
    rows = [
        (1, day(-5), "A", 10.0, 50.0),
        (1, day(9), "A", 12.0, 50.0),
        (1, day(38), "A", 20.0, 60.0),
        (2, day(15), "B", 3.0, 9.0),
        (2, day(30), "A", 7.0, 9.0),
        (3, day(45), "A", 1.0, 2.0),
        (4, day(0), "C", 1.0, 5.0),
        (4, day(60), "C", 4.0, 5.0),
    ]
    return spark.createDataFrame(rows, "pool_id long, reading_date date, cluster_name string, used_tb double, usable_tb double")


def test_growth_by_member(joined, pool_days):
    days = cluster_daily_metrics(joined)
    got = {(r.cluster_name, r.member_kind, r.member_id): r for r in growth_attribution(joined, days, pool_days).collect()}
    assert got.keys() == {("A", "vm", "v1"), ("A", "vm", "v2"), ("B", "vm", "v3"), ("A", "pool", "1"), ("A", "pool", "2"), ("C", "pool", "4")}
    for cluster in "AB":
        newest = days.where(F.col("cluster_name") == cluster).orderBy(F.desc("date")).limit(30)
        booked = newest.agg(F.sum("avg_disk_write_kbps")).first()[0] * TB * 0.08
        assert sum(r.growth_tb for (c, kind, _), r in got.items() if (c, kind) == (cluster, "vm")) == pytest.approx(booked)
    first, second, late = (got[k] for k in (("A", "pool", "1"), ("A", "pool", "2"), ("C", "pool", "4")))
    assert (first.growth_tb, first.usable_change_tb, first.growth_share) == (8.0, 10.0, 8 / 15)
    assert (second.growth_tb, second.usable_change_tb) == (7.0, 9.0)
    assert (late.growth_tb, late.growth_share) == (3.0, 1.0)


def test_retention_of_what_is_written(joined, pool_days):
    got = {r.cluster_name: tuple(r)[1:] for r in retention_calibration(joined, pool_days).collect()}
    written = {c: joined.where(F.col("cluster_name") == c).agg(F.sum("avg_disk_write_kbps")).first()[0] * TB for c in "AB"}
    assert got.keys() == {"A", "B", None}
    assert got["A"] == pytest.approx((written["A"], 1, 10.0, 10.0 / written["A"]))
    assert got["B"] == (pytest.approx(written["B"]), 0, None, None)
    assert got[None] == got["A"]
    none = retention_calibration(joined, pool_days.where("pool_id = 3")).where("cluster_name is null").first()
    assert tuple(none) == (None, 0.0, 0, None, None)


def test_capacity_needs_agree_with_their_dates(spark):
    clusters = [("full", 90.0, 100.0, 120.0, 0.0), ("later", 70.0, 100.0, 150.0, 0.5), ("fine", 10.0, 100.0, 110.0, 0.1), ("none", 5.0, 0.0, 10.0, 1.0)]
    latest = spark.createDataFrame(
        [(c, day(0), used, usable, used / usable * 100 if usable else None) for c, used, usable, _, _ in clusters],
        "cluster_name string, last_date date, current_used_tb double, usable_capacity_tb double, current_utilization_pct double",
    )
    inventory = spark.createDataFrame([(c, u, r) for c, _, u, r, _ in clusters], "cluster_name string, usable_capacity_tb double, raw_capacity_tb double")
    ahead = [(c, day(n), used + step * n, (used + step * n) / u * 100 if u else None) for c, used, u, _, step in clusters for n in range(1, 181)]
    forecast = spark.createDataFrame(ahead, "cluster_name string, forecast_date date, forecast_used_tb double, forecast_utilization_pct double")
    got = {r.cluster_name: tuple(r)[3:] for r in capacity.expansion_plan(latest, forecast, inventory).collect()}
    assert got["full"][:3] == pytest.approx((90.0, 12.5, 15.0)) and got["full"][3] == day(0)
    assert got["later"][:3] == pytest.approx((160.0, 100.0, 150.0)) and got["later"][3] == day(21)
    assert got["fine"] == (28.0, 0.0, 0.0, None)
    assert got["none"] == (185.0, 231.25, None, None)
    before = None
    for limit in (60.0, 80.0, 90.0, 99.0):
        rows = {r.cluster_name: r for r in capacity.expansion_plan(latest, forecast, inventory, limit).collect()}
        for name, r in rows.items():
            assert name == "none" or (r.needed_usable_tb > 0) == (r.needed_by is not None)
            if before:
                assert r.needed_usable_tb <= before[name].needed_usable_tb
                assert r.needed_by is None or before[name].needed_by <= r.needed_by
        before = rows
