"""Inventory fill, opening tiers and the storage ledger."""

import datetime as dt

import pytest

from tidemark.config import INVENTORY_RANGES
from tidemark.operators import capacity, quality

INV_COLS = "cluster_name string, datacenter string, business_unit string, storage_platform string, raw_capacity_tb double, usable_capacity_tb double, protection_overhead_pct double, metadata_overhead_pct double, reserved_capacity_pct double, inventory_type string"
CL_COLS = "cluster_name string, datacenter string, business_unit string, storage_platform string"


def clusters(spark, names):
    return spark.createDataFrame([(n, "Memphis", "Logistics", "p") for n in names], CL_COLS)


def test_inventory_fill_keeps_supplied_and_fills_in_range(spark):
    supplied = spark.createDataFrame(
        [
            ("FS-CLUSTER-01", "Memphis", "Logistics", "Fast SAN-style storage", 1000.0, 800.0, 20.0, 4.0, 6.0, "Supplied"),
            ("FS-CLUSTER-01", "Memphis", "Logistics", "Fast SAN-style storage", 1000.0, 800.0, 20.0, 4.0, 6.0, "Supplied"),
            ("FS-CLUSTER-02", "Dallas", "Finance", "Fast SAN-style storage", 1000.0, None, 20.0, 4.0, 6.0, "Supplied"),
        ],
        INV_COLS,
    )
    names = ["FS-CLUSTER-01", "FS-CLUSTER-02", "RND-CLUSTER-07"]
    inv = {r["cluster_name"]: r for r in capacity.fill_inventory(clusters(spark, names), supplied).collect()}
    assert len(inv) == 3 and inv["FS-CLUSTER-01"]["inventory_type"] == "Supplied"
    for name, trace in (("FS-CLUSTER-02", "fastStorage"), ("RND-CLUSTER-07", "Rnd")):
        r = inv[name]
        ranges = INVENTORY_RANGES[trace]
        assert r["inventory_type"] == "Simulated"
        lo, hi = ranges["raw_capacity_tb"]
        assert lo <= r["raw_capacity_tb"] <= hi
        lo, hi = ranges["usable_ratio"]
        assert lo <= r["usable_capacity_tb"] / r["raw_capacity_tb"] <= hi
    again = {r["cluster_name"]: r for r in capacity.fill_inventory(clusters(spark, names).repartition(3), supplied).collect()}
    assert again == inv
    rep = {r["check"]: r for r in quality.gate_inventory(capacity.fill_inventory(clusters(spark, names), supplied)).collect()}
    assert all(r["passed"] for r in rep.values())
    rep = {r["check"]: r for r in quality.gate_inventory(supplied).collect()}
    assert rep["repeated_cluster"]["violations"] == 1 and rep["missing_value"]["violations"] == 1


@pytest.mark.parametrize("n", [7, 20, 40])
def test_every_cluster_gets_a_tier(spark, n):
    names = [f"FS-CLUSTER-{i:02d}" for i in range(1, n + 1)]
    inv = spark.createDataFrame([(c, 1000.0) for c in names], "cluster_name string, usable_capacity_tb double")
    empty = spark.createDataFrame([], "cluster_name string, as_of date, used_tb double")
    out = capacity.opening_balances(inv, empty).collect()
    tiers = [r["starting_utilization_tier"] for r in out]
    assert len(out) == n and None not in tiers
    if n == 20:
        assert [tiers.count(t) for t in ("Low", "Watchlist", "Medium", "High")] == [8, 5, 5, 2]
    bounds = {"Low": (35, 60), "Watchlist": (60, 72), "Medium": (72, 82), "High": (82, 88)}
    for r in out:
        lo, hi = bounds[r["starting_utilization_tier"]]
        assert lo <= r["starting_utilization_pct"] <= hi and r["opening_source"] == "Simulated"


def test_supplied_opening_latest_non_null(spark):
    inv = spark.createDataFrame([("A", 1000.0), ("B", 0.0)], "cluster_name string, usable_capacity_tb double")
    op = spark.createDataFrame(
        [("A", dt.date(2023, 1, 1), 500.0), ("A", dt.date(2023, 3, 1), 600.0), ("B", dt.date(2023, 3, 1), 10.0)],
        "cluster_name string, as_of date, used_tb double",
    )
    out = {r["cluster_name"]: r for r in capacity.opening_balances(inv, op).collect()}
    assert out["A"]["starting_used_tb"] == 600.0 and out["A"]["opening_source"] == "Supplied"
    assert out["A"]["starting_utilization_pct"] == pytest.approx(60.0)
    assert out["B"]["starting_utilization_pct"] is None


def test_ledger_running_balance(spark):
    days = [dt.date(2023, 3, 30), dt.date(2023, 3, 31), dt.date(2023, 4, 1), dt.date(2023, 4, 3)]
    rate = [1024.0**3 / 86400.0, None, 2 * 1024.0**3 / 86400.0, 0.0]
    daily = spark.createDataFrame(
        [(d, "A", 3, r) for d, r in zip(days, rate)], "date date, cluster_name string, vm_count long, avg_disk_write_kbps double"
    )
    inv = spark.createDataFrame([("A", 100.0, 120.0)], "cluster_name string, usable_capacity_tb double, raw_capacity_tb double")
    op = spark.createDataFrame([("A", 50.0, "Low")], "cluster_name string, starting_used_tb double, starting_utilization_tier string")
    led = {r["date"]: r for r in capacity.capacity_ledger(daily, inv, op).collect()}
    assert led[days[0]]["daily_write_tb_estimate"] == pytest.approx(1.0)
    assert led[days[0]]["used_capacity_tb"] == pytest.approx(50.08)
    assert led[days[1]]["net_new_storage_tb"] is None and led[days[1]]["used_capacity_tb"] == pytest.approx(50.08)
    assert led[days[2]]["used_capacity_tb"] == pytest.approx(50.24)
    assert led[days[3]]["capacity_utilization_pct"] == pytest.approx(50.24)
    scaled = {r["date"]: r for r in capacity.capacity_ledger(daily, inv, op, scale_by_vms=True).collect()}
    assert scaled[days[0]]["daily_write_tb_estimate"] == pytest.approx(3.0)
    monthly = {r["month"]: r for r in capacity.ledger_monthly(capacity.capacity_ledger(daily, inv, op)).collect()}
    assert monthly[dt.date(2023, 3, 1)]["monthly_write_tb_estimate"] == pytest.approx(1.0)
    assert monthly[dt.date(2023, 4, 1)]["used_capacity_tb"] == pytest.approx(50.24)
    growth = capacity.trailing_growth(capacity.capacity_ledger(daily, inv, op)).first()
    assert growth["growth_rows"] == 4 and growth["monthly_growth_tb"] == pytest.approx(0.24)
    zero = spark.createDataFrame([("A", 0.0, 120.0)], "cluster_name string, usable_capacity_tb double, raw_capacity_tb double")
    assert all(r["capacity_utilization_pct"] is None for r in capacity.capacity_ledger(daily, zero, op).collect())


def test_growth_quantile_interpolates(spark):
    g = spark.createDataFrame([(str(i), float(i)) for i in range(1, 21)], "cluster_name string, monthly_growth_tb double")
    row = capacity.fleet_growth_quantile(g).first()
    assert row["cluster_count"] == 20 and row["growth_p75"] == pytest.approx(15.25)


def test_pool_cluster_reconcile(spark):
    from tidemark.operators import pools

    d1, d2 = dt.date(2023, 4, 1), dt.date(2023, 4, 2)
    daily = spark.createDataFrame(
        [(1, d1, "A", 10.0, 20.0, 2), (2, d1, "A", 5.0, 10.0, 2), (1, d2, "A", 12.0, 20.0, 2), (3, d1, "B", 0.0, 5.0, 1), (4, d1, "D", 1.0, 5.0, 1)],
        "pool_id long, reading_date date, cluster_name string, used_tb double, usable_tb double, series_rows int",
    )
    ledger = spark.createDataFrame(
        [(d1, "A", 16.0, 40.0), (d2, "A", 11.0, 40.0), (d1, "B", 1.0, 5.0), (d1, "C", 1.0, 5.0)],
        "date date, cluster_name string, used_capacity_tb double, usable_capacity_tb double",
    )
    out = {(r["cluster_name"], r["date"]): r for r in pools.pool_cluster_reconcile(daily, ledger).collect()}
    assert {k: r["side"] for k, r in out.items()} == {
        ("A", d1): "both",
        ("A", d2): "both",
        ("B", d1): "both",
        ("C", d1): "ledger_only",
        ("D", d1): "measured_only",
    }
    assert (out[("A", d2)]["pools_known"], out[("A", d2)]["pools_reporting"]) == (2, 1)
    assert (out[("C", d1)]["pools_known"], out[("C", d1)]["measured_used_tb"]) == (0, None)
    a1 = out[("A", d1)]
    assert (a1["pools_reporting"], a1["measured_used_tb"], a1["used_gap_tb"]) == (2, 15.0, 1.0)
    assert a1["used_gap_share"] == pytest.approx(1 / 15)
    assert out[("B", d1)]["used_gap_share"] is None
