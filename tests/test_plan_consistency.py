"""The composed plan at sf0.01 checked against plain-Python recomputation of its rules."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from tidemark.config import RISK_ACTIONS
from tidemark.operators import clusters, quality
from tidemark.plans import jobs


@pytest.fixture(scope="module")
def plan(spark, data_dir):
    return jobs.capacity_plan(spark, os.path.join(data_dir, "sf0.01"))


def test_gates_of_forecast_and_risk_pass(plan):
    for rep in (quality.gate_forecast(plan.ledger_daily, plan.backtest, plan.forecast), quality.gate_risk(plan.risk, plan.ledger_daily)):
        assert all(r["passed"] for r in rep.collect())


def test_risk_rows_follow_from_forecast_and_ledger(plan):
    forecast = {}
    for r in plan.forecast.collect():
        forecast.setdefault(r["cluster_name"], []).append(r)
    ledger = {}
    for r in plan.ledger_daily.collect():
        ledger.setdefault(r["cluster_name"], []).append(r)
    growth = {}
    for name, rows in ledger.items():
        newest = sorted(rows, key=lambda r: r["date"], reverse=True)[:30]
        growth[name] = sum(r["net_new_storage_tb"] or 0.0 for r in newest)
    p75 = float(np.percentile(list(growth.values()), 75))
    for risk in plan.risk.collect():
        name = risk["cluster_name"]
        rows = sorted(forecast[name], key=lambda r: r["forecast_date"])
        last = max(ledger[name], key=lambda r: r["date"])
        assert len(rows) == 180 and rows[0]["forecast_date"] == last["date"] + dt.timedelta(days=1)
        cur = last["capacity_utilization_pct"]
        assert risk["current_utilization_pct"] == cur
        for step in (30, 90, 180):
            assert risk[f"forecast_{step}d_utilization_pct"] == rows[step - 1]["forecast_utilization_pct"]
        days = {}
        for t in (80, 85, 90):
            if cur is not None and cur >= t:
                days[t] = 0
            else:
                hit = [r["forecast_date"] for r in rows if r["forecast_utilization_pct"] is not None and r["forecast_utilization_pct"] >= t]
                days[t] = (hit[0] - last["date"]).days if hit else None
            assert risk[f"days_until_{t}_pct"] == days[t]
            m = None if days[t] is None else math.ceil(days[t] / 30)
            assert risk[f"months_until_{t}_pct"] == m
        assert risk["monthly_growth_tb"] == pytest.approx(growth[name], rel=1e-9, abs=1e-12)

        def hit(value, bound):
            return value is not None and value <= bound

        if (cur is not None and cur >= 90) or hit(days[90], 90):
            level = "Critical"
        elif (cur is not None and cur >= 85) or hit(days[85], 180):
            level = "High"
        elif (cur is not None and cur >= 75) or growth[name] >= p75 - 1e-15:
            level = "Medium"
        else:
            level = "Low"
        assert risk["risk_level"] == level, name
        assert risk["recommended_action"] == RISK_ACTIONS[level]


def test_backtest_errors_recompute_for_flat_models(plan):
    ledger = {}
    for r in plan.ledger_daily.collect():
        ledger.setdefault(r["cluster_name"], []).append((r["date"], r["used_capacity_tb"]))
    for b in plan.backtest.where("model_name in ('naive', 'moving_average_7d')").collect():
        y = [v for _, v in sorted(ledger[b["cluster_name"]])]
        n = len(y)
        n_train = max(1, (8 * n) // 10)
        train, test = y[:n_train], (y[n_train:] if n > 1 else y)
        level = train[-1] if b["model_name"] == "naive" else sum(train[-7:]) / len(train[-7:])
        e = [a - level for a in test]
        assert b["mae"] == pytest.approx(sum(abs(x) for x in e) / len(e), rel=1e-9, abs=1e-12)
        assert b["rmse"] == pytest.approx(math.sqrt(sum(x * x for x in e) / len(e)), rel=1e-9, abs=1e-12)


def test_approximate_vm_counts_within_bound(spark, data_dir, plan):
    base = os.path.join(data_dir, "sf0.01")
    approx = {(r["date"], r["cluster_name"]): r for r in jobs.approx_distinct_vms_per_cluster_day(spark, base).collect()}
    exact = {(r["date"], r["cluster_name"]): r["vm_count"] for r in plan.cluster_daily.collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        got = approx[k]["approx_vm_count"]
        assert abs(got - n) <= (1 if n < 20 else 0.05 * n)


def test_table_reconcile_finds_altered_rows(plan):
    monthly = plan.cluster_monthly
    rebuilt = clusters.cluster_monthly_metrics(plan.cluster_daily)
    assert quality.monthly_mismatches(monthly, rebuilt).count() == 0
    one = monthly.orderBy("month", "cluster_name").limit(1)
    altered = monthly.join(one.select("month", "cluster_name"), ["month", "cluster_name"], "left_anti")
    sides = {r["side"] for r in quality.monthly_mismatches(altered, rebuilt).collect()}
    assert sides == {"rebuilt_only"}


def test_headroom_rollup_sums_risk_rows(plan):
    from tidemark.operators import dashboard

    out = dashboard.headroom_rollup(plan.risk, plan.forecast).collect()
    risk = plan.risk.collect()
    total = [r for r in out if r["level"] == "total"][0]
    assert total["clusters"] == len(risk)
    assert total["usable_tb"] == pytest.approx(sum(r["usable_capacity_tb"] or 0 for r in risk))
    assert total["clusters_at_risk"] == sum(r["risk_level"] in ("Critical", "High") for r in risk)
    for dc in {r["datacenter"] for r in risk}:
        sub = [r for r in out if r["level"] == "datacenter" and r["datacenter"] == dc][0]
        assert sub["used_tb"] == pytest.approx(sum(r["current_used_tb"] or 0 for r in risk if r["datacenter"] == dc))


def test_top_writers_match_brute_force(plan):
    from tidemark.operators import dashboard

    rows = [r for r in plan.joined.collect() if r["cluster_name"] is not None]
    last = {}
    for r in rows:
        last[r["cluster_name"]] = max(last.get(r["cluster_name"], r["date"]), r["date"])
    per = {}
    for r in rows:
        if r["date"] > last[r["cluster_name"]] - dt.timedelta(days=30) and r["avg_disk_write_kbps"] is not None:
            per.setdefault(r["cluster_name"], {}).setdefault(r["vm_id"], []).append(r["avg_disk_write_kbps"])
    got = {(r["cluster_name"], r["rank"]): r for r in dashboard.top_writers(plan.joined).collect()}
    for cluster, vms in per.items():
        means = sorted(((-sum(v) / len(v), vm) for vm, v in vms.items()))
        for rank, (neg, vm) in enumerate(means[:5], start=1):
            assert got[(cluster, rank)]["vm_id"] == vm
            assert got[(cluster, rank)]["mean_write_kbps"] == pytest.approx(-neg)


def test_timeline_and_monthly_free_capacity(plan):
    from tidemark.operators import dashboard

    ledger = plan.ledger_daily.collect()
    forecast = plan.forecast.collect()
    timeline = dashboard.actual_vs_forecast(plan.ledger_daily, plan.forecast).collect()
    assert len(timeline) == len(ledger) + len(forecast)
    keys = {(r["cluster_name"], r["day"]) for r in timeline}
    assert len(keys) == len(timeline)
    last_actual = {}
    for r in timeline:
        if r["kind"] == "actual":
            assert r["selected_model"] is None and r["breach_80_flag"] is None
            last_actual[r["cluster_name"]] = max(last_actual.get(r["cluster_name"], r["day"]), r["day"])
    assert all(r["day"] > last_actual[r["cluster_name"]] for r in timeline if r["kind"] == "forecast")
    expected = {}
    for r in forecast:
        k = (r["cluster_name"], r["forecast_date"].replace(day=1))
        if k not in expected or r["forecast_date"] > expected[k][0]:
            expected[k] = (r["forecast_date"], r["forecast_free_capacity_tb"])
    got = {(r["cluster_name"], r["month"]): (r["last_forecast_date"], r["free_capacity_tb"]) for r in dashboard.forecast_free_by_month(plan.forecast).collect()}
    assert got == expected


def test_dashboard_queries_on_the_plan(plan):
    from tidemark.operators import dashboard

    backtest = plan.backtest.collect()
    perf = {r["model_name"]: r for r in dashboard.model_performance(plan.backtest).collect()}
    assert sum(r["wins"] for r in perf.values()) == len({b["cluster_name"] for b in backtest})
    for name, r in perf.items():
        rows = [b for b in backtest if b["model_name"] == name]
        assert r["clusters_scored"] == len(rows)
        assert r["mean_mae"] == pytest.approx(sum(b["mae"] for b in rows) / len(rows))
    points = dashboard.write_vs_utilization(plan.cluster_daily, plan.ledger_daily, plan.risk)
    assert points.count() == plan.cluster_daily.count()
    risk = plan.risk.collect()
    dc = risk[0]["datacenter"]
    scoped = dashboard.filter_risk(plan.risk, datacenter=dc)
    names = {r["cluster_name"] for r in risk if r["datacenter"] == dc}
    assert {r["cluster_name"] for r in dashboard.inventory_overview(plan.inventory, scoped).collect()} == names
    k = dashboard.portfolio_kpis(scoped).first()
    assert k["total_clusters"] == len(names)
    used = sum(r["current_used_tb"] or 0 for r in risk if r["datacenter"] == dc)
    assert k["total_used_tb"] == pytest.approx(used)


def test_pool_outlook_and_crossings(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    daily = {}
    for r in jobs.pool_daily_series(spark, base).collect():
        daily.setdefault(r["pool_id"], []).append(r)
    outlook = {}
    for r in jobs.pool_capacity_outlook(spark, base).collect():
        outlook.setdefault(r["pool_id"], []).append(r)
    crossings = {r["pool_id"]: r for r in jobs.pool_threshold_crossing(spark, base).collect()}
    assert outlook.keys() == daily.keys() == crossings.keys()
    for pool, rows in outlook.items():
        rows.sort(key=lambda r: r["forecast_date"])
        last = max(daily[pool], key=lambda r: r["reading_date"])
        assert len(rows) == 180 and rows[0]["forecast_date"] == last["reading_date"] + dt.timedelta(days=1)
        assert all(r["forecast_used_tb"] is None or r["forecast_used_tb"] >= 0 for r in rows)
        assert all(r["breach_80_flag"] or not r["breach_85_flag"] for r in rows)
        cur = last["used_tb"] / last["usable_tb"] * 100 if last["usable_tb"] else None
        c = crossings[pool]
        for t in (80, 85, 90):
            if cur is not None and cur >= t:
                want = 0
            else:
                hit = [r["forecast_date"] for r in rows if r["forecast_utilization_pct"] is not None and r["forecast_utilization_pct"] >= t]
                want = (hit[0] - last["reading_date"]).days if hit else None
            assert c[f"days_until_{t}_pct"] == want
