"""Smoothing fits, backtests, selection, projection and threshold crossings."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import forecasting, smoothing

START = dt.date(2023, 1, 1)


def series(spark, values, key="c"):
    rows = [(key, START + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, t date, y double")


def test_holt_recovers_a_line():
    y = 700 + 0.7 * np.arange(1, 31)
    a, b, l0, b0, level, trend, sse = smoothing.fit_series(y, trend=True)
    assert sse == pytest.approx(0, abs=1e-9) and trend == pytest.approx(0.7) and level == pytest.approx(721.0)


def _grid_min(y, trend):
    best = np.inf
    betas = np.round(np.arange(0, 11) * 0.1, 10) if trend else [0.0]
    for a in np.round(np.arange(1, 11) * 0.1, 10):
        for b in betas:
            x, sse = smoothing._evaluate(y - y[0], np.array([a]), np.array([b]), trend)
            best = min(best, sse[0])
    return best


@pytest.mark.parametrize("trend", [False, True])
def test_fit_meets_grid_bound_and_recomputes(trend):
    rng = np.random.default_rng(11)
    for _ in range(5):
        y = 500 + np.cumsum(rng.normal(0.2, 1.0, 40))
        a, b, l0, b0, level, slope, sse = smoothing.fit_series(y, trend)
        lv, sl, s = smoothing.run_recursion(y, np.array([a]), np.array([b]), np.array([l0]), np.array([b0]), trend)
        assert lv[0] == pytest.approx(level, rel=1e-6) and s[0] == pytest.approx(sse, rel=1e-6)
        assert sse <= 1.001 * _grid_min(y, trend) + 1e-9


def test_short_series_do_not_fit():
    assert smoothing.fit_series(np.array([1.0]), trend=False) is None
    assert smoothing.fit_series(np.array([1.0, 2.0]), trend=True) is None


@pytest.mark.parametrize("model,least", [("holt_linear", 3), ("exp_smoothing", 2)])
def test_series_too_short_for_a_model_get_no_row(spark, model, least):
    both = series(spark, [1.0] * (least - 1), "short").union(series(spark, [1.0] * least, "long"))
    requests = spark.createDataFrame([("short", model), ("long", model)], "key string, model_name string")
    assert [r["key"] for r in forecasting.smoothing_fits(both, requests).collect()] == ["long"]


@pytest.mark.parametrize("n,rows", [(1, 1), (29, 1), (30, 4)])
def test_history_length_rules(spark, n, rows):
    out = forecasting.backtest(series(spark, [100.0 + i for i in range(n)])).collect()
    assert len(out) == rows and sum(r["selected_model_flag"] for r in out) == 1
    if n == 1:
        assert out[0]["model_name"] == "naive" and out[0]["mae"] == 0 and out[0]["test_rows"] == 1


def test_split_counts(spark):
    s = forecasting.holdout_split(forecasting.number_rows(series(spark, [1.0] * 31))).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in s} == {"train": 24, "test": 7}


def test_constant_and_zero_series_pick_naive(spark):
    const = forecasting.backtest(series(spark, [5.0] * 30)).where("selected_model_flag").first()
    assert const["model_name"] == "naive"
    zero = forecasting.backtest(series(spark, [0.0] * 30)).collect()
    assert all(r["mape"] is None for r in zero)
    assert [r["model_name"] for r in zero if r["selected_model_flag"]] == ["naive"]


def test_linear_series_crosses_80_after_113_days(spark):
    s = series(spark, [700 + 0.7 * d for d in range(1, 31)])
    bt = forecasting.backtest(s)
    win = bt.where("selected_model_flag").first()
    assert win["model_name"] == "holt_linear"
    levels = forecasting.refit_selected(s, bt.where("selected_model_flag").select("key", "model_name"))
    steps = forecasting.project(levels, 180).withColumn("usable", F.lit(1000.0))
    f = steps.withColumn("forecast_used_tb", forecasting.floor_at_zero(F.col("value"))).withColumns(
        forecasting.breach_columns("forecast_used_tb", "usable")
    )
    assert f.count() == 180
    cur = spark.createDataFrame([("c", START + dt.timedelta(days=29), 72.1)], "key string, last_date date, current_utilization_pct double")
    days = forecasting.threshold_days(cur, f, "key", "last_date").first()
    assert days["days_until_80_pct"] == 113 and days["months_until_80_pct"] == 4
    assert days["days_until_85_pct"] is None and days["days_until_90_pct"] is None


def test_falling_series_floors_at_zero_and_zero_usable_has_no_utilization(spark):
    s = series(spark, [100.0 - 3 * d for d in range(30)])
    levels = forecasting.refit_selected(s, spark.createDataFrame([("c", "holt_linear")], "key string, model_name string"))
    f = forecasting.project(levels, 180).withColumn("used", forecasting.floor_at_zero(F.col("value"))).withColumn("usable", F.lit(0.0))
    f = f.withColumns(forecasting.breach_columns("used", "usable"))
    rows = f.collect()
    assert min(r["used"] for r in rows) == 0.0
    assert all(r["forecast_utilization_pct"] is None and not r["breach_80_flag"] for r in rows)


@pytest.mark.parametrize("days,months", [(0, 0), (1, 1), (30, 1), (31, 2), (None, None)])
def test_months_from_days(spark, days, months):
    cur = spark.createDataFrame([("c", START, 10.0 if days != 0 else 95.0)], "key string, last_date date, current_utilization_pct double")
    fdate = None if days in (None, 0) else START + dt.timedelta(days=days)
    fc = spark.createDataFrame([("c", fdate or START + dt.timedelta(days=400), 95.0 if fdate else 10.0)], "key string, forecast_date date, forecast_utilization_pct double")
    r = forecasting.threshold_days(cur, fc, "key", "last_date").first()
    assert r["months_until_90_pct"] == months
