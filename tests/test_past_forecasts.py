"""Forecasts replayed from past month ends against plain refits. The series are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidemark.operators import forecasting, smoothing

START = dt.date(2022, 1, 5)


def series(n: int, seed: int) -> np.ndarray:
    noise = np.random.default_rng(seed)
    return 100 + 0.3 * np.arange(n) + np.cumsum(noise.normal(size=n)) * 0.4 + noise.normal(size=n)


@pytest.mark.parametrize("trend", [False, True])
def test_prefix_fits_equal_fits_from_the_start(trend):
    y = series(200, 3)
    ends = [1, 2, 3, 30, 61, 120, 200]
    for end, fit in zip(ends, smoothing.fit_prefixes(y, ends, trend)):
        alone = smoothing.fit_series(y[:end], trend)
        assert (fit is None) == (alone is None)
        if end > 3:
            assert fit == pytest.approx(alone[4:6], rel=1e-6, abs=1e-6)
    assert smoothing.fit_prefixes(np.array([1.0, np.nan, 2.0, 3.0]), [4], trend) == [None]


def test_errors_by_horizon(spark):
    days = [START + dt.timedelta(days=i) for i in range(330) if i % 11]
    rows = [("a", d, float(v)) for d, v in zip(days, series(len(days), 1))] + [("short", d, 1.0) for d in days[:29]]
    rows += [("zero", d, 0.0) for d in days]
    table = spark.createDataFrame(rows, "key string, t date, y double")
    got = {(r.key, r.model_name, r.horizon_days): r for r in forecasting.horizon_accuracy(table, (30, 90, 180)).collect()}
    assert {k for k, _, _ in got} == {"a", "zero"} and len(got) == 2 * 4 * 3
    y = {d: v for k, d, v in rows if k == "a"}
    origins = [i for i, d in enumerate(days) if i >= 29 and (i + 1 == len(days) or days[i + 1].month != d.month)]
    values = [y[d] for d in days]
    for model in ("naive", "moving_average_7d"):
        for h in (30, 90, 180):
            errors = []
            for i in origins:
                made = values[i] if model == "naive" else np.mean(values[i - 6 : i + 1])
                actual = y.get(days[i] + dt.timedelta(days=h))
                errors += [(abs(actual - made), abs(actual - made) / abs(actual))] if actual is not None else []
            r = got["a", model, h]
            assert (r.origins_scored, r.mae, r.mape) == pytest.approx((len(errors), *np.mean(errors, axis=0) * (1, 100)))
    assert got["zero", "naive", 30].mape is None and got["zero", "holt_linear", 30].mae == pytest.approx(0, abs=1e-9)


def test_later_rows_change_no_forecast(spark):
    days = [START + dt.timedelta(days=i) for i in range(150)]
    whole = [("a", d, float(v)) for d, v in zip(days, series(150, 2))]
    fits = [
        {(r.model_name, r.origin): (r.level, r.trend) for r in forecasting.fits_at_origins(spark.createDataFrame(rows, "key string, t date, y double")).collect()}
        for rows in (whole, [r for r in whole if r[1] < dt.date(2022, 4, 1)])
    ]
    shared = [o for o in fits[1] if o in fits[0]]
    assert len(shared) == 8 and all(fits[0][o] == pytest.approx(fits[1][o]) for o in shared)
