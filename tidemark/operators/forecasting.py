"""Per-series forecasting: holdout split, four models, backtest, selection, projection.

Series are long DataFrames (key, t, y) with one row per day. Ranks and
splits are windows per series, whose size is bounded by the calendar, not
by the fleet. Naive and moving-average models are plain aggregates; the two
smoothing models are fitted by ``applyInPandas`` per (series, model) group,
which ships one series at a time to a Python worker. Every model reduces to
a fitted (level, trend) pair, so scoring test rows and projecting the
horizon are shared DataFrame code.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SETTINGS, MODEL_ORDER, PlanSettings
from tidemark.operators import smoothing

# Workers receive the fit code by value, so they need no installed package.
cloudpickle.register_pickle_by_value(smoothing)

SMOOTHING_MODELS = ("exp_smoothing", "holt_linear")


def number_rows(series: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add position (1-based, date order), n and n_train = max(1, floor(0.8 n))."""
    w = Window.partitionBy("key").orderBy("t")
    share = round(settings.train_share * 1000)
    out = series.withColumns(
        {"position": F.row_number().over(w), "n": F.count(F.lit(1)).over(Window.partitionBy("key"))}
    )
    # Integer arithmetic: floor(0.8 n) computed as (800 n) div 1000.
    return out.withColumn("n_train", F.greatest(F.lit(1), F.expr(f"(n * {share}) div 1000")).cast("int"))


def holdout_split(numbered: DataFrame) -> DataFrame:
    return numbered.withColumn("split", F.when(F.col("position") <= F.col("n_train"), "train").otherwise("test"))


def naive_fit(rows: DataFrame) -> DataFrame:
    """Level = the last value of each series."""
    return rows.groupBy("key").agg(F.max_by("y", "t").alias("level"), F.max("t").alias("last_t")).select(
        "key", F.lit("naive").alias("model_name"), "level", F.lit(0.0).alias("trend"), "last_t"
    )


def moving_average_fit(rows: DataFrame, window: int) -> DataFrame:
    """Level = the mean of the last min(window, n) rows (rows, not days)."""
    w = Window.partitionBy("key").orderBy(F.col("t").desc())
    top = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= window)
    return top.groupBy("key").agg(F.avg("y").alias("level"), F.max("t").alias("last_t")).select(
        "key", F.lit("moving_average_7d").alias("model_name"), "level", F.lit(0.0).alias("trend"), "last_t"
    )


def smoothing_fits(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Fitted smoothing state per requested (key, model_name); failed fits give no row."""
    key_type = rows.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, model_name string, alpha double, beta double, initial_level double, "
        "initial_trend double, final_level double, final_trend double, sse double"
    )
    req = requests.where(F.col("model_name").isin(*SMOOTHING_MODELS)).select("key", "model_name")
    work = rows.select("key", "t", "y").join(req, "key")
    # One group per series and model: a fit holds a single series.
    return work.groupBy("key", "model_name").applyInPandas(smoothing.fit_frame, schema)


def fitted_levels(rows: DataFrame, requests: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(key, model_name, level, trend, last_t) for each requested model of each series."""
    last = rows.groupBy("key").agg(F.max("t").alias("last_t"))
    flat = naive_fit(rows).unionByName(moving_average_fit(rows, settings.average_window))
    flat = flat.join(requests.select("key", "model_name"), ["key", "model_name"], "left_semi")
    smooth = smoothing_fits(rows, requests).select(
        "key", "model_name", F.col("final_level").alias("level"), F.col("final_trend").alias("trend")
    ).join(last, "key")
    # The fit table is small; an explicit exchange keeps the joins that read
    # it from relying on the union inheriting its inputs' partitioning.
    return flat.unionByName(smooth).repartition("key")


def error_metrics(scored: DataFrame) -> DataFrame:
    """MAE, RMSE and MAPE (x 100, zero actuals left out) per (key, model_name)."""
    e = F.col("y") - F.col("forecast")
    return scored.groupBy("key", "model_name").agg(
        F.count(F.lit(1)).cast("int").alias("test_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.when(F.col("y") != 0, F.abs(e) / F.abs(F.col("y")))) * 100.0).alias("mape"),
    )


def model_rank(col: str = "model_name"):
    return F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col(col))


def select_best(errors: DataFrame) -> DataFrame:
    """Flag one row per key: lowest non-null MAPE, else lowest RMSE; ties by model order."""
    all_null = F.max(F.col("mape").isNotNull().cast("int")).over(Window.partitionBy("key")) == 0
    ordered = errors.withColumn("_all_null", all_null)
    w = Window.partitionBy("key").orderBy(
        F.col("mape").isNull(),
        F.col("mape").asc_nulls_last(),
        F.when(F.col("_all_null"), F.col("rmse")).asc_nulls_last(),
        model_rank(),
    )
    return ordered.withColumn("selected_model_flag", F.row_number().over(w) == 1).drop("_all_null")


def backtest(series: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS, models=MODEL_ORDER) -> DataFrame:
    """Score models on each series' test rows from one origin at the train end.

    n >= min_history: every model in ``models``; otherwise naive only; with
    n = 1 the single row is both train and test.
    """
    s = number_rows(series, settings)
    train = s.where(F.col("position") <= F.col("n_train"))
    test = s.where((F.col("position") > F.col("n_train")) | (F.col("n") == 1))
    sizes = s.groupBy("key").agg(F.max("n").alias("n"))
    wanted = F.array(*[F.lit(m) for m in models])
    requests = sizes.select(
        "key",
        F.explode(
            F.when(F.col("n") >= settings.min_history, wanted).otherwise(F.array(F.lit("naive")))
        ).alias("model_name"),
    )
    fits = fitted_levels(train.select("key", "t", "y"), requests, settings)
    scored = test.select("key", "y", "position", "n_train").join(fits.drop("last_t"), "key")
    h = F.greatest(F.col("position") - F.col("n_train"), F.lit(0))
    scored = scored.withColumn("forecast", F.col("level") + h * F.col("trend"))
    return select_best(error_metrics(scored))


def fits_at_origins(series: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every model fitted at the last row of each month, on the rows up to it: (key, model_name, origin, level, trend).

    Months that end before a series has ``min_history`` rows are no origins.
    """
    past = Window.partitionBy("key").orderBy("t")
    rows = series.withColumns(
        {
            "_month": F.trunc("t", "month"),
            "_next": F.lead(F.trunc("t", "month")).over(past),
            "_n": F.row_number().over(past),
            "_mean": F.avg("y").over(past.rowsBetween(1 - settings.average_window, 0)),
        }
    )
    ends_month = F.col("_next").isNull() | (F.col("_next") != F.col("_month"))
    rows = rows.withColumn("is_origin", ends_month & (F.col("_n") >= settings.min_history))
    levels = {"naive": F.col("y"), "moving_average_7d": F.col("_mean")}
    flat = F.explode(F.array(*(F.struct(F.lit(m).alias("model_name"), level.alias("level")) for m, level in levels.items())))
    simple = rows.where("is_origin").select("key", F.col("t").alias("origin"), flat.alias("_fit"))
    simple = simple.select("key", "_fit.model_name", "origin", "_fit.level", F.lit(0.0).alias("trend"))
    kinds = dict(series.dtypes)
    schema = f"key {kinds['key']}, model_name string, origin {kinds['t']}, level double, trend double"
    smooth = rows.select("key", "t", "y", "is_origin").groupBy("key").applyInPandas(smoothing.fit_origins, schema)
    return simple.unionByName(smooth)


def horizon_accuracy(series: DataFrame, horizons: tuple[int, ...], settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Errors of forecasts made at past origins, by how many days ahead they looked.

    A forecast counts where the series has a row on the day that it is for.
    """
    ahead = F.explode(F.array(*map(F.lit, horizons)))
    made = fits_at_origins(series, settings).withColumn("horizon_days", ahead)
    made = made.select(
        "key",
        "model_name",
        "horizon_days",
        F.date_add("origin", F.col("horizon_days")).alias("t"),
        floor_at_zero(F.col("level") + F.col("horizon_days") * F.col("trend")).alias("forecast"),
    )
    error = F.abs(F.col("y") - F.col("forecast"))
    return made.join(series, ["key", "t"]).groupBy("key", "model_name", "horizon_days").agg(
        F.count(F.lit(1)).alias("origins_scored"),
        F.avg(error).alias("mae"),
        (F.avg(F.when(F.col("y") != 0, error / F.abs("y"))) * 100.0).alias("mape"),
    )


def project(levels: DataFrame, horizon: int) -> DataFrame:
    """Explode fitted levels into ``horizon`` daily steps after each series' last day."""
    steps = levels.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.withColumns(
        {
            "forecast_date": F.date_add(F.col("last_t"), F.col("step")),
            "value": F.col("level") + F.col("step") * F.col("trend"),
        }
    )


def refit_selected(series: DataFrame, selected: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Refit each key's selected model on all rows; fall back to naive when the fit fails.

    ``selected``: (key, model_name). Returns (key, model_name, level, trend, last_t)
    where model_name is the model actually used.
    """
    fits = fitted_levels(series, selected, settings)
    naive = naive_fit(series)
    got = fits.join(selected.select("key"), "key", "left_semi")
    missing = selected.select("key").join(got.select("key"), "key", "left_anti")
    return got.unionByName(naive.join(missing, "key", "left_semi")).repartition("key")


def breach_columns(used: str, usable: str, settings: PlanSettings = DEFAULT_SETTINGS) -> dict:
    """Utilization, free capacity and nested breach flags of a forecast."""
    util = F.when(F.col(usable) != 0, F.col(used) / F.col(usable) * 100.0)
    cols = {"forecast_utilization_pct": util, "_free": F.col(usable) - F.col(used)}
    for t in settings.thresholds:
        cols[f"breach_{t}_flag"] = F.coalesce(util >= t, F.lit(False))
    return cols


def floor_at_zero(c):
    """max(0, value), keeping null as null."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), c))


def threshold_days(current_util, forecast: DataFrame, key: str, last_date: str, settings: PlanSettings = DEFAULT_SETTINGS):
    """Days to each threshold: 0 if already there, else to the first forecast day at or above it."""
    aggs = [
        F.min(F.when(F.col("forecast_utilization_pct") >= t, F.col("forecast_date"))).alias(f"_first_{t}")
        for t in settings.thresholds
    ]
    firsts = forecast.groupBy(key).agg(*aggs)
    out = current_util.join(firsts, key, "left")
    cols = {}
    for t in settings.thresholds:
        days = F.when(F.col("current_utilization_pct") >= t, F.lit(0)).otherwise(
            F.datediff(F.col(f"_first_{t}"), F.col(last_date))
        )
        cols[f"days_until_{t}_pct"] = days.cast("int")
    out = out.withColumns(cols)
    months = {
        f"months_until_{t}_pct": F.ceil(F.col(f"days_until_{t}_pct") / 30.0).cast("int") for t in settings.thresholds
    }
    return out.withColumns(months).drop(*[f"_first_{t}" for t in settings.thresholds])
