"""Storage-pool usage history: current readings per day and per-pool forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SETTINGS, PlanSettings
from tidemark.operators import forecasting


def pool_daily_series(history: DataFrame) -> DataFrame:
    """One reading per (pool_id, reading_date): the latest recorded, null usage ignored.

    Repeats carry equal values and corrections arrive later, so the reading
    with the greatest ``recorded_at`` is the current one. Missing days stay
    missing.
    """
    readings = history.where(F.col("used_tb").isNotNull())
    latest = readings.groupBy("pool_id", "reading_date").agg(
        F.max_by(
            F.struct("cluster_name", "used_tb", "usable_tb"),
            F.struct("recorded_at", "reading_id"),
        ).alias("_r")
    )
    out = latest.select(
        "pool_id",
        "reading_date",
        F.col("_r.cluster_name").alias("cluster_name"),
        F.col("_r.used_tb").alias("used_tb"),
        F.col("_r.usable_tb").alias("usable_tb"),
    )
    return out.withColumn("series_rows", F.count(F.lit(1)).over(Window.partitionBy("pool_id")).cast("int"))


def as_series(daily: DataFrame) -> DataFrame:
    return daily.select(F.col("pool_id").alias("key"), F.col("reading_date").alias("t"), F.col("used_tb").alias("y"))


def flat_forecast(daily: DataFrame, model: str, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Naive or moving-average forecast of every pool for each step of the horizon."""
    s = as_series(daily)
    fit = forecasting.naive_fit(s) if model == "naive" else forecasting.moving_average_fit(s, settings.average_window)
    steps = forecasting.project(fit, settings.horizon)
    return steps.select(
        F.col("key").alias("pool_id"),
        F.col("step").cast("int").alias("step"),
        "forecast_date",
        F.col("value").alias("forecast_used_tb"),
    )


def smoothing_state(daily: DataFrame, model: str) -> DataFrame:
    """Fitted smoothing state of every pool (simple smoothing n >= 2, Holt n >= 3)."""
    s = as_series(daily)
    requests = s.select("key").distinct().withColumn("model_name", F.lit(model))
    fits = forecasting.smoothing_fits(s, requests).withColumnRenamed("key", "pool_id")
    if model == "exp_smoothing":
        return fits.select("pool_id", "alpha", "initial_level", "final_level", "sse")
    return fits.select("pool_id", "alpha", "beta", "initial_level", "initial_trend", "final_level", "final_trend", "sse")


def holdout(daily: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    numbered = forecasting.holdout_split(forecasting.number_rows(as_series(daily), settings))
    return numbered.select(
        F.col("key").alias("pool_id"), F.col("t").alias("reading_date"), F.col("position").cast("int"), "split"
    )


def flat_model_errors(daily: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Naive and 7-row average scored on the test rows of pools that have any."""
    s = forecasting.number_rows(as_series(daily), settings)
    train = s.where(F.col("position") <= F.col("n_train"))
    test = s.where(F.col("position") > F.col("n_train"))
    fits = forecasting.naive_fit(train).unionByName(forecasting.moving_average_fit(train, settings.average_window))
    fits = fits.repartition("key")
    scored = test.select("key", "y", "position", "n_train").join(fits.drop("last_t"), "key")
    scored = scored.withColumn("forecast", F.col("level"))
    return forecasting.error_metrics(scored)


def pool_backtest(daily: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    return forecasting.backtest(as_series(daily), settings)


def pool_outlook(daily: DataFrame, backtest: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Selected model refitted on all rows and projected with breach flags per pool."""
    s = as_series(daily)
    winners = backtest.where("selected_model_flag").select("key", "model_name")
    levels = forecasting.refit_selected(s, winners, settings)
    steps = forecasting.project(levels, settings.horizon)
    usable = daily.groupBy("pool_id").agg(F.max_by("usable_tb", "reading_date").alias("usable_tb"))
    f = steps.join(usable.withColumnRenamed("pool_id", "key"), "key", "left")
    f = f.withColumn("forecast_used_tb", forecasting.floor_at_zero(F.col("value")))
    f = f.withColumns(forecasting.breach_columns("forecast_used_tb", "usable_tb", settings))
    return f.select(
        F.col("key").alias("pool_id"),
        "forecast_date",
        F.col("model_name").alias("selected_model"),
        "forecast_used_tb",
        "forecast_utilization_pct",
        F.col("_free").alias("forecast_free_tb"),
        *[f"breach_{t}_flag" for t in settings.thresholds],
    )


def pool_crossings(daily: DataFrame, outlook: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    last = daily.groupBy("pool_id").agg(
        F.max_by(F.struct("reading_date", "used_tb", "usable_tb"), "reading_date").alias("_r")
    )
    cur = last.select(
        "pool_id",
        F.col("_r.reading_date").alias("last_date"),
        F.when(F.col("_r.usable_tb") != 0, F.col("_r.used_tb") / F.col("_r.usable_tb") * 100.0).alias(
            "current_utilization_pct"
        ),
    )
    out = forecasting.threshold_days(cur, outlook, "pool_id", "last_date", settings)
    cols = ["pool_id", "current_utilization_pct"]
    cols += [f"days_until_{t}_pct" for t in settings.thresholds]
    cols += [f"months_until_{t}_pct" for t in settings.thresholds]
    return out.select(*cols)


def pool_cluster_reconcile(daily: DataFrame, ledger: DataFrame) -> DataFrame:
    """Measured pool usage summed per cluster and day against the estimated ledger.

    One row per (cluster_name, date) of either table; side tells which have it
    ('both', 'measured_only' or 'ledger_only'). pools_known counts the
    cluster's pools over the whole history and pools_reporting those with a
    reading that day: where fewer report, the gap holds their missing usage
    too. The gap is ledger minus measured, in TB and as a share of measured usage.
    """
    known = daily.groupBy("cluster_name").agg(F.count_distinct("pool_id").alias("pools_known"))
    measured = daily.groupBy("cluster_name", F.col("reading_date").alias("date")).agg(
        F.count(F.lit(1)).alias("pools_reporting"),
        F.sum("used_tb").alias("measured_used_tb"),
        F.sum("usable_tb").alias("measured_usable_tb"),
        F.lit(True).alias("_measured"),
    )
    led = ledger.select(
        "cluster_name",
        "date",
        F.col("used_capacity_tb").alias("ledger_used_tb"),
        F.col("usable_capacity_tb").alias("ledger_usable_tb"),
        F.lit(True).alias("_ledger"),
    )
    both = measured.join(led, ["cluster_name", "date"], "full").join(known, "cluster_name", "left")
    side = F.when(F.col("_ledger").isNull(), "measured_only").when(F.col("_measured").isNull(), "ledger_only").otherwise("both")
    gap = F.col("ledger_used_tb") - F.col("measured_used_tb")
    return both.select(
        "cluster_name",
        "date",
        side.alias("side"),
        F.coalesce("pools_known", F.lit(0)).alias("pools_known"),
        F.coalesce("pools_reporting", F.lit(0)).alias("pools_reporting"),
        "measured_used_tb",
        "measured_usable_tb",
        "ledger_used_tb",
        "ledger_usable_tb",
        gap.alias("used_gap_tb"),
        F.when(F.col("measured_used_tb") != 0, gap / F.col("measured_used_tb")).alias("used_gap_share"),
    )
