"""One job per published table: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs read only the tables they need and leave writing to the caller, except
where writing is the job (exports, partitioned samples, round trips), in
which case they write under a fresh folder of the session's checkpoint
directory and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SETTINGS
from tidemark.operators import capacity, clusters, dashboard, forecasting, growth, ingest, pools, quality, restatement, topology, workload
from tidemark.plans.capacity_plan import RISK_COLUMNS, CapacityPlan
from tidemark.sources import sinks
from tidemark.sources.tables import cut_lineage, read_capacity_history, read_samples, read_table, scratch_dir, use_utc


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trace_lines")


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trace_files")


def capacity_plan(spark: SparkSession, base_dir: str, settings=DEFAULT_SETTINGS) -> CapacityPlan:
    """The capacity plan over the tables of ``base_dir``."""
    use_utc(spark)
    return CapacityPlan(
        read_samples(spark, base_dir),
        read_table(spark, base_dir, "vm_clusters"),
        read_table(spark, base_dir, "cluster_inventory"),
        read_table(spark, base_dir, "opening_usage"),
        settings,
    )


# --- trace files and ingest ---------------------------------------------------------------


def raw_trace_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.profile_files(_lines(spark, base_dir), _files(spark, base_dir))


def trace_file_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.file_census(_files(spark, base_dir))


def trace_file_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.file_identity(_files(spark, base_dir))


def epoch_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.classify_epochs(_lines(spark, base_dir))


def trace_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.ingest_trace_lines(_lines(spark, base_dir))


def ingest_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_audit(_lines(spark, base_dir), _files(spark, base_dir))


def ingest_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row on an ingest run: what was read, what failed, what was found and whether it passed its gate."""
    use_utc(spark)
    lines, files = _lines(spark, base_dir), _files(spark, base_dir)
    audit = cut_lineage(ingest.ingest_audit(lines, files))
    found = cut_lineage(ingest.sample_files(ingest.ingest_trace_lines(lines)))
    return ingest.run_summary(found, audit, quality.gate_sample_files(found, audit))


def ingest_sample_head(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.sample_head(_lines(spark, base_dir), DEFAULT_SETTINGS.sample_head_rows)


def trace_to_vm_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trace lines straight to the VM daily table, with vm_id taken from the path."""
    use_utc(spark)
    samples = ingest.ingest_trace_lines(_lines(spark, base_dir)).withColumnRenamed("datetime", "sample_time")
    return workload.vm_daily_from_samples(samples.drop("date"))


# --- workload -------------------------------------------------------------------------------


def sample_workload_features(spark: SparkSession, base_dir: str) -> DataFrame:
    f = workload.workload_features(read_samples(spark, base_dir))
    return f.select("sample_id", "vm_id", "sample_time", *workload.FEATURE_COLUMNS)


def disk_spike_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    f = workload.flag_disk_spikes(workload.workload_features(read_samples(spark, base_dir)))
    return f.select("sample_id", "vm_id", "disk_total_kbps", "vm_p95", "is_high_disk_spike")


def vm_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return workload.vm_daily_from_samples(read_samples(spark, base_dir))


def publish_vm_daily(spark: SparkSession, samples: DataFrame, root: str) -> DataFrame:
    """Publish the VM daily table of a delivery of samples if its gate passes; return the published table.

    A delivery that fails raises ``GateFailed`` with every failed check, and the last
    good table stays published.
    """
    use_utc(spark)
    features = workload.workload_features(samples)

    def gate(written: dict[str, DataFrame]) -> None:
        quality.enforce(quality.gate_features(features, written["vm_daily_metrics"]), "features")

    sinks.publish_run(spark, root, {"vm_daily_metrics": (workload.vm_daily_from_samples(samples), [])}, gate)
    return sinks.read_published(spark, root, "vm_daily_metrics")


def approx_vm_daily_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return workload.approx_vm_daily_p95(read_samples(spark, base_dir))


# --- topology -------------------------------------------------------------------------------


def vm_mapping_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return topology.current_mapping(read_table(spark, base_dir, "vm_clusters"))


def cluster_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return topology.assign_clusters(read_table(spark, base_dir, "vm_samples"))


def cluster_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return topology.cluster_distribution(topology.current_mapping(read_table(spark, base_dir, "vm_clusters")))


def vm_cluster_join(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return plan.joined.select(
        "vm_id", "trace_type", "date", "cluster_name", *topology.LABELS, "trace_type_mismatch"
    )


def unmapped_vm_days(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return topology.unmapped_vm_days(plan.vm_daily, plan.vm_clusters)


# --- cluster rollups --------------------------------------------------------------------------


def cluster_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).cluster_daily


def cluster_monthly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).cluster_monthly


def approx_distinct_vms_per_cluster_day(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    mapping = topology.current_mapping(read_table(spark, base_dir, "vm_clusters"))
    return clusters.approx_vms_per_cluster_day(read_table(spark, base_dir, "vm_samples"), mapping)


# --- capacity -------------------------------------------------------------------------------


def capacity_inventory_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).inventory


def opening_balance_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).openings.drop("usable_capacity_tb")


def capacity_ledger_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).ledger_daily


def capacity_ledger_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_ledger_monthly_table(capacity_plan(spark, base_dir))


def capacity_ledger_scaled_by_vms(spark: SparkSession, base_dir: str) -> DataFrame:
    led = capacity_plan(spark, base_dir).ledger(scale_by_vms=True)
    return led.select(
        "date",
        "cluster_name",
        "vm_count",
        "daily_write_tb_estimate",
        "net_new_storage_tb",
        "used_capacity_tb",
        "capacity_utilization_pct",
    )


def latest_cluster_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).latest


def trailing_monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).growth


def fleet_growth_p75(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).growth_p75


# --- pools ----------------------------------------------------------------------------------


def _pool_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return pools.pool_daily_series(read_capacity_history(spark, base_dir))


def pool_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pool_daily(spark, base_dir)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return pools.holdout(_pool_daily(spark, base_dir))


def forecast_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    return pools.flat_forecast(_pool_daily(spark, base_dir), "naive")


def forecast_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return pools.flat_forecast(_pool_daily(spark, base_dir), "moving_average_7d")


def forecast_exp_smoothing(spark: SparkSession, base_dir: str) -> DataFrame:
    return pools.smoothing_state(_pool_daily(spark, base_dir), "exp_smoothing")


def forecast_holt(spark: SparkSession, base_dir: str) -> DataFrame:
    return pools.smoothing_state(_pool_daily(spark, base_dir), "holt_linear")


def forecast_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    e = pools.flat_model_errors(_pool_daily(spark, base_dir))
    return e.select(F.col("key").alias("pool_id"), "model_name", "test_rows", "mae", "rmse", "mape")


def best_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    e = forecasting.select_best(pools.flat_model_errors(_pool_daily(spark, base_dir)))
    return e.where("selected_model_flag").select(
        F.col("key").alias("pool_id"),
        F.col("model_name").alias("selected_model"),
        F.col("mape").alias("best_mape"),
        F.col("rmse").alias("best_rmse"),
    )


def pool_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    b = pools.pool_backtest(_pool_daily(spark, base_dir))
    return b.select(F.col("key").alias("pool_id"), "model_name", "mae", "rmse", "mape", "selected_model_flag")


def _pool_outlook(spark: SparkSession, base_dir: str):
    daily = cut_lineage(_pool_daily(spark, base_dir))
    bt = cut_lineage(pools.pool_backtest(daily))
    return daily, pools.pool_outlook(daily, bt)


def pool_capacity_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pool_outlook(spark, base_dir)[1]


def pool_threshold_crossing(spark: SparkSession, base_dir: str) -> DataFrame:
    daily, outlook = _pool_outlook(spark, base_dir)
    return pools.pool_crossings(daily, outlook)


# --- cluster forecasts and risk -------------------------------------------------------------


def model_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).backtest


def capacity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).forecast


def forecast_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).snapshots


def threshold_crossing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    c = capacity_plan(spark, base_dir).crossings
    return c.drop("last_date", "current_utilization_pct")


def capacity_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_plan(spark, base_dir).risk


# --- gates --------------------------------------------------------------------------------


def gate_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    lines, files = _lines(spark, base_dir), _files(spark, base_dir)
    return quality.gate_ingest(ingest.ingest_trace_lines(lines), ingest.ingest_audit(lines, files))


def gate_feature_report(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return quality.gate_features(plan.features, plan.vm_daily)


def gate_mapping_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.gate_mapping(read_table(spark, base_dir, "vm_clusters"), read_table(spark, base_dir, "vm_samples"))


def gate_cluster_metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    unmapped = topology.unmapped_vm_days(plan.vm_daily, plan.vm_clusters)
    monthly = cut_lineage(plan.cluster_monthly)  # the table as written
    return quality.gate_cluster_metrics(plan.vm_clusters, unmapped, plan.cluster_daily, monthly)


def gate_inventory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.gate_inventory(read_table(spark, base_dir, "cluster_inventory"))


def gate_capacity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return quality.gate_capacity(plan.ledger_daily, plan.ledger_monthly)


def gate_forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return quality.gate_forecast(plan.ledger_daily, plan.backtest, plan.forecast)


def gate_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return quality.gate_risk(plan.risk, plan.ledger_daily, RISK_COLUMNS)


def key_coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_coverage(
        read_table(spark, base_dir, "vm_samples"),
        read_table(spark, base_dir, "vm_clusters"),
        read_table(spark, base_dir, "cluster_inventory"),
    )


def table_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster months as published and read back, against their rebuild from the cluster days."""
    plan = capacity_plan(spark, base_dir)
    root = f"{scratch_dir(spark)}/published"
    sinks.publish_run(spark, root, {"cluster_monthly_metrics": (plan.cluster_monthly, [])})
    published = sinks.read_published(spark, root, "cluster_monthly_metrics")
    return quality.monthly_mismatches(published, clusters.cluster_monthly_metrics(plan.cluster_daily))


# --- dashboard ------------------------------------------------------------------------------


def cluster_scoped_risk(
    spark: SparkSession,
    base_dir: str,
    datacenter: str | None = None,
    business_unit: str | None = None,
    storage_platform: str | None = None,
    risk_level: str | None = None,
) -> DataFrame:
    risk = capacity_plan(spark, base_dir).risk
    scoped = dashboard.filter_risk(risk, datacenter, business_unit, storage_platform, risk_level)
    return scoped.select(
        "cluster_name", "datacenter", "business_unit", "storage_platform", "current_utilization_pct", "monthly_growth_tb", "risk_level"
    )


def portfolio_kpis(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return dashboard.portfolio_kpis(dashboard.filter_risk(capacity_plan(spark, base_dir).risk, **filters))


def risk_distribution(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return dashboard.risk_distribution(dashboard.filter_risk(capacity_plan(spark, base_dir).risk, **filters))


def risk_ranking(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return dashboard.risk_ranking(dashboard.filter_risk(capacity_plan(spark, base_dir).risk, **filters))


def actual_vs_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return dashboard.actual_vs_forecast(plan.ledger_daily, plan.forecast)


def forecast_free_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.forecast_free_by_month(capacity_plan(spark, base_dir).forecast)


def workload_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.workload_drivers(capacity_plan(spark, base_dir).cluster_daily)


def write_vs_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return dashboard.write_vs_utilization(plan.cluster_daily, plan.ledger_daily, plan.risk)


def disk_throughput_trend(
    spark: SparkSession,
    base_dir: str,
    datacenter: str | None = None,
    business_unit: str | None = None,
    storage_platform: str | None = None,
) -> DataFrame:
    """Mean disk throughput by day and cluster, for all clusters or those with the given labels."""
    days = capacity_plan(spark, base_dir).cluster_daily
    return dashboard.disk_throughput(days, datacenter, business_unit, storage_platform)


def selected_model_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cluster's selected forecasting model and its error in the backtest."""
    return dashboard.selected_model_error(capacity_plan(spark, base_dir).backtest)


def inventory_overview(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    plan = capacity_plan(spark, base_dir)
    return dashboard.inventory_overview(plan.inventory, dashboard.filter_risk(plan.risk, **filters))


def model_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.model_performance(capacity_plan(spark, base_dir).backtest)


# --- sinks and round trips ------------------------------------------------------------------


def dashboard_tables(plan: CapacityPlan) -> dict[str, DataFrame]:
    """The eight published dashboard tables under their export names."""
    return {
        "cluster_daily_metrics": plan.cluster_daily,
        "cluster_monthly_metrics": plan.cluster_monthly,
        "capacity_inventory": plan.inventory,
        "cluster_capacity_daily": plan.ledger_daily,
        "cluster_capacity_monthly": capacity_ledger_monthly_table(plan),
        "model_backtest_results": plan.backtest,
        "forecast_results": plan.forecast,
        "capacity_risk_summary": plan.risk,
    }


def capacity_ledger_monthly_table(plan: CapacityPlan) -> DataFrame:
    return plan.ledger_monthly.select(
        "month",
        "cluster_name",
        "usable_capacity_tb",
        "raw_capacity_tb",
        "monthly_write_tb_estimate",
        "monthly_net_new_storage_tb",
        "starting_used_tb",
        "starting_utilization_tier",
        "used_capacity_tb",
        "free_capacity_tb",
        "capacity_utilization_pct",
    )


def bi_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark)
    return sinks.export_tables(dashboard_tables(capacity_plan(spark, base_dir)), out)


def gate_export_readback(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark)
    written = sinks.export_tables(dashboard_tables(capacity_plan(spark, base_dir)), out)
    return sinks.read_back_exports(spark, out, written)


def stage_table_csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    daily = capacity_plan(spark, base_dir).cluster_daily
    path = f"{(out_dir or scratch_dir(spark)).rstrip('/')}/cluster_daily_metrics"
    sinks.write_csv(daily, path)
    back = sinks.read_csv(spark, path, daily.schema)
    return back.select("date", "cluster_name", "vm_count", "avg_disk_write_kbps", "high_disk_spike_count")


def samples_by_month_partition(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    samples = read_table(spark, base_dir, "vm_samples")
    path = f"{(out_dir or scratch_dir(spark)).rstrip('/')}/vm_samples_by_month"
    sinks.write_by_month(samples, path)
    schema = samples.schema.add("month", "date")
    back = sinks.read_by_month(spark, path, schema)
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("vm_id").alias("vms"))


def publish_ingest(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, stop_part_way: bool = False) -> str:
    """Ingest trace lines and publish samples (by month) and the audit as one version.

    With ``stop_part_way`` the sample write fails after its first row, which is how a
    stopped run is exercised; such a run never becomes visible.
    """
    use_utc(spark)
    samples = ingest.ingest_trace_lines(lines)
    if stop_part_way:
        samples = samples.withColumn(
            "month",
            F.when(F.monotonically_increasing_id() > 0, F.raise_error(F.lit("ingest stopped part way"))).otherwise(F.col("month")),
        )
    audit = ingest.ingest_audit(lines, files)
    return sinks.publish_run(spark, root, {"vm_samples": (samples, ["month"]), "ingest_audit": (audit, [])})


def ingest_rerun_after_stop(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run an ingest that stops part way, run it again, and read the published samples back."""
    root = f"{(out_dir or scratch_dir(spark)).rstrip('/')}/ingest"
    lines = _lines(spark, base_dir)
    files = _files(spark, base_dir)
    try:
        publish_ingest(spark, lines, files, root, stop_part_way=True)
    except Exception as stopped:  # the simulated stop surfaces as a failed Spark job
        if "ingest stopped part way" not in str(stopped):
            raise
    publish_ingest(spark, lines, files, root)
    back = sinks.read_published(spark, root, "vm_samples")
    return back.select("line_id", "vm_id", "datetime", "month", "disk_write_kbps")


def capacity_headroom_by_datacenter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's and the horizon's headroom by datacenter and business unit, with subtotals."""
    plan = capacity_plan(spark, base_dir)
    return dashboard.headroom_rollup(plan.risk, plan.forecast, plan.settings.horizon)


def vm_top_writers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five VMs writing most in each cluster over its newest 30 days."""
    return dashboard.top_writers(capacity_plan(spark, base_dir).joined)


def pool_cluster_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measured pool usage per cluster and day against the write-rate ledger."""
    plan = capacity_plan(spark, base_dir)
    return pools.pool_cluster_reconcile(_pool_daily(spark, base_dir), plan.ledger_daily)


# --- growth and planning ----------------------------------------------------------------------


def cluster_growth_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cluster's growth over its newest 30 days by VM and by pool."""
    plan = capacity_plan(spark, base_dir)
    return growth.growth_attribution(plan.joined, plan.cluster_daily, cut_lineage(_pool_daily(spark, base_dir)))


def retention_factor_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of what each cluster writes stays stored, against the factor that the ledger assumes."""
    return growth.retention_calibration(capacity_plan(spark, base_dir).joined, cut_lineage(_pool_daily(spark, base_dir)))


def capacity_expansion_plan(spark: SparkSession, base_dir: str, limit_pct: float = 80.0) -> DataFrame:
    """Terabytes that each cluster must gain, and by when, to stay within a utilization limit."""
    plan = capacity_plan(spark, base_dir)
    return capacity.expansion_plan(plan.latest, plan.forecast, plan.inventory, limit_pct)


def pool_forecast_horizon_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far off each model's past forecasts of every pool were, 30, 90 and 180 days ahead."""
    series = cut_lineage(pools.as_series(_pool_daily(spark, base_dir)))
    return forecasting.horizon_accuracy(series, DEFAULT_SETTINGS.snapshot_steps).withColumnRenamed("key", "pool_id")


def restated_history_days(spark: SparkSession, base_dir: str, known_at: dt.datetime | None = None) -> DataFrame:
    """Days of each history table that rows arriving after known_at changed, so that reports on them can be refreshed.

    known_at is seven days before the latest sample's arrival unless given. Rows
    without an arrival time count as known.
    """
    use_utc(spark)
    samples, mapping = read_samples(spark, base_dir), read_table(spark, base_dir, "vm_clusters")
    history = read_capacity_history(spark, base_dir)
    if known_at is None:
        known_at = samples.agg(F.max("received_at") - F.expr("INTERVAL 7 DAYS")).first()[0]

    def known(rows: DataFrame, arrived: str) -> DataFrame:
        return rows.where(F.coalesce(F.col(arrived) <= F.lit(known_at), F.lit(True)))

    before = CapacityPlan(known(samples, "received_at"), known(mapping, "updated_at"), None, None)
    now = CapacityPlan(samples, mapping, None, None)
    labels = topology.LABELS
    tables = {
        "vm_daily_features": (before.vm_daily, now.vm_daily, ["vm_id", "trace_type", "date"], ()),
        "cluster_daily_metrics": (before.cluster_daily, now.cluster_daily, ["date", "cluster_name"], labels),
        "cluster_monthly_metrics": (before.cluster_monthly, now.cluster_monthly, ["month", "cluster_name"], labels),
        "pool_daily_series": (
            pools.pool_daily_series(known(history, "recorded_at")),
            pools.pool_daily_series(history),
            ["pool_id", "reading_date"],
            ("series_rows",),
        ),
    }
    found = []
    for name, (old, new, keys, ignore) in tables.items():
        day = next(k for k in keys if k in ("date", "month", "reading_date"))
        found.append(restatement.restated_days(old, new, keys, day, ignore).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)
