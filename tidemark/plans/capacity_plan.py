"""The capacity plan as one lazily composed set of DataFrames.

``CapacityPlan`` wires the operators together: samples -> features and spike
flags -> VM days -> cluster days and months -> inventory, openings and the
ledger -> backtest and forecast -> risk. Each stage is built on first use
and cached when several later stages read it, so one job that publishes
many tables scans the samples once.

Fleet-wide quantities (cluster assignment, opening tiers, the growth
quantile) are computed on the whole fleet before any dashboard filter.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SETTINGS, RISK_ACTIONS, PlanSettings
from tidemark.operators import capacity, clusters, forecasting, topology, workload
from tidemark.sources.tables import cut_lineage

RISK_COLUMNS = (
    "cluster_name",
    "datacenter",
    "business_unit",
    "storage_platform",
    "current_used_tb",
    "usable_capacity_tb",
    "current_utilization_pct",
    "forecast_30d_utilization_pct",
    "forecast_90d_utilization_pct",
    "forecast_180d_utilization_pct",
    "days_until_80_pct",
    "days_until_85_pct",
    "days_until_90_pct",
    "months_until_80_pct",
    "months_until_85_pct",
    "months_until_90_pct",
    "monthly_growth_tb",
    "risk_level",
    "recommended_action",
)

FORECAST_COLUMNS = (
    "cluster_name",
    "forecast_date",
    "selected_model",
    "forecast_used_tb",
    "forecast_utilization_pct",
    "forecast_free_capacity_tb",
    "breach_80_flag",
    "breach_85_flag",
    "breach_90_flag",
)


def risk_level(current, d90, d85, growth, p75) -> F.Column:
    """First match wins; a null input never matches."""
    crit = F.coalesce((current >= 90) | (d90 <= 90), F.lit(False))
    high = F.coalesce((current >= 85) | (d85 <= 180), F.lit(False))
    med = F.coalesce((current >= 75) | (growth >= p75), F.lit(False))
    return F.when(crit, "Critical").when(high, "High").when(med, "Medium").otherwise("Low")


def action_for(level: F.Column) -> F.Column:
    return F.create_map(*[x for k, v in RISK_ACTIONS.items() for x in (F.lit(k), F.lit(v))])[level]


class CapacityPlan:
    """All stages of the plan over one set of input tables."""

    def __init__(
        self,
        samples: DataFrame,
        vm_clusters: DataFrame | None,
        inventory: DataFrame,
        opening_usage: DataFrame,
        settings: PlanSettings = DEFAULT_SETTINGS,
        cache: bool = True,
    ):
        self.samples = samples
        self.vm_clusters = vm_clusters
        self.inventory_supplied = inventory
        self.opening_usage = opening_usage
        self.settings = settings
        self.cache = cache

    def _k(self, df: DataFrame) -> DataFrame:
        """Stage boundary: materialize reliably when the plan is shared by many outputs."""
        return cut_lineage(df) if self.cache else df

    # --- workload -------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        return workload.workload_features(workload.sample_day(self.samples))

    @cached_property
    def flagged(self) -> DataFrame:
        return workload.flag_disk_spikes(self.features, self.settings)

    @cached_property
    def vm_daily(self) -> DataFrame:
        return self._k(workload.vm_daily_metrics(self.flagged, self.settings))

    # --- topology -------------------------------------------------------
    @cached_property
    def mapping(self) -> DataFrame:
        if self.vm_clusters is None:
            return self._k(topology.assign_clusters(self.samples, self.settings))
        return topology.current_mapping(self.vm_clusters)

    @cached_property
    def joined(self) -> DataFrame:
        return topology.join_vm_days(self.vm_daily, self.mapping)

    @cached_property
    def cluster_daily(self) -> DataFrame:
        return self._k(clusters.cluster_daily_metrics(self.joined))

    @cached_property
    def cluster_monthly(self) -> DataFrame:
        return clusters.cluster_monthly_metrics(self.cluster_daily)

    # --- capacity -------------------------------------------------------
    @cached_property
    def active_clusters(self) -> DataFrame:
        return capacity.active_clusters(self.cluster_daily)

    @cached_property
    def inventory(self) -> DataFrame:
        return capacity.fill_inventory(self.active_clusters, self.inventory_supplied, self.settings)

    @cached_property
    def openings(self) -> DataFrame:
        return capacity.opening_balances(self.inventory, self.opening_usage, self.settings)

    def ledger(self, scale_by_vms: bool = False) -> DataFrame:
        return capacity.capacity_ledger(self.cluster_daily, self.inventory, self.openings, self.settings, scale_by_vms)

    @cached_property
    def ledger_full(self) -> DataFrame:
        return self._k(self.ledger())

    @cached_property
    def ledger_daily(self) -> DataFrame:
        return capacity.ledger_daily_table(self.ledger_full)

    @cached_property
    def ledger_monthly(self) -> DataFrame:
        return capacity.ledger_monthly(self.ledger_full)

    @cached_property
    def latest(self) -> DataFrame:
        return capacity.latest_state(self.ledger_full)

    @cached_property
    def growth(self) -> DataFrame:
        return capacity.trailing_growth(self.ledger_full, self.settings)

    @cached_property
    def growth_p75(self) -> DataFrame:
        return capacity.fleet_growth_quantile(self.growth, self.settings)

    # --- forecasting ----------------------------------------------------
    @cached_property
    def series(self) -> DataFrame:
        return self.ledger_full.select(
            F.col("cluster_name").alias("key"), F.col("date").alias("t"), F.col("used_capacity_tb").alias("y")
        )

    @cached_property
    def backtest_keyed(self) -> DataFrame:
        return self._k(forecasting.backtest(self.series, self.settings))

    @cached_property
    def backtest(self) -> DataFrame:
        return self.backtest_keyed.select(
            F.col("key").alias("cluster_name"), "model_name", "mae", "rmse", "mape", "selected_model_flag"
        )

    @cached_property
    def forecast(self) -> DataFrame:
        winners = self.backtest_keyed.where("selected_model_flag").select("key", "model_name")
        levels = forecasting.refit_selected(self.series, winners, self.settings)
        steps = forecasting.project(levels, self.settings.horizon)
        usable = self.inventory.select(F.col("cluster_name").alias("key"), "usable_capacity_tb")
        f = steps.join(usable, "key", "left").withColumn("forecast_used_tb", forecasting.floor_at_zero(F.col("value")))
        f = f.withColumns(forecasting.breach_columns("forecast_used_tb", "usable_capacity_tb", self.settings))
        out = f.select(
            F.col("key").alias("cluster_name"),
            "forecast_date",
            F.col("model_name").alias("selected_model"),
            "forecast_used_tb",
            "forecast_utilization_pct",
            F.col("_free").alias("forecast_free_capacity_tb"),
            *[f"breach_{t}_flag" for t in self.settings.thresholds],
        )
        return self._k(out)

    @cached_property
    def snapshots(self) -> DataFrame:
        w = Window.partitionBy("cluster_name").orderBy("forecast_date")
        f = self.forecast.withColumn("_rn", F.row_number().over(w))
        return f.groupBy("cluster_name").agg(
            *[
                F.max(F.when(F.col("_rn") == s, F.col("forecast_utilization_pct"))).alias(f"forecast_{s}d_utilization_pct")
                for s in self.settings.snapshot_steps
            ]
        )

    @cached_property
    def crossings(self) -> DataFrame:
        cur = self.latest.select("cluster_name", "last_date", "current_utilization_pct")
        return forecasting.threshold_days(cur, self.forecast, "cluster_name", "last_date", self.settings)

    @cached_property
    def labels(self) -> DataFrame:
        return self.active_clusters

    @cached_property
    def risk(self) -> DataFrame:
        g = self.growth.withColumn(
            "_p75", F.percentile("monthly_growth_tb", self.settings.growth_quantile).over(Window.partitionBy())
        )
        j = (
            self.latest.join(self.labels, "cluster_name", "left")
            .join(self.snapshots, "cluster_name", "left")
            .join(self.crossings.drop("last_date", "current_utilization_pct"), "cluster_name", "left")
            .join(g.select("cluster_name", "monthly_growth_tb", "_p75"), "cluster_name", "left")
        )
        level = risk_level(
            F.col("current_utilization_pct"),
            F.col("days_until_90_pct"),
            F.col("days_until_85_pct"),
            F.col("monthly_growth_tb"),
            F.col("_p75"),
        )
        j = j.withColumn("risk_level", level).withColumn("recommended_action", action_for(F.col("risk_level")))
        return j.select(*RISK_COLUMNS)
