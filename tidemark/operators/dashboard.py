"""Dashboard queries over the published risk, ledger, forecast and backtest tables.

The shared filters (datacenter, business unit, platform, risk level) apply
to the risk table after it is complete, so fleet-wide quantities never
depend on a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import RISK_LEVELS


def filter_risk(
    risk: DataFrame,
    datacenter: str | None = None,
    business_unit: str | None = None,
    storage_platform: str | None = None,
    risk_level: str | None = None,
) -> DataFrame:
    """Risk rows matching every filter that is set (exact match)."""
    for col, value in (
        ("datacenter", datacenter),
        ("business_unit", business_unit),
        ("storage_platform", storage_platform),
        ("risk_level", risk_level),
    ):
        if value is not None:
            risk = risk.where(F.col(col) == F.lit(value))
    return risk


def portfolio_kpis(risk: DataFrame) -> DataFrame:
    usable = F.sum("usable_capacity_tb")
    used = F.sum("current_used_tb")
    return risk.agg(
        F.count_distinct("cluster_name").alias("total_clusters"),
        F.count_distinct(F.when(F.col("risk_level") == "Critical", F.col("cluster_name"))).alias("critical_clusters"),
        F.count_distinct(F.when(F.col("risk_level") == "High", F.col("cluster_name"))).alias("high_clusters"),
        usable.alias("total_usable_tb"),
        used.alias("total_used_tb"),
    ).withColumn(
        "fleet_utilization_pct",
        F.when(F.col("total_usable_tb") != 0, F.col("total_used_tb") / F.col("total_usable_tb") * 100.0),
    )


def risk_distribution(risk: DataFrame) -> DataFrame:
    return risk.groupBy("risk_level").agg(F.count_distinct("cluster_name").alias("cluster_count"))


def severity(col: str = "risk_level"):
    return F.array_position(F.array(*[F.lit(x) for x in RISK_LEVELS]), F.col(col))


def risk_ranking(risk: DataFrame) -> DataFrame:
    """Clusters by severity, then 180-day utilization descending (nulls last), then name.

    The risk table has one row per cluster, a dimension-sized input, so the
    ranking window runs over that small table.
    """
    w = Window.orderBy(severity(), F.col("forecast_180d_utilization_pct").desc_nulls_last(), F.col("cluster_name"))
    return risk.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank",
        "cluster_name",
        "datacenter",
        "business_unit",
        "risk_level",
        "current_utilization_pct",
        "forecast_30d_utilization_pct",
        "forecast_90d_utilization_pct",
        "forecast_180d_utilization_pct",
        "days_until_85_pct",
        "days_until_90_pct",
        "recommended_action",
    )


def actual_vs_forecast(ledger: DataFrame, forecast: DataFrame) -> DataFrame:
    actual = ledger.select(
        "cluster_name",
        F.col("date").alias("day"),
        F.lit("actual").alias("kind"),
        F.col("used_capacity_tb").alias("used_tb"),
        F.col("capacity_utilization_pct").alias("utilization_pct"),
    )
    ahead = forecast.select(
        "cluster_name",
        F.col("forecast_date").alias("day"),
        F.lit("forecast").alias("kind"),
        F.col("forecast_used_tb").alias("used_tb"),
        F.col("forecast_utilization_pct").alias("utilization_pct"),
        "selected_model",
        "breach_80_flag",
        "breach_85_flag",
        "breach_90_flag",
    )
    return actual.unionByName(ahead, allowMissingColumns=True)


def forecast_free_by_month(forecast: DataFrame) -> DataFrame:
    f = forecast.withColumn("month", F.trunc("forecast_date", "month"))
    return f.groupBy("cluster_name", "month").agg(
        F.max("forecast_date").alias("last_forecast_date"),
        F.max_by("forecast_free_capacity_tb", "forecast_date").alias("free_capacity_tb"),
    )


def workload_drivers(cluster_daily: DataFrame) -> DataFrame:
    """Rollup of write rate, p95 throughput and spikes: cluster, business unit, datacenter, total."""
    r = cluster_daily.rollup("datacenter", "business_unit", "cluster_name").agg(
        F.avg("avg_disk_write_kbps").alias("avg_disk_write_kbps"),
        F.avg("p95_disk_total_kbps").alias("p95_disk_total_kbps"),
        F.sum("high_disk_spike_count").cast("bigint").alias("high_disk_spike_count"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "cluster")
        .when(F.col("_g") == 1, "business_unit")
        .when(F.col("_g") == 3, "datacenter")
        .otherwise("total")
    )
    return r.select(
        level.alias("level"),
        "datacenter",
        "business_unit",
        "cluster_name",
        "avg_disk_write_kbps",
        "p95_disk_total_kbps",
        "high_disk_spike_count",
    )


def write_vs_utilization(cluster_daily: DataFrame, ledger: DataFrame, risk: DataFrame) -> DataFrame:
    d = cluster_daily.select("cluster_name", "date", "avg_disk_write_kbps", "vm_count")
    led = ledger.select("cluster_name", "date", "capacity_utilization_pct")
    r = risk.select("cluster_name", "risk_level")
    return d.join(led, ["cluster_name", "date"]).join(r, "cluster_name").select(
        "cluster_name", "date", "avg_disk_write_kbps", "vm_count", "capacity_utilization_pct", "risk_level"
    )


def inventory_overview(inventory: DataFrame, filtered_risk: DataFrame) -> DataFrame:
    return inventory.join(filtered_risk.select("cluster_name"), "cluster_name", "left_semi").select(
        "cluster_name",
        "raw_capacity_tb",
        "usable_capacity_tb",
        "protection_overhead_pct",
        "metadata_overhead_pct",
        "reserved_capacity_pct",
        "inventory_type",
    )


def disk_throughput(
    cluster_daily: DataFrame,
    datacenter: str | None = None,
    business_unit: str | None = None,
    storage_platform: str | None = None,
) -> DataFrame:
    """Mean reads plus writes of each cluster and day; an unset label means any."""
    wanted = {"datacenter": datacenter, "business_unit": business_unit, "storage_platform": storage_platform}
    for column, label in wanted.items():
        if label is not None:
            cluster_daily = cluster_daily.where(F.col(column) == label)
    return cluster_daily.select("date", "cluster_name", "avg_disk_total_kbps")


def selected_model_error(backtest: DataFrame) -> DataFrame:
    """The winning model of each cluster with its mean absolute percentage error."""
    return backtest.where("selected_model_flag").select("cluster_name", F.col("model_name").alias("selected_model"), "mape")


def model_performance(backtest: DataFrame) -> DataFrame:
    return backtest.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("clusters_scored"),
        F.count_if("selected_model_flag").alias("wins"),
        F.avg("mae").alias("mean_mae"),
        F.avg("rmse").alias("mean_rmse"),
        F.avg("mape").alias("mean_mape"),
    )


def headroom_rollup(risk: DataFrame, forecast: DataFrame, horizon: int = 180) -> DataFrame:
    """Capacity headroom rolled up by datacenter and business unit, with subtotals.

    Used, usable and free terabytes today and at the end of the forecast
    horizon, utilization as a ratio of sums, and the number of clusters at
    Critical or High risk. Level names: 'business_unit', 'datacenter', 'total'.
    """
    w = Window.partitionBy("cluster_name").orderBy("forecast_date")
    end = (
        forecast.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == horizon)
        .select("cluster_name", F.col("forecast_used_tb").alias("_end_used"))
    )
    j = risk.join(end, "cluster_name", "left")
    r = j.rollup("datacenter", "business_unit").agg(
        F.count_distinct("cluster_name").alias("clusters"),
        F.count_distinct(F.when(F.col("risk_level").isin("Critical", "High"), F.col("cluster_name"))).alias(
            "clusters_at_risk"
        ),
        F.sum("usable_capacity_tb").alias("usable_tb"),
        F.sum("current_used_tb").alias("used_tb"),
        F.sum(F.when(F.col("usable_capacity_tb").isNotNull(), F.col("_end_used"))).alias("forecast_used_tb"),
        F.sum(F.when(F.col("_end_used").isNotNull(), F.col("usable_capacity_tb"))).alias("_usable_with_forecast"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "business_unit").when(F.col("_g") == 1, "datacenter").otherwise("total")
    return r.select(
        level.alias("level"),
        "datacenter",
        "business_unit",
        "clusters",
        "clusters_at_risk",
        "usable_tb",
        "used_tb",
        (F.col("usable_tb") - F.col("used_tb")).alias("free_tb"),
        F.when(F.col("usable_tb") != 0, F.col("used_tb") / F.col("usable_tb") * 100.0).alias("utilization_pct"),
        "forecast_used_tb",
        F.when(
            F.col("_usable_with_forecast") != 0, F.col("forecast_used_tb") / F.col("_usable_with_forecast") * 100.0
        ).alias("forecast_utilization_pct"),
    )


def top_writers(joined_vm_days: DataFrame, days: int = 30, top: int = 5) -> DataFrame:
    """The VMs with the highest mean write rate over each cluster's newest ``days`` days.

    A top-k report: ``top`` rows per cluster, ranked by mean write rate,
    with each VM's share of the cluster's summed mean write rate. The window
    is per cluster and the row limit lets Spark keep only the leading rows
    of each cluster before the shuffle.
    """
    mapped = joined_vm_days.where(F.col("cluster_name").isNotNull())
    last = mapped.groupBy("cluster_name").agg(F.max("date").alias("_last"))
    recent = mapped.join(last, "cluster_name").where(F.col("date") > F.date_sub(F.col("_last"), days))
    per_vm = recent.groupBy("cluster_name", "vm_id").agg(
        F.avg("avg_disk_write_kbps").alias("mean_write_kbps"), F.count(F.lit(1)).alias("days_seen")
    )
    total = per_vm.groupBy("cluster_name").agg(F.sum("mean_write_kbps").alias("_total"))
    w = Window.partitionBy("cluster_name").orderBy(F.col("mean_write_kbps").desc_nulls_last(), F.col("vm_id"))
    ranked = per_vm.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.join(total, "cluster_name").select(
        "cluster_name",
        "rank",
        "vm_id",
        "mean_write_kbps",
        "days_seen",
        F.when(F.col("_total") > 0, F.col("mean_write_kbps") / F.col("_total")).alias("write_share"),
    )
