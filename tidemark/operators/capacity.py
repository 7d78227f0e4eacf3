"""Capacity inventory, opening balances and the daily / monthly storage ledger.

The inventory and the opening balances are supplied tables; clusters they
miss are filled with repeatable values drawn within the platform's ranges
(keyed by cluster name, so a value never depends on partitioning). The
ledger turns each cluster's mean write rate into stored terabytes and keeps
a running balance with a window per cluster, whose rows are calendar days.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SETTINGS, INVENTORY_RANGES, OPENING_TIERS, PlanSettings
from tidemark.functions.hashing import keyed_uniform
from tidemark.operators.topology import LABELS

SECONDS_PER_DAY = 86400.0
KB_PER_TB = float(1024**3)

INVENTORY_COLUMNS = (
    "cluster_name",
    *LABELS,
    "raw_capacity_tb",
    "usable_capacity_tb",
    "protection_overhead_pct",
    "metadata_overhead_pct",
    "reserved_capacity_pct",
    "inventory_type",
)
INVENTORY_NUMBERS = INVENTORY_COLUMNS[4:9]

LEDGER_DAILY_COLUMNS = (
    "date",
    "cluster_name",
    "usable_capacity_tb",
    "raw_capacity_tb",
    "daily_write_tb_estimate",
    "net_new_storage_tb",
    "starting_used_tb",
    "starting_utilization_tier",
    "used_capacity_tb",
    "free_capacity_tb",
    "capacity_utilization_pct",
)


def utilization(used: Column, usable: Column) -> Column:
    """used / usable * 100, null when usable is zero or null."""
    return F.when(usable != 0, used / usable * 100.0)


def active_clusters(cluster_daily: DataFrame) -> DataFrame:
    """Distinct clusters of the daily rollup with one set of labels each."""
    return cluster_daily.groupBy("cluster_name").agg(*[F.min(c).alias(c) for c in LABELS])


def trace_type_of_cluster(name: Column) -> Column:
    return F.when(name.startswith("RND-"), F.lit("Rnd")).otherwise(F.lit("fastStorage"))


def _range(trace: Column, field: str, seed: int, key: Column) -> Column:
    fs_lo, fs_hi = INVENTORY_RANGES["fastStorage"][field]
    rn_lo, rn_hi = INVENTORY_RANGES["Rnd"][field]
    return F.when(trace == "Rnd", keyed_uniform(seed, field, key, rn_lo, rn_hi)).otherwise(
        keyed_uniform(seed, field, key, fs_lo, fs_hi)
    )


def fill_inventory(clusters: DataFrame, inventory: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One inventory row per active cluster.

    A supplied row with both raw and usable capacity is taken as it is;
    otherwise the row is simulated within the platform's ranges and labelled
    'Simulated'. Exact repeats in the supplied table count once.
    """
    supplied = inventory.select(*INVENTORY_COLUMNS).distinct().where(
        F.col("raw_capacity_tb").isNotNull() & F.col("usable_capacity_tb").isNotNull()
    )
    # Several complete rows for one cluster: keep the greatest, for a stable result.
    supplied = supplied.groupBy("cluster_name").agg(
        F.max(F.struct(*[F.col(c) for c in INVENTORY_COLUMNS[1:]])).alias("_s")
    ).select("cluster_name", *[F.col(f"_s.{c}").alias(c) for c in INVENTORY_COLUMNS[1:]])
    missing = clusters.join(supplied, "cluster_name", "left_anti")
    name = F.col("cluster_name")
    trace = trace_type_of_cluster(name)
    seed = settings.seed
    raw = _range(trace, "raw_capacity_tb", seed, name)
    filled = missing.select(
        "cluster_name",
        *LABELS,
        raw.alias("raw_capacity_tb"),
        (raw * _range(trace, "usable_ratio", seed, name)).alias("usable_capacity_tb"),
        _range(trace, "protection_overhead_pct", seed, name).alias("protection_overhead_pct"),
        _range(trace, "metadata_overhead_pct", seed, name).alias("metadata_overhead_pct"),
        _range(trace, "reserved_capacity_pct", seed, name).alias("reserved_capacity_pct"),
        F.lit("Simulated").alias("inventory_type"),
    )
    kept = supplied.join(clusters.select("cluster_name"), "cluster_name", "left_semi")
    return kept.select(*INVENTORY_COLUMNS).unionByName(filled)


def opening_balances(
    inventory: DataFrame, opening_usage: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Opening used capacity and utilization tier of every inventory cluster.

    Clusters ranked by name fall into 20 slots by share (8 Low, 5 Watchlist,
    5 Medium, 2 High at 20 clusters). The supplied balance with the latest
    date wins; otherwise usable capacity times a fraction of the tier's range.
    The cluster list is a dimension table (one row per cluster).
    """
    w = Window.orderBy("cluster_name")
    ranked = inventory.select("cluster_name", "usable_capacity_tb").withColumns(
        {"_r": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy())}
    )
    slot = F.floor((F.col("_r") - 1) * 20 / F.col("_n"))
    tier = F.lit(None).cast("string")
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for name, first, last, t_lo, t_hi in reversed(OPENING_TIERS):
        inside = (slot >= first) & (slot <= last)
        tier = F.when(inside, F.lit(name)).otherwise(tier)
        lo = F.when(inside, F.lit(t_lo)).otherwise(lo)
        hi = F.when(inside, F.lit(t_hi)).otherwise(hi)
    ranked = ranked.withColumns({"starting_utilization_tier": tier, "_lo": lo, "_hi": hi})
    given = opening_usage.where(F.col("used_tb").isNotNull()).groupBy("cluster_name").agg(
        F.max_by("used_tb", "as_of").alias("_supplied")
    )
    frac = keyed_uniform(settings.seed, "opening", F.col("cluster_name"), 0.0, 1.0)
    simulated = F.col("usable_capacity_tb") * (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo")))
    out = ranked.join(given, "cluster_name", "left")
    used = F.coalesce(F.col("_supplied"), simulated)
    return out.select(
        "cluster_name",
        "starting_utilization_tier",
        F.when(F.col("_supplied").isNotNull(), "Supplied").otherwise("Simulated").alias("opening_source"),
        used.alias("starting_used_tb"),
        utilization(used, F.col("usable_capacity_tb")).alias("starting_utilization_pct"),
        "usable_capacity_tb",
    )


def daily_write_tb(write_kbps: Column) -> Column:
    """Terabytes written in a day at a mean rate in KB/s."""
    return write_kbps * SECONDS_PER_DAY / KB_PER_TB


def capacity_ledger(
    cluster_daily: DataFrame,
    inventory: DataFrame,
    openings: DataFrame,
    settings: PlanSettings = DEFAULT_SETTINGS,
    scale_by_vms: bool = False,
) -> DataFrame:
    """Daily used / free / utilization ledger per cluster.

    used = opening balance + running sum of net new storage up to the day;
    a day without a write rate adds nothing and the balance carries.
    With ``scale_by_vms`` the write rate is the cluster total (mean x VMs).
    """
    rate = F.col("avg_disk_write_kbps") * F.col("vm_count") if scale_by_vms else F.col("avg_disk_write_kbps")
    base = cluster_daily.select("date", "cluster_name", "vm_count", daily_write_tb(rate).alias("daily_write_tb_estimate"))
    base = base.withColumn("net_new_storage_tb", F.col("daily_write_tb_estimate") * settings.retention_factor)
    inv = inventory.select("cluster_name", "usable_capacity_tb", "raw_capacity_tb")
    op = openings.select("cluster_name", "starting_used_tb", "starting_utilization_tier")
    j = base.join(inv, "cluster_name", "left").join(op, "cluster_name", "left")
    w = Window.partitionBy("cluster_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    used = F.col("starting_used_tb") + F.coalesce(F.sum("net_new_storage_tb").over(w), F.lit(0.0))
    j = j.withColumn("used_capacity_tb", used)
    return j.withColumns(
        {
            "free_capacity_tb": F.col("usable_capacity_tb") - F.col("used_capacity_tb"),
            "capacity_utilization_pct": utilization(F.col("used_capacity_tb"), F.col("usable_capacity_tb")),
        }
    )


def ledger_daily_table(ledger: DataFrame) -> DataFrame:
    return ledger.select(*LEDGER_DAILY_COLUMNS)


def ledger_monthly(ledger: DataFrame) -> DataFrame:
    """Month summary: summed writes and growth, month-end used value, headroom."""
    m = ledger.withColumn("month", F.trunc("date", "month")).groupBy("month", "cluster_name").agg(
        F.max("usable_capacity_tb").alias("usable_capacity_tb"),
        F.max("raw_capacity_tb").alias("raw_capacity_tb"),
        F.coalesce(F.sum("daily_write_tb_estimate"), F.lit(0.0)).alias("monthly_write_tb_estimate"),
        F.coalesce(F.sum("net_new_storage_tb"), F.lit(0.0)).alias("monthly_net_new_storage_tb"),
        F.max("starting_used_tb").alias("starting_used_tb"),
        F.max("starting_utilization_tier").alias("starting_utilization_tier"),
        F.max_by("used_capacity_tb", F.when(F.col("used_capacity_tb").isNotNull(), F.col("date"))).alias(
            "used_capacity_tb"
        ),
    )
    return m.withColumns(
        {
            "free_capacity_tb": F.col("usable_capacity_tb") - F.col("used_capacity_tb"),
            "capacity_utilization_pct": utilization(F.col("used_capacity_tb"), F.col("usable_capacity_tb")),
        }
    )


def latest_state(ledger: DataFrame) -> DataFrame:
    """Each cluster's ledger row at its latest date."""
    row = F.struct("date", "used_capacity_tb", "usable_capacity_tb", "capacity_utilization_pct")
    return ledger.groupBy("cluster_name").agg(F.max_by(row, "date").alias("_r")).select(
        "cluster_name",
        F.col("_r.date").alias("last_date"),
        F.col("_r.used_capacity_tb").alias("current_used_tb"),
        F.col("_r.usable_capacity_tb").alias("usable_capacity_tb"),
        F.col("_r.capacity_utilization_pct").alias("current_utilization_pct"),
    )


def trailing_growth(ledger: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sum of each cluster's newest ``growth_rows`` net-growth rows (rows, not days)."""
    w = Window.partitionBy("cluster_name").orderBy(F.col("date").desc())
    top = ledger.select("cluster_name", "date", "net_new_storage_tb").withColumn("_rn", F.row_number().over(w))
    top = top.where(F.col("_rn") <= settings.growth_rows)
    return top.groupBy("cluster_name").agg(
        F.count(F.lit(1)).cast("int").alias("growth_rows"),
        F.coalesce(F.sum("net_new_storage_tb"), F.lit(0.0)).alias("monthly_growth_tb"),
    )


def expansion_plan(latest: DataFrame, forecast: DataFrame, inventory: DataFrame, limit_pct: float = 80.0) -> DataFrame:
    """Terabytes that each cluster must gain, and by which day, to stay within a utilization limit.

    latest, forecast and inventory are the plan's tables; each cluster of the forecast has a row.
    """
    over = F.col("forecast_utilization_pct") > limit_pct
    ahead = forecast.groupBy("cluster_name").agg(
        F.max("forecast_used_tb").alias("_peak"), F.min(F.when(over, F.col("forecast_date"))).alias("_first")
    )
    capacity = inventory.select("cluster_name", "usable_capacity_tb", "raw_capacity_tb")
    rows = ahead.join(latest.drop("usable_capacity_tb"), "cluster_name", "left").join(capacity, "cluster_name", "left")
    usable, raw = F.col("usable_capacity_tb"), F.col("raw_capacity_tb")
    peak = F.greatest("current_used_tb", "_peak")
    needed_by = F.when(F.col("current_utilization_pct") > limit_pct, F.col("last_date")).otherwise(F.col("_first"))
    # A utilization above the limit by rounding alone still needs a positive amount.
    least = F.when(F.col("needed_by").isNotNull(), sys.float_info.min).otherwise(0.0)
    gap = F.col("peak_used_tb") * 100.0 / limit_pct - usable
    needed = F.when((usable > 0) & F.col("needed_by").isNull(), 0.0).when(gap.isNotNull(), F.greatest(gap, least))
    rows = rows.withColumns({"peak_used_tb": peak, "needed_by": needed_by}).withColumn("needed_usable_tb", needed)
    return rows.select(
        "cluster_name",
        "usable_capacity_tb",
        "raw_capacity_tb",
        "peak_used_tb",
        "needed_usable_tb",
        F.when(usable != 0, F.col("needed_usable_tb") * raw / usable).alias("needed_raw_tb"),
        "needed_by",
    )


def fleet_growth_quantile(growth: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row: the fleet's interpolated growth quantile and the cluster count."""
    return growth.agg(
        F.count(F.lit(1)).alias("cluster_count"),
        F.percentile("monthly_growth_tb", settings.growth_quantile).alias("growth_p75"),
    )
