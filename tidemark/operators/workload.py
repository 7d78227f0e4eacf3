"""Workload features, disk-spike flags and VM daily rollups.

Each VM's whole-history p95 is found first and stored, one row per VM. The
samples are then read once more, joined with it (as a broadcast where it is
small) and rolled up by (vm_id, trace_type, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SETTINGS, PlanSettings
from tidemark.operators.grouping import group_percentile

FEATURE_COLUMNS = (
    "memory_utilization_pct",
    "disk_total_kbps",
    "network_total_kbps",
    "disk_write_ratio",
    "disk_read_ratio",
)

DAILY_METRICS = (
    "avg_memory_utilization_pct",
    "p95_memory_utilization_pct",
    "avg_disk_read_kbps",
    "avg_disk_write_kbps",
    "avg_disk_total_kbps",
    "p95_disk_total_kbps",
    "avg_network_total_kbps",
)


def workload_features(samples: DataFrame) -> DataFrame:
    """Memory %, disk and network totals and read/write ratios of each sample.

    Memory % is usage over capacity times 100 when capacity is positive, not
    clipped. Totals are null when a part is null. Ratios need a positive disk total.
    """
    cap, use = F.col("memory_capacity_kb"), F.col("memory_usage_kb")
    read, write = F.col("disk_read_kbps"), F.col("disk_write_kbps")
    total = read + write
    return samples.withColumns(
        {
            "memory_utilization_pct": F.when(cap > 0, use / cap * 100.0),
            "disk_total_kbps": total,
            "network_total_kbps": F.col("network_rx_kbps") + F.col("network_tx_kbps"),
            "disk_write_ratio": F.when(total > 0, write / total),
            "disk_read_ratio": F.when(total > 0, read / total),
        }
    )


def vm_disk_p95(features: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Exact whole-history p95 of disk throughput of each VM that has any."""
    return group_percentile(features, ["vm_id"], "disk_total_kbps", settings.spike_quantile, "vm_p95")


def flag_disk_spikes(features: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add vm_p95 and is_high_disk_spike (strictly above the VM's p95; null is false)."""
    flagged = features.join(vm_disk_p95(features, settings), "vm_id", "left")
    return flagged.withColumn(
        "is_high_disk_spike", F.coalesce(F.col("disk_total_kbps") > F.col("vm_p95"), F.lit(False))
    )


def sample_day(samples: DataFrame, time_col: str = "sample_time") -> DataFrame:
    """Attach the UTC day of each sample as ``date`` (the session zone is UTC)."""
    return samples.withColumn("date", F.to_date(F.col(time_col)))


def vm_daily_metrics(flagged: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per (vm_id, trace_type, date): means, exact daily p95s and spike counts.

    A day of one VM is a small group (86,400 values at one sample a second), so
    Spark's own exact percentile serves here.
    """
    keys = ["vm_id", "trace_type", "date"]
    q = settings.daily_quantile
    return flagged.groupBy(*keys).agg(
        F.avg("memory_utilization_pct").alias("avg_memory_utilization_pct"),
        F.percentile("memory_utilization_pct", q).alias("p95_memory_utilization_pct"),
        F.avg("disk_read_kbps").alias("avg_disk_read_kbps"),
        F.avg("disk_write_kbps").alias("avg_disk_write_kbps"),
        F.avg("disk_total_kbps").alias("avg_disk_total_kbps"),
        F.percentile("disk_total_kbps", q).alias("p95_disk_total_kbps"),
        F.avg("network_total_kbps").alias("avg_network_total_kbps"),
        F.count_if("is_high_disk_spike").cast("bigint").alias("high_disk_spike_count"),
    )


def vm_daily_from_samples(samples: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Samples with sample_time to the VM daily table: features, spikes, rollup."""
    return vm_daily_metrics(flag_disk_spikes(workload_features(sample_day(samples)), settings), settings)


def approx_vm_daily_p95(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based daily p95s per VM, with the exact count of disk totals.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries map-side, so its memory does not grow with the
    group. At the default accuracy the rank error is at most 1/10,000.
    """
    f = workload_features(sample_day(samples))
    return f.groupBy("vm_id", "date").agg(
        F.percentile_approx("memory_utilization_pct", 0.95, accuracy).alias("approx_p95_memory_utilization_pct"),
        F.percentile_approx("disk_total_kbps", 0.95, accuracy).alias("approx_p95_disk_total_kbps"),
        F.count("disk_total_kbps").alias("sample_count"),
    )
