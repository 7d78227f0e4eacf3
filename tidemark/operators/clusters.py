"""Cluster daily and monthly workload rollups.

Monthly figures are built from the daily table, not from VMs: each day
weighs the same, and ``vm_count`` is the largest daily count. Both rollups
run on already-aggregated rows (one per VM day, then one per cluster day),
so their shuffles are small next to the sample scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.topology import LABELS, join_vm_days
from tidemark.operators.workload import DAILY_METRICS

CLUSTER_DAILY_COLUMNS = ("date", "cluster_name", *LABELS, "vm_count", *DAILY_METRICS, "high_disk_spike_count")
CLUSTER_MONTHLY_COLUMNS = ("month", "cluster_name", *LABELS, "vm_count", *DAILY_METRICS, "high_disk_spike_count")


def cluster_daily_metrics(joined: DataFrame) -> DataFrame:
    """Roll mapped VM days up to (date, cluster_name): distinct VMs, plain means, summed spikes."""
    mapped = joined.where(F.col("cluster_name").isNotNull())
    out = mapped.groupBy("date", "cluster_name").agg(
        *[F.min(c).alias(c) for c in LABELS],
        F.count_distinct("vm_id").alias("vm_count"),
        *[F.avg(c).alias(c) for c in DAILY_METRICS],
        F.sum("high_disk_spike_count").cast("bigint").alias("high_disk_spike_count"),
    )
    return out.select(*CLUSTER_DAILY_COLUMNS)


def cluster_daily_from_vm_days(vm_daily: DataFrame, mapping: DataFrame) -> DataFrame:
    return cluster_daily_metrics(join_vm_days(vm_daily, mapping))


def cluster_monthly_metrics(daily: DataFrame) -> DataFrame:
    """Roll cluster days up to months: mean of daily values, largest daily VM count, summed spikes."""
    out = daily.withColumn("month", F.trunc("date", "month")).groupBy("month", "cluster_name").agg(
        *[F.min(c).alias(c) for c in LABELS],
        F.max("vm_count").alias("vm_count"),
        *[F.avg(c).alias(c) for c in DAILY_METRICS],
        F.sum("high_disk_spike_count").cast("bigint").alias("high_disk_spike_count"),
    )
    return out.select(*CLUSTER_MONTHLY_COLUMNS)


def approx_vms_per_cluster_day(samples: DataFrame, mapping: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of active VMs per cluster and day, with exact sample rows.

    The sketch is merged map-side, so a cluster day costs a few kilobytes of
    state however many VMs and samples it holds.
    """
    m = mapping.select("vm_id", "cluster_name")
    s = samples.select("vm_id", F.to_date("sample_time").alias("date"))
    return s.join(m, "vm_id").groupBy("date", "cluster_name").agg(
        F.approx_count_distinct("vm_id", rsd).alias("approx_vm_count"),
        F.count(F.lit(1)).alias("sample_rows"),
    )
