"""Where storage growth comes from: write rates of VMs against measured usage of pools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SETTINGS, PlanSettings
from tidemark.operators.asof import asof_join
from tidemark.operators.capacity import daily_write_tb


def _pools(pool_days: DataFrame) -> DataFrame:
    """Each pool with the cluster that its latest reading names."""
    newest = F.max_by(F.col("cluster_name"), F.col("reading_date"))
    return pool_days.groupBy("pool_id").agg(newest.alias("cluster_name"), F.max("reading_date").alias("latest"))


def _at_window_edges(pool_days: DataFrame, windows: DataFrame) -> DataFrame:
    """Each pool's last reading by the end of its cluster's window (``end``) and before the window (``start``)."""
    readings = pool_days.select("pool_id", "reading_date", "used_tb", "usable_tb")
    pools = _pools(pool_days).join(windows, "cluster_name").withColumn("_before", F.date_sub("first_date", 1))
    ends = asof_join(pools, readings, "pool_id", "last_date", "reading_date", "end")
    return asof_join(ends, readings, "pool_id", "_before", "reading_date", "start").drop("_before")


def _share(growth: Column, *by: str) -> Column:
    total = F.sum(F.abs(growth)).over(Window.partitionBy(*by))
    return F.when(total > 0, growth / total)


def growth_attribution(
    joined: DataFrame, cluster_days: DataFrame, pool_days: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each cluster's growth over its newest days by VM (from write rates) and by pool (as measured).

    joined has VM days with their cluster, pool_days one reading a pool and day. A
    VM's part of a cluster's mean write rate counts, so that VMs sum to the growth that
    the ledger books. A cluster without VM days is measured over as many days up to its
    pools' latest reading.
    """
    newest = Window.partitionBy("cluster_name").orderBy(F.desc("date"))
    days = cluster_days.select("cluster_name", "date").withColumn("_n", F.row_number().over(newest))
    windows = days.where(F.col("_n") <= settings.growth_rows).groupBy("cluster_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    of_day = Window.partitionBy("cluster_name", "date")
    rates = joined.where(F.col("cluster_name").isNotNull()).select("cluster_name", "date", "vm_id", "avg_disk_write_kbps")
    rates = rates.withColumn("_part", F.col("avg_disk_write_kbps") / F.count("avg_disk_write_kbps").over(of_day))
    inside = rates.join(windows, "cluster_name").where(F.col("date").between(F.col("first_date"), F.col("last_date")))
    written = F.coalesce(F.sum(daily_write_tb(F.col("_part"))), F.lit(0.0)) * settings.retention_factor
    vms = inside.groupBy("cluster_name", F.col("vm_id").alias("member_id")).agg(written.alias("growth_tb"))
    vms = vms.withColumns({"member_kind": F.lit("vm"), "usable_change_tb": F.lit(None).cast("double")})

    measured = _pools(pool_days).groupBy("cluster_name").agg(F.max("latest").alias("last_date"))
    alone = measured.join(windows, "cluster_name", "left_anti").where("cluster_name is not null")
    alone = alone.select("cluster_name", F.date_sub("last_date", settings.growth_rows - 1).alias("first_date"), "last_date")
    edges = _at_window_edges(pool_days, windows.unionByName(alone)).where(F.col("end").isNotNull())

    def change(c: str) -> Column:
        return F.col(f"end.{c}") - F.when(F.col("start").isNull(), 0.0).otherwise(F.col(f"start.{c}"))

    pools = edges.select(
        "cluster_name",
        F.col("pool_id").cast("string").alias("member_id"),
        change("used_tb").alias("growth_tb"),
        F.lit("pool").alias("member_kind"),
        change("usable_tb").alias("usable_change_tb"),
    )
    share = _share(F.col("growth_tb"), "cluster_name", "member_kind").alias("growth_share")
    members = vms.unionByName(pools)
    return members.select("cluster_name", "member_kind", "member_id", "growth_tb", share, "usable_change_tb")


def retention_calibration(joined: DataFrame, pool_days: DataFrame) -> DataFrame:
    """How much of what each cluster's VMs write stays stored in its pools, with a fleet row under a null name.

    Only pools with a reading before the cluster's first VM day and one since count: the
    first data of a later pool was not written in that time. The fleet row sums clusters with such pools.
    """
    written = F.coalesce(F.sum(daily_write_tb(F.col("avg_disk_write_kbps"))), F.lit(0.0))
    clusters = joined.where(F.col("cluster_name").isNotNull()).groupBy("cluster_name").agg(
        written.alias("written_tb"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    edges = _at_window_edges(pool_days, clusters.drop("written_tb"))
    whole = edges.where(F.col("start").isNotNull() & (F.col("end.reading_date") >= F.col("first_date")))
    pools = whole.groupBy("cluster_name").agg(
        F.count(F.lit(1)).alias("pools_measured"), F.sum(F.col("end.used_tb") - F.col("start.used_tb")).alias("measured_growth_tb")
    )
    rows = clusters.select("cluster_name", "written_tb").join(pools, "cluster_name", "left")
    counted = F.coalesce("pools_measured", F.lit(0)).alias("pools_measured")
    rows = rows.select("cluster_name", "written_tb", counted, "measured_growth_tb")
    fleet = rows.where("pools_measured > 0").agg(
        F.lit(None).cast("string").alias("cluster_name"),
        F.coalesce(F.sum("written_tb"), F.lit(0.0)).alias("written_tb"),
        F.coalesce(F.sum("pools_measured"), F.lit(0)).alias("pools_measured"),
        F.sum("measured_growth_tb").alias("measured_growth_tb"),
    )
    factor = F.when(F.col("written_tb") > 0, F.col("measured_growth_tb") / F.col("written_tb"))
    return rows.unionByName(fleet).withColumn("retention_factor", factor)
