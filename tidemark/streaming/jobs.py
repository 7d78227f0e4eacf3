"""Bounded runs of the streaming jobs over a folder where input files land.

Each job reads ``source`` (a folder of Parquet files; a micro-batch takes all
that have landed), keeps its state and progress in
checkpoints under ``out_root`` and returns its result table read back.
Calling a job again with the same ``out_root`` resumes from the
checkpoint: files already processed are skipped and new ones are picked
up, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.capacity_plan import CapacityPlan
from tidemark.sources.tables import SAMPLE_METRICS, null_nan, read_table, use_utc
from tidemark.streaming import flows


def _stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream the Parquet files of ``source``."""
    return spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)


def trace_ingest_job(spark: SparkSession, source: str, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Stream trace lines into the sample table and the running per-file audit.

    Returns (samples, audit) read back from their sinks.
    """
    use_utc(spark)
    root = out_root.rstrip("/")
    lines = _stream(spark, source)
    samples_q = flows.start_append(flows.ingest_stream(lines), f"{root}/samples", f"{root}/_checkpoints/samples")
    audit_q = flows.start_upsert(
        flows.audit_stream(lines), f"{root}/audit", ["source_file"], f"{root}/_checkpoints/audit"
    )
    flows.drain(samples_q)
    flows.drain(audit_q)
    return spark.read.parquet(f"{root}/samples"), flows.read_current(spark, f"{root}/audit", ["source_file"])


def vm_daily_job(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Stream samples into current VM daily means and counts, however late a sample arrives."""
    use_utc(spark)
    root = out_root.rstrip("/")
    samples = _stream(spark, source)
    samples = samples.withColumns({m: null_nan(F.col(m)) for m in SAMPLE_METRICS})
    q = flows.start_sums(samples, flows.vm_daily_sums, f"{root}/vm_daily", f"{root}/_checkpoints/vm_daily")
    flows.drain(q)
    return flows.vm_daily_means(flows.read_sums(spark, f"{root}/vm_daily", ["vm_id", "date"]))


def pool_readings_job(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Stream pool readings into the current reading per pool and day."""
    root = out_root.rstrip("/")
    history = _stream(spark, source)
    q = flows.start_upsert(
        flows.pool_reading_stream(history),
        f"{root}/pool_readings",
        ["pool_id", "reading_date"],
        f"{root}/_checkpoints/pool_readings",
    )
    flows.drain(q)
    return flows.read_current(spark, f"{root}/pool_readings", ["pool_id", "reading_date"])


def capacity_refresh_job(spark: SparkSession, source: str, out_root: str, base_dir: str) -> DataFrame:
    """Stream samples and republish the risk table after every micro-batch.

    The mapping, inventory and opening balances are read from ``base_dir``;
    the samples accumulate under ``out_root`` as they arrive.
    """
    use_utc(spark)
    root = out_root.rstrip("/")
    vm_clusters = read_table(spark, base_dir, "vm_clusters")
    inventory = read_table(spark, base_dir, "cluster_inventory")
    opening = read_table(spark, base_dir, "opening_usage")

    def build(samples: DataFrame) -> CapacityPlan:
        samples = samples.withColumns({m: null_nan(F.col(m)) for m in SAMPLE_METRICS})
        return CapacityPlan(samples, vm_clusters, inventory, opening)

    q = (
        _stream(spark, source)
        .writeStream.foreachBatch(flows.refresh_batch(build, root))
        .option("checkpointLocation", f"{root}/_checkpoints/refresh")
        .start()
    )
    flows.drain(q)
    return flows.read_refreshed_risk(spark, root)
