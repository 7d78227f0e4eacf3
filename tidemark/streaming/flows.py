"""Structured Streaming versions of the incremental capacity jobs.

* trace ingest: stateless, the same parse and classification as the batch
  ingest, appended to a Parquet sink (exactly once through the checkpoint);
* ingest audit: per-file counts kept in the state store, republished per
  micro-batch;
* VM daily means: each micro-batch publishes its own sums and counts per
  (vm_id, day), and readers add them up; there is no state, and a sample
  counts for its day however late it arrives;
* pool readings: the latest recorded reading per (pool, day), so late
  corrections replace earlier readings;
* capacity refresh: each micro-batch appends samples and recomputes the
  whole-history plan (p95s, ledger, forecasts, risk) with batch code.

Keyed results are kept as a changelog: each micro-batch publishes only the
rows it updated, under its own batch id (a replayed batch commits a newer
version of the same batch, so nothing counts twice), and readers take the
newest change of every key. Writes grow with the changes, not with the
table; reads are one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import ingest, workload
from tidemark.sources import sinks


def ingest_stream(lines: DataFrame) -> DataFrame:
    """Streaming trace ingest: header detection needs only line_no, so it is stateless."""
    return ingest.ingest_trace_lines(lines)


def audit_stream(lines: DataFrame) -> DataFrame:
    """Running per-file audit counts of streamed lines (files with lines only)."""
    return ingest.audit_counts(ingest.classify_lines(lines)).withColumnRenamed("file_path", "source_file")


def vm_daily_sums(samples: DataFrame) -> DataFrame:
    """Sums and counts per (vm_id, UTC day) from which the daily means follow."""
    f = workload.workload_features(workload.sample_day(samples))
    sums = []
    for c in ("memory_utilization_pct", "disk_write_kbps", "disk_total_kbps", "network_total_kbps"):
        sums += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    return f.groupBy("vm_id", "date").agg(F.count(F.lit(1)).alias("sample_rows"), *sums)


def vm_daily_means(state: DataFrame) -> DataFrame:
    cols = {}
    for out, c in (
        ("avg_memory_utilization_pct", "memory_utilization_pct"),
        ("avg_disk_write_kbps", "disk_write_kbps"),
        ("avg_disk_total_kbps", "disk_total_kbps"),
        ("avg_network_total_kbps", "network_total_kbps"),
    ):
        cols[out] = F.when(F.col(f"_n_{c}") > 0, F.col(f"_s_{c}") / F.col(f"_n_{c}"))
    return state.select("vm_id", "date", "sample_rows", *[v.alias(k) for k, v in cols.items()])


def pool_reading_stream(history: DataFrame) -> DataFrame:
    """Latest recorded reading per (pool_id, reading_date), null usage ignored."""
    r = history.where(F.col("used_tb").isNotNull() & ~F.isnan("used_tb"))
    latest = r.groupBy("pool_id", "reading_date").agg(
        F.max(F.struct("recorded_at", "reading_id", "used_tb", "usable_tb")).alias("_r")
    )
    return latest.select("pool_id", "reading_date", F.col("_r.used_tb").alias("used_tb"), F.col("_r.usable_tb").alias("usable_tb"))


def upsert_sink(root: str, keys: list[str]):
    """foreachBatch body: publish the batch's updated rows as changes of batch ``batch_id``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        sinks.publish_run(batch.sparkSession, f"{root}/{batch_id:012d}", {"changes": (changes, [])})

    return apply


def start_append(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def start_upsert(stream: DataFrame, root: str, keys: list[str], checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(upsert_sink(root, keys))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .start()
    )


def start_sums(stream: DataFrame, summarize: Callable[[DataFrame], DataFrame], root: str, checkpoint: str) -> StreamingQuery:
    """Publish what ``summarize`` makes of each micro-batch, under the batch's id."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        sinks.publish_run(batch.sparkSession, f"{root}/{batch_id:012d}", {"sums": (summarize(batch), [])})

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).start()


def read_sums(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The sums of all micro-batches under ``root``, added up by key."""
    parts = sinks.read_published_batches(spark, root, "sums")
    if parts is None:
        raise FileNotFoundError(f"no sums under {root}")
    return parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in parts.columns if c not in keys))


def drain(query: StreamingQuery) -> None:
    """Process everything available, then stop (used by bounded runs and tests)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def refresh_batch(plan_builder, samples_root: str):
    """foreachBatch body: add the batch's samples, then rebuild the plan on all of them.

    Whole-history quantities (spike p95s, growth quantile, model fits)
    cannot be updated incrementally, so each micro-batch recomputes them
    from the accumulated samples with the batch plan.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A replayed micro-batch publishes a newer version of its own folder,
        # so its samples are counted once.
        sinks.publish_run(spark, f"{samples_root}/samples/{batch_id:012d}", {"samples": (batch, [])})
        samples = sinks.read_published_batches(spark, f"{samples_root}/samples", "samples")
        plan = plan_builder(samples)
        sinks.publish_run(spark, f"{samples_root}/risk", {"current": (plan.risk, [])})

    return apply


def read_refreshed_risk(spark: SparkSession, samples_root: str) -> DataFrame:
    """The risk table published by the newest refresh."""
    return sinks.read_published(spark, f"{samples_root}/risk", "current")


def read_current(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest change of every key under ``root``."""
    changes = sinks.read_published_batches(spark, root, "changes")
    if changes is None:
        raise FileNotFoundError(f"no changes under {root}")
    values = [c for c in changes.columns if c not in keys and c != "_batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
