"""The whole capacity plan in one job, gated stage by stage.

Stages run in order: profile the trace files, ingest them, check features,
the mapping, cluster rollups, inventory, ledger, forecasts and risk, then
export the dashboard tables. A stage's tables are published only after its
gate passes. A failed gate ends the run with an error that names every failed
check, and nothing is published from that stage on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_SETTINGS, PlanSettings
from tidemark.operators import ingest, quality, topology
from tidemark.plans import jobs
from tidemark.plans.capacity_plan import RISK_COLUMNS, CapacityPlan
from tidemark.sources import sinks, traces
from tidemark.sources.tables import cut_lineage, read_table, scratch_dir, use_utc

LOG_SCHEMA = "step string, check string, violations bigint, passed boolean, status string"

STAGES = (
    "profile",
    "ingest",
    "features",
    "mapping",
    "cluster_metrics",
    "inventory",
    "capacity",
    "forecast",
    "risk",
    "export",
)

# Published tables are sorted on these keys at the sink.
SORT_KEYS = {
    "raw_data_profile": ["file_path"],
    "ingest_audit": ["source_file"],
    "ingest_run_summary": [],
    "vm_daily_metrics": ["vm_id", "date"],
    "vm_cluster_mapping": ["cluster_name", "vm_id"],
    "mapping_conflicts": ["vm_id", "updated_at"],
    "unmapped_vms": ["vm_id"],
    "cluster_daily_metrics": ["date", "cluster_name"],
    "cluster_monthly_metrics": ["month", "cluster_name"],
    "capacity_inventory": ["cluster_name"],
    "cluster_capacity_daily": ["cluster_name", "date"],
    "cluster_capacity_monthly": ["month", "cluster_name"],
    "model_backtest_results": ["cluster_name", "model_name"],
    "forecast_results": ["cluster_name", "forecast_date"],
    "capacity_risk_summary": ["cluster_name"],
}


def publish(df: DataFrame, path: str, name: str) -> None:
    """Write a stage table, sorted on its keys (a range-partitioned sort at the sink only)."""
    keys = SORT_KEYS.get(name)
    (df.orderBy(*keys) if keys else df).write.mode("errorifexists").parquet(path)


class GatedRun:
    """Publishes tables under a folder, each stage only once its gate has passed.

    With ``stop_on_failure`` off, failed checks are only noted in the log, and every
    table is published.
    """

    def __init__(self, spark: SparkSession, out: str, stop_on_failure: bool = True):
        self.spark, self.out, self.stop = spark, out.rstrip("/"), stop_on_failure
        self.log: list[tuple] = []

    def publish(self, tables: dict[str, DataFrame]) -> None:
        for name, table in tables.items():
            publish(table, f"{self.out}/{name}", name)

    def stage(self, name: str, gate: DataFrame, tables: dict[str, DataFrame]) -> None:
        """Note a stage's gate report, then publish its tables or end the run."""
        rows = sorted(gate.select("check", "violations", "passed").collect())
        passed = all(r["passed"] for r in rows)
        self.log += [(name, *r, "passed" if passed else "failed") for r in rows]
        if self.stop:
            quality.enforce(gate.sparkSession.createDataFrame(rows, "check string, violations bigint, passed boolean"), name)
        self.publish(tables)

    def table(self, name: str) -> DataFrame:
        """A published table."""
        return self.spark.read.parquet(f"{self.out}/{name}")

    def report(self) -> DataFrame:
        """All checks in order; stages that the run did not reach are noted as not run."""
        reached = {row[0] for row in self.log}
        rest = [(name, None, None, None, "not_run") for name in STAGES if name not in reached]
        return self.spark.createDataFrame(self.log + rest, LOG_SCHEMA)


def ingest_traces(run: GatedRun, lines: DataFrame, files: DataFrame | None, settings: PlanSettings) -> DataFrame:
    """Profile and ingest trace lines; returns the samples.

    The audit and the summary of the run are published whether or not the gate passes.
    """
    profile = ingest.profile_files(lines, files, settings)
    run.stage("profile", quality.gate_profile(profile, settings), {"raw_data_profile": profile})
    samples = cut_lineage(ingest.ingest_trace_lines(lines, settings))
    audit = cut_lineage(ingest.ingest_audit(lines, files, settings))
    found = cut_lineage(ingest.sample_files(samples))
    gate = cut_lineage(quality.gate_sample_files(found, audit, settings))
    run.publish({"ingest_audit": audit, "ingest_run_summary": ingest.run_summary(found, audit, gate)})
    run.stage("ingest", gate, {})
    sinks.publish_run(run.spark, f"{run.out}/trace_samples", {"vm_samples": (samples, ["month"])})
    head = ingest.sample_head(lines, settings.sample_head_rows, settings)
    sinks.write_csv(head, f"{run.out}/ingest_sample_head", single_file=True)
    return samples


def run_plan(run: GatedRun, plan: CapacityPlan) -> None:
    """Every stage of the plan from samples to the risk table, each published behind its gate."""
    run.stage("features", quality.gate_features(plan.features, plan.vm_daily), {"vm_daily_metrics": plan.vm_daily})
    unmapped = topology.unmapped_vm_days(plan.vm_daily, plan.vm_clusters)
    run.publish({"unmapped_vms": unmapped.select("vm_id", "trace_type").distinct()})
    mapping = {"vm_cluster_mapping": plan.mapping, "mapping_conflicts": topology.mapping_conflicts(plan.vm_clusters)}
    run.stage("mapping", quality.gate_mapping(plan.vm_clusters, plan.vm_daily), mapping)
    monthly = cut_lineage(plan.cluster_monthly)
    gate = quality.gate_cluster_metrics(plan.vm_clusters, unmapped, plan.cluster_daily, monthly)
    run.stage("cluster_metrics", gate, {"cluster_daily_metrics": plan.cluster_daily, "cluster_monthly_metrics": monthly})
    run.stage("inventory", quality.gate_inventory(plan.inventory), {"capacity_inventory": plan.inventory})
    ledger = jobs.capacity_ledger_monthly_table(plan)
    gate = quality.gate_capacity(plan.ledger_daily, ledger)
    run.stage("capacity", gate, {"cluster_capacity_daily": plan.ledger_daily, "cluster_capacity_monthly": ledger})
    gate = quality.gate_forecast(plan.ledger_daily, plan.backtest, plan.forecast, plan.settings)
    run.stage("forecast", gate, {"model_backtest_results": plan.backtest, "forecast_results": plan.forecast})
    risk = cut_lineage(plan.risk)
    run.stage("risk", quality.gate_risk(risk, plan.ledger_daily, RISK_COLUMNS), {"capacity_risk_summary": risk})


def export_dashboard(run: GatedRun, plan: CapacityPlan) -> None:
    """Write the dashboard tables as CSV and read each back."""
    written = sinks.export_tables(jobs.dashboard_tables(plan), f"{run.out}/exports")
    back = sinks.read_back_exports(run.spark, f"{run.out}/exports", written)
    bad = "cast(read_rows != source_rows or unnamed_columns > 0 as bigint) as violations"
    run.stage("export", quality.report([back.selectExpr("export_name as check", bad)]), {})


def full_run(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, stop_on_failure: bool = True, log: Callable | None = None
) -> DataFrame:
    """Run every stage from trace lines and samples to dashboard exports; return the log of all checks.

    Raises ``GateFailed`` at the first failed gate. ``log``, if given, gets the run before that.
    """
    use_utc(spark)
    run = GatedRun(spark, out_dir or scratch_dir(spark), stop_on_failure)
    if log:
        log(run)
    ingest_traces(run, read_table(spark, base_dir, "trace_lines"), read_table(spark, base_dir, "trace_files"), DEFAULT_SETTINGS)
    plan = jobs.capacity_plan(spark, base_dir)
    run_plan(run, plan)
    export_dashboard(run, plan)
    return run.report()


def capacity_plan_full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of a full run, also of one that a failed gate ended: its later stages are noted as not run."""
    runs: list[GatedRun] = []
    try:
        return full_run(spark, base_dir, log=runs.append)
    except quality.GateFailed:
        return runs[0].report()


def plan_from_lines(
    lines: DataFrame,
    files: DataFrame | None,
    vm_clusters: DataFrame,
    inventory: DataFrame,
    opening_usage: DataFrame,
    out_dir: str,
    stop_on_failure: bool = True,
    settings: PlanSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The capacity plan from trace lines alone; returns the published risk table, one row a cluster.

    Cleaned samples, the per-file audit, VMs without a cluster and the table of every
    stage are published under ``out_dir``. A failed gate raises ``GateFailed``, unless
    ``stop_on_failure`` is off.
    """
    spark = lines.sparkSession
    use_utc(spark)
    run = GatedRun(spark, out_dir, stop_on_failure)
    samples = ingest_traces(run, lines, files, settings).drop("date", "month", "hour")
    plan = CapacityPlan(samples.withColumnRenamed("datetime", "sample_time"), vm_clusters, inventory, opening_usage, settings)
    run_plan(run, plan)
    return run.table("capacity_risk_summary")


def plan_from_folder(spark: SparkSession, root: str, tables_dir: str, out_dir: str, stop_on_failure: bool = True) -> DataFrame:
    """plan_from_lines for a folder of trace files, nested to any depth; ``tables_dir`` holds the supplied tables."""
    supplied = (read_table(spark, tables_dir, t) for t in ("vm_clusters", "cluster_inventory", "opening_usage"))
    lines, files = traces.read_trace_lines(spark, root), traces.list_trace_files(spark, root)
    return plan_from_lines(lines, files, *supplied, out_dir, stop_on_failure)


def capacity_plan_from_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk rows from stored trace lines; failed gates are only noted."""
    names = ("trace_lines", "trace_files", "vm_clusters", "cluster_inventory", "opening_usage")
    return plan_from_lines(*(read_table(spark, base_dir, t) for t in names), scratch_dir(spark), stop_on_failure=False)
