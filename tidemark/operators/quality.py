"""Data-quality gates, key coverage and table reconciliation.

Every gate returns a report with one row per check: (check, violations,
passed). All checks of a table are counted in one aggregate, so a gate reads
each table that it inspects once and never moves rows to the driver. ``enforce``
raises from a report, which is how a run stops at the first failing gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import BUSINESS_UNITS, DATACENTERS, DEFAULT_SETTINGS, INVENTORY_RANGES, RISK_ACTIONS, RISK_LEVELS, TRACE_TYPES, PlanSettings
from tidemark.operators.capacity import INVENTORY_NUMBERS, trace_type_of_cluster
from tidemark.operators.clusters import cluster_monthly_metrics
from tidemark.operators.ingest import sample_files

TIERS = ("Low", "Watchlist", "Medium", "High")


class GateFailed(RuntimeError):
    """A data-quality gate found violations."""


def checks(table: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """One report row for each named aggregate of a table, all counted in one pass."""
    one = table.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()])
    return one.unpivot([], list(counts), "check", "violations")


def report(parts: list[DataFrame], always_pass: tuple = ()) -> DataFrame:
    """Report rows of several tables; violations of a check that several tables have are added up."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.groupBy("check").agg(F.sum("violations").alias("violations"))
    return out.withColumn("passed", (F.col("violations") == 0) | F.col("check").isin(*always_pass))


def enforce(rep: DataFrame, stage: str) -> None:
    """Raise ``GateFailed`` when any check of the report failed."""
    failed = rep.where(~F.col("passed")).select("check", "violations").collect()
    if failed:
        detail = ", ".join(f"{r['check']}={r['violations']}" for r in failed)
        raise GateFailed(f"{stage} gate failed: {detail}")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _repeated(*keys: str) -> Column:
    """Rows minus distinct keys."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))


def _none(count: Column) -> Column:
    """1 where nothing was counted."""
    return F.when(F.coalesce(count, F.lit(0)) == 0, 1)


def _is_not(condition: Column) -> Column:
    """False and null both count as not."""
    return ~F.coalesce(condition, F.lit(False))


# --- ingest -------------------------------------------------------------------------------


def gate_profile(profile: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trace files exist and every sampled file has expected-width header and data rows."""
    sampled = F.col("sampled_line_count") > 0
    counts = {
        "no_trace_files": _none(F.count(F.lit(1))),
        "sampled_not_expected_width": F.count_if(sampled & ~F.col("all_expected_width")),
        "data_width_not_expected": F.count_if(sampled & (F.col("data_field_count") != settings.expected_fields)),
    }
    return report([checks(profile, counts)])


def gate_ingest(samples: DataFrame, audit: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Samples exist, with known identities and times, one VM a file, and few lines failed."""
    return gate_sample_files(sample_files(samples), audit, settings)


def gate_sample_files(files: DataFrame, audit: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """gate_ingest from the summary of samples that sample_files gives."""

    def unknown(c: str) -> Column:
        return F.sum(F.when((F.col(c) == "Unknown") | _blank(F.col(c)), F.col("samples")))

    def several(key: str, other: str) -> Column:
        count = F.size(F.collect_set(other).over(Window.partitionBy(key)))
        return F.when(count > 1, F.col(key))

    files = files.withColumns({"_vms": several("source_file", "vm_id"), "_files": several("vm_id", "source_file")})
    counts = {
        "not_empty": _none(F.sum("samples")),
        "unknown_trace_type": unknown("trace_type"),
        "unknown_month_folder": unknown("source_month_folder"),
        "null_datetime": F.sum("untimed"),
        "vm_per_file": F.count_distinct("_vms"),
        "vm_id_collision": F.count_distinct("_files"),
    }
    failed, seen = F.sum("failed_rows"), F.coalesce(F.sum("data_rows_seen"), F.lit(0))
    rate = F.when((seen == 0) | (failed / F.nullif(seen, F.lit(0)) > settings.max_failed_rate), 1)
    return report([checks(files, counts), checks(audit, {"failed_rate": rate})])


# --- workload -----------------------------------------------------------------------------


def gate_features(features: DataFrame, daily: DataFrame) -> DataFrame:
    """Samples have keys and no negative disk rates; VM days are unique and hold a spike."""
    negative = [F.when(F.col(c) < 0, 1).otherwise(0) for c in ("disk_read_kbps", "disk_write_kbps")]
    memory = F.col("memory_utilization_pct")
    of_samples = {
        "empty_keys": F.count_if(_blank(F.col("vm_id")) | _blank(F.col("trace_type"))),
        "negative_disk_cells": F.sum(negative[0] + negative[1]),
        "memory_pct_outside_0_100": F.count_if((memory < 0) | (memory > 100)),
    }
    of_days = {"duplicate_vm_days": _repeated("vm_id", "date"), "no_spike": _none(F.sum("high_disk_spike_count"))}
    return report([checks(features, of_samples), checks(daily, of_days)], always_pass=("memory_pct_outside_0_100",))


# --- topology -----------------------------------------------------------------------------


def gate_mapping(vm_clusters: DataFrame, samples: DataFrame) -> DataFrame:
    """The mapping names every VM of the samples once, with its trace type and allowed labels."""
    labels = [_blank(F.col(c)) for c in ("cluster_name", "datacenter", "business_unit", "storage_platform")]
    allowed = F.col("datacenter").isin(*DATACENTERS) & F.col("business_unit").isin(*BUSINESS_UNITS)
    of_rows = {
        "unknown_trace_type": F.count_if(~F.col("trace_type").isin(*TRACE_TYPES)),
        "empty_label": F.count_if(labels[0] | labels[1] | labels[2] | labels[3]),
        "label_not_allowed": F.count_if(_is_not(allowed)),
    }
    mapped = vm_clusters.groupBy("vm_id").agg(F.count(F.lit(1)).alias("rows"), F.collect_set("trace_type").alias("mapped_types"))
    seen = samples.groupBy("vm_id").agg(F.collect_set("trace_type").alias("types"))
    both = seen.join(mapped, "vm_id", "left")
    changed = F.exists("mapped_types", lambda m: F.exists("types", lambda t: t != m))
    of_vms = {"missing_vm": F.count_if(F.col("rows").isNull()), "trace_type_changed": F.count_if(changed)}
    return report([checks(vm_clusters, of_rows), checks(mapped, {"repeated_vm": F.count_if(F.col("rows") > 1)}), checks(both, of_vms)])


def gate_assignment(mapping: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A dealt mapping: each VM once, known types, sizes within one of each other."""
    sizes = mapping.groupBy("trace_type", "cluster_name").count()
    spread = sizes.groupBy("trace_type").agg((F.max("count") - F.min("count")).alias("d"))
    of_rows = {"repeated_vm": _repeated("vm_id"), "unknown_trace_type": F.count_if(~F.col("trace_type").isin(*TRACE_TYPES))}
    return report([checks(mapping, of_rows), checks(spread, {"unbalanced_trace_types": F.count_if(F.col("d") > 1)})])


# --- clusters -----------------------------------------------------------------------------


def _relative_gap(a: Column, b: Column) -> Column:
    scale = F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))
    return F.abs(a - b) / scale


def monthly_mismatches(published: DataFrame, rebuilt: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Keys missing on one side or whose values differ beyond a relative tolerance."""
    keys = ["month", "cluster_name"]
    values = [c for c in published.columns if c not in keys]
    p = published.groupBy(*keys).agg(F.count(F.lit(1)).alias("_pn"), *[F.first(c).alias(f"p_{c}") for c in values])
    r = rebuilt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rn"), *[F.first(c).alias(f"r_{c}") for c in values])
    j = p.join(r, keys, "full_outer")
    differs = F.lit(False)
    types = dict(published.dtypes)
    for c in values:
        a, b = F.col(f"p_{c}"), F.col(f"r_{c}")
        if types[c] in ("double", "float"):
            d = F.when(a.isNull() & b.isNull(), False).when(a.isNull() | b.isNull(), True).otherwise(_relative_gap(a, b) > tol)
        else:
            d = ~a.eqNullSafe(b)
        differs = differs | d
    side = (
        F.when(F.col("_rn").isNull(), "published_only")
        .when(F.col("_pn").isNull(), "rebuilt_only")
        .when((F.col("_pn") > 1) | (F.col("_rn") > 1) | differs, "both")
    )
    return j.select(*keys, side.alias("side")).where(F.col("side").isNotNull())


def gate_cluster_metrics(
    vm_clusters: DataFrame, unmapped: DataFrame, daily: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Cluster days and months have unique keys and VMs; monthly, as written, equals its rebuild from daily."""
    repeated = vm_clusters.groupBy("vm_id").count()
    both = {
        "empty_cluster_name": F.count_if(_blank(F.col("cluster_name"))),
        "nonpositive_vm_count": F.count_if(F.col("vm_count") <= 0),
    }
    of_months = {
        "monthly_duplicate_keys": _repeated("month", "cluster_name"),
        "month_not_first": F.count_if(F.dayofmonth("month") != 1),
    }
    differing = monthly_mismatches(monthly, cluster_monthly_metrics(daily))
    return report(
        [
            checks(repeated, {"mapping_repeated_vm": F.count_if(F.col("count") > 1)}),
            checks(unmapped, {"unmapped_vm_days": F.count(F.lit(1))}),
            checks(daily, {"daily_duplicate_keys": _repeated("date", "cluster_name"), **both}),
            checks(monthly, of_months | both),
            checks(differing, {"monthly_mismatch": F.count(F.lit(1))}),
        ]
    )


# --- capacity -----------------------------------------------------------------------------


def _out_of_range(settings_ranges: dict) -> Column:
    """True when a simulated row lies outside its platform's ranges (ends included)."""
    trace = trace_type_of_cluster(F.col("cluster_name"))
    bad = F.lit(False)
    for t, ranges in settings_ranges.items():
        lo, hi = ranges["raw_capacity_tb"]
        rlo, rhi = ranges["usable_ratio"]
        cond = ~F.col("raw_capacity_tb").between(lo, hi)
        ratio = F.col("usable_capacity_tb") / F.col("raw_capacity_tb")
        cond = cond | ~ratio.between(rlo - 1e-12, rhi + 1e-12)
        for c in ("metadata_overhead_pct", "protection_overhead_pct", "reserved_capacity_pct"):
            clo, chi = ranges[c]
            cond = cond | ~F.col(c).between(clo, chi)
        bad = bad | ((trace == t) & F.coalesce(cond, F.lit(True)))
    return bad


def gate_inventory(inventory: DataFrame) -> DataFrame:
    """One row a cluster, usable below raw, nothing negative or missing, simulated rows within their ranges."""
    negative, missing = F.lit(False), F.lit(False)
    for c in map(F.col, INVENTORY_NUMBERS):
        negative = negative | F.coalesce(c < 0, F.lit(False))
        missing = missing | c.isNull()
    simulated = F.col("inventory_type") == "Simulated"
    counts = {
        "usable_not_below_raw": F.count_if(F.col("usable_capacity_tb") >= F.col("raw_capacity_tb")),
        "negative_value": F.count_if(negative),
        "missing_value": F.count_if(missing),
        "out_of_range": F.count_if(simulated & _out_of_range(INVENTORY_RANGES)),
    }
    repeated = inventory.groupBy("cluster_name").count()
    return report([checks(inventory, counts), checks(repeated, {"repeated_cluster": F.count_if(F.col("count") > 1)})])


def gate_capacity(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Ledger keys are unique, openings plausible, tiers known, and utilization moves."""
    utilization = F.col("capacity_utilization_pct")
    opening = F.max("starting_used_tb") / F.nullif(F.max("usable_capacity_tb"), F.lit(0.0)) * 100.0
    per_cluster = daily.groupBy("cluster_name").agg(
        opening.alias("opening"), (F.min(utilization) != F.max(utilization)).alias("moves")
    )
    tier = {"unknown_tier": F.count_if(_is_not(F.col("starting_utilization_tier").isin(*TIERS)))}
    of_days = {"daily_duplicate_keys": _repeated("date", "cluster_name"), "negative_used": F.count_if(F.col("used_capacity_tb") < 0)}
    of_clusters = {
        "opening_outside_35_88": F.count_if(_is_not(F.col("opening").between(35, 88))),
        "no_change": _none(F.count_if("moves")),
    }
    return report(
        [
            checks(daily, of_days | tier),
            checks(monthly, {"monthly_duplicate_keys": _repeated("month", "cluster_name")} | tier),
            checks(per_cluster, of_clusters),
        ]
    )


# --- forecasts and risk -----------------------------------------------------------------------


def gate_forecast(ledger_clusters: DataFrame, backtest: DataFrame, forecast: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every cluster has a whole forecast, a backtest and one selected model; breach flags are nested."""
    nested = F.lit(False)
    t = sorted(settings.thresholds)
    for lo, hi in zip(t, t[1:]):
        nested = nested | (F.col(f"breach_{hi}_flag") & ~F.col(f"breach_{lo}_flag"))
    steps = forecast.groupBy("cluster_name").agg(F.count(F.lit(1)).alias("steps"), F.count_if(nested).alias("not_nested"))
    models = backtest.groupBy("cluster_name").agg(F.count_if("selected_model_flag").alias("selected"))
    known = ledger_clusters.select("cluster_name").distinct().withColumn("known", F.lit(True))
    each = known.join(steps, "cluster_name", "full").join(models, "cluster_name", "left")
    counts = {
        "forecast_rows_not_180": F.count_if(F.col("known") & _is_not(F.col("steps") == settings.horizon)),
        "no_backtest_row": F.count_if(F.col("known") & F.col("selected").isNull()),
        "selected_not_one": F.count_if(F.col("known") & _is_not(F.col("selected") == 1)),
        "breach_not_nested": F.sum("not_nested"),
    }
    return report([checks(each, counts)])


def gate_risk(risk: DataFrame, ledger_clusters: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """One risk row a cluster with the required columns, a known level and the action that goes with it."""
    per = ledger_clusters.select("cluster_name").distinct().join(risk.groupBy("cluster_name").count(), "cluster_name", "left")
    expected = F.create_map(*[x for k, v in RISK_ACTIONS.items() for x in (F.lit(k), F.lit(v))])[F.col("risk_level")]
    counts = {
        "missing_columns": F.lit(len(set(required) - set(risk.columns))),
        "unknown_level": F.count_if(_is_not(F.col("risk_level").isin(*RISK_LEVELS))),
        "missing_action": F.count_if(_blank(F.col("recommended_action"))),
        "action_mismatch": F.count_if(_is_not(F.col("recommended_action") == expected)),
    }
    return report([checks(risk, counts), checks(per, {"cluster_rows_not_one": F.count_if(_is_not(F.col("count") == 1))})])


# --- coverage --------------------------------------------------------------------------------


def key_coverage(samples: DataFrame, vm_clusters: DataFrame, inventory: DataFrame) -> DataFrame:
    """Keys of one set missing from another (exact match, null keys left out)."""

    def missing(pair: str, left: DataFrame, right: DataFrame, col: str) -> DataFrame:
        lk = left.select(F.col(col).alias("key")).where(F.col("key").isNotNull()).distinct()
        rk = right.select(F.col(col).alias("key")).where(F.col("key").isNotNull())
        return lk.join(rk, "key", "left_anti").select(F.lit(pair).alias("pair"), "key")

    return (
        missing("samples_vs_mapping", samples, vm_clusters, "vm_id")
        .unionByName(missing("mapping_vs_samples", vm_clusters, samples, "vm_id"))
        .unionByName(missing("clusters_vs_inventory", vm_clusters, inventory, "cluster_name"))
    )
