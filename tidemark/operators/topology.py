"""VM-to-cluster topology: resolve a supplied mapping, or deal VMs into clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import BUSINESS_UNITS, CLUSTER_PREFIX, DATACENTERS, DEFAULT_SETTINGS, STORAGE_PLATFORM, PlanSettings
from tidemark.functions.hashing import keyed_fraction

MAPPING_COLUMNS = ("vm_id", "trace_type", "cluster_name", "datacenter", "business_unit", "storage_platform")
LABELS = ("datacenter", "business_unit", "storage_platform")

# Buckets used to rank entities without a single-task window.
RANK_BUCKETS = 4096


def current_mapping(vm_clusters: DataFrame) -> DataFrame:
    """One current row per VM: the latest ``updated_at`` wins.

    Rows equal in every column count once. ``had_conflict`` marks VMs with
    more than one distinct row; when distinct rows share the latest time the
    winner is the greatest row, which keeps reruns stable.
    """
    cols = list(MAPPING_COLUMNS) + ["updated_at"]
    rows = vm_clusters.select(*cols).distinct()
    order = F.struct("updated_at", *[F.col(c) for c in MAPPING_COLUMNS[1:]])
    return rows.groupBy("vm_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols[1:]]), order).alias("_w"),
        (F.count(F.lit(1)) > 1).alias("had_conflict"),
    ).select("vm_id", *[F.col(f"_w.{c}").alias(c) for c in cols[1:]], "had_conflict")


def mapping_conflicts(vm_clusters: DataFrame) -> DataFrame:
    """The distinct mapping rows of VMs that have more than one distinct row (quarantine)."""
    cols = list(MAPPING_COLUMNS) + ["updated_at"]
    rows = vm_clusters.select(*cols).distinct()
    multi = rows.groupBy("vm_id").count().where(F.col("count") > 1).select("vm_id")
    return rows.join(multi, "vm_id", "left_semi")


def distributed_rank(df: DataFrame, part: list[str], frac: Column, tiebreak: str) -> DataFrame:
    """Dense 1-based rank of rows within ``part`` ordered by ``frac`` in [0, 1), then ``tiebreak``.

    Rows fall into ``RANK_BUCKETS`` ordered buckets of ``frac``; bucket sizes
    give each bucket's offset, and a window inside each bucket finishes the
    rank. No task ever holds a whole partition group.
    """
    b = df.withColumns({"_frac": frac}).withColumn("_bucket", F.floor(F.col("_frac") * RANK_BUCKETS).cast("int"))
    sizes = b.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumns(
        {
            "_offset": F.coalesce(F.sum("_size").over(w), F.lit(0)),
            "_total": F.sum("_size").over(Window.partitionBy(*part)),
        }
    )
    # At most RANK_BUCKETS rows per partition value: a proven size bound.
    ranked = b.join(F.broadcast(offsets.drop("_size")), [*part, "_bucket"])
    local = Window.partitionBy(*part, "_bucket").orderBy("_frac", tiebreak)
    return ranked.withColumn("rank", F.row_number().over(local) + F.col("_offset")).withColumnRenamed(
        "_total", "group_size"
    ).drop("_frac", "_bucket", "_offset")


def cluster_labels(number: Column, trace_type: Column) -> dict:
    """Name and labels of cluster ``number`` (1-based) of a trace type."""
    prefix = F.create_map(*[x for t, p in CLUSTER_PREFIX.items() for x in (F.lit(t), F.lit(p))])[trace_type]
    platform = F.create_map(*[x for t, p in STORAGE_PLATFORM.items() for x in (F.lit(t), F.lit(p))])[trace_type]
    i = number - 1
    return {
        "cluster_name": F.format_string("%s-CLUSTER-%02d", prefix, number),
        "datacenter": F.element_at(F.array(*[F.lit(d) for d in DATACENTERS]), (F.pmod(i, F.lit(len(DATACENTERS))) + 1).cast("int")),
        "business_unit": F.element_at(
            F.array(*[F.lit(b) for b in BUSINESS_UNITS]), (F.pmod(i, F.lit(len(BUSINESS_UNITS))) + 1).cast("int")
        ),
        "storage_platform": platform,
    }


def assign_clusters(entities: DataFrame, settings: PlanSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Deal distinct (vm_id, trace_type) into balanced, repeatable clusters.

    Per trace type with n VMs there are k = max(1, min(20, n div 2)) clusters.
    VMs are ordered by a keyed hash of seed and vm_id and dealt round-robin,
    so cluster sizes differ by at most one and reruns repeat exactly.
    """
    vms = entities.select("vm_id", "trace_type").distinct()
    ranked = distributed_rank(vms, ["trace_type"], keyed_fraction(settings.seed, "assign", F.col("vm_id")), "vm_id")
    k = F.greatest(F.lit(1), F.least(F.lit(settings.clusters_per_type), F.floor(F.col("group_size") / 2)))
    number = (F.pmod(F.col("rank") - 1, k) + 1).cast("int")
    out = ranked.withColumn("_k", number)
    return out.withColumns(cluster_labels(F.col("_k"), F.col("trace_type"))).select(*MAPPING_COLUMNS)


def cluster_distribution(mapping: DataFrame) -> DataFrame:
    """Mapped VMs per cluster, datacenter and business unit (labels as spelled)."""
    parts = []
    for level, col in (("cluster", "cluster_name"), ("datacenter", "datacenter"), ("business_unit", "business_unit")):
        parts.append(
            mapping.groupBy(col).agg(F.count_distinct("vm_id").alias("vm_count")).select(
                F.lit(level).alias("level"), F.col(col).alias("value"), "vm_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_vm_days(vm_daily: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attach cluster and labels to each VM day; unmapped days keep null cluster columns."""
    m = mapping.select(
        "vm_id",
        F.col("trace_type").alias("_mapped_type"),
        "cluster_name",
        *LABELS,
    )
    j = vm_daily.join(m, "vm_id", "left")
    return j.withColumn(
        "trace_type_mismatch", F.when(F.col("_mapped_type").isNotNull(), F.col("_mapped_type") != F.col("trace_type"))
    ).drop("_mapped_type")


def unmapped_vm_days(vm_daily: DataFrame, vm_clusters: DataFrame) -> DataFrame:
    """VM days whose VM has no row at all in the supplied mapping."""
    return vm_daily.select("vm_id", "trace_type", "date").join(vm_clusters.select("vm_id"), "vm_id", "left_anti")
