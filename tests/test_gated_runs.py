"""Runs that publish only what passes its gate, from trace files to the risk table. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tidemark.config import BUSINESS_UNITS, DATACENTERS
from tidemark.operators.quality import GateFailed
from tidemark.plans import full_run
from tidemark.sources import traces

HEADER = "Timestamp [ms];" + ";".join("abcdefghij")
DAY = 1_679_270_400  # 2023-03-20 in UTC


def write_traces(root: str, bad_line: str = "") -> None:
    """Four VMs with 40 days of three samples, one of them a spike."""
    for vm in range(4):
        lines = [HEADER]
        for day in range(40):
            for hour in range(3):
                disk = 900_000 + 1000 * vm + (5000 if (day, hour) == (20, 1) else day)
                lines.append(f"{DAY + 86_400 * day + 3600 * hour};4;1000;10;1;100;50;{disk};{disk};3;4")
        path = os.path.join(root, "deep" if vm else "", f"fastStorage/2023-{3 + vm % 2}/{vm}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write("\n".join([*lines, *([bad_line] if vm == 0 and bad_line else [])]) + "\n")


@pytest.fixture()
def folder(spark):
    """(trace folder, folder of supplied tables)"""
    root, tables = tempfile.mkdtemp(prefix="traces-"), tempfile.mkdtemp(prefix="supplied-")
    write_traces(root)
    vms = ["fastStorage_2023-3_0", *(f"deep_fastStorage_2023-{3 + vm % 2}_{vm}" for vm in (1, 2, 3))]
    now = dt.datetime(2023, 3, 1)
    mapped = [(v, "fastStorage", f"FS-CLUSTER-0{1 + i % 2}", DATACENTERS[0], BUSINESS_UNITS[0], "SAN", now) for i, v in enumerate(vms)]
    names = "vm_id string, trace_type string, cluster_name string, datacenter string, business_unit string, storage_platform string"
    spark.createDataFrame(mapped, f"{names}, updated_at timestamp").write.parquet(f"{tables}/vm_clusters.parquet")
    supplied = [(c, DATACENTERS[0], BUSINESS_UNITS[0], "SAN", 500.0, 400.0, 10.0, 5.0, 5.0, "Supplied") for c in ("FS-CLUSTER-01", "FS-CLUSTER-02")]
    kinds = (
        "cluster_name string, datacenter string, business_unit string, storage_platform string, raw_capacity_tb double, "
        "usable_capacity_tb double, protection_overhead_pct double, metadata_overhead_pct double, reserved_capacity_pct double, "
        "inventory_type string"
    )
    spark.createDataFrame(supplied, kinds).write.parquet(f"{tables}/cluster_inventory.parquet")
    used = [(c, dt.date(2023, 3, 19), 200.0) for c in ("FS-CLUSTER-01", "FS-CLUSTER-02")]
    spark.createDataFrame(used, "cluster_name string, as_of date, used_tb double").write.parquet(f"{tables}/opening_usage.parquet")
    return root, tables


def rows(table):
    return sorted(map(tuple, table.collect()))


def test_lines_are_numbered_alike_however_files_are_split(spark, folder):
    root, _ = folder
    whole = rows(traces.read_trace_lines(spark, root))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        split = traces.read_trace_lines(spark, root)
        got = rows(split)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == whole and len(whole) == 4 * 121
    assert {n for _, path, n, _ in whole if path.endswith("/0.csv")} == set(range(1, 122))


def test_plan_from_a_folder_of_traces(spark, folder):
    root, tables = folder
    out = tempfile.mkdtemp(prefix="plan-") + "/run"
    risk = full_run.plan_from_folder(spark, root, tables, out)
    assert [r.cluster_name for r in risk.collect()] == ["FS-CLUSTER-01", "FS-CLUSTER-02"]
    growth = {r.cluster_name: r.monthly_growth_tb for r in risk.collect()}
    # Cluster 1 holds VMs 0 and 2: the mean write rate of its newest 30 days, with a spike in one of three samples.
    days = [900_000 + 1000 + day + ((5000 - day) / 3 if day == 20 else 0) for day in range(10, 40)]
    assert growth["FS-CLUSTER-01"] == pytest.approx(sum(days) * 86_400 / 1024**3 * 0.08)
    audit = spark.read.parquet(f"{out}/ingest_audit")
    assert audit.count() == 4 and audit.where("accepted_rows = 120").count() == 4
    assert spark.read.parquet(f"{out}/unmapped_vms").count() == 0
    (summary,) = spark.read.parquet(f"{out}/ingest_run_summary").collect()
    assert (summary.raw_files, summary.accepted_rows, summary.failed_rate, summary.passed) == (4, 480, 0.0, True)
    assert summary.trace_types == ["fastStorage"] and summary.month_folders == ["2023-3", "2023-4"]
