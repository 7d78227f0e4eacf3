"""Gates and key coverage on small rows made up for the tests, with every violation counted by hand."""

from __future__ import annotations

import datetime as dt

from tidemark.config import BUSINESS_UNITS, DATACENTERS
from tidemark.operators import quality

DAY = dt.date(2023, 3, 20)


def counts(report) -> dict[str, int]:
    rows = report.collect()
    assert all(r["passed"] == (r["violations"] == 0) for r in rows)
    return {r["check"]: r["violations"] for r in rows}


def test_profile_gate(spark):
    kinds = "file_path string, sampled_line_count int, all_expected_width boolean, data_field_count int"
    rows = [("a", 20, True, 11), ("b", 3, False, 11), ("c", 5, False, 10), ("empty", 0, False, 0)]
    table = spark.createDataFrame(rows, kinds)
    assert counts(quality.gate_profile(table)) == {"no_trace_files": 0, "sampled_not_expected_width": 2, "data_width_not_expected": 1}
    assert counts(quality.gate_profile(table.where("false")))["no_trace_files"] == 1


def test_mapping_gate(spark):
    place, unit = DATACENTERS[0], BUSINESS_UNITS[0]
    rows = [
        ("v1", "Rnd", "C1", place, unit, "SAN"),
        ("v1", "Rnd", "C2", place, unit, "SAN"),
        ("v2", "fastStorage", "C1", place, None, "SAN"),
        ("v3", "other", " ", "Nowhere", unit, "SAN"),
        ("unused", "Rnd", "C1", place, unit, "SAN"),
    ]
    names = ("vm_id", "trace_type", "cluster_name", "datacenter", "business_unit", "storage_platform")
    mapping = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    samples = spark.createDataFrame([("v1", "Rnd"), ("v2", "Rnd"), ("v3", "other"), ("v4", "Rnd"), ("v4", "Rnd")], "vm_id string, trace_type string")
    assert counts(quality.gate_mapping(mapping, samples)) == {
        "repeated_vm": 1,
        "missing_vm": 1,
        "trace_type_changed": 1,
        "unknown_trace_type": 1,
        "empty_label": 2,
        "label_not_allowed": 2,
    }


def test_capacity_gate(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [
        ("A", DAY, 50.0, 100.0, "Low", 50.0, 50.0),
        ("A", DAY, 50.0, 100.0, "Low", 50.0, 50.0),
        ("B", DAY, 90.0, 100.0, "Odd", -1.0, -1.0),
        ("B", later, 90.0, 100.0, None, 1.0, 1.0),
        ("C", DAY, 5.0, 0.0, "High", 5.0, None),
    ]
    kinds = (
        "cluster_name string, date date, starting_used_tb double, usable_capacity_tb double, starting_utilization_tier string, "
        "used_capacity_tb double, capacity_utilization_pct double"
    )
    daily = spark.createDataFrame(rows, kinds)
    monthly = daily.where("cluster_name = 'A'").withColumnRenamed("date", "month")
    expected = {
        "daily_duplicate_keys": 1,
        "monthly_duplicate_keys": 1,
        "opening_outside_35_88": 2,
        "unknown_tier": 2,
        "negative_used": 1,
        "no_change": 0,
    }
    assert counts(quality.gate_capacity(daily, monthly)) == expected
    still = daily.where("cluster_name = 'A'")
    assert counts(quality.gate_capacity(still, monthly))["no_change"] == 1


def test_key_coverage(spark):
    samples = spark.createDataFrame([("v1",), ("v2",), ("v2",), (None,)], "vm_id string")
    mapping = spark.createDataFrame([("v1", "C1"), ("v3", "C2"), (None, None)], "vm_id string, cluster_name string")
    inventory = spark.createDataFrame([("C1",), ("C9",)], "cluster_name string")
    got = sorted(map(tuple, quality.key_coverage(samples, mapping, inventory).collect()))
    assert got == [("clusters_vs_inventory", "C2"), ("mapping_vs_samples", "v3"), ("samples_vs_mapping", "v2")]
