"""Cluster assignment, mapping resolution, joins and rollups."""

import datetime as dt

import pytest

from tidemark.operators import clusters, quality, topology


def vms(spark, n, trace="fastStorage"):
    return spark.createDataFrame([(f"vm-{i:03d}", trace) for i in range(1, n + 1)], "vm_id string, trace_type string")


@pytest.mark.parametrize("n,k", [(0, 0), (1, 1), (3, 1), (5, 2), (39, 19), (40, 20), (43, 20)])
def test_assignment_sizes(spark, n, k):
    m = topology.assign_clusters(vms(spark, n)).collect()
    sizes = {}
    for r in m:
        sizes[r["cluster_name"]] = sizes.get(r["cluster_name"], 0) + 1
    assert len(m) == n and len(sizes) == k
    if sizes:
        assert max(sizes.values()) - min(sizes.values()) <= 1
    if n >= 2 * k and k:
        assert min(sizes.values()) >= 2


def test_assignment_labels_and_repeatability(spark):
    a = sorted(topology.assign_clusters(vms(spark, 43)).collect())
    b = sorted(topology.assign_clusters(vms(spark, 43).repartition(5)).collect())
    assert a == b
    by_name = {r["cluster_name"]: r for r in a}
    assert by_name["FS-CLUSTER-01"]["datacenter"] == "Memphis" and by_name["FS-CLUSTER-01"]["business_unit"] == "Logistics"
    assert by_name["FS-CLUSTER-06"]["datacenter"] == "Indianapolis" and by_name["FS-CLUSTER-06"]["business_unit"] == "Logistics"
    assert by_name["FS-CLUSTER-20"]["storage_platform"] == "Fast SAN-style storage"
    rnd = topology.assign_clusters(vms(spark, 4, "Rnd")).collect()
    assert {r["cluster_name"] for r in rnd} == {"RND-CLUSTER-01", "RND-CLUSTER-02"}
    assert quality.gate_assignment(topology.assign_clusters(vms(spark, 43))).where("not passed").count() == 0


MAP_COLS = "vm_id string, trace_type string, cluster_name string, datacenter string, business_unit string, storage_platform string, updated_at timestamp"


def test_current_mapping(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    rows = [
        ("a", "Rnd", "RND-CLUSTER-01", "Memphis", "Logistics", "Mixed SAN/NAS-style storage", t1),
        ("a", "Rnd", "RND-CLUSTER-01", "Memphis", "Logistics", "Mixed SAN/NAS-style storage", t1),
        ("b", "Rnd", "RND-CLUSTER-01", " memphis", None, "Mixed SAN/NAS-style storage", t1),
        ("b", "Rnd", "RND-CLUSTER-02", "Dallas", "Finance", "Mixed SAN/NAS-style storage", t2),
    ]
    m = {r["vm_id"]: r for r in topology.current_mapping(spark.createDataFrame(rows, MAP_COLS)).collect()}
    assert m["a"]["had_conflict"] is False and m["a"]["cluster_name"] == "RND-CLUSTER-01"
    assert m["b"]["had_conflict"] is True and m["b"]["cluster_name"] == "RND-CLUSTER-02"
    q = topology.mapping_conflicts(spark.createDataFrame(rows, MAP_COLS)).collect()
    assert {r["vm_id"] for r in q} == {"b"} and len(q) == 2
    dist = {(r["level"], r["value"]): r["vm_count"] for r in topology.cluster_distribution(topology.current_mapping(spark.createDataFrame(rows, MAP_COLS))).collect()}
    assert dist[("cluster", "RND-CLUSTER-01")] == 1 and dist[("datacenter", "Dallas")] == 1


DAILY_COLS = "vm_id string, trace_type string, date date, avg_memory_utilization_pct double, p95_memory_utilization_pct double, avg_disk_read_kbps double, avg_disk_write_kbps double, avg_disk_total_kbps double, p95_disk_total_kbps double, avg_network_total_kbps double, high_disk_spike_count long"


def test_cluster_rollup_vectors(spark):
    d12, d13 = dt.date(2013, 8, 12), dt.date(2013, 8, 13)
    vm_daily = spark.createDataFrame(
        [
            ("vm-1", "fastStorage", d12, 40.0, 50.0, 1.0, 3.0, 4.0, 5.0, 10.0, 1),
            ("vm-2", "fastStorage", d12, 80.0, 90.0, 5.0, 7.0, 12.0, 20.0, 14.0, 2),
            ("vm-1", "fastStorage", d13, 90.0, 95.0, 9.0, 1.0, 10.0, 30.0, 20.0, 0),
            ("vm-3", "fastStorage", d12, 55.0, 65.0, 2.0, 6.0, 8.0, 12.0, 11.0, 4),
        ],
        DAILY_COLS,
    )
    t = dt.datetime(2013, 1, 1)
    mapping = spark.createDataFrame(
        [
            ("vm-1", "fastStorage", "FS-CLUSTER-01", "Memphis", "Logistics", "Fast SAN-style storage", t),
            ("vm-2", "fastStorage", "FS-CLUSTER-01", "Memphis", "Logistics", "Fast SAN-style storage", t),
            ("vm-3", "fastStorage", "FS-CLUSTER-02", "Dallas", "Finance", "Fast SAN-style storage", t),
        ],
        MAP_COLS,
    )
    daily = clusters.cluster_daily_from_vm_days(vm_daily, topology.current_mapping(mapping))
    monthly = clusters.cluster_monthly_metrics(daily)
    assert daily.count() == 3 and monthly.count() == 2
    r = daily.where("cluster_name = 'FS-CLUSTER-01' and date = '2013-08-12'").first()
    assert (r["vm_count"], r["avg_memory_utilization_pct"], r["p95_memory_utilization_pct"]) == (2, 60, 70)
    assert (r["avg_disk_total_kbps"], r["p95_disk_total_kbps"], r["avg_network_total_kbps"], r["high_disk_spike_count"]) == (8, 12.5, 12, 3)
    m = monthly.where("cluster_name = 'FS-CLUSTER-01'").first()
    assert (m["vm_count"], m["avg_memory_utilization_pct"], m["p95_memory_utilization_pct"]) == (2, 75, 82.5)
    assert (m["avg_disk_total_kbps"], m["p95_disk_total_kbps"], m["avg_network_total_kbps"], m["high_disk_spike_count"]) == (9, 21.25, 16, 3)
    assert quality.monthly_mismatches(monthly, clusters.cluster_monthly_metrics(daily)).count() == 0
    altered = monthly.withColumn("avg_disk_total_kbps", monthly.avg_disk_total_kbps + 1e-6)
    assert quality.monthly_mismatches(altered, clusters.cluster_monthly_metrics(daily)).count() == 2
    unmapped = topology.unmapped_vm_days(vm_daily.union(vm_daily.limit(0)), mapping.where("vm_id != 'vm-3'"))
    rep = {r["check"]: r for r in quality.gate_cluster_metrics(mapping, unmapped, daily, monthly).collect()}
    assert rep["unmapped_vm_days"]["violations"] == 1 and not rep["unmapped_vm_days"]["passed"]
    assert rep["monthly_mismatch"]["passed"] and rep["daily_duplicate_keys"]["passed"]
