"""Workload features, spike flags, daily rollups and the exact percentile of large groups."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import quality, workload
from tidemark.operators.grouping import group_percentile

COLS = "vm_id string, trace_type string, sample_time timestamp, memory_capacity_kb double, memory_usage_kb double, disk_read_kbps double, disk_write_kbps double, network_rx_kbps double, network_tx_kbps double"


def samples(spark, rows):
    return spark.createDataFrame(rows, COLS)


def t(day, hour=0):
    return dt.datetime(2013, 8, day, hour)


FEATURE_ROWS = [
    ("vm-a", "fastStorage", t(12, 1), 100.0, 50.0, 4.0, 6.0, 1.0, 2.0),
    ("vm-a", "fastStorage", t(12, 2), 100.0, 120.0, 10.0, 90.0, 3.0, 4.0),
    ("vm-a", "fastStorage", t(13, 1), 100.0, 70.0, 10.0, 20.0, 5.0, 6.0),
    ("vm-b", "fastStorage", t(12, 1), 0.0, 30.0, 0.0, 0.0, 7.0, 8.0),
]


def test_features_and_daily_vectors(spark):
    s = samples(spark, FEATURE_ROWS)
    f = {(r["vm_id"], r["sample_time"]): r for r in workload.flag_disk_spikes(workload.workload_features(workload.sample_day(s))).collect()}
    spike = f[("vm-a", t(12, 2))]
    assert spike["is_high_disk_spike"] and spike["disk_write_ratio"] == pytest.approx(0.9) and spike["disk_read_ratio"] == pytest.approx(0.1)
    assert sum(r["is_high_disk_spike"] for r in f.values()) == 1
    assert f[("vm-b", t(12, 1))]["memory_utilization_pct"] is None
    daily = {(r["vm_id"], r["date"]): r for r in workload.vm_daily_from_samples(s).collect()}
    assert len(daily) == 3
    d = daily[("vm-a", dt.date(2013, 8, 12))]
    assert d["avg_memory_utilization_pct"] == pytest.approx(85)
    assert d["p95_memory_utilization_pct"] == pytest.approx(116.5)
    assert d["avg_disk_total_kbps"] == pytest.approx(55)
    assert d["p95_disk_total_kbps"] == pytest.approx(95.5)
    assert d["avg_network_total_kbps"] == pytest.approx(5)
    assert d["high_disk_spike_count"] == 1


def test_feature_gate(spark):
    s = workload.workload_features(workload.sample_day(samples(spark, FEATURE_ROWS)))
    daily = workload.vm_daily_from_samples(samples(spark, FEATURE_ROWS))
    rep = {r["check"]: r for r in quality.gate_features(s, daily).collect()}
    assert rep["memory_pct_outside_0_100"]["violations"] == 1 and rep["memory_pct_outside_0_100"]["passed"]
    assert all(r["passed"] for r in rep.values())
    bad = samples(spark, FEATURE_ROWS + [("vm-c", "Rnd", t(12), 10.0, 1.0, 1.0, -1.0, 0.0, 0.0)])
    bf = workload.workload_features(workload.sample_day(bad))
    rep = {r["check"]: r for r in quality.gate_features(bf, workload.vm_daily_from_samples(bad)).collect()}
    assert rep["negative_disk_cells"]["violations"] == 1 and not rep["negative_disk_cells"]["passed"]


def test_nulls_never_spike_and_skip_means(spark):
    rows = FEATURE_ROWS + [("vm-a", "fastStorage", t(12, 3), None, None, None, 5.0, None, 1.0)]
    s = samples(spark, rows)
    f = workload.flag_disk_spikes(workload.workload_features(workload.sample_day(s)))
    assert f.where(F.col("disk_total_kbps").isNull()).first()["is_high_disk_spike"] is False
    d = [r for r in workload.vm_daily_from_samples(s).collect() if r["vm_id"] == "vm-a" and r["date"] == dt.date(2013, 8, 12)][0]
    assert d["avg_memory_utilization_pct"] == pytest.approx(85)
    assert d["avg_disk_write_kbps"] == pytest.approx((6 + 90 + 5) / 3)


def test_group_percentile_matches_spark(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [("hot", None)] * 5 + [("cool", float(v)) for v in (1, 2, 3, 5, 8)] + [("empty", None)]
    rows += [("same", 4.0)] * 3000
    rows += [("mostly null", None)] * 3000 + [("mostly null", rng.random()) for _ in range(62)]
    rows += [("wide", rng.gauss(0, 1)) for _ in range(60_000)]
    rows += [("mostly one value", 0.0)] * 5700 + [("mostly one value", rng.random()) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7).cache()
    for p in (0.95, 0.5, 0.0, 1.0):
        plain = {r["k"]: r["q"] for r in df.groupBy("k").agg(F.percentile("v", p).alias("q")).collect()}
        found = {r["k"]: r["q"] for r in group_percentile(df, ["k"], "v", p, "q").collect()}
        assert plain.pop("empty") is None
        assert found == pytest.approx(plain, rel=1e-12), p


def test_group_percentile_of_every_small_size(spark):
    sizes = spark.range(1, 601).select(F.col("id").alias("n"), F.explode(F.sequence(F.lit(1), F.col("id"))).alias("i"))
    df = sizes.select("n", (F.col("i") * F.col("i")).cast("double").alias("v"))
    for p in (0.95, 0.05, 0.999):
        plain = {r["n"]: r["q"] for r in df.groupBy("n").agg(F.percentile("v", p).alias("q")).collect()}
        found = {r["n"]: r["q"] for r in group_percentile(df, ["n"], "v", p, "q").collect()}
        assert found == pytest.approx(plain, rel=1e-12), p


def test_daily_rollup_reads_the_samples_once(spark, tmp_path, capsys):
    samples(spark, FEATURE_ROWS).write.parquet(str(tmp_path / "samples"))
    workload.vm_daily_from_samples(spark.read.parquet(str(tmp_path / "samples"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 2  # the samples and the stored percentile of each VM
