"""Streaming jobs: late rows update emitted days, late corrections win, restarts resume."""

import datetime as dt
import os
import tempfile

from tidemark.streaming import flows, jobs

SAMPLE_COLS = (
    "sample_id long, vm_id string, trace_type string, source_month_folder string, sample_time timestamp, "
    "timestamp_raw double, cpu_cores double, cpu_capacity_mhz double, cpu_usage_mhz double, cpu_usage_pct double, "
    "memory_capacity_kb double, memory_usage_kb double, disk_read_kbps double, disk_write_kbps double, "
    "network_rx_kbps double, network_tx_kbps double, received_at timestamp"
)


def sample(i, day, write, received_day):
    t = dt.datetime(2023, 3, day, 12)
    return (i, "vm-1", "Rnd", "2023-3", t, 0.0, 1.0, 1.0, 1.0, 1.0, 100.0, 50.0, 1.0, write, 1.0, 1.0, dt.datetime(2023, 3, received_day, 13))


def test_late_sample_updates_an_emitted_day(spark):
    root = tempfile.mkdtemp(prefix="stream-vm-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    spark.createDataFrame([sample(1, 20, 10.0, 20), sample(2, 20, 20.0, 20)], SAMPLE_COLS).write.parquet(landing, mode="append")
    first = {r["date"]: r for r in jobs.vm_daily_job(spark, landing, out).collect()}
    assert first[dt.date(2023, 3, 20)]["sample_rows"] == 2
    # The second file holds a sample of the 20th that arrives two days late.
    spark.createDataFrame([sample(3, 22, 5.0, 22), sample(4, 20, 60.0, 22), sample(5, 20, float("nan"), 22)], SAMPLE_COLS).write.parquet(
        landing, mode="append"
    )
    second = {r["date"]: r for r in jobs.vm_daily_job(spark, landing, out).collect()}
    day = second[dt.date(2023, 3, 20)]
    assert day["sample_rows"] == 4 and day["avg_disk_write_kbps"] == 30.0
    assert second[dt.date(2023, 3, 22)]["sample_rows"] == 1


def test_very_late_and_future_samples_count(spark):
    root = tempfile.mkdtemp(prefix="stream-vm-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    future = list(sample(1, 20, 1.0, 20))
    future[4] = dt.datetime(2031, 1, 1)  # a clock years ahead
    for rows in ([tuple(future)], [sample(2, 20, 10.0, 20)], [sample(3, 1, 30.0, 31), sample(4, 20, 20.0, 31)]):
        spark.createDataFrame(rows, SAMPLE_COLS).write.parquet(landing, mode="append")
        days = {r["date"]: (r["sample_rows"], r["avg_disk_write_kbps"]) for r in jobs.vm_daily_job(spark, landing, out).collect()}
    assert days == {dt.date(2031, 1, 1): (1, 1.0), dt.date(2023, 3, 1): (1, 30.0), dt.date(2023, 3, 20): (2, 15.0)}


def test_trace_ingest_keeps_no_state(spark):
    root = tempfile.mkdtemp(prefix="stream-lines-")
    line = ";".join(["1376314846", *["1"] * 10])
    landed = [(i, "fastStorage/2013-8/7.csv", i + 1, line) for i in range(3)]
    spark.createDataFrame(landed, "line_id long, file_path string, line_no int, line string").write.parquet(f"{root}/landing")
    lines = spark.readStream.schema(spark.read.parquet(f"{root}/landing").schema).parquet(f"{root}/landing")
    query = flows.start_append(flows.ingest_stream(lines), f"{root}/samples", f"{root}/checkpoint")
    query.processAllAvailable()
    operators = query.lastProgress["stateOperators"]
    query.stop()
    assert operators == [] and spark.read.parquet(f"{root}/samples").count() == 3


HISTORY_COLS = "reading_id long, pool_id long, cluster_name string, reading_date date, used_tb double, usable_tb double, recorded_at timestamp"


def test_late_correction_replaces_the_reading(spark):
    root = tempfile.mkdtemp(prefix="stream-pool-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    d = dt.date(2023, 4, 1)
    spark.createDataFrame(
        [(1, 7, "A", d, 10.0, 100.0, dt.datetime(2023, 4, 1, 1)), (2, 7, "A", d, 10.0, 100.0, dt.datetime(2023, 4, 1, 1, 5))],
        HISTORY_COLS,
    ).write.parquet(landing, mode="append")
    assert [r["used_tb"] for r in jobs.pool_readings_job(spark, landing, out).collect()] == [10.0]
    spark.createDataFrame(
        [(3, 7, "A", d, 12.5, 100.0, dt.datetime(2023, 4, 3)), (4, 7, "A", d + dt.timedelta(days=1), None, 100.0, dt.datetime(2023, 4, 3))],
        HISTORY_COLS,
    ).write.parquet(landing, mode="append")
    rows = jobs.pool_readings_job(spark, landing, out).collect()
    assert [(r["reading_date"], r["used_tb"]) for r in rows] == [(d, 12.5)]
