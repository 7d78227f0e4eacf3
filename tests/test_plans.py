"""Physical plan shape: Python only in the model fit, pruned scans, partition pruning."""

import datetime as dt
import os
import tempfile

import pytest

from tidemark.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["trace_ingest", "ingest_error_summary", "vm_daily_features", "disk_spike_flags", "cluster_daily_metrics", "pool_daily_series"],
)
def test_no_python_outside_the_fit(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_fit_is_the_only_python_step(spark, data_dir):
    plan = plan_of(jobs.forecast_holt(spark, os.path.join(data_dir, "sf0.01")))
    assert "FlatMapGroupsInPandas" in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.disk_spike_flags(spark, os.path.join(data_dir, "sf0.01")))
    assert "memory_usage_kb" not in plan and "cpu_cores" not in plan
