"""Differences between two versions of a table, on small rows made up for the tests and on whole inputs."""

from __future__ import annotations

import datetime as dt

from tidemark.operators.restatement import restated_days
from tidemark.plans import jobs

MON, TUE, WED = (dt.date(2023, 4, d) for d in (3, 4, 5))
SCHEMA = "vm string, date date, rate double, n long, label string"


def test_days_with_differences(spark):
    old = [("a", MON, 1.0, 1, "x"), ("b", MON, None, 1, "x"), ("a", TUE, 2.0, 1, "x"), ("b", TUE, None, 1, "x"), (None, WED, 3.0, 1, "x")]
    new = [("a", MON, 1.0 + 1e-12, 1, "y"), ("b", MON, None, 1, "x"), ("a", TUE, 2.1, 1, "x"), ("b", TUE, 0.0, 1, "x"), ("c", WED, 3.0, 1, "x")]
    before, now = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
    found = sorted(map(tuple, restated_days(before, now, ["vm", "date"], "date", ("label",)).collect()))
    assert found == [(TUE, 2, 2, 0, 0, 2), (WED, 1, 1, 1, 1, 0)]
    assert restated_days(before, now, ["vm", "date"], "date").where("date = '2023-04-03'").first().changed == 1
    assert restated_days(now, now, ["vm", "date"], "date").isEmpty()


def test_late_rows_restate_history(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = jobs.restated_history_days(spark, base).collect()
    assert {r.table_name for r in rows} >= {"vm_daily_features", "cluster_daily_metrics", "cluster_monthly_metrics"}
    assert all(r.rows_now == r.rows_before + r.added - r.removed and r.added + r.removed + r.changed for r in rows)
    assert jobs.restated_history_days(spark, base, dt.datetime(2100, 1, 1)).isEmpty()
