"""Risk levels, actions and the dashboard queries over a small risk table."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import dashboard, quality
from tidemark.plans.capacity_plan import action_for, risk_level

COLS = "cluster_name string, current double, d90 int, d85 int, growth double, p75 double"


@pytest.mark.parametrize(
    "current,d90,d85,growth,level",
    [
        (74.99, None, None, 0.0, "Low"),
        (75.0, None, None, 0.0, "Medium"),
        (85.0, None, None, 0.0, "High"),
        (90.0, None, None, 0.0, "Critical"),
        (60.0, 90, 75, 0.0, "Critical"),
        (60.0, 91, 76, 0.0, "High"),
        (60.0, None, 180, 0.0, "High"),
        (50.0, None, None, 1.0, "Medium"),
        (None, None, None, None, "Low"),
    ],
)
def test_risk_rules(spark, current, d90, d85, growth, level):
    df = spark.createDataFrame([("c", current, d90, d85, growth, 1.0)], COLS)
    out = df.select(risk_level(F.col("current"), F.col("d90"), F.col("d85"), F.col("growth"), F.col("p75")).alias("l"))
    r = out.withColumn("a", action_for(F.col("l"))).first()
    assert r["l"] == level and r["a"]


RISK = "cluster_name string, datacenter string, business_unit string, storage_platform string, current_used_tb double, usable_capacity_tb double, current_utilization_pct double, forecast_30d_utilization_pct double, forecast_90d_utilization_pct double, forecast_180d_utilization_pct double, days_until_80_pct int, days_until_85_pct int, days_until_90_pct int, months_until_80_pct int, months_until_85_pct int, months_until_90_pct int, monthly_growth_tb double, risk_level string, recommended_action string"


def risk_table(spark):
    rows = [
        ("A", "Memphis", "Logistics", "p", 90.0, 100.0, 90.0, 91.0, 92.0, 95.0, 0, 0, 0, 0, 0, 0, 1.0, "Critical", "Expand capacity immediately and validate workload drivers."),
        ("B", "Dallas", "Finance", "p", 50.0, 100.0, 50.0, 50.0, 50.0, None, None, None, None, None, None, None, 0.1, "Low", "No immediate action required."),
        ("C", "Dallas", "Finance", "p", 86.0, 100.0, 86.0, 87.0, 88.0, 89.0, 0, 0, None, 0, 0, None, 0.2, "High", "Plan capacity expansion within the next planning cycle."),
        ("D", "Memphis", None, "p", 80.0, None, None, None, None, 60.0, None, None, None, None, None, None, 0.5, "Medium", "Monitor weekly and optimize storage overhead."),
    ]
    return spark.createDataFrame(rows, RISK)


def test_dashboard_queries(spark):
    risk = risk_table(spark)
    k = dashboard.portfolio_kpis(risk).first()
    assert (k["total_clusters"], k["critical_clusters"], k["high_clusters"]) == (4, 1, 1)
    assert k["total_usable_tb"] == 300.0 and k["total_used_tb"] == 306.0
    assert k["fleet_utilization_pct"] == pytest.approx(102.0)
    dist = {r["risk_level"]: r["cluster_count"] for r in dashboard.risk_distribution(risk).collect()}
    assert sum(dist.values()) == 4
    ranks = [r["cluster_name"] for r in dashboard.risk_ranking(risk).orderBy("rank").collect()]
    assert ranks == ["A", "C", "D", "B"]
    scoped = dashboard.filter_risk(risk, datacenter="Dallas")
    assert {r["cluster_name"] for r in scoped.collect()} == {"B", "C"}
    assert dashboard.portfolio_kpis(dashboard.filter_risk(risk, risk_level="Nope")).first()["fleet_utilization_pct"] is None
    ledger = spark.createDataFrame([("A", __import__("datetime").date(2023, 1, 1))], "cluster_name string, date date")
    rep = {r["check"]: r for r in quality.gate_risk(risk, ledger).collect()}
    assert rep["cluster_rows_not_one"]["passed"] and rep["action_mismatch"]["passed"] and rep["missing_columns"]["passed"]
    bad = risk.withColumn("recommended_action", F.lit("x"))
    assert not {r["check"]: r for r in quality.gate_risk(bad, ledger).collect()}["action_mismatch"]["passed"]
