"""Every job with an equivalent SQL statement agrees with it, on the sf0.01 tables and on the odd tables."""

import os

import duckdb
import pytest

from tidemark.plans import jobs
from tidemark.plans.equivalent_sql import sql_queries
from tests.compare import diff

TABLES = ("trace_lines", "trace_files", "vm_samples", "vm_clusters", "cluster_inventory", "opening_usage", "capacity_history")
FOLDERS = ("sf0.01", "odd")


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(sql_queries()))
def test_job_matches_equivalent_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    got = getattr(jobs, name)(spark, base).toPandas()
    want = _duck(base).sql(sql_queries()[name]).df()
    assert list(got.columns) == list(want.columns)
    problems = diff(got, want)
    assert not problems, "\n".join(problems)
