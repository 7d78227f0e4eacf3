"""Readers for the telemetry tables the capacity plan consumes.

Each table is read from ``<base_dir>/<name>.parquet``. Only the columns a
job names are selected, so Parquet scans prune the rest; metric doubles
have NaN turned into NULL on read, because Spark treats NaN as larger than
every number and lets it poison averages.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_METRICS = (
    "cpu_cores",
    "cpu_capacity_mhz",
    "cpu_usage_mhz",
    "cpu_usage_pct",
    "memory_capacity_kb",
    "memory_usage_kb",
    "disk_read_kbps",
    "disk_write_kbps",
    "network_rx_kbps",
    "network_tx_kbps",
)


def null_nan(c: Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one telemetry table as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def read_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """vm_samples with NaN metric cells as NULL."""
    df = read_table(spark, base_dir, "vm_samples")
    return df.withColumns({m: null_nan(F.col(m)) for m in SAMPLE_METRICS})


def read_capacity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "capacity_history")
    return df.withColumns({c: null_nan(F.col(c)) for c in ("used_tb", "usable_tb")})


def use_utc(spark: SparkSession) -> None:
    """Days, months and hours are UTC; pin the session zone before deriving them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for intermediate data.

    It is read from the session (``spark.checkpoint.dir``). A session in local
    mode that has none gets a temporary folder, as all its tasks share one
    disk. On a cluster the setting is required: executors cannot see each
    other's local files.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf and not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(conf or tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession) -> str:
    """A fresh folder for this run under the checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tidemark-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a stage table reliably and start later plans from it.

    The table is written once as Parquet to a new folder under the shared
    checkpoint directory and read back, so it survives the loss of any
    executor, later stages plan against a plain scan (with exact sizes for
    adaptive join planning) instead of re-analysing the upstream lineage,
    and the upstream plan runs exactly once.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark)}/stage"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
