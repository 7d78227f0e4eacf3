"""tidemark: capacity planning from machine telemetry, on Spark.

The package turns raw VM trace lines and typed samples into workload
metrics, per-cluster storage ledgers, backtested forecasts, risk levels and
dashboard tables. Every step is a DataFrame transformation; the layout is:

* ``functions``  column expressions (line parsing, epochs, paths, hashing)
* ``sources``    table readers, trace discovery, CSV / Parquet sinks
* ``operators``  the transformations themselves, one module per stage
* ``plans``      the composed capacity plan and one job per published table
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from tidemark.config import PlanSettings, DEFAULT_SETTINGS

__all__ = ["PlanSettings", "DEFAULT_SETTINGS"]
