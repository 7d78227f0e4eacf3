"""Plan settings: every constant of the capacity method, as one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field

# Datacenter labels, in the order clusters cycle through them.
DATACENTERS = ("Memphis", "Indianapolis", "Dallas", "Atlanta")
# Business-unit labels, in the order clusters cycle through them.
BUSINESS_UNITS = ("Logistics", "Operations", "Finance", "Customer Systems", "Analytics")

# Trace types, their cluster-name prefix and storage platform label.
TRACE_TYPES = ("fastStorage", "Rnd")
CLUSTER_PREFIX = {"fastStorage": "FS", "Rnd": "RND"}
STORAGE_PLATFORM = {
    "fastStorage": "Fast SAN-style storage",
    "Rnd": "Mixed SAN/NAS-style storage",
}

# Simulated inventory ranges per trace type, ends included:
# raw TB, usable/raw ratio, metadata %, protection %, reserved %.
INVENTORY_RANGES = {
    "fastStorage": {
        "raw_capacity_tb": (800.0, 2500.0),
        "usable_ratio": (0.72, 0.82),
        "metadata_overhead_pct": (3.0, 6.0),
        "protection_overhead_pct": (12.0, 22.0),
        "reserved_capacity_pct": (5.0, 10.0),
    },
    "Rnd": {
        "raw_capacity_tb": (500.0, 1800.0),
        "usable_ratio": (0.65, 0.78),
        "metadata_overhead_pct": (4.0, 8.0),
        "protection_overhead_pct": (15.0, 28.0),
        "reserved_capacity_pct": (7.0, 12.0),
    },
}

# Opening utilization tiers: name, first and last slot out of 20, and the
# fraction of usable capacity an opening balance is drawn from.
OPENING_TIERS = (
    ("Low", 0, 7, 0.35, 0.60),
    ("Watchlist", 8, 12, 0.60, 0.72),
    ("Medium", 13, 17, 0.72, 0.82),
    ("High", 18, 19, 0.82, 0.88),
)

# Forecast models, in tie-break order.
MODEL_ORDER = ("naive", "moving_average_7d", "exp_smoothing", "holt_linear")

# Risk levels in severity order and the action text published for each.
RISK_LEVELS = ("Critical", "High", "Medium", "Low")
RISK_ACTIONS = {
    "Critical": "Expand capacity immediately and validate workload drivers.",
    "High": "Plan capacity expansion within the next planning cycle.",
    "Medium": "Monitor weekly and optimize storage overhead.",
    "Low": "No immediate action required.",
}


@dataclass(frozen=True)
class PlanSettings:
    """Parameters of the capacity plan, with the method's defaults."""

    expected_fields: int = 11
    max_failed_rate: float = 0.05
    profile_lines: int = 20
    spike_quantile: float = 0.95
    daily_quantile: float = 0.95
    seed: int = 42
    clusters_per_type: int = 20
    retention_factor: float = 0.08
    min_history: int = 30
    train_share: float = 0.8
    average_window: int = 7
    horizon: int = 180
    thresholds: tuple = (80, 85, 90)
    snapshot_steps: tuple = (30, 90, 180)
    growth_rows: int = 30
    growth_quantile: float = 0.75
    sample_head_rows: int = 1000
    # Smoothing weights searched by the model fit.
    alpha_grid: tuple = field(default=tuple(round(0.1 * i, 1) for i in range(1, 11)))
    beta_grid: tuple = field(default=tuple(round(0.1 * i, 1) for i in range(0, 11)))


DEFAULT_SETTINGS = PlanSettings()
