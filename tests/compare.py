"""Row-set comparison of a Spark result with a pandas frame, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if v is pd.NA:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (float, int)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in pdf[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return abs((a - b).total_seconds()) < 1e-6
    return a == b


def diff(spark_pdf: pd.DataFrame, other_pdf: pd.DataFrame, rel=1e-9) -> list[str]:
    """Differences between two frames as messages (empty when they agree)."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in other_pdf.columns]
    if missing:
        return [f"columns missing from the other frame: {missing}"]
    a, b = rows_of(spark_pdf, cols), rows_of(other_pdf, cols)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    out = []
    for ra, rb in zip(a, b):
        if not all(close(x, y, rel) for x, y in zip(ra, rb)):
            out.append(f"{ra} != {rb}")
            if len(out) > 5:
                break
    return out
