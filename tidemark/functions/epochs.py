"""Epoch classification: seconds, milliseconds or a reason for rejection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_MIN = 1e9
SECONDS_MAX = 2e9
MILLIS_MIN = 1e12
# 10000-01-01T00:00:00Z in milliseconds: the first instant past year 9999.
MILLIS_END = 253402300800000.0


def epoch_status(v: Column) -> Column:
    """Status of an epoch value parsed by ``to_epoch_double`` (null = not a number).

    'seconds' for 1e9 <= v <= 2e9, 'milliseconds' for v >= 1e12 inside years
    1..9999, 'conversion_error' for larger or infinite values, 'unknown_unit'
    otherwise (NaN included), and 'nonnumeric' when there is no number.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(v.isNull(), F.lit("nonnumeric"))
        .when(F.isnan(v), F.lit("unknown_unit"))
        .when((v == inf) | (v == -inf), F.lit("conversion_error"))
        .when((v >= SECONDS_MIN) & (v <= SECONDS_MAX), F.lit("seconds"))
        .when((v >= MILLIS_MIN) & (v < MILLIS_END), F.lit("milliseconds"))
        .when(v >= MILLIS_MIN, F.lit("conversion_error"))
        .otherwise(F.lit("unknown_unit"))
    )


def epoch_instant(v: Column, status: Column) -> Column:
    """UTC instant of a valid epoch, rounded to the microsecond; null otherwise."""
    micros = (
        F.when(status == "seconds", F.round(v * F.lit(1_000_000.0)))
        .when(status == "milliseconds", F.round(v * F.lit(1000.0)))
    )
    return F.timestamp_micros(micros.cast("bigint"))


def unit_label(status: Column) -> Column:
    """The detected unit for accepted epochs, null for rejected ones."""
    return F.when(status.isin("seconds", "milliseconds"), status)
