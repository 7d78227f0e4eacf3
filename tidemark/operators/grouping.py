"""Exact percentiles of groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one buffer.
That suits groups with a natural bound, such as one VM's day. A VM's whole
history has none, so its percentile is found in two passes that hold no group
in memory:

1. ``percentile_approx`` (a bounded sketch, merged map-side) gives two values,
   one just below and one just above the wanted position;
2. values are counted: those below the first are one row, those above the second
   another, and each value between them has its own. Running totals over
   these few rows find the exact neighbours of the position.

The interpolation rule is the usual one: position p * (n - 1) in ascending
order, interpolating between its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import cut_lineage

# The sketch is off by at most 1 / SKETCH_ACCURACY of a group's values; the
# bracket reaches five times as far to either side of the wanted position.
SKETCH_ACCURACY = 10_000
BRACKET = 5 / SKETCH_ACCURACY


def group_percentile(df: DataFrame, keys: Sequence[str], value: str, p: float, name: str) -> DataFrame:
    """The exact interpolated percentile of each group, as (keys, name).

    Nulls are skipped; a group without values has no row. The result is written
    to the checkpoint folder, so later joins know its size and broadcast it
    only where it is small.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null")
    ends = F.array(F.lit(max(0.0, p - BRACKET)), F.lit(min(1.0, p + BRACKET)))
    bounds = cut_lineage(
        values.groupBy(*keys).agg(F.count("*").alias("_n"), F.percentile_approx("_v", ends, SKETCH_ACCURACY).alias("_ends"))
    )
    v, low, high = F.col("_v"), F.col("_ends")[0], F.col("_ends")[1]
    zone = F.when(v < low, -1).when(v > high, 1).otherwise(0)
    counts = (
        values.join(bounds, keys)
        .groupBy(*keys, "_n", zone.alias("_zone"), F.when(zone == 0, v).alias("_between"))
        .agg(F.count("*").alias("_count"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    )
    ascending = Window.partitionBy(*keys).orderBy("_zone", "_between").rowsBetween(Window.unboundedPreceding, 0)
    # The position's neighbours are between the ends, or the nearest value outside them.
    ranked = counts.withColumns(
        {
            "_upto": F.sum("_count").over(ascending),
            "_nearest": F.when(F.col("_zone") < 0, F.col("_most")).otherwise(F.col("_least")),
        }
    )
    position = F.lit(p) * (F.col("_n") - 1)

    def at(place):
        rank = place.cast("long") + 1
        return F.max(F.when((rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_count")), F.col("_nearest")))

    found = ranked.groupBy(*keys).agg(
        at(F.floor(position)).alias("_a"), at(F.ceil(position)).alias("_b"), F.first(position - F.floor(position)).alias("_part")
    )
    between = F.col("_a") + F.col("_part") * (F.col("_b") - F.col("_a"))
    return cut_lineage(found.select(*keys, F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(between).alias(name)))
