"""Compare two versions of a published table, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def _same(a: Column, b: Column, kind: str) -> Column:
    """Equal, or doubles that differ by no more than rounding; null equals only null."""
    if kind != "double":
        return a.eqNullSafe(b)
    near = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def restated_days(before: DataFrame, now: DataFrame, keys: list[str], day: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Days on which rows were added, removed or changed between two versions of a table.

    Both versions have the same columns; keys, which include day, are unique in each.
    Columns in ignore are not compared. Returns date, rows_before, rows_now, added,
    removed and changed for each day with a difference. Both versions meet in
    one grouping by key, so neither is joined or collected.
    """
    compared = [(c, kind) for c, kind in now.dtypes if c not in keys and c not in ignore]
    values = F.struct(F.lit(1).alias("present"), *[F.col(c) for c, _ in compared])
    sides = [
        before.select(*keys, values.alias("old"), F.lit(None).cast(before.select(values).schema[0].dataType).alias("new")),
        now.select(*keys, F.lit(None).cast(now.select(values).schema[0].dataType).alias("old"), values.alias("new")),
    ]
    paired = sides[0].unionByName(sides[1]).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    same = F.lit(True)
    for c, kind in compared:
        same &= _same(F.col("old")[c], F.col("new")[c], kind)
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    counts = {"rows_before": had, "rows_now": has, "added": ~had & has, "removed": had & ~has, "changed": had & has & ~same}
    days = paired.groupBy(F.col(day).alias("date")).agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    return days.where("added + removed + changed > 0")
