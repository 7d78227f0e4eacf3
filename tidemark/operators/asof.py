"""As-of join: the last row of another table at or before each row's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, day: str, right_day: str, found: str = "found") -> DataFrame:
    """left with a struct column of the last row of right that has the same key and a day not after left's.

    The struct holds all columns of right but the key, and is null where there is no such
    row; of rows of one day the greatest is taken. A null key or day finds nothing.

    Rows meet within a key's calendar month. What a month inherits is the last row of the
    months before it, found on a table with one row a key and month. So no task
    holds the whole history of a key, and no pair of rows is ever made.
    """
    rest = F.struct(right_day, *(c for c in right.columns if c not in (key, right_day)))
    events = right.where(F.col(right_day).isNotNull()).select(
        F.col(key).alias("_key"), F.trunc(right_day, "month").alias("_month"), F.col(right_day).alias("_day"), rest.alias("_seen")
    )
    asked = left.select(
        F.col(key).alias("_key"), F.trunc(day, "month").alias("_month"), F.col(day).alias("_day"), F.struct("*").alias("_row")
    )
    both = asked.unionByName(events, allowMissingColumns=True)
    before = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = both.groupBy("_key", "_month").agg(F.max("_seen").alias("_newest"))
    inherited = months.select(F.col("_key").alias("_of"), F.col("_month").alias("_in"), F.last("_newest", ignorenulls=True).over(before).alias("_inherited"))
    up_to = Window.partitionBy("_key", "_month").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = both.withColumn("_met", F.max("_seen").over(up_to)).where(F.col("_row").isNotNull())
    same = F.col("_key").eqNullSafe(F.col("_of")) & F.col("_month").eqNullSafe(F.col("_in"))
    known = met["_key"].isNotNull() & met["_day"].isNotNull()
    last = F.when(known, F.coalesce("_met", "_inherited")).alias(found)
    return met.join(inherited, same, "left").select("_row.*", last)
