"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    Two alternating steps shrink the links to one star for each component:
    every node passes its smallest neighbour to its larger neighbours, then to
    its smaller ones. The number of steps grows with the logarithm of a
    component's diameter. Each step is written to the shared checkpoint folder,
    so a lost executor costs one step.
    """
    stars = cut_lineage(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node <> to").distinct()
    )
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        large = (
            both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        )
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(smallest, "node")
        after = cut_lineage(
            small.select(F.col("to").alias("node"), F.col("least").alias("to"))
            .unionByName(smallest.select("node", F.col("least").alias("to")))
            .where("node <> to")
            .distinct()
        )
        if stars.exceptAll(after).isEmpty() and after.exceptAll(stars).isEmpty():
            break
        stars = after
    return stars.select("node", F.col("to").alias("component")).unionByName(
        stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    )
