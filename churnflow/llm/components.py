"""Connected components of a large graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (columns a, b), where root is the smallest node reachable.

    Two steps alternate: every node links its larger neighbours to the smallest one it knows, then its
    smaller ones. Paths shorten to stars in a number of rounds that grows with the logarithm of the longest
    path. A minimum per node is aggregated before the shuffle and joined back, so a node with very many
    neighbours is never one task's group. Each round is written to the shared folder. No edges give no rows."""
    spark = edges.sparkSession
    now = stage(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a <> b").distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = mark
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        large = stage(spark, large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                 .union(least.select("a", F.col("low").alias("b"))).distinct())
        now = stage(spark, small, "links")
