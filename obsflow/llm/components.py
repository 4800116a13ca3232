"""Connected components of an edge table, found by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str, rounds: int | None = None) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for edges (a, b).

    Every round links each node's neighbours to the smallest of them, first the
    larger ones and then the smaller ones with the node itself, until all edges
    point at the smallest node of their component.  Rounds grow with the
    logarithm of the longest path.  Each is written below ``folder``, so a lost
    executor costs a re-read, not a recomputation.  No edges give no rows.

    With ``rounds`` the search stops early: nodes of one ``component`` are then
    connected, but a connected group may keep several, and a node missing from
    the result stands for itself.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before, step = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        small.where("a != b").distinct().write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or step + 1 == rounds:
            break
        before, step = now, step + 1
    if rounds:
        return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
