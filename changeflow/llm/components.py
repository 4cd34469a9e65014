"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node hands the smallest
    of its neighbours first to the larger, then to the smaller ones. Each step
    is an aggregation and a join, so a node with very many links is spread over
    tasks, and the number of steps grows with the logarithm of the longest
    chain. Steps are written to the shared checkpoint folder. Links to itself
    and repeated links are allowed; without links the result is empty.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = larger.filter("u != v").distinct()
        lowest = pairs.groupBy("u").agg(F.min("v").alias("m"))
        smaller = pairs.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).filter("u != v").distinct()
        pairs = stored(pairs, "links")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    tops = pairs.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)
