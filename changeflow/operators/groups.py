"""Groups of things that links tie together, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import checkpoint_root


def linked_groups(pairs: DataFrame, member: str, through: str) -> DataFrame:
    """``member`` and ``leader``, the smallest member of its group, for every group of two or more.

    Members are linked when they share a value of ``through``. Each member is
    first tied to the smallest member of each value, so a value shared by very
    many members gives one link for each, not one for each pair. Then every
    member's neighbours are tied to the smallest of them, first the larger ones
    and then the smaller, until each is tied to its leader alone. Each round is
    aggregations and equi-joins, and is saved to the shared checkpoint folder.
    """
    checkpoint_root(pairs.sparkSession)
    known = pairs.select(F.col(member).alias("a"), F.col(through).alias("via")).distinct()
    smallest = known.groupBy("via").agg(F.min("a").alias("b"))
    links = known.join(smallest, "via").filter("a != b").select("a", "b").distinct().checkpoint()
    while True:
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tops = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        upper = ways.filter("b > a").join(tops, "a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        upper = upper.distinct().checkpoint()
        tops = upper.groupBy("a").agg(F.min("b").alias("top"))
        lower = upper.join(tops, "a").filter("b != top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        links = lower.unionByName(tops.select("a", F.col("top").alias("b"))).distinct().checkpoint()
        leaders, several = links.select(F.col("b").alias("a")), links.groupBy("a").count().filter("count > 1")
        if links.join(leaders, "a", "left_semi").isEmpty() and several.isEmpty():
            break
    found = links.select(F.col("a").alias(member), F.col("b").alias("leader"))
    return found.unionByName(links.select(F.col("b").alias(member), F.col("b").alias("leader")).distinct())
