"""Distributed positions equal a single-task window on rows with hot keys, nulls and ties."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.ordering import subset_ordinals, with_next, with_ordinal


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None, "c"])
        rows.append((i, key, rnd.randint(0, 50), rnd.randint(0, 3)))
    return rows


def test_ordinal_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "id int, k string, t int, u int")
    got = with_ordinal(df, ["k"], ["t", "id"], name="pos", partitions=7)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumn("pos", F.row_number().over(w))
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())


def test_ordinal_with_ties_counts_each_position_once(spark):
    df = spark.createDataFrame(_rows(seed=3), "id int, k string, t int, u int")
    got = with_ordinal(df, ["k"], ["t"], name="pos", partitions=5)
    per_key = got.groupBy("k").agg(F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
                                   F.count_distinct("pos").alias("d")).collect()
    for r in per_key:
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_global_descending_ordinal(spark):
    df = spark.createDataFrame(_rows(500), "id int, k string, t int, u int")
    got = with_ordinal(df, [], ["id"], name="pos", descending=True, partitions=4)
    assert sorted((r.id, r.pos) for r in got.collect()) == [(i, 500 - i) for i in range(500)]


def test_next_row_in_order(spark):
    df = spark.createDataFrame(_rows(800), "id int, k string, t int, u int")
    got = with_next(df, ["k"], ["id"], ["t"])
    w = Window.partitionBy("k").orderBy("id")
    want = df.withColumn("next_t", F.lead("t").over(w))
    assert sorted(got.select("id", "next_t").collect()) == sorted(want.select("id", "next_t").collect())


def test_subset_positions_match_two_windows(spark):
    df = spark.createDataFrame(_rows(2000, seed=9), "id int, k string, t int, u int")
    got = subset_ordinals(df, ["k"], ["t", "id"], F.col("u") == 0, "pos", "sub", partitions=6)
    w = Window.partitionBy("k").orderBy("t", "id")
    ranked = df.withColumn("pos", F.row_number().over(w))
    want = ranked.filter(F.col("u") == 0).withColumn("sub", F.row_number().over(w))
    assert sorted(got.select("id", "pos", "sub").collect()) == sorted(want.select("id", "pos", "sub").collect())


def test_hot_key_is_spread_over_partitions(spark):
    from changeflow.operators import ordering

    # A third of the rows share one key.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "id int, k string, t int")
    numbered = ordering._numbered(df, ["k"], ["t"], False, 8)
    spread = numbered.filter(F.col("k") == "hot").select("_part").distinct().count()
    assert spread >= 3
    largest = max(r["count"] for r in numbered.groupBy("_part").count().collect())
    assert largest <= 2 * 6000 / 8
    got = with_ordinal(df, ["k"], ["t"], name="pos", partitions=8).filter(F.col("k") == "hot")
    assert sorted(r.pos for r in got.collect()) == list(range(1, 2001))
