"""Mixing sources to target weights by proportionate-fair scheduling.

Every source is dealt into blocks of about equal size. Of a source with share
w of the mix, block i (from 1) is released at slot floor((i - 1) / w) and due by
slot ceil(i / w). Each slot takes the released block with the earliest deadline,
so after every slot each source is less than one block away from its target, as
long as all sources last. A source that has run out leaves its slots to the others.

The schedule of one cycle is computed once, from the shares alone; blocks are
joined to it. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import stored

CYCLE = 1000
BROADCAST_SOURCES = 10_000
LAST = 2**62  # slot of sources that have no share


def _size() -> Column:
    return F.coalesce(F.char_length("text"), F.lit(0)).cast("long") + 1


def source_sizes(documents: DataFrame) -> DataFrame:
    """``source`` and ``chars``, each document counting one more than it has characters."""
    return documents.groupBy("source").agg(F.sum(_size()).alias("chars"))


def tempered_shares(sizes: DataFrame, power: float = 0.7, cycle: int = CYCLE) -> DataFrame:
    """``source``, ``lane`` and ``share``: slots of a cycle in proportion to the source's ``chars`` to the power ``power``.

    A power below 1 gives small sources more than their size. Sources that are
    due less than a slot share one lane, named after the first of them, so that
    many of them together get no more than their part. Every lane has at least
    one slot. A null source is a source of its own.
    """
    weight = F.pow("chars", F.lit(power))
    slots = sizes.select("source", (weight / F.sum(weight).over(Window.partitionBy()) * cycle).alias("slots"))
    small = F.col("slots") < 1
    lane = F.when(small, F.min(F.when(small, F.col("source"))).over(Window.partitionBy())).otherwise(F.col("source"))
    lanes = slots.withColumn("lane", lane)
    share = F.greatest(F.lit(1), F.round(F.sum("slots").over(Window.partitionBy("lane")))).cast("int")
    return lanes.select("source", "lane", share.alias("share"))


def schedule(shares: DataFrame) -> DataFrame:
    """``source``, ``turn`` (from 0), ``slot`` and ``cycle`` (its number of slots) of one cycle of the mix.

    ``shares`` holds the slots of each source in a cycle. The deadlines are
    followed slot by slot, so the cycle bounds this work, whatever the input.
    """
    lists = shares.filter("share > 0").agg(F.array_sort(F.collect_list(F.struct("source", F.col("share").cast("long").alias("share")))).alias("mix"))
    lists = lists.filter(F.size("mix") > 0).withColumn("cycle", F.aggregate("mix", F.lit(0).cast("long"), lambda a, s: a + s["share"]))
    cycle = F.col("cycle")

    def step(state: Column, slot: Column) -> Column:
        due = F.zip_with("mix", state["taken"], lambda s, n: F.when(
            F.floor(n * cycle / s["share"]) <= slot, F.ceil((n + 1) * cycle / s["share"])))
        ranked = F.filter(F.transform(due, lambda d, i: F.struct(d.alias("due"), i.alias("i"))), lambda d: d["due"].isNotNull())
        chosen = F.array_min(ranked)["i"]
        return F.struct(
            F.transform(state["taken"], lambda n, i: n + F.when(i == chosen, 1).otherwise(0).cast("long")).alias("taken"),
            F.concat(state["order"], F.array(chosen)).alias("order"),
        )

    start = F.struct(
        F.transform("mix", lambda _: F.lit(0).cast("long")).alias("taken"), F.array().cast("array<int>").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), cycle - 1), start, step, lambda s: s["order"])
    slots = lists.select("mix", "cycle", F.posexplode(order).alias("slot", "i"))
    turn = F.row_number().over(Window.partitionBy("i").orderBy("slot")) - 1
    return slots.select(F.get("mix", F.col("i"))["source"].alias("source"), turn.alias("turn"), "slot", "cycle")


def mixed(documents: DataFrame, shares: DataFrame | None = None, block_chars: int = 250_000) -> DataFrame:
    """``documents`` with ``mix_block`` and ``mix_slot``: reading by slot gives the mix.

    A document's block is drawn at random among its source's, of about
    ``block_chars`` characters each, so a source holding most rows is spread as
    any other. ``shares`` (``source``, ``share``) defaults to ``tempered_shares``;
    a source it lacks, or gives no slot, comes after all others. No row is
    dropped or repeated. An empty table gives an empty result. Columns that have
    the names of the new ones are replaced.
    """
    sizes = stored(source_sizes(documents), "source-sizes")
    lanes = tempered_shares(sizes) if shares is None else shares.select("source", F.col("source").alias("lane"), "share")
    slots = schedule(lanes.select(F.col("lane").alias("source"), "share").distinct()).groupBy(F.col("source").alias("slots_of")).agg(
        F.array_sort(F.collect_list("slot")).alias("slots"), F.max("cycle").cast("long").alias("cycle"))
    planned = sizes.select(F.col("source").alias("name"), "chars").join(lanes, F.col("name").eqNullSafe(F.col("source")), "left")
    lane = F.when(F.col("share").isNull(), F.col("name")).otherwise(F.col("lane"))
    blocks = F.ceil(F.sum("chars").over(Window.partitionBy("lane")) / F.lit(block_chars))
    sources = planned.select("name", lane.alias("lane"), "chars").select("name", "lane", blocks.alias("blocks"))
    sources = stored(sources.join(slots, F.col("lane").eqNullSafe(F.col("slots_of")), "left").drop("slots_of"), "mixing")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    columns = [c for c in documents.columns if c not in ("mix_block", "mix_slot")]
    rows = documents.select(F.struct(*columns).alias("row"), F.xxhash64("doc_id", "text").alias("draw"))
    rows = rows.join(sources, F.col("row.source").eqNullSafe(F.col("name"))).withColumn("block", F.pmod("draw", "blocks"))
    turns = F.size("slots")
    slot = F.floor(F.col("block") / turns) * F.col("cycle") + F.get("slots", (F.col("block") % turns).cast("int"))
    return rows.select("row.*", F.col("block").alias("mix_block"), F.coalesce(slot, F.lit(LAST)).cast("long").alias("mix_slot"))


def in_mix_order(documents: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    """``documents`` laid out in the order of the mix, for readers that take files in turn."""
    rows = mixed(documents, shares)
    return rows.orderBy("mix_slot", F.xxhash64("doc_id")).select(*documents.columns)
