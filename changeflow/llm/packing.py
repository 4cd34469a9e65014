"""Packing pieces of documents into sequences of fixed capacity with a grouping genetic algorithm.

Pieces are dealt to blocks of bounded size, at random or in the order in which
their documents are to be read. For each block several
islands evolve packings of their own, in tasks of their own; between epochs an
island's best packing migrates to the next island. A child takes whole
well-filled sequences from one parent and puts them into the other, where the
sequences that now hold a piece twice are dissolved and their displaced pieces
placed again by best fit. Evolution ends early once a packing needs no more
sequences than the sum of lengths demands.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import stored
from changeflow.llm.tokens import token_ids
from changeflow.operators.ordering import with_ordinal

BLOCK_PIECES = 4096
BLOCK = "_packing_block"
Packing = list[list[int]]  # piece numbers of each sequence


def best_fit(lengths: list[int], pieces: list[int], packing: Packing, capacity: int) -> Packing:
    """Put ``pieces``, in their order, where each leaves the least room; new sequences are opened as needed."""
    packing = [list(s) for s in packing]
    room = sorted((capacity - sum(lengths[p] for p in s), i) for i, s in enumerate(packing))
    for p in pieces:
        at = bisect.bisect_left(room, (lengths[p], -1))
        if at == len(room):
            left, i = capacity, len(packing)
            packing.append([])
        else:
            left, i = room.pop(at)
        packing[i].append(p)
        if left > lengths[p]:
            bisect.insort(room, (left - lengths[p], i))
    return packing


def crossed(lengths: list[int], one: Packing, other: Packing, capacity: int, rng: np.random.Generator) -> Packing:
    """A child of two packings: well-filled sequences of ``other`` inside ``one``."""
    fills = np.array([sum(lengths[p] for p in s) for s in other])
    chosen = np.flatnonzero((fills >= np.quantile(fills, 0.5)) & (rng.random(len(other)) < 0.5))
    injected = [other[i] for i in chosen]
    taken = {p for s in injected for p in s}
    kept, displaced = [], []
    for s in one:
        if taken.isdisjoint(s):
            kept.append(s)
        else:
            displaced += [p for p in s if p not in taken]
    for i in rng.choice(len(kept), min(len(kept), 2), replace=False) if kept else []:  # mutation
        displaced += kept[i]
        kept[i] = []
    displaced.sort(key=lambda p: -lengths[p])
    return best_fit(lengths, displaced, injected + [s for s in kept if s], capacity)


def evolved(lengths: list[int], capacity: int, start: list[Packing], generations: int, size: int,
            rng: np.random.Generator) -> Packing:
    """The best packing after some generations of a population begun with ``start`` and random ones.

    ``lengths`` are in descending order. Fewer sequences are better, then fuller ones.
    """
    least = math.ceil(sum(lengths) / capacity)

    def cost(packing: Packing) -> tuple[int, int]:
        return len(packing), -sum(sum(lengths[p] for p in s) ** 2 for s in packing)

    def random() -> Packing:
        noise = np.array(lengths) * rng.uniform(0.8, 1.0, len(lengths))
        return best_fit(lengths, np.argsort(-noise, kind="stable").tolist(), [], capacity)

    population = start or [best_fit(lengths, list(range(len(lengths))), [], capacity)]
    best = min(population, key=cost)
    for _ in range(generations):
        if len(best) <= least:
            break
        while len(population) < size:
            population.append(random())
        a, b = rng.choice(len(population), 2, replace=False)
        child = crossed(lengths, population[a], population[b], capacity, rng)
        worst = max(range(len(population)), key=lambda i: cost(population[i]))
        if cost(child) < cost(population[worst]):
            population[worst] = child
        best = min(population, key=cost)
    return best


def _ordered(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")


def _read(plan: bytes) -> Packing:
    owner = np.frombuffer(plan, np.int32)
    order = np.argsort(owner, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)]


def packed(pieces: DataFrame, capacity: int = 4096, islands: int = 2, epochs: int = 2, generations: int = 12,
           population: int = 6, block_pieces: int = BLOCK_PIECES, order: str | None = None) -> DataFrame:
    """Every row of ``pieces`` with ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, from 0 to ``capacity``;
    its other columns are kept. Inside a sequence the pieces follow each other
    without gaps from offset 0. With a column ``order``, sequence numbers follow
    it from block to block, so reading by them keeps the order up to the size of
    a block. Rows with null ids or repeated ones are packed like any other; an
    empty table gives an empty result.
    """
    rows = pieces.withColumn("length", F.col("length").cast("long"))
    if order is None:
        blocks = rows.count() // block_pieces + 1
        rows = rows.withColumn(BLOCK, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    else:
        placed = with_ordinal(rows, [], [order, "doc_id", "piece"], name=BLOCK)
        rows = stored(placed.withColumn(BLOCK, F.floor((F.col(BLOCK) - 1) / block_pieces)), "packing-order")
    homes = rows.select(F.col(BLOCK).alias("block"), "doc_id", "piece", "length").withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
    plan_schema = "block long, island int, sequences int, plan binary"

    def evolve(epoch: int):
        def run(key: tuple, own: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
            lengths = _ordered(own)["length"].tolist()
            rng = np.random.default_rng([int(key[0]), int(key[1]), epoch])
            best = evolved(lengths, capacity, [_read(p) for p in guests["plan"]], generations, population, rng)
            owner = np.empty(len(lengths), np.int32)
            for i, sequence in enumerate(best):
                owner[sequence] = i
            return pd.DataFrame({"block": [key[0]], "island": [key[1]], "sequences": [len(best)], "plan": [owner.tobytes()]})
        return run

    plans = pieces.sparkSession.createDataFrame([], plan_schema)
    for epoch in range(epochs):
        migrants = plans.withColumn("island", ((F.col("island") + 1) % islands).cast("int"))
        arrived = plans.unionByName(migrants) if islands > 1 else plans
        plans = stored(
            homes.groupBy("block", "island").cogroup(arrived.groupBy("block", "island")).applyInPandas(evolve(epoch), plan_schema),
            "packing")
    best = plans.groupBy("block").agg(F.min_by("plan", F.struct("sequences", "island")).alias("plan"))

    columns = pieces.columns

    def place(key: tuple, own: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
        own = _ordered(own)
        own["sequence_id"] = (int(key[0]) << 32) + np.frombuffer(plan["plan"].iloc[0], np.int32).astype(np.int64)
        own["offset"] = own.groupby("sequence_id")["length"].cumsum() - own["length"]
        return own[[*columns, "sequence_id", "offset"]]

    kept = ", ".join(f"`{c}` {t}" for c, t in rows.drop(BLOCK).dtypes)
    return rows.groupBy(BLOCK).cogroup(best.groupBy("block")).applyInPandas(place, f"{kept}, sequence_id long, offset long")


def reading_order() -> Column:
    """Where a row stands in the files it is read from: number of the file, then place in it.

    To be selected directly from the table read.
    """
    file = F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("long")
    return F.struct(file.alias("file"), F.input_file_block_start().alias("split"), F.monotonically_increasing_id().alias("row"))


def packed_documents(documents: DataFrame, source: str, capacity: int = 4096, end_id: int = 1, in_order: bool = False) -> DataFrame:
    """Tokenize ``documents`` with vocabulary ``source`` and pack them into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (checksum of the piece's ids), ``sequence_id`` and ``offset``.
    With ``in_order`` sequences follow the order in which the files of
    ``documents`` hold them; without it they are dealt at random, which packs a
    little tighter when neighbours are alike.
    """
    place = ["place"] if in_order else []
    texts = documents.select("doc_id", "text", *[reading_order().alias(p) for p in place])
    pieces = token_ids(texts, source, end_id, capacity, place).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(stored(pieces, "pieces"), capacity, order="place" if in_order else None).drop(*place)
