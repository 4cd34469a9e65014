"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Linking embeds a fingerprint as 32 counts, the set bits of each 2-bit segment.
The Manhattan distance of two such vectors never exceeds the number of
differing bits. The segments are dealt to ``2 * max_bits`` groups; vectors
within distance ``max_bits`` agree exactly in at least half of the groups, so
each choice of half the groups is a grid whose cells hold the counts there, and
any two near fingerprints meet in a cell of some grid. Fingerprints in a cell are
then compared bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.tables import slices, stored

SEED = 42
CELL_LIMIT = 20_000  # fingerprints of one cell that a task compares at once
_UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text: bit i is set when it is set in over half of the shingles' XXH64 hashes.

    A text with fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_UPPER_TO_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            bits = np.array([simhash(t, shingle_words) for t in part["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def grid_masks(max_bits: int) -> list[int]:
    """For each choice of half the segment groups, the bits that its cells are made of."""
    groups = np.array_split(np.arange(32), 2 * max_bits)
    sides = [sum(3 << (2 * int(s)) for s in g) for g in groups]
    return [sum(c) for c in itertools.combinations(sides, max_bits)]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[np.uint64, np.uint64]]:
    """Links that connect the same fingerprints as all links within ``max_bits`` do, one fewer than they connect."""
    out, rest = [], values.view(np.uint64)
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            near = np.bitwise_count(one ^ rest) <= max_bits
            if near.any():
                found = rest[near]
                out += [(one, x) for x in found]
                front += list(found)
                rest = rest[~near]
    return out


def _cell_links(max_bits: int, limit: int | None):
    """Over rows sorted by cell: links inside each cell, and the rows of cells that hold more than ``limit``."""
    schema = pa.schema([("grid", pa.int32()), ("cell", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, count, over = None, [], 0, False

        def closed() -> Iterator[pa.RecordBatch]:
            if over:
                values = np.concatenate(held) if held else np.zeros(0, np.int64)
                n = len(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, key[0], np.int32)), pa.array(np.full(n, key[1])), pa.array(values), pa.nulls(n, pa.int64())], schema=schema)
            elif count > 1:
                yield from emit(spanning_links(np.unique(np.concatenate(held)), max_bits))

        def emit(links: list[tuple[np.uint64, np.uint64]]) -> Iterator[pa.RecordBatch]:
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.int64()), pa.array(a), pa.array(b)], schema=schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            grid, cell, bits = (batch[c].to_numpy() for c in ("grid", "cell", "bits"))
            cuts = np.flatnonzero((grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(bits)]))
            links: list[tuple[np.uint64, np.uint64]] = []
            inner = np.flatnonzero(ends - starts > 1)
            for i in sorted({0, len(starts) - 1, *inner.tolist()}):
                now, values = (int(grid[starts[i]]), int(cell[starts[i]])), bits[starts[i] : ends[i]]
                if 0 < i < len(starts) - 1 and (limit is None or len(values) <= limit):
                    links += spanning_links(np.unique(values), max_bits)
                    continue
                if now != key:
                    yield from closed()
                    key, held, count, over = now, [], 0, False
                held.append(values)
                count += len(values)
                if limit is not None and count > limit:
                    over = True
                    yield from closed()
                    held = []
            yield from emit(links)
        if key is not None:
            yield from closed()

    return run, "grid int, cell long, a long, b long"


def near_links(points: DataFrame, max_bits: int = 4, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``bits`` of ``points`` within ``max_bits`` differing bits.

    Every pair of near fingerprints is connected, directly or through others.
    A cell with more than ``cell_limit`` fingerprints is split into chunks, and
    each pair of chunks is compared in a task of its own.
    """
    bits = F.col("bits")
    upper, lower = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    both, one = bits.bitwiseAND(upper).bitwiseAND(lower), bits.bitwiseXOR(upper).bitwiseAND(lower)
    counts = F.shiftleft(both, 1).bitwiseOR(one)  # 2-bit fields holding 0, 1 or 2
    grids = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in grid_masks(max_bits)])
    cells = (
        points.select("bits", counts.alias("counts")).distinct()
        .select("bits", "counts", F.posexplode(grids).alias("grid", "mask"))
        .select("grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"), "bits")
    )
    first, schema = _cell_links(max_bits, cell_limit)
    found = stored(
        cells.repartition("grid", "cell").sortWithinPartitions("grid", "cell").mapInArrow(first, schema), "near-links")
    large = found.filter(F.col("cell").isNotNull()).select("grid", "cell", F.col("a").alias("bits"))
    chunks = large.groupBy("grid", "cell").agg(F.ceil(F.count("*") * 2 / cell_limit).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    split = (
        large.join(chunks, ["grid", "cell"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    )
    again, _ = _cell_links(max_bits, None)
    pair_cell = F.xxhash64("grid", "cell", "low", "high")
    rest = (
        split.select("grid", pair_cell.alias("cell"), "bits").repartition("grid", "cell")
        .sortWithinPartitions("grid", "cell").mapInArrow(again, schema)
    )
    return found.filter(F.col("cell").isNull()).unionByName(rest).select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest doc_id that links lead to, itself included.

    Documents of equal fingerprint are one point, so copies are never paired.
    Rows with a null doc_id keep their fingerprint and the component of their
    group; a repeated row appears as often as it comes. An empty table gives an
    empty result.
    """
    points = stored(fingerprints(documents, shingle_words), "simhash")
    least = points.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    groups = stored(components(near_links(points, max_bits)), "simhash-groups")
    leads = groups.join(least, groups["node"] == least["bits"]).groupBy("component").agg(F.min("least_id").alias("lead"))
    linked = groups.join(leads, "component").select(F.col("node").alias("bits"), "lead")
    named = least.join(linked, "bits", "left").select("bits", F.coalesce("lead", "least_id").alias("component_id"))
    # Written first, so that adaptive execution can split a fingerprint with very many documents in the last join.
    return points.join(stored(named, "simhash-names"), "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id; all its columns kept.

    Rows without a doc_id are kept, since they can't be told apart.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_copy_id")).distinct()
    return documents.join(copies, documents["doc_id"] == copies["_copy_id"], "left_anti")
