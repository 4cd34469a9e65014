"""Exact nearest vectors by inner product, through distances to pivots.

Vectors get one more component that makes all of them equally long; then the
largest inner product is the smallest distance, and the triangle inequality
bounds it. Each vector is kept under its nearest pivot, sorted by distance to it.
A query starts from the scores it reaches in the bounded sample that pivots
are chosen from, visits only pivots that could beat them, and there expands
annuli (rings of equal distance) outward until their bound rules out the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import stored

SAMPLE_ROWS = 2048  # rows that pivots and first thresholds are taken from
PIVOTS = 32
CHUNK_ROWS = 4096  # vectors or queries that meet in one task
RING_ROWS = 256


def grid_vector(vector: Column) -> Column:
    """``floor(256 * x)`` of each component as longs; null if the vector or a component is null or not finite."""
    parts = F.transform(vector, lambda x: x.cast("double") * 256)
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(parts, lambda x: F.floor(x)))


def _matrix(values: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(values), width))
    for i, v in enumerate(values):
        out[i, : len(v)] = v
    return out


def _pivots(points: np.ndarray) -> np.ndarray:
    """Points far from each other, chosen one after the other."""
    chosen, far = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < PIVOTS and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _searched(vectors: np.ndarray, ids: np.ndarray, far: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
              query_far: np.ndarray, floor: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of one pivot's vectors for each query, leaving out those that can't beat ``floor``.

    ``far`` and ``query_far`` are distances to the pivot.
    """
    order = np.argsort(far, kind="stable")
    rings = np.split(order, range(RING_ROWS, len(order), RING_ROWS))
    inner, outer = (np.array([f(far[r]) for r in rings]) for f in (np.min, np.max))
    gap = np.maximum(0, np.maximum(inner - query_far[:, None], query_far[:, None] - outer))
    squares = np.square(queries).sum(1)
    most = (squares[:, None] + longest - np.square(np.maximum(gap * (1 - 1e-9) - 1e-6, 0))) / 2 + 1e-3
    turns = np.argsort(-most, axis=1, kind="stable")
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    going = np.arange(len(queries))
    for turn in range(len(rings)):
        ring = turns[going, turn]
        going = going[most[going, ring] >= np.maximum(floor[going], scores[going, -1])]
        if not len(going):
            break
        for r in np.unique(turns[going, turn]):
            who, members = going[turns[going, turn] == r], rings[r]
            new = queries[who] @ vectors[members].T
            new[query_ids[who][:, None] == ids[members]] = -np.inf
            both = np.hstack((scores[who], new)), np.hstack((found[who], np.broadcast_to(ids[members], new.shape)))
            scores[who], found[who] = _best(*both, k)
    return scores, found


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` highest inner products for each query.

    ``vectors`` has ``vec_id`` and ``vector`` (array of longs); the rows where
    ``queries`` holds are the queries, all other rows than a query's own are its
    candidates. Ties go to the smaller ``vec_id``. Null ids or vectors take no
    part; a shorter vector counts as filled up with zeros. Vectors are exact up
    to a squared length of 2**52. An empty table gives an empty result.
    """
    rows = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("long"), "vector", queries.alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    result = "query_id long, vec_id long, score long"
    if width is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "vector").toPandas()
    known, known_ids = _matrix(sample["vector"], width), sample["vec_id"].to_numpy()

    def lifted(points: np.ndarray) -> np.ndarray:
        return np.column_stack((points, np.sqrt(np.maximum(longest - np.square(points).sum(1), 0))))

    pivots = _pivots(lifted(known))

    def distances(points: np.ndarray) -> np.ndarray:
        squares = np.square(points).sum(1)[:, None] + np.square(pivots).sum(1) - 2 * points @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = distances(lifted(_matrix(batch["vector"].to_pylist(), width)))
                near = far.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], pa.array(near.astype(np.int32)), pa.array(far.min(1))],
                    ["vec_id", "vector", "pivot", "far"])

    index = stored(rows.select("vec_id", "vector").mapInArrow(keyed, "vec_id long, vector array<long>, pivot int, far double"), "pivots")
    extents = index.groupBy("pivot").agg(F.count("*").alias("n"), F.min("far").alias("inner"), F.max("far").alias("outer")).toPandas()
    asking = rows.filter("asks").select("vec_id", "vector")
    parts = asking.count() // CHUNK_ROWS + 1
    chunks = {int(p): int(n) // CHUNK_ROWS + 1 for p, n in zip(extents["pivot"], extents["n"], strict=True)}

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, ids = _matrix(batch["vector"].to_pylist(), width), batch["vec_id"].to_numpy()
            seen = points @ known.T
            seen[ids[:, None] == known_ids] = -np.inf
            floor = np.sort(seen, axis=1)[:, -k] if seen.shape[1] >= k else np.full(len(ids), -np.inf)
            far = distances(np.column_stack((points, np.zeros(len(points)))))
            squares = np.square(points).sum(1)
            for pivot, inner, outer in extents[["pivot", "inner", "outer"]].itertuples(index=False):
                own = far[:, int(pivot)]
                gap = np.maximum(0, np.maximum(inner - own, own - outer))
                most = (squares + longest - np.square(np.maximum(gap * (1 - 1e-9) - 1e-6, 0))) / 2 + 1e-3
                asked = np.flatnonzero(most >= floor)
                for chunk in range(chunks[int(pivot)]):
                    n = len(asked)
                    yield pa.RecordBatch.from_arrays([
                        batch["vec_id"].take(pa.array(asked)), batch["vector"].take(pa.array(asked)),
                        pa.array(np.full(n, pivot, np.int32)), pa.array(np.full(n, chunk, np.int32)), pa.array(own[asked]), pa.array(floor[asked]),
                    ], ["vec_id", "vector", "pivot", "chunk", "far", "floor"])

    asked = asking.mapInArrow(
        routed, "vec_id long, vector array<long>, pivot int, chunk int, far double, floor double",
    ).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    sizes = F.create_map(*[F.lit(x) for pair in chunks.items() for x in pair])
    held = index.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), sizes[F.col("pivot")]).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        scores, found = _searched(
            _matrix(own["vector"], width), own["vec_id"].to_numpy(), own["far"].to_numpy(), _matrix(wanted["vector"], width),
            wanted["vec_id"].to_numpy(), wanted["far"].to_numpy(), wanted["floor"].to_numpy(), longest, k)
        who, rank = np.nonzero(scores > -np.inf)
        return pd.DataFrame({
            "query_id": wanted["vec_id"].to_numpy()[who], "vec_id": found[who, rank], "score": scores[who, rank].astype(np.int64)})

    cell = ["pivot", "chunk", "part"]
    best = held.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
