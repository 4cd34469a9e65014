"""Ranked lexical search: many queries scored against all documents in one pass.

Queries often share terms. Before any document is read, pairs of terms that
several queries have in common are merged into nodes, and pairs of nodes again,
so that the queries form a graph of shared partial sums. For a batch of
documents every node's sum is worked out once and used by all queries above it.

Scores are BM25 in whole numbers, so they do not depend on the order of sums.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import slices, stored
from changeflow.llm.words import pieces_of

BLOCK_QUERIES = 1000  # queries planned and scored together
BATCH_DOCUMENTS = 1024
MINED_TERMS = 64  # terms of a query among which shared pairs are looked for at a time

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.
_TERM_BYTES = bytes(
    b + 32 * (65 <= b <= 90) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a text, given in UTF-8."""
    counts: Counter[bytes] = Counter()
    for piece in pieces_of((text or b"").translate(_TERM_BYTES)):
        counts.update(piece.split())
    return counts


@dataclass(frozen=True)
class SharedSums:
    """How the queries' sums are put together.

    ``leaves`` are (term, repeats) pairs and come first among the nodes; ``joins``
    are the pairs of earlier nodes that each further node adds up, and ``parts``
    the nodes whose sum is a query's score.
    """

    leaves: list[tuple[int, int]]
    joins: list[tuple[int, int]]
    parts: list[list[int]]


def shared_sums(queries: list[dict[int, int]]) -> SharedSums:
    """Merge the pairs of terms that most queries share, until no two queries share one.

    ``queries`` give the repeats of each of their terms.
    """
    numbers: dict[tuple[int, int], int] = {}
    users: Counter[int] = Counter()
    lists = [[numbers.setdefault(leaf, len(numbers)) for leaf in q.items()] for q in queries]
    for one in lists:
        users.update(one)
    groups: list[set[int]] = []  # parts of queries, small enough to look at all their pairs
    owners: list[int] = []
    for query, one in enumerate(lists):
        common = sorted((n for n in one if users[n] > 1), key=lambda n: (-users[n], n))
        for some in itertools.batched(common, MINED_TERMS):
            groups.append(set(some))
            owners.append(query)
    rest = [[n for n in one if users[n] == 1] for one in lists]

    held: defaultdict[tuple[int, int], set[int]] = defaultdict(set)
    for g, nodes in enumerate(groups):
        for pair in itertools.combinations(sorted(nodes), 2):
            held[pair].add(g)
    queue = [(-len(where), pair) for pair, where in held.items() if len(where) > 1]
    heapq.heapify(queue)
    joins: list[tuple[int, int]] = []
    while queue:
        count, pair = heapq.heappop(queue)
        where = held[pair]
        if len(where) != -count:  # an earlier merge took some of its queries
            if len(where) > 1:
                heapq.heappush(queue, (-len(where), pair))
            continue
        node = len(numbers) + len(joins)
        joins.append(pair)
        fresh: set[int] = set()
        for g in list(where):
            others = groups[g] - set(pair)
            for other in others:
                for old in pair:
                    held[min(old, other), max(old, other)].discard(g)
                held[other, node].add(g)
                fresh.add(other)
            groups[g] = others | {node}
        where.clear()
        for other in fresh:
            if len(held[other, node]) > 1:
                heapq.heappush(queue, (-len(held[other, node]), (other, node)))
    parts = rest
    for query, nodes in zip(owners, groups, strict=True):
        parts[query] += sorted(nodes)
    return SharedSums(list(numbers), joins, parts)


def _postings(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms, and which of ``terms`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, found, counts = [], [], []
            for text in part["text"].cast(pa.binary()).to_pylist():
                own = term_counts(text)
                held = own.keys() & terms.keys()
                sizes.append(own.total())
                found.append([terms[t] for t in held])
                counts.append([own[t] for t in held])
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64())),
            ], ["doc_id", "size", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, size long, terms array<int>, counts array<long>")


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` best rows of (query, score, doc_id, whether doc_id is null) for each query, best first."""
    found = found[np.lexsort((found[:, 2], 1 - found[:, 3], -found[:, 1], found[:, 0]))]
    firsts = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - firsts < top]


def _scores(part: pa.RecordBatch, plan: SharedSums, weights: np.ndarray, documents: int, length: int) -> np.ndarray:
    """Score of every query (rows) for every document of a batch (columns)."""
    sizes = part["size"].to_numpy()
    fit = 100 - 25 + (25 * sizes * documents) // length
    owner = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(part["terms"]).to_numpy(zero_copy_only=False))
    term, count = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy()
    by_term = np.zeros((len(weights), part.num_rows), np.int64)
    by_term[term, owner] = weights[term] * ((1_000_000_000 * count) // (1000 * count + 12 * fit[owner]))
    sums = np.empty((len(plan.leaves) + len(plan.joins), part.num_rows), np.int64)
    which, repeats = np.array(plan.leaves, np.int64).reshape(-1, 2).T
    sums[: len(plan.leaves)] = by_term[which] * repeats[:, None]
    for node, (a, b) in enumerate(plan.joins, len(plan.leaves)):
        np.add(sums[a], sums[b], out=sums[node])
    return np.stack([sums[p].sum(0) for p in plan.parts])


def _ranked_block(queries: list[tuple[object, str | None]], documents: DataFrame, top: int) -> DataFrame:
    own = [term_counts((text or "").encode()) for _, text in queries]
    terms = {t: i for i, t in enumerate(dict.fromkeys(itertools.chain.from_iterable(own)))}
    plan = shared_sums([{terms[t]: n for t, n in q.items()} for q in own])
    rows = stored(_postings(documents, terms), "postings")
    n_documents, length = rows.filter("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the queries' terms
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.zeros((0, 4), np.int64), np.ones(len(queries), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(at, BATCH_DOCUMENTS)
                scores = _scores(part, plan, weights, n_documents, max(length, 1))
                query, row = np.nonzero(scores >= least[:, None])
                ids = part["doc_id"]
                found = np.stack([
                    query, scores[query, row], ids.fill_null(0).to_numpy()[row], ids.is_null().to_numpy(zero_copy_only=False)[row]], axis=1)
                best = _best(np.concatenate((best, found)), top)
                full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(queries)) == top)
                least[full] = best[np.searchsorted(best[:, 0], full, side="right") - 1, 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[:, 0]), pa.array(best[:, 2], mask=best[:, 3] == 1), pa.array(best[:, 1])], ["query", "doc_id", "score"])

    found = rows.filter("size > 0").mapInArrow(score, "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ids = documents.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], "query long, item_id long")
    return found.withColumn("rank", place).filter(F.col("rank") <= top).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def ranked(queries: DataFrame, documents: DataFrame, top: int = 20, block: int = BLOCK_QUERIES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each of ``queries`` (``item_id``, ``text``).

    Only scores above 0 count; equal ones follow ``doc_id``, null first. Queries
    are taken ``block`` at a time, each block with one pass over the texts of
    ``documents``, of which each task keeps ``top`` per query. A repeated query
    counts once; two texts under one ``item_id`` are ranked apart. Null and empty
    texts match nothing. Other columns are left out.
    """
    rows = queries.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator()
    blocks = [_ranked_block([tuple(q) for q in some], documents, top) for some in itertools.batched(rows, block)]
    if not blocks:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.unionByName, blocks)
