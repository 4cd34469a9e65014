"""Packing, mixing and nearest vectors on small tables."""

import collections
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm import mixing, nearest, packing, tokens


def sequences(rows):
    out = collections.defaultdict(list)
    for r in rows:
        out[r.sequence_id].append((r.offset, r.length))
    return out.values()


def check_sequences(rows, capacity):
    for parts in map(sorted, sequences(rows)):
        ends = [0, *(offset + length for offset, length in parts)]
        assert [offset for offset, _ in parts] == ends[:-1] and ends[-1] <= capacity


def test_packed_rows_are_whole_and_tight(spark):
    rng = random.Random(1)
    rows = [(i, 0, rng.choice([rng.randint(1, 100), 100, 0]), f"kept {i}") for i in range(500)] + [(None, 0, 7, None), (3, 0, 50, "again")]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, source string")
    found = packing.packed(pieces, capacity=100, block_pieces=200).collect()
    assert collections.Counter(map(str, ((r.doc_id, r.piece, r.length, r.source) for r in found))) == collections.Counter(map(str, rows))
    check_sequences(found, 100)
    assert len(sequences(found)) <= 1.05 * math.ceil(sum(r[2] for r in rows) / 100)
    assert packing.packed(pieces.limit(0)).count() == 0


def test_evolution_beats_best_fit():
    """Triplets that fill a sequence exactly, where plain best fit needs more."""
    rng = np.random.default_rng(2)
    lengths = []
    for _ in range(20):
        a, b = rng.integers(26, 50), rng.integers(20, 25)
        lengths += [int(a), int(b), int(100 - a - b)]
    lengths.sort(reverse=True)
    plain = packing.best_fit(lengths, list(range(60)), [], 100)
    best = packing.evolved(lengths, 100, [], 400, 10, rng)
    assert 20 <= len(best) < len(plain)
    assert sorted(p for s in best for p in s) == list(range(60))
    assert all(sum(lengths[p] for p in s) <= 100 for s in best)


def test_documents_are_cut_only_when_too_long(documents):
    source = tokens.vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    found = packing.packed_documents(documents(["the " * 70, "the " * 10, None, ""]), source, capacity=32).collect()
    check_sequences(found, 32)
    lengths = {(r.doc_id, r.piece): r.length for r in found}
    assert lengths == {(0, 0): 32, (0, 1): 32, (0, 2): 7, (1, 0): 11, (2, 0): 1, (3, 0): 1}


def test_sequences_follow_the_order_of_files(documents, spark, scratch):
    """Rows written in a made-up order come back in it, block by block."""
    source = tokens.vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids = random.Random(5).sample(range(300), 300)
    rows = documents([(i, "the " * (i % 7), "en", "web", place) for place, i in enumerate(ids)] + [(None, None, None, None, 300)])
    rows.orderBy("n_chars").write.parquet(f"{scratch}/ordered")
    table = spark.read.parquet(f"{scratch}/ordered")
    pieces = tokens.token_ids(table.select("doc_id", "text", packing.reading_order().alias("place")), source, 1, keep=["place"])
    found = packing.packed(pieces, capacity=32, block_pieces=50, order="place").collect()
    check_sequences(found, 32)
    places = {i: place for place, i in enumerate([*ids, None])}
    assert {r.doc_id: r.sequence_id >> 32 for r in found} == {i: place // 50 for i, place in places.items()}
    whole = packing.packed_documents(table, source, capacity=32, in_order=True)
    assert whole.columns == packing.packed_documents(table, source, capacity=32).columns and whole.count() == 301
    assert packing.packed_documents(table.limit(0), source, in_order=True).count() == 0


def test_schedule_stays_within_one_block(spark):
    for shares in ({"a": 7, "b": 5, "c": 1, None: 3}, {"a": 1}, {"a": 50, "b": 1, "c": 1}):
        plan = mixing.schedule(spark.createDataFrame(list(shares.items()), "source string, share int")).orderBy("slot").collect()
        total, seen = sum(shares.values()), collections.Counter()
        assert [r.slot for r in plan] == list(range(total))
        for r in plan:
            assert r.turn == seen[r.source]
            seen[r.source] += 1
            assert all(abs(seen[s] - share * (r.slot + 1) / total) < 1 for s, share in shares.items())


def test_mix_keeps_every_row(documents, spark):
    rng = random.Random(3)
    rows = [(i, "x" * rng.randint(0, 900), "en", rng.choice(["big"] * 6 + ["small", None]), 0) for i in range(400)] + [(7, None, None, "unplanned", 0)]
    table = documents(rows)
    shares = spark.createDataFrame([("big", 2), ("small", 1), (None, 1)], "source string, share int")
    found = mixing.mixed(table, shares, block_chars=2000).collect()
    assert collections.Counter(map(str, (tuple(r)[:5] for r in found))) == collections.Counter(map(str, rows))
    slots = collections.defaultdict(set)
    for r in found:
        slots[r.mix_slot].add((r.source, r.mix_block))
    assert all(len(s) == 1 for s in slots.values())
    assert slots[mixing.LAST] == {("unplanned", 0)}
    ordered = mixing.in_mix_order(table, shares)
    assert ordered.columns == table.columns and ordered.count() == len(rows)
    assert mixing.mixed(table.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 60, (700, 8)) + rng.integers(-100, 100, (700, 1))).astype(int)
    vectors[100:350] = vectors[100]
    vectors[350] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (1000, None), (None, [1] * 8)], "vec_id long, vector array<long>").repartition(4)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest(table, F.col("vec_id") % 10 == 0, k=4).collect()}
    scores = vectors @ vectors.T
    expected = {}
    for q in range(0, 700, 10):
        order = [j for j in np.lexsort((np.arange(700), -scores[q])) if j != q]
        expected |= {(q, k + 1): (int(j), int(scores[q, j])) for k, j in enumerate(order[:4])}
    assert found == expected
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0
    assert {r.vec_id for r in nearest.nearest(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()} == {1, 2}


def test_grid_vectors_leave_out_unusable_ones(spark):
    rows = [(0, [0.5, -0.001]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [float("inf"), 0.0]), (5, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: r.v for r in table.select("vec_id", nearest.grid_vector(F.col("embedding")).alias("v")).collect()}
    assert found == {0: [128, -1], 1: None, 2: None, 3: None, 4: None, 5: []}


def test_columns_named_like_new_ones_do_no_harm(documents, spark):
    pieces = spark.createDataFrame([(1, 0, 5, "a"), (2, 0, 6, "b")], "doc_id long, piece int, length long, block string")
    assert {(r.doc_id, r.block) for r in packing.packed(pieces, capacity=10).collect()} == {(1, "a"), (2, "b")}
    rows = documents(["a", "b"]).selectExpr("*", "'x' AS mix_slot", "'y' AS slots", "'z' AS name", "1 AS blocks", "2 AS draw")
    found = mixing.mixed(rows).collect()
    assert {(r.slots, r.name, r.blocks, r.draw) for r in found} == {("y", "z", 1, 2)} and all(r.mix_slot >= 0 for r in found)


def test_many_small_sources_get_no_more_than_their_part(spark):
    sizes = [("big", 28_000_000), ("other", 60_000_000), *((f"s{i}", 2400) for i in range(5000))]
    shares = mixing.tempered_shares(spark.createDataFrame(sizes, "source string, chars long"), power=1.0).collect()
    assert len(shares) == 5002
    lanes = {r.lane: r.share for r in shares}
    assert lanes == {"big": 280, "other": 600, "s0": 120}
