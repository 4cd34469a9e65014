"""Substring deduplication: passages that an earlier document already holds are removed.

Seed: every window of ``length`` words picks its smallest hash of
``SEED_WORDS`` consecutive words. Equal windows pick equal seeds, so a seed that
only one document has rules out all its windows. Extend: around the seeds that
documents share, the match is extended to both sides to all whole windows, and
each is traced to the first document that holds it. Overlapping matches join
into maximal repeats, which are removed.

Documents meet per seed and per window, never in pairs, so a passage in
thousands of documents costs one row for each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import list_column, slices
from changeflow.llm.words import run_hashes, word_hashes

SEED_WORDS = 6


def _windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and seed of every window inside one text, and where each text's windows begin."""
    hashes, bounds = word_hashes(texts)
    windows = run_hashes(hashes, length)
    short = run_hashes(hashes, min(SEED_WORDS, length))
    seeds = short[: len(windows)].copy()
    for i in range(1, length - min(SEED_WORDS, length) + 1):
        np.minimum(seeds, short[i : i + len(windows)], out=seeds)
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    own = np.cumsum(np.concatenate(([0], counts)))
    inside = np.arange(own[-1]) + np.repeat(bounds[:-1] - own[:-1], counts)
    return windows[inside], seeds[inside], own


def _distinct_lists(values: np.ndarray, own: np.ndarray) -> pa.ListArray:
    parts = [np.unique(values[a:b]) for a, b in itertools.pairwise(own)]
    bounds = np.cumsum([0, *map(len, parts)])
    return list_column((np.concatenate(parts) if parts else values[:0]).view(np.int64), bounds)


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Each row of (doc_id, key) with the smallest and largest doc_id that has the key."""
    same = Window.partitionBy(key)
    return rows.withColumn("first_id", F.min("doc_id").over(same)).withColumn("last_id", F.max("doc_id").over(same))


def repeated_passages(documents: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``repeats`` and ``kept_text`` of every document.

    ``repeats`` lists the maximal word ranges (start, end exclusive) covered by
    windows of ``length`` words that also begin in a document with a smaller
    doc_id; ``kept_text`` joins the other words by one space. Matches are judged
    on the input, so removing a passage never hides another. A null text has no
    words. Rows with a null doc_id match nothing and keep every word; repeated
    rows are treated alike.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            _, seed, own = _windows(part["text"], length)
            yield pa.RecordBatch.from_arrays([part["doc_id"], _distinct_lists(seed, own)], ["doc_id", "keys"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shared = part["keys"]
            part = part.filter(shared.is_valid())
            if not part.num_rows:
                continue
            window, seed, own = _windows(part["text"], length)
            lists = part["keys"]
            marks = np.concatenate([
                np.isin(seed[a:b].view(np.int64), keys.values.to_numpy())
                for (a, b), keys in zip(itertools.pairwise(own), lists, strict=True)
            ])
            kept = np.concatenate(([0], np.cumsum(marks)))[own]
            yield pa.RecordBatch.from_arrays([part["doc_id"], _distinct_lists(window[marks], kept)], ["doc_id", "keys"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, bounds = word_hashes(part["text"])
            counts, spans, kept = np.diff(bounds), [], []
            for i, keys in enumerate(part["keys"]):
                text = part["text"][i].as_py() or ""
                words = text.encode().split()
                found = np.zeros(0, np.int64)
                if keys.is_valid:
                    windows = run_hashes(hashes[bounds[i] : bounds[i + 1]], length).view(np.int64)
                    found = np.flatnonzero(np.isin(windows, keys.values.to_numpy()))
                if len(found):
                    breaks = np.flatnonzero(np.diff(found) > length) + 1
                    starts = found[np.concatenate(([0], breaks))]
                    ends = found[np.concatenate((breaks - 1, [len(found) - 1]))] + length
                    keep = np.ones(len(words), bool)
                    for a, b in zip(starts, ends, strict=True):
                        keep[a:b] = False
                    spans.append([{"start": int(a), "end": int(b)} for a, b in zip(starts, ends, strict=True)])
                    words = itertools.compress(words, keep.tolist())
                else:
                    spans.append([])
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(counts.astype(np.int64)),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string()),
            ], ["doc_id", "n_words", "repeats", "kept_text"])

    keys = "doc_id long, keys array<long>"
    seed_rows = texts.mapInArrow(seeds, keys).select("doc_id", F.explode("keys").alias("key"))
    shared = (
        _shared(seed_rows, "key").filter("first_id < last_id").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    )
    window_rows = texts.join(shared, "doc_id", "left").mapInArrow(candidates, keys)
    traced = _shared(window_rows.select("doc_id", F.explode("keys").alias("key")), "key")
    copied = traced.filter("first_id < doc_id").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    return texts.join(copied, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, repeats array<struct<start: long, end: long>>, kept_text string")
