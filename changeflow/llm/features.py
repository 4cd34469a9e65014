"""Bounded samples of rows to learn from, and hashed word features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.words import mixed, word_hashes


def _highest_hash(rows: int, most: int) -> int:
    """The 64-bit signed value that about ``most`` of so many random ones do not exceed."""
    return min(2**63 - 1, most * 2**64 // max(rows, 1) - 2**63)


def sample_rows(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``rows`` (all, if there are fewer), chosen by a hash of ``doc_id``."""
    return rows.filter(F.xxhash64(F.lit("sample"), "doc_id") <= _highest_hash(rows.count(), most))


def word_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, and where each text's features begin.

    Runs of punctuation are words. ``n_buckets`` is a power of two.
    """
    hashes, bounds = word_hashes(texts, split_marks=True)
    after = np.concatenate((hashes[1:], hashes[:1]))
    last = bounds[1:][np.diff(bounds) > 0] - 1
    after = after.copy()
    after[last] = 0
    pairs = mixed(hashes * np.uint64(3) + after)
    both = np.stack([hashes, pairs], axis=1).reshape(-1)
    return (both & np.uint64(n_buckets - 1)).astype(np.int32), 2 * bounds
