"""Quality scores of texts: logistic regression on hashed word n-grams, trained by FTRL.

Follow-the-regularised-leader updates keep weights of rare features at zero. A
score is the logistic function of the sparse dot product of a text's feature
frequencies and the weights.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.features import sample_rows, word_features
from changeflow.llm.tables import list_column, slices

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000


def _scaled(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different features of one text and their weights, of length 1 as a vector."""
    found, counts = np.unique(buckets, return_counts=True)
    return found, np.sqrt(counts / len(buckets)).astype(np.float32)


def ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 4, rate: float = 0.5, smooth: float = 1.0,
         l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights after some passes over texts, given as features and their weights; the last one is the intercept."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rng = np.random.default_rng(5)

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((smooth + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, x = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]
            g = error * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(np.arange(BUCKETS + 1))


def trained(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from about ``sample`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1) and their texts.

    The bound keeps the training set in one task. Rows with a null label or
    doc_id are left out; without any rows all weights are zero and every score is 0.5.
    """
    some = sample_rows(labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label"), sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            buckets, bounds = word_features(part["text"], BUCKETS)
            rows = [_scaled(buckets[a:b]) for a, b in itertools.pairwise(bounds)]
            ends = np.cumsum([0, *(len(at) for at, _ in rows)])
            lists = [list_column(np.concatenate(side), ends) for side in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], *lists], ["doc_id", "label", "buckets", "values"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        weights = ftrl(list(zip(rows["buckets"], rows["values"], strict=True)), rows["label"].to_numpy())
        at = np.flatnonzero(weights)
        return pd.DataFrame({"bucket": at, "weight": weights[at]})

    texts = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")  # at most about ``sample`` ids
    rows = texts.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int")).mapInArrow(
        features, "doc_id long, label int, buckets array<int>, values array<float>")
    learned = rows.withColumn("model", F.lit("quality")).groupBy("model").applyInPandas(learn, "bucket long, weight double").toPandas()
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[learned["bucket"].to_numpy(np.int64)] = learned["weight"]
    return weights


def with_quality(documents: DataFrame, weights: np.ndarray, name: str = "quality_score") -> DataFrame:
    """``documents`` with ``name``: how likely a text has label 1, from 0 to 1.

    The whole text counts. A null or empty text gets the score of the intercept.
    """
    columns = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            buckets, bounds = word_features(part["text"], BUCKETS)
            scores = np.full(part.num_rows, float(weights[BUCKETS]))
            for i, (a, b) in enumerate(itertools.pairwise(bounds)):
                if b > a:
                    at, x = _scaled(buckets[a:b])
                    scores[i] += weights[at] @ x
            scores = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*columns, name])

    types = ", ".join(f"`{c}` {t}" for c, t in documents.dtypes)
    return documents.mapInArrow(run, f"{types}, `{name}` double")
