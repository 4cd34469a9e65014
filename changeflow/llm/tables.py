"""Intermediate tables, and streams of text columns read in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changeflow.session import work_dir

SLICE_BYTES = 2 << 20  # text handled at once inside a task


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Later steps start from the written table, so a lost executor never repeats
    the work that made it. The folder belongs to this run alone.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], object]) -> object:
    """What a worker keeps from one task to the next under ``name``, made when first asked for.

    It goes when another name is asked for or another operator reads ``slices``.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def slices(batches: Iterator[pa.RecordBatch], text: str, keep: bool = False) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that column ``text`` holds about ``SLICE_BYTES``; a longer text stands alone.

    Unless told to ``keep`` it, what the worker kept from earlier tasks is freed.
    """
    if not keep:
        _kept.clear()
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
