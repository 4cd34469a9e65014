"""Looking keys up in a live key-value store, one pipelined request per Arrow batch.

Each task streams its rows as Arrow batches, sends every batch's lookups to
the store in one pipeline, and appends the answers as a new column. Nothing
is gathered on the driver, and the number of round trips is the number of
batches, not rows. When the store is available as a table (a dump), the join
in ``operators.kv`` does the same work without a client.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = {
    "string": T.StringType(),
    "hash_field": T.StringType(),
    "hash": T.MapType(T.StringType(), T.StringType()),
    "ttl": T.LongType(),
}


def _text(v):
    if v is None:
        return None
    return v.decode() if isinstance(v, bytes) else str(v)


def _answer(kind: str, raw):
    if kind == "hash":
        return [(_text(k), _text(v)) for k, v in (raw or {}).items()]
    if kind == "ttl":
        return None if raw is None else int(raw)
    return _text(raw)


def lookup(df: DataFrame, key: str, kind: str, client_factory: Callable[[], object], name: str,
           field: str | None = None) -> DataFrame:
    """Add ``name``: each row's stored string, hash field, whole hash or remaining lifetime.

    ``kind`` is ``string`` (GET), ``hash_field`` (HGET of ``field``), ``hash``
    (HGETALL, a map, empty when the key is absent) or ``ttl`` (TTL: -1 without
    expiry, -2 when the key does not exist). A null key gets a null answer.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown lookup kind {kind!r}")
    if kind == "hash_field" and field is None:
        raise ValueError("a hash field lookup needs the field")
    schema = T.StructType(df.schema.fields + [T.StructField(name, KINDS[kind])])
    arrow_type = pa.map_(pa.string(), pa.string()) if kind == "hash" else (
        pa.int64() if kind == "ttl" else pa.string())

    def request(pipe, k):
        if kind == "string":
            pipe.get(k)
        elif kind == "hash_field":
            pipe.hget(k, field)
        elif kind == "hash":
            pipe.hgetall(k)
        else:
            pipe.ttl(k)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index(key)).to_pylist()
            present = [k for k in keys if k is not None]
            answers = {}
            if present:
                pipe = client.pipeline(transaction=False)
                for k in present:
                    request(pipe, k)
                answers = dict(zip(present, pipe.execute()))
            values = [None if k is None else _answer(kind, answers.get(k)) for k in keys]
            yield batch.append_column(name, pa.array(values, type=arrow_type))

    return df.mapInArrow(per_batch, schema)
