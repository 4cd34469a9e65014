"""Writing to a live key-value store from every partition, in pipelined batches.

Each task opens one client from ``client_factory`` and sends its rows as
pipelined commands, ``batch_size`` at a time. Set writes are idempotent;
counter increments and list pushes are guarded by the batch id recorded per
key in the same transaction, so a batch delivered again changes nothing.
Rows are aggregated per key before they reach the store, so a hot key costs
one command per batch, not one per click.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GUARD_PREFIX = "applied:"


def default_client_factory(host: str = "localhost", port: int = 6379) -> Callable[[], object]:
    """A factory of Redis clients; needs the ``redis`` package on the executors."""
    def make():
        import redis

        return redis.Redis(host=host, port=port)
    return make


def _send(rows: Iterable, client_factory, command, batch_size: int) -> None:
    client = client_factory()
    pipe = client.pipeline(transaction=False)
    pending = 0
    for row in rows:
        command(pipe, row)
        pending += 1
        if pending >= batch_size:
            pipe.execute()
            pending = 0
    if pending:
        pipe.execute()


def _for_each_partition(df: DataFrame, client_factory, command, batch_size: int) -> None:
    df.foreachPartition(lambda rows: _send(rows, client_factory, command, batch_size))


def _expire_keys(keys: DataFrame, client_factory, ttl_seconds: int, batch_size: int) -> None:
    _for_each_partition(keys.select("kv_key").distinct(), client_factory,
                        lambda pipe, row: pipe.expire(row["kv_key"], ttl_seconds), batch_size)


def add_set_members(members: DataFrame, client_factory, ttl_seconds: int | None = None,
                    batch_size: int = 500) -> None:
    """SADD each distinct ``(kv_key, member)``; with ``ttl_seconds`` reset each key's expiry once.

    Members are sent row by row in pipelined batches, so a day with many
    visitors never becomes one large row or command.
    """
    pairs = members.select("kv_key", "member").distinct()
    _for_each_partition(pairs, client_factory, lambda pipe, row: pipe.sadd(row["kv_key"], row["member"]), batch_size)
    if ttl_seconds:
        _expire_keys(pairs, client_factory, ttl_seconds, batch_size)


def add_to_sketches(members: DataFrame, client_factory, ttl_seconds: int | None = None, batch_size: int = 500) -> None:
    """PFADD each distinct ``(kv_key, member)`` into the key's HyperLogLog; with ``ttl_seconds`` reset its expiry."""
    pairs = members.select("kv_key", "member").distinct()
    _for_each_partition(pairs, client_factory, lambda pipe, row: pipe.pfadd(row["kv_key"], row["member"]), batch_size)
    if ttl_seconds:
        _expire_keys(pairs, client_factory, ttl_seconds, batch_size)


def set_strings(values: DataFrame, client_factory, if_absent: bool = False, ttl_seconds: int | None = None,
                batch_size: int = 500) -> None:
    """SET one ``(kv_key, value)`` per key; ``if_absent`` writes only keys that do not exist."""
    def command(pipe, row):
        pipe.set(row["kv_key"], row["value"], nx=if_absent, ex=ttl_seconds)
    _for_each_partition(values, client_factory, command, batch_size)


def set_hash_fields(fields: DataFrame, client_factory, batch_size: int = 500) -> None:
    """HSET ``(kv_key, field, value)`` rows."""
    _for_each_partition(fields, client_factory,
                        lambda pipe, row: pipe.hset(row["kv_key"], row["field"], row["value"]), batch_size)


def increment_counters(increments: DataFrame, client_factory, batch_id: int, batch_size: int = 500) -> None:
    """INCRBY each key by its count, at most once per batch id."""
    per_key = increments.groupBy("kv_key").agg(F.sum("n").alias("n"))
    script = (
        "local done = tonumber(redis.call('GET', KEYS[2]) or '-1') "
        "if done >= tonumber(ARGV[1]) then return 0 end "
        "redis.call('SET', KEYS[2], ARGV[1]) return redis.call('INCRBY', KEYS[1], ARGV[2])"
    )

    def command(pipe, row):
        pipe.eval(script, 2, row["kv_key"], GUARD_PREFIX + row["kv_key"], batch_id, int(row["n"]))
    _for_each_partition(per_key, client_factory, command, batch_size)


def _push_script(command: str) -> str:
    """A script that pushes ARGV[3..] with ``command`` unless the key's guard already holds this chunk."""
    return (
        "local done = redis.call('GET', KEYS[2]) "
        "if done then local b, c = string.match(done, '(%d+):(%d+)') "
        "if tonumber(b) > tonumber(ARGV[1]) or (tonumber(b) == tonumber(ARGV[1]) and tonumber(c) >= tonumber(ARGV[2])) "
        "then return 0 end end "
        "redis.call('SET', KEYS[2], ARGV[1] .. ':' .. ARGV[2]) "
        f"for i = 3, #ARGV do redis.call('{command}', KEYS[1], ARGV[i]) end return 1"
    )


_PUSH_HEAD = _push_script("LPUSH")
_PUSH_TAIL = _push_script("RPUSH")


def _push_partition(rows, client_factory, batch_id: int, chunk_size: int, script: str) -> None:
    client = client_factory()
    key, chunk, values = None, 0, []

    def flush():
        if values:
            client.eval(script, 2, key, GUARD_PREFIX + key, batch_id, chunk, *values)

    for row in rows:
        if row["kv_key"] != key:
            flush()
            key, chunk, values = row["kv_key"], 0, []
        values.append(row["value"])
        if len(values) >= chunk_size:
            flush()
            chunk, values = chunk + 1, []
    flush()


def push_lists(items: DataFrame, client_factory, batch_id: int, order: list[str], chunk_size: int = 500,
               side: str = "head") -> None:
    """Push each key's values in ``order`` on the list's head (LPUSH) or tail (RPUSH), at most once per batch id.

    On the head the newest item ends first; on the tail the lists keep arrival
    order. A key's items are streamed in order through one task (a list is
    one key of the store, so its pushes are sequential anyway) and sent in
    chunks; each chunk records ``batch:chunk`` under the key's guard in the
    same script, so a retried task skips the chunks already pushed.
    """
    if side not in ("head", "tail"):
        raise ValueError("side must be 'head' or 'tail'")
    script = _PUSH_HEAD if side == "head" else _PUSH_TAIL
    ordered = items.repartition("kv_key").sortWithinPartitions("kv_key", *order)
    ordered.foreachPartition(lambda rows: _push_partition(rows, client_factory, batch_id, chunk_size, script))
