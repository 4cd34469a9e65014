"""Filtering and routing of change rows by table, operation and field.

Rules are Python values (lists and dicts) and become column expressions: an
allow/deny pair of regular expressions on ``database.table``, per-table field
lists applied to both the new and the earlier values, and ordered routing
rules whose first match wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.columns import full_match


def qualified_name(database: str = "database", table: str = "table") -> Column:
    """The qualified ``database.table`` name of a change row."""
    return F.concat_ws(".", F.col(database), F.col(table))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def filter_tables(changes: DataFrame, allow: Sequence[str], deny: Sequence[str] = (),
                  name: Column | None = None) -> DataFrame:
    """Keep rows whose ``database.table`` fully matches an allow pattern and no deny pattern."""
    n = qualified_name() if name is None else name
    allowed = _any([full_match(n, p) for p in allow])
    denied = _any([full_match(n, p) for p in deny])
    return changes.filter(F.coalesce(allowed & ~denied, F.lit(False)))


def filter_ops(changes: DataFrame, ops: Sequence[str] = ("INSERT", "UPDATE"), op: str = "op") -> DataFrame:
    """Keep rows of the listed operations only, compared exactly."""
    return changes.filter(F.col(op).isin(list(ops)))


def _shape_map(m: Column, mode: str, fields: Sequence[str]) -> Column:
    names = F.array(*[F.lit(f) for f in fields])
    if mode == "keep":
        return F.map_filter(m, lambda k, _v: F.array_contains(names, k))
    if mode == "drop":
        return F.map_filter(m, lambda k, _v: ~F.array_contains(names, k))
    raise ValueError(f"field rule mode must be 'keep' or 'drop', not {mode!r}")


def filter_fields(changes: DataFrame, rules: Mapping[str, tuple[str, Sequence[str]]],
                  maps: Sequence[str] = ("row", "old")) -> DataFrame:
    """Keep or drop named fields per ``database.table``, in each of ``maps``.

    ``rules`` maps a qualified table name to ``("keep", fields)`` or
    ``("drop", fields)``; other tables pass unchanged.
    """
    name = qualified_name()
    out = changes
    for m in maps:
        expr = F.col(m)
        for table, (mode, fields) in rules.items():
            expr = F.when(name == table, _shape_map(F.col(m), mode, fields)).otherwise(expr)
        out = out.withColumn(m, expr)
    return out


def route_topic(changes: DataFrame, rules: Sequence[tuple[str, str]], default: str,
                name: str = "target_topic") -> DataFrame:
    """Assign each row the topic of the first rule whose pattern fully matches its table."""
    n = qualified_name()
    expr = None
    for pattern, topic in rules:
        cond = F.coalesce(full_match(n, pattern), F.lit(False))
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return changes.withColumn(name, expr)


def stable_hash(text: Column) -> Column:
    """A 32-bit hash of text that other engines can reproduce: the first 8 hex digits of its MD5."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def route_partition(changes: DataFrame, keys_by_table: Mapping[str, Sequence[str]], n: int,
                    name: str = "target_partition") -> DataFrame:
    """Pick an output partition so that all changes of one key stay together.

    Rows of a table listed in ``keys_by_table`` go to the hash of their key
    fields modulo ``n``; rows of other tables go to partition 0.
    """
    table = qualified_name()
    expr = F.lit(0)
    for t, keys in keys_by_table.items():
        key_text = F.concat_ws("|", *[F.coalesce(F.col("row").getItem(k), F.lit("")) for k in keys])
        expr = F.when(table == t, F.pmod(stable_hash(key_text), F.lit(n))).otherwise(expr)
    return changes.withColumn(name, expr.cast("int"))


def primary_key_text(row: str = "row", pk_names: str = "pk_names") -> Column:
    """The values of the key columns joined by ``|``; null without key columns."""
    pk = F.col(pk_names)
    joined = F.array_join(F.transform(pk, lambda k: F.try_element_at(F.col(row), k)), "|", "")
    return F.when(pk.isNotNull() & (F.size(pk) > 0), joined)


def change_record_value(row: str = "row") -> Column:
    """The change row as one JSON object: its fields, nulls kept, plus database, table and op."""
    meta = F.create_map(
        F.lit("database"), F.col("database"), F.lit("table"), F.col("table"), F.lit("op"), F.col("op")
    )
    own = F.map_filter(F.col(row), lambda k, _v: ~k.isin("database", "table", "op"))
    return F.to_json(F.map_concat(own, meta))
