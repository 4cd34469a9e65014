"""Applying changes and key-value merges, checked against plain Python on rows built here."""

import random

import pytest

from changeflow.operators import apply as applying

FIELDS = ("a", "b")
COLUMNS = {"id": "bigint", "name": "string"}


def _simulate_keyless(events):
    table = []
    for op, row, old in events:
        if op == "INSERT":
            table.append(row)
        elif op == "DELETE":
            if row in table:
                table.remove(row)
        elif op == "UPDATE":
            before = dict(row)
            before.update(old or {})
            if before in table:
                table.remove(before)
            table.append(row)
    return table


def test_net_copies_matches_sequential_walk(spark):
    rnd = random.Random(11)
    events = []
    for _ in range(400):
        row = {"a": rnd.choice(["x", "y", None]), "b": rnd.choice(["1", "2"])}
        op = rnd.choice(["INSERT", "INSERT", "DELETE", "UPDATE"])
        old = {"b": rnd.choice(["1", "2"])} if op == "UPDATE" else None
        events.append((op, row, old))
    df = spark.createDataFrame(
        [(i, op, row, old) for i, (op, row, old) in enumerate(events)],
        "seq int, op string, row map<string,string>, old map<string,string>",
    )
    got = {(r.a, r.b): r.copies for r in applying.net_copies(df, FIELDS, ["seq"]).collect()}
    want = {}
    for row in _simulate_keyless(events):
        k = (row["a"], row["b"])
        want[k] = want.get(k, 0) + 1
    assert got == want


def _changes(spark, rows):
    return spark.createDataFrame(rows, "p int, o bigint, op string, row map<string,string>")


def test_apply_changes_last_wins_and_deletes(spark):
    base = spark.createDataFrame([(1, "one"), (2, "two")], "id bigint, name string")
    ch = _changes(spark, [
        (0, 5, "DELETE", {"id": "1"}), (0, 3, "UPDATE", {"id": "1", "name": "uno"}),
        (0, 4, "INSERT", {"id": "3", "name": "three"}), (0, 9, "UPDATE", {"id": "2"}),
    ])
    table = applying.apply_changes(ch, "id", ["p", "o"], COLUMNS, base=base)
    got = sorted(tuple(r) for r in applying.current_rows(table).collect())
    assert got == [(2, None), (3, "three")]


def test_apply_in_batches_equals_one_run(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 2), i, rnd.choice(["INSERT", "UPDATE", "DELETE"]),
             {"id": str(rnd.randint(1, 6)), "name": f"n{i}"}) for i in range(60)]
    base = spark.createDataFrame([(1, "one")], "id bigint, name string")
    whole = applying.current_rows(applying.apply_changes(_changes(spark, rows), "id", ["p", "o"], COLUMNS, base=base))
    # Later batches may hold earlier log positions of other partitions.
    first, second = rows[30:], rows[:30]
    v1 = applying.apply_changes(_changes(spark, first), "id", ["p", "o"], COLUMNS, base=base, keep_order=True)
    v2 = applying.apply_changes(_changes(spark, second), "id", ["p", "o"], COLUMNS, base=v1, keep_order=True)
    assert sorted(whole.collect()) == sorted(applying.current_rows(v2).collect())


def _store(spark, rows):
    return spark.createDataFrame(rows, "kv_key string, kv_type string, field string, pos int, value string, "
                                       "ttl_seconds bigint")


def test_ad_table_versions_keep_tombstones(spark, scratch):
    import os

    from changeflow.plans import changes
    from oracle import data_dir

    base = data_dir("odd")
    table = os.path.join(scratch, "ads")
    first = sorted(changes.apply_ad_changes(spark, base, table=table).collect())
    assert first == sorted(changes.apply_ad_changes(spark, base).collect())
    version0 = spark.read.parquet(os.path.join(table, "version=0"))
    assert version0.filter("_deleted").count() > 0 and "_order" in version0.columns
    # Applying the same captured changes again on top of version 0 changes nothing.
    second = sorted(changes.apply_ad_changes(spark, base, table=table).collect())
    assert second == first and os.path.isdir(os.path.join(table, "version=1"))
