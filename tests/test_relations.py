"""Groups, overlaps and rollbacks on small made-up tables, against plain Python."""

import json
import random

import pytest
from pyspark.sql import functions as F

from changeflow.operators import binlog, groups


def _groups(pairs):
    """Groups of two or more members, by joining sets until nothing changes."""
    found = []
    for via in {v for _, v in pairs}:
        joined = {m for m, v in pairs if v == via}
        for other in [g for g in found if g & joined]:
            found.remove(other)
            joined |= other
        found.append(joined)
    return sorted((m, min(g)) for g in found if len(g) > 1 for m in g)


@pytest.mark.parametrize("pairs", [
    [(f"u{i}", f"ip{i // 2}") for i in range(4)] + [(f"u{i + 1}", f"x{i // 2}") for i in range(3)],
    [(f"u{(i * 7 + j) % 40:02d}", f"ip{i}") for i in range(39) for j in (0, 7)],  # a long chain in mixed order
    [(f"u{i:03d}", "shared") for i in range(200)] + [("u000", "own"), ("alone", "elsewhere"), ("u001", "shared")],
    [("alone", "ip"), ("alone", "ip")],
    [],
])
def test_linked_groups(spark, pairs):
    rows = spark.createDataFrame(pairs, "who string, ip string")
    found = groups.linked_groups(rows, "who", "ip")
    assert sorted(tuple(r) for r in found.collect()) == _groups(pairs)


def test_rollback_gives_the_earlier_table(spark):
    draw, entries, table, tables = random.Random(3), [], {}, [{}]
    for at in range(60):
        key, row = draw.choice("abcdef"), {"id": draw.choice("abcdef"), "v": draw.choice(["1", "2", None])}
        if draw.random() < 0.1:
            del row["id"]
        kind = draw.choice(["INSERT", "UPDATE", "DELETE"])
        if kind != "INSERT":
            table.pop(key, None)
        if kind != "DELETE" and "id" in row:
            table[row["id"]] = row["v"]
        before, after = {"id": key} if kind != "INSERT" else None, row if kind != "DELETE" else None
        entries += [("log", at, kind, [(before, after)])] * draw.choice([1, 1, 2])
        tables.append(dict(table))
    log = spark.createDataFrame(entries, "log_file string, log_offset long, event_type string, "
                                         "rows array<struct<before: map<string,string>, after: map<string,string>>>")
    for upto in (0, 20, 45, 60):
        undone = dict(table)
        for change in binlog.rollback_changes(log, "id", ("id", "v"), F.col("log_offset") < upto).collect():
            present = change.id in table
            assert present == (change.action != "insert")
            if change.action == "delete":
                assert change.v is None
                del undone[change.id]
            else:
                assert not present or table[change.id] != change.v
                undone[change.id] = change.v
        assert undone == tables[upto]
