"""Reports over a handful of made-up change records, with every expected row written out."""

import datetime as dt
import json
import re

import pytest

from changeflow.plans import changes, topics

NOON = dt.datetime(2025, 3, 3, 4, 0, 0, tzinfo=dt.timezone.utc)  # local noon
ES = int(NOON.timestamp()) * 1000
DAY = "2025-03-03"


def change(table, kind, *rows, **more):
    value = {"isDdl": False, "database": "adtrack", "table": table, "type": kind, "es": ES, "ts": ES + 500, "id": 1, "data": rows}
    return json.dumps(value | more)


def click(user, ad, province, day=DAY):
    return {"user_id": user, "ad_id": ad, "province": province, "city": f"{province}-city", "c_time": f"{day} 12:00:00"}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-hand"))
    twice = change("user_click_log", "INSERT", click("u1", "7", "x"), click("u1", "7", "x"))
    records = [  # hours after noon, value
        (0, twice), (1, change("user_click_log", "INSERT", click("u2", "7", "y"))), (2, "not json"),
        (3, change("ad_registry", "INSERT", {"id": "7", "ad_code": "ad-7", "bid_cents": "10"}, pkNames=["id"])),
        (4, change("ad_registry", "UPDATE", {"id": "7", "ad_code": "ad-7", "bid_cents": "12"}, pkNames=["id"],
                   old=[{"bid_cents": "10"}], es=ES + 3_600_000, id=2)),
        (5, change("user_click_log", "ALTER", isDdl=True, sql="ALTER TABLE user_click_log ADD referrer text", data=None)),
        (6, change("user_click_log", "DELETE", click("u1", "7", "x"))), (7, twice),
        (13, change("user_click_log", "INSERT", click("u2", "8", "x"))),
    ]
    log = [  # entries of the account table: kind, images before and after
        ("INSERT", None, {"id": "1", "name": "a", "tier": "free"}), ("INSERT", None, {"id": "2", "name": "b"}),
        ("UPDATE", {"id": "1", "name": "a", "tier": "free"}, {"id": "1", "name": "a", "tier": "paid"}), ("DELETE", {"id": "2", "name": "b"}, None),
    ]
    image = "map<string, string>"
    tables = {
        "binlog_entries": ([("bin.1", i, "ROWDATA", "crm", "account", kind, NOON, False, None, [(before, after)])
                            for i, (kind, before, after) in enumerate(log)],
                           "log_file string, log_offset bigint, entry_type string, schema_name string, table_name string, event_type string, "
                           f"execute_time timestamp, is_ddl boolean, sql string, rows array<struct<before: {image}, after: {image}>>"),
        "topic_records": ([("cdc-main", 0, i, NOON + dt.timedelta(hours=h), None, v) for i, (h, v) in enumerate(records)],
                          "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"),
        "group_offsets": ([("g", "cdc-main", 0, 2, NOON), ("g", "cdc-main", 0, 5, NOON + dt.timedelta(hours=1))],
                          "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"),
        "kv_entries": ([("ad:7", "hash", "campaign", None, "spring", -1)],
                       "kv_key string, kv_type string, field string, pos int, value string, ttl_seconds bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


SAME_HOUR, NEXT_HOUR = ES // 1000, ES // 1000 + 3600


def plain(rows):
    """Rows as sorted tuples, times as epoch seconds."""
    return sorted((tuple(int(v.timestamp()) if isinstance(v, dt.datetime) else v for v in r) for r in rows), key=str)


def test_only_the_first_delivery_stays(spark, base):
    assert sorted(r.offset for r in changes.dedupe_redelivered_records(spark, base).collect()) == [0, 1, 2, 3, 4, 5, 6, 8]


def test_copies_are_grouped_without_their_values(spark):
    rows = [("t", 0, 0, None, "v"), ("t", 0, 1, "v", None), ("t", 0, 2, None, "v"), ("t", 0, 3, None, None), ("t", 0, 4, "", None),
            ("t", 0, 4, "", None), ("t", 1, 9, None, "v")]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string")
    first = changes.first_deliveries(records)
    assert sorted((r.partition, r.offset) for r in first.collect()) == [(0, 0), (0, 1), (0, 3), (0, 4), (1, 9)]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*\bvalue#", plan)
