"""Gaps in the database log, recovery of the live store's writers, and campaign spend, on rows made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from changeflow.operators import binlog
from changeflow.plans import spend

ENTRIES = "log_file string, log_offset bigint, event_type string, rows array<struct<before: map<string,string>, after: map<string,string>>>"
RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def _record(offset, at, table, op, rows, es=0):
    value = json.dumps({"data": rows, "database": "adtrack", "table": table, "type": op, "isDdl": False, "es": es})
    return ("t", 0, offset, at, None, value)


def test_replay_problems(spark):
    one, two = {"id": "1", "name": "a"}, {"id": "1", "name": "b"}
    entries = [
        ("f", 1, "INSERT", [(None, one)]),
        ("f", 1, "INSERT", [(None, one)]),  # delivered twice
        ("f", 2, "INSERT", [(None, two)]),  # exists already
        ("f", 3, "UPDATE", [(one, {"id": "9", "name": "a"})]),  # holds b; the key moves to 9
        ("f", 4, "DELETE", [(two, None)]),  # gone
        ("f", 5, "UPDATE", [({"id": "9", "name": "a", "note": None}, {"id": "9", "name": "c"})]),  # fits
        ("f", 6, "DELETE", [({"id": "9", "name": "c"}, None)]),  # fits
    ]
    found = binlog.replay_problems(spark.createDataFrame(entries, ENTRIES), "id").collect()
    assert sorted((r.log_offset, r.event_type, r.id, r.problem) for r in found) == [
        (2, "INSERT", "1", "present"), (3, "UPDATE", "1", "differs"), (4, "DELETE", "1", "missing")]


@pytest.fixture()
def stopped_store(spark, scratch):
    """A store whose counter holds batch 1 and whose list holds batch 0 only."""
    epoch = F.timestamp_seconds(F.col("timestamp"))
    clicks = [(5, "a"), (12, "b"), (25, "c"), (26, None)]
    rows = [_record(i, at, "user_click_log", "INSERT", [{"user_id": "u", "ad_id": ad}]) for i, (at, ad) in enumerate(clicks)]
    records = spark.createDataFrame(rows, RECORDS.replace("timestamp timestamp", "timestamp bigint"))
    records.withColumn("timestamp", epoch).write.parquet(f"{scratch}/topic_records.parquet")
    dump = [("clicks:u", "string", 2, None, 1), ("recent_ads:u", "list", None, ["a"], 0), ("recent_ads:v", "list", None, [], 3)]
    spark.createDataFrame(
        dump, "kv_key string, kv_type string, counter bigint, items array<string>, applied_batch bigint",
    ).write.parquet(f"{scratch}/kv_live_dump.parquet")
    return scratch


WHOLE = [("clicks:u", None, "4"), ("recent_ads:u", 0, "c"), ("recent_ads:u", 1, "b"), ("recent_ads:u", 2, "a")]


def test_clicks_cost_the_bid_of_their_moment(spark, scratch):
    at = 1_741_000_000  # 2025-03-03 19:06:40 local time
    ad = {"id": "1", "campaign": "spring", "bid_cents": "30"}
    times = ["2025-03-03 19:06:39", "2025-03-03 19:06:40", "2025-03-03 19:06:50", "no time"]
    rows = [
        _record(0, None, "user_click_log", "INSERT", [{"ad_id": "ad-1", "c_time": t} for t in times]),
        _record(1, None, "user_click_log", "INSERT", [{"ad_id": None, "c_time": times[0]}]),
        _record(2, None, "ad_registry", "UPDATE", [ad], es=at * 1000),
        _record(3, None, "ad_registry", "DELETE", [ad], es=(at + 5) * 1000),
    ]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{scratch}/topic_records.parquet")
    spark.createDataFrame([(1, "winter", 20)], "id bigint, campaign string, bid_cents int").write.parquet(
        f"{scratch}/ad_registry.parquet")
    found = spend.campaign_daily_spend(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("2025-03-03", "winter", 1, 20, 0), ("2025-03-03", "spring", 1, 30, 0), ("2025-03-03", None, 2, 0, 2)], key=str)
