"""Visitor reports and strict decoding on a few made-up records, with the expected rows written out."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from changeflow.operators.envelopes import key_profile, parse_envelopes
from changeflow.plans import streams, visitors
from changeflow.session import read_table
from oracle import assert_same, data_dir, duck

NOON = dt.datetime(2025, 3, 3, 4, 0, 0, tzinfo=dt.timezone.utc)  # local noon


@pytest.fixture()
def clicks(spark, scratch):
    """Save a topic table with one record per (seconds after noon, user, day, province)."""

    def save(rows):
        records = [
            ("cdc-main", 0, i, NOON + dt.timedelta(seconds=at), None, json.dumps({
                "isDdl": False, "database": "adtrack", "table": "user_click_log", "type": "INSERT",
                "data": [{"user_id": user, "c_time": f"{day} 12:00:00", "province": province}],
            })) for i, (at, user, day, province) in enumerate(rows)]
        schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
        spark.createDataFrame(records, schema).write.parquet(os.path.join(scratch, "topic_records.parquet"))
        return scratch

    return save


def test_return_cohorts(spark, clicks):
    base = clicks([(0, "a", "2025-03-03", "x"), (1, "a", "2025-03-05", "x"), (2, "a", "2025-03-05", "x"),
                   (3, "b", "2025-03-05", "x"), (4, None, "2025-03-06", "x")])
    found = sorted(tuple(r) for r in visitors.visitor_return_cohorts(spark, base).collect())
    assert found == [("2025-03-03", 0, 1), ("2025-03-03", 2, 1), ("2025-03-05", 0, 1)]


def test_late_corrections(spark, clicks):
    day = 12 * 3600  # local midnight after noon
    base = clicks([(0, "a", "2025-03-03", "x"), (day, "b", "2025-03-03", "x"), (day + 1, "c", "2025-03-03", "x"),
                   (day + 20, "c", "2025-03-03", "new"), (day + 21, "c", "2025-03-04", "x")])
    found = [tuple(r) for r in visitors.late_batch_corrections(spark, base).collect()]
    assert found == [("2025-03-03", 3, 1)]


def test_live_console(spark, clicks):
    base = clicks([(1, "a", "2025-03-03", "x"), (6, None, "2025-03-03", "x"), (7, "b", "2025-03-03", "x"), (28, "a", "2025-03-03", "x")])
    for report in (visitors.live_visitor_report, streams.live_visitor_console):
        rows = report(spark, base).select(F.unix_seconds("looked_at").alias("at"), "dt", "uv").collect()
        found = sorted((r.at - int(NOON.timestamp()), r.uv) for r in rows)
        assert found == [(5, 1), (10, 2), (15, 2), (20, 2), (25, 2), (30, 1), (35, 1), (40, 1), (45, 1)]


@pytest.mark.parametrize("name", ["visitor_return_cohorts", "late_batch_corrections"])
def test_reports_match_sql(spark, name):
    base = data_dir("odd")
    assert_same(getattr(visitors, name)(spark, base), duck(base), getattr(visitors, f"{name.upper()}_SQL"))


def test_store_after_the_main_job(spark):
    base = data_dir("odd")
    dump = read_table(spark, base, "kv_entries")
    found = streams.kv_store_after_uv_job(spark, base)
    assert dump.exceptAll(found).count() == 0
    added = found.exceptAll(dump)
    assert added.select("kv_type").distinct().collect()[0][0] == "set"
    uv = {f"uv:{r.dt}": r.uv for r in streams.daily_uv_from_change_stream(spark, base).collect()}
    sizes = {r.kv_key: r["count"] for r in found.filter("kv_key LIKE 'uv:%'").groupBy("kv_key").count().collect()}
    assert all(sizes[k] >= n for k, n in uv.items() if n)
    assert found.groupBy("kv_key", "kv_type", "field", "pos", "value").count().filter("count > 1").count() == \
        dump.groupBy("kv_key", "kv_type", "field", "pos", "value").count().filter("count > 1").count()


def test_audit_with_a_restart_equals_one_pass(spark):
    from changeflow.plans import binlog

    base = data_dir("odd")
    found = streams.change_audit_replay_stream(spark, base).drop("batch_no")
    whole = binlog.change_audit_columns(spark, base)
    assert found.exceptAll(whole).count() == 0 == whole.exceptAll(found).count()


def test_replica_ignores_the_order_of_arrival(spark, scratch):
    """Made-up changes of one ad: the backfill topic repeats an old one after the ad was deleted."""
    def record(offset, es, change, kind, **row):
        value = {"isDdl": False, "database": "adtrack", "table": "ad_registry", "type": kind, "es": es, "id": change, "data": [row]}
        return ("ads-main", 0, offset, NOON, None, json.dumps(value))

    records = [record(0, 1000, 1, "INSERT", id="1", ad_code="ad-1"), record(1, 2000, 2, "DELETE", id="1"),
               record(2, 3000, 3, "INSERT", id="2", bid_cents="7"), record(3, 1000, 1, "INSERT", id="1", ad_code="ad-1"),
               record(4, 2500, 2, "UPDATE", id="2", bid_cents="5")]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    spark.createDataFrame(records, schema).write.parquet(os.path.join(scratch, "ad_feed_records.parquet"))
    rows = streams.ad_replica_main_and_backfill(spark, scratch).collect()
    assert [(r.id, r.bid_cents, r.ad_code) for r in rows] == [(2, 7, None)]


GOOD = '{"isDdl": false, "data": [], "x": "it\'s"}'


@pytest.mark.parametrize("value", [
    GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "}", GOOD + "] [", GOOD.replace('"', "'"), "﻿" + GOOD, "[" + GOOD + "]", "7", GOOD[:-1],
])
def test_only_one_whole_json_object_is_accepted(spark, value):
    records = spark.createDataFrame([(0, GOOD), (1, value), (2, f"\n {GOOD} ")], "offset bigint, value string")
    rejected = parse_envelopes(records, ("data", "isDdl")).filter("reject_reason IS NOT NULL")
    assert [r.offset for r in rejected.collect()] == [1]
    assert {r.json_key: r.messages for r in key_profile(records).collect()} == {"isDdl": 2, "data": 2, "x": 2}
