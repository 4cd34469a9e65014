"""Edge cases of the operators on small rows made up for the tests, but for the first test's recorded log entry."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changeflow.functions.columns import full_match, split_words
from changeflow.operators import apply as applying
from changeflow.operators import binlog, metrics, routing
from changeflow.operators.clicks import bind_rows
from changeflow.operators.envelopes import explode_rows, parse_envelopes

IMAGE_ROW = "struct<before: map<string,string>, after: map<string,string>>"
ENTRY_SCHEMA = (
    f"log_file string, log_offset bigint, entry_type string, schema_name string, table_name string, "
    f"event_type string, is_ddl boolean, rows array<{IMAGE_ROW}>"
)


def _entries(spark, rows):
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def test_insert_and_update_images_column_by_column(spark):
    """Two inserts, then two updates of row 2, as a log reader prints them."""
    entries = _entries(spark, [
        ("bin.1", 100, "TRANSACTIONBEGIN", "test", "", None, False, None),
        ("bin.1", 400, "ROWDATA", "test", "test_canal", "INSERT", False, [(None, {"id": "1", "name": "a"})]),
        ("bin.1", 613, "ROWDATA", "test", "test_canal", "INSERT", False, [(None, {"id": "2", "name": "b"})]),
        ("bin.1", 900, "ROWDATA", "test", "test_canal", "UPDATE", False,
         [({"id": "2", "name": "b"}, {"id": "2", "name": "bbbb"})]),
        ("bin.1", 1156, "ROWDATA", "test", "test_canal", "UPDATE", False,
         [({"id": "2", "name": "bbbb"}, {"id": "2", "name": "cc"})]),
        ("bin.1", 1200, "TRANSACTIONEND", "test", "", None, False, None),
    ])
    images = binlog.row_images(binlog.row_entries(binlog.drop_markers(entries)))
    cols = binlog.image_columns(images, ("log_offset", "event_type", "row_pos"))
    got = [tuple(r) for r in cols.filter(F.col("log_offset").isin(613, 1156))
           .orderBy("log_offset", F.col("image").desc(), "column_name").collect()]
    assert got == [
        (613, "INSERT", 0, "after", "id", "2", True),
        (613, "INSERT", 0, "after", "name", "b", True),
        (1156, "UPDATE", 0, "before", "id", "2", False),
        (1156, "UPDATE", 0, "before", "name", "bbbb", False),
        (1156, "UPDATE", 0, "after", "id", "2", False),
        (1156, "UPDATE", 0, "after", "name", "cc", True),
    ]


def test_update_from_null_is_a_change(spark):
    entries = _entries(spark, [
        ("bin.1", 1, "ROWDATA", "s", "t", "UPDATE", False, [({"id": "1", "note": None}, {"id": "1", "note": "x"})]),
    ])
    cols = binlog.image_columns(binlog.row_images(entries), ("log_offset",))
    after = {r.column_name: (r.value, r.updated) for r in cols.filter(F.col("image") == "after").collect()}
    before = {r.column_name: r.value for r in cols.filter(F.col("image") == "before").collect()}
    assert after == {"id": ("1", False), "note": ("x", True)} and before["note"] is None


def test_deny_pattern_matches_the_whole_name(spark):
    entries = _entries(spark, [
        ("f", 1, "ROWDATA", "mysql", "slave_x", "INSERT", False, []),
        ("f", 2, "ROWDATA", "xmysql", "slave_x", "INSERT", False, []),
    ])
    kept = binlog.exclude_tables(entries, [r"mysql\.slave_.*"]).select("schema_name").collect()
    assert [r.schema_name for r in kept] == ["xmysql"]
    changes = spark.createDataFrame([("mysql", "slave_x"), ("xmysql", "slave_x"), ("adtrack", "t")],
                                    "database string, `table` string")
    allowed = routing.filter_tables(changes, [r".*"], [r"mysql\.slave_.*"]).collect()
    assert sorted(r.database for r in allowed) == ["adtrack", "xmysql"]


def test_insert_delete_insert_keeps_the_last_insert(spark):
    changes = spark.createDataFrame(
        [(1, "INSERT", {"id": "7", "name": "first"}), (2, "DELETE", {"id": "7"}),
         (3, "INSERT", {"id": "7", "name": "again"})],
        "o bigint, op string, row map<string,string>",
    )
    table = applying.apply_changes(changes, "id", ["o"], {"id": "bigint", "name": "string"})
    assert [tuple(r) for r in applying.current_rows(table).collect()] == [(7, "again")]


def _clicks(spark, rows):
    return spark.createDataFrame(rows, "user_id string, province string, dt string, batch_id bigint, "
                                       "timestamp timestamp")


def test_user_near_midnight_counts_on_both_days(spark):
    rows = [("u1", "P", "2025-03-05", 0, dt.datetime(2025, 3, 5, 15, 59, 59)),
            ("u1", "P", "2025-03-06", 0, dt.datetime(2025, 3, 5, 16, 0, 0))]
    got = sorted(tuple(r) for r in metrics.uv_daily(_clicks(spark, rows)).collect())
    assert got == [("2025-03-05", 1), ("2025-03-06", 1)]


def test_page_views_and_active_batches_differ_by_design(spark):
    t = dt.datetime(2025, 3, 5)
    rows = [("u", "P", "2025-03-05", 0, t)] * 5 + [("u", "P", "2025-03-05", 1, t)] * 2
    clicks = _clicks(spark, rows)
    assert metrics.pv_daily_province(clicks).first().pv == 7
    assert metrics.province_active_batches(clicks).first().batches == 2
    assert metrics.batch_distinct(clicks).count() == 2


def test_words_of_odd_lines(spark):
    lines = spark.createDataFrame([(0, " a  b  "), (0, ""), (0, "  ")], "batch_id bigint, value string")
    got = {r.word: r.n for r in metrics.word_count(lines).collect()}
    assert got == {"": 3, "a": 1, "b": 1}


def test_idle_expiry_starts_a_new_lifetime_only_after_the_gap(spark):
    base = dt.datetime(2025, 3, 5, 2, 0, 0)
    rows = [("u1", "P", "2025-03-05", 0, base), ("u2", "P", "2025-03-05", 0, base + dt.timedelta(seconds=20)),
            ("u1", "P", "2025-03-05", 0, base + dt.timedelta(seconds=41))]
    got = sorted(tuple(r) for r in metrics.idle_lifetimes(_clicks(spark, rows), "timestamp", 20).collect())
    assert got == [("2025-03-05", base, 2), ("2025-03-05", base + dt.timedelta(seconds=41), 1)]


def _records(spark, values):
    return spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset bigint, value string")


def test_strict_decoding_fails_on_a_rejected_record(spark):
    ok = '{"isDdl":true,"data":null}'
    assert parse_envelopes(_records(spark, [ok]), strict=True).count() == 1
    with pytest.raises(Exception, match="rejected change message"):
        parse_envelopes(_records(spark, [ok, "{x"]), strict=True).collect()
    with pytest.raises(Exception, match="rejected change message"):
        parse_envelopes(_records(spark, [ok, "{x"]), strict=True, valid_only=True).collect()


def test_ddl_with_null_data_is_not_a_reject_and_gives_no_rows(spark):
    env = parse_envelopes(_records(spark, ['{"isDdl":true,"data":null}', '{"isDdl":false,"data":[]}']))
    assert env.filter(F.col("reject_reason").isNotNull()).count() == 0
    assert explode_rows(env).count() == 0


def test_updates_and_deletes_count_only_when_asked(spark):
    changes = spark.createDataFrame(
        [("adtrack", "user_click_log", op, {"user_id": "u", "zone": "x"}) for op in ("INSERT", "UPDATE", "DELETE")],
        "database string, `table` string, op string, row map<string,string>",
    )
    assert bind_rows(changes).count() == 1
    legacy = bind_rows(changes, database=None, table=None, ops=None)
    assert legacy.count() == 3 and legacy.first().city is None


def test_quarantine_folders_receive_the_rejects(spark, scratch):
    import os

    from changeflow.plans import changes
    from oracle import data_dir

    base = data_dir("odd")
    q1, q2 = os.path.join(scratch, "envelopes"), os.path.join(scratch, "times")
    report = changes.parse_envelopes_report(spark, base, quarantine=q1)
    rejected = report.filter(F.col("reject_reason").isNotNull()).count()
    assert spark.read.parquet(q1).count() == rejected > 0
    times = changes.click_event_time(spark, base, quarantine=q2)
    assert spark.read.parquet(q2).count() == times.filter(F.col("event_ts").isNull()).count() > 0


def test_partition_routing_laws(spark):
    rows = [("adtrack", "ad_registry", {"id": str(i % 40)}) for i in range(400)]
    rows += [("adtrack", "user_click_log", {"user_id": "u"}), ("adtrack", "ad_registry", {"name": "no id"})]
    df = spark.createDataFrame(rows, "database string, `table` string, row map<string,string>")
    keys = {"adtrack.ad_registry": ("id",)}
    one = routing.route_partition(df, keys, 6).select("table", F.col("row")["id"].alias("id"), "target_partition")
    other = routing.route_partition(df.repartition(7), keys, 6).select(
        "table", F.col("row")["id"].alias("id"), "target_partition")
    assert one.filter((F.col("target_partition") < 0) | (F.col("target_partition") >= 6)).count() == 0
    per_id = one.groupBy("table", "id").agg(F.count_distinct("target_partition").alias("n"))
    assert per_id.filter("n > 1").count() == 0
    assert sorted(map(tuple, one.distinct().collect()), key=str) == sorted(
        map(tuple, other.distinct().collect()), key=str)
    assert one.filter(F.col("table") == "user_click_log").first().target_partition == 0


def test_line_breaks_are_part_of_words_and_names(spark):
    lines = ["a  \r", "   \r", "a \n", "b  ", "  ", ""]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")
    found = {r.i: r.words for r in rows.select("i", split_words("value").alias("words")).collect()}
    assert found == {0: ["a", "", "\r"], 1: ["", "", "", "\r"], 2: ["a", "\n"], 3: ["b"], 4: [], 5: [""]}
    assert [r.i for r in rows.filter(full_match("value", "b  |a")).collect()] == [3]
    assert rows.filter(full_match(F.lit("crm.account\n"), r"crm\.account")).count() == 0
