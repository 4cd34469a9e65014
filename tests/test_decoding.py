"""Decoding of change messages and click rows on small rows built here.

The envelopes below are made up for the tests; they copy the shape of the
change messages, including broken and unusual ones.
"""

import datetime as dt

from pyspark.sql import functions as F

from changeflow.functions.columns import day_of, glob_to_like, local_time_to_instant, split_words
from changeflow.operators.clicks import click_rows, event_time
from changeflow.operators.envelopes import drop_empty, explode_rows, key_profile, parse_envelopes

CLICK = '{"user_id":"u1","ip":"1.1.1.1","ad_id":"ad-1","province":"P","city":"C","c_time":"2025-03-05 10:00:00"}'


def _records(spark, values):
    rows = [("t", 0, i, dt.datetime(2025, 3, 5, 2, 0, i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    )


def envelope(data, **kw):
    fields = {"database": '"adtrack"', "table": '"user_click_log"', "type": '"INSERT"', "isDdl": "false",
              "es": "1741140000000", "ts": "1741140001500"}
    fields.update(kw)
    body = ",".join(f'"{k}":{v}' for k, v in fields.items())
    return "{" + f'"data":{data},' + body + "}"


def test_drop_empty_keeps_broken_json(spark):
    values = [None, "", "   ", "\t\r\n", "{x", " a "]
    kept = drop_empty(_records(spark, values)).select("value").collect()
    assert [r.value for r in kept] == ["{x", " a "]


def test_parse_marks_rejects(spark):
    values = [
        "{x",                                   # truncated
        "\ufeff{\"isDdl\":false}",  # byte-order mark
        "100",                                  # not an object
        "{}",                                   # no isDdl
        '{"isDdl":"false","data":[]}',          # isDdl not a boolean
        '{"isDdl":false,"data":null}',          # data null
        '{"isDdl":false,"data":[]}',            # valid, no rows
        '{"isDdl":true,"sql":"ALTER TABLE t"}',  # valid schema change
        envelope(f"[{CLICK}]"),                 # valid
    ]
    out = parse_envelopes(_records(spark, values)).orderBy("offset").collect()
    reasons = [r.reject_reason for r in out]
    assert all(reasons[:6]) and reasons[6:] == [None, None, None]
    assert out[0].isDdl is None and out[0].data is None
    assert out[8].es == 1741140000000 and out[8].ts == 1741140001500


def test_explode_keeps_identical_rows_and_old(spark):
    value = envelope(f"[{CLICK},{CLICK}]", type='"UPDATE"', old='[{"city":"Old"}]')
    rows = explode_rows(parse_envelopes(_records(spark, [value]))).orderBy("row_pos").collect()
    assert [r.row_pos for r in rows] == [0, 1]
    assert rows[0].old == {"city": "Old"} and rows[1].old is None
    assert rows[0].row == rows[1].row


def test_click_binding_by_name(spark):
    odd = '{"user_id":"u2","c_time":null,"extra":"x"}'
    values = [envelope(f"[{CLICK},{odd}]"), envelope(f"[{CLICK}]", type='"DELETE"'),
              envelope(f"[{CLICK}]", table='"other"')]
    rows = click_rows(_records(spark, values)).orderBy("offset", "row_pos").collect()
    assert len(rows) == 2
    assert rows[1].user_id == "u2" and rows[1].ip is None and rows[1].c_time is None


def test_key_profile_counts_each_message_once(spark):
    values = ['{"a":1,"a":2,"b":null}', '{"a":3} trailing', "\ufeff{\"a\":1}", '{"b":{"c":1}}']
    got = {r.json_key: r.messages for r in key_profile(_records(spark, values)).collect()}
    assert got == {"a": 1, "b": 2}


def test_day_and_time_parsing(spark):
    texts = ["2025-03-05 10:00:00", "2025-02-30 10:00:00", "0000-00-00 00:00:00", "2025-3-05 10:00:00",
             "2025-03-05 10:00:00x", "2025-03-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "c_time string")
    rows = df.select(day_of("c_time").alias("d"), local_time_to_instant("c_time").alias("ts")).collect()
    assert [r.d for r in rows] == ["2025-03-05", None, None, None, "2025-03-05", "2025-03-05", None]
    assert rows[0].ts == dt.datetime(2025, 3, 5, 2, 0)
    assert [r.ts for r in rows[1:]] == [None] * 6


def test_event_time_rejects_with_reason(spark):
    df = spark.createDataFrame([("2025-03-05 10:00:00",), ("junk",), (None,)], "c_time string")
    rows = event_time(df).collect()
    assert rows[0].reject_reason is None and rows[0].dt == "2025-03-05"
    assert rows[1].reject_reason and rows[1].dt is None and rows[1].event_ts is None
    assert rows[2].reject_reason


def test_glob_to_like_escapes():
    assert glob_to_like("uv:2025-03-0*") == "uv:2025-03-0%"
    assert glob_to_like("a_b%c?") == "a\\_b\\%c_"


def test_split_words_rules(spark):
    lines = ["a b", " a", "a  b", "a ", "", "   ", "a\tb\r"]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r.w for r in df.select(split_words("v").alias("w")).collect()]
    assert got == [["a", "b"], ["", "a"], ["a", "", "b"], ["a"], [""], [], ["a\tb\r"]]


def test_one_json_parse_per_record(spark):
    values = [envelope(f"[{CLICK}]")]
    plan = click_rows(_records(spark, values)).filter(F.col("ad_id") == "ad-1")
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json") == 1
