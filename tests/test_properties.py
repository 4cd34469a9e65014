"""Laws of the traffic metrics on random click rows packed into envelopes in different ways.

The click rows and envelopes are made up for the tests.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.operators import metrics
from changeflow.operators.clicks import daily_clicks, with_batch

USERS = [f"user-{i}" for i in range(6)] + [None, "User-1", "user-1 "]
PROVINCES = ["North", "north", "South ", None]
TIMES = ["2025-03-05 23:59:59", "2025-03-06 00:00:00", "2025-03-06 10:15:00", "2025-02-30 10:00:00", None, "junk"]

click = st.fixed_dictionaries({
    "user_id": st.sampled_from(USERS),
    "province": st.sampled_from(PROVINCES),
    "c_time": st.sampled_from(TIMES),
})


def _records(spark, rows, group_size, seconds_apart):
    """Pack the rows into envelopes of ``group_size`` rows, one record every ``seconds_apart`` seconds."""
    start = dt.datetime(2025, 3, 6, 0, 0, 0)
    records = []
    for n, i in enumerate(range(0, len(rows), group_size)):
        envelope = {"data": rows[i:i + group_size], "database": "adtrack", "table": "user_click_log",
                    "type": "INSERT", "isDdl": False, "es": 0, "ts": 0}
        records.append(("cdc-main", 0, n, start + dt.timedelta(seconds=n * seconds_apart), None, json.dumps(envelope)))
    return spark.createDataFrame(
        records, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


def _as_dict(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(click, min_size=1, max_size=40), group=st.integers(1, 7), spacing=st.integers(1, 25))
def test_metric_laws(spark, rows, group, spacing):
    one = with_batch(daily_clicks(_records(spark, rows, 1, 3), keep=("timestamp",),
                                  columns=("user_id", "province", "c_time")))
    other = with_batch(daily_clicks(_records(spark, rows, group, spacing), keep=("timestamp",),
                                    columns=("user_id", "province", "c_time")))
    daily = metrics.pv_uv_daily(one).collect()
    assert all(r.uv <= r.pv for r in daily)
    pv = {(r.dt,): r.pv for r in daily}
    by_province = metrics.pv_daily_province(one)
    summed = by_province.groupBy("dt").agg(F.sum("pv").alias("pv"))
    assert _as_dict(summed, ["dt"], "pv") == pv
    hourly = metrics.pv_hourly(one).withColumn("dt", F.substring("datehour", 1, 10))
    assert _as_dict(hourly.groupBy("dt").agg(F.sum("pv").alias("pv")), ["dt"], "pv") == pv
    active = _as_dict(metrics.province_active_batches(one), ["dt", "province"], "batches")
    views = _as_dict(by_province, ["dt", "province"], "pv")
    assert all(1 <= active[k] <= views[k] for k in views)
    # Regrouping rows into other envelopes and batches changes none of these.
    assert _as_dict(metrics.pv_uv_daily(other), ["dt"], "pv") == pv
    assert _as_dict(metrics.uv_daily(other), ["dt"], "uv") == _as_dict(metrics.uv_daily(one), ["dt"], "uv")
    assert _as_dict(metrics.pv_daily_province(other), ["dt", "province"], "pv") == views
    assert _as_dict(metrics.clicks_per_user(other), ["user_id"], "clicks") == _as_dict(
        metrics.clicks_per_user(one), ["user_id"], "clicks")
