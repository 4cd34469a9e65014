"""Reports whose result has no exact SQL: approximations within their error bounds,
and decoders checked against a plain-Python reading of the same records."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeflow.operators import metrics
from changeflow.plans import changes, streams, traffic
from oracle import data_dir, duck

def _exact(con, sql):
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def _clicks_sql(select):
    from changeflow.plans.oracle_sql import CLICK_ROWS_CTE
    return CLICK_ROWS_CTE + "\n" + select


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_daily_sketch_within_two_percent(spark, which):
    base = data_dir(which)
    exact = _exact(duck(base), _clicks_sql("SELECT dt, count(DISTINCT user_id) FROM daily_clicks GROUP BY dt"))
    got = {r.dt: r.uv_approx for r in traffic.uv_daily_sketch(spark, base).collect()}
    assert set(got) == set(exact)
    for dt, n in exact.items():
        assert abs(got[dt] - n) <= 0.02 * n, (dt, got[dt], n)


def test_sketch_merge_equals_one_pass(spark):
    base = data_dir("sf0.01")
    from changeflow.operators.clicks import daily_clicks, with_batch
    from changeflow.session import read_table
    clicks = with_batch(daily_clicks(read_table(spark, base, "topic_records"), keep=("timestamp",),
                                     columns=("user_id", "c_time")))
    per_batch = {r.dt: r.uv_approx for r in metrics.uv_sketch(clicks, ["dt"], batch="batch_id").collect()}
    coarse = clicks.withColumn("batch_id", F.floor(F.col("batch_id") / 1000))
    per_coarse = {r.dt: r.uv_approx for r in metrics.uv_sketch(coarse, ["dt"], batch="batch_id").collect()}
    one = {r.dt: r.uv_approx for r in metrics.uv_sketch(clicks, ["dt"]).collect()}
    assert per_batch == one == per_coarse


def test_users_per_ad_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = _exact(duck(base), _clicks_sql(
        "SELECT ad_id, count(DISTINCT user_id) FROM click_rows WHERE ad_id IS NOT NULL GROUP BY ad_id"))
    got = {r.ad_id: r.users_approx for r in traffic.approx_users_per_ad(spark, base).collect()}
    assert set(got) == set(exact)
    for ad, n in exact.items():
        assert abs(got[ad] - n) <= 0.05 * max(n, 1), (ad, got[ad], n)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_capture_lag_quantiles_within_rank_bounds(spark, which):
    base = data_dir(which)
    con = duck(base)
    from changeflow.plans.oracle_sql import CHANGE_ROWS_CTE
    lags = con.execute(CHANGE_ROWS_CTE.split(", change_rows AS")[0] +
                       "\nSELECT database, \"table\", list(ts - es ORDER BY ts - es) FROM envelopes GROUP BY 1, 2"
                       ).fetchall()
    got = {(r.database, r.table): r for r in changes.capture_lag_quantiles(spark, base).collect()}
    assert set(got) == {(d, t) for d, t, _ in lags}
    for d, t, values in lags:
        values = [v for v in values if v is not None]
        n = len(values)
        row = got[(d, t)]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1], (d, t, q, v)


def _python_envelopes(base):
    table = pq.read_table(f"{base}/topic_records.parquet").to_pylist()
    out = []
    for rec in table:
        v = rec["value"]
        if v is None or not v.strip(" \t\r\n"):
            continue
        try:
            obj = json.loads(v)
        except ValueError:
            obj = None
        out.append((rec, obj))
    return out


def test_parse_envelopes_against_python(spark):
    base = data_dir("odd")
    want = {}
    for rec, obj in _python_envelopes(base):
        ok = isinstance(obj, dict) and isinstance(obj.get("isDdl"), bool) and (
            obj["isDdl"] or isinstance(obj.get("data"), list))
        key = (rec["topic"], rec["partition"], rec["offset"])
        want[key] = (obj.get("table"), obj["isDdl"], len(obj.get("data") or [])) if ok else None
    got = {(r.topic, r.partition, r.offset): r for r in changes.parse_envelopes_report(spark, base).collect()}
    assert set(got) == set(want)
    for key, expected in want.items():
        row = got[key]
        if expected is None:
            assert row.reject_reason and row.is_ddl is None and row.rows is None
        else:
            assert row.reject_reason is None and (row.table, row.is_ddl, row.rows) == expected


def _python_changes(base):
    rows = {}
    for rec, obj in _python_envelopes(base):
        if isinstance(obj, dict) and obj.get("isDdl") is False and isinstance(obj.get("data"), list):
            old = obj.get("old")
            for i, elem in enumerate(obj["data"]):
                o = old[i] if isinstance(old, list) and i < len(old) else None
                rows[(rec["topic"], rec["partition"], rec["offset"], i)] = (obj, elem, o)
    return rows


def _shape(name, fields):
    if name == "adtrack.ad_registry":
        return {k: v for k, v in fields.items() if k != "landing_url"}
    if name == "adtrack.user_click_log":
        return {k: v for k, v in fields.items() if k in ("user_id", "ad_id", "c_time")}
    return fields


def test_explode_and_field_filters_against_python(spark):
    base = data_dir("odd")
    want = _python_changes(base)
    got = {(r.topic, r.partition, r.offset, r.row_pos): r for r in changes.explode_change_rows(spark, base).collect()}
    assert set(got) == set(want)
    for key, (obj, elem, old) in want.items():
        r = got[key]
        assert (r.database, r.table, r.op, r.es, r.pk_names) == (obj.get("database"), obj.get("table"),
                                                                  obj.get("type"), obj.get("es"), obj.get("pkNames"))
        assert r.row == elem and r.old == old
    shaped = {(r.topic, r.partition, r.offset, r.row_pos): r for r in changes.filter_row_fields(spark, base).collect()}
    for key, (obj, elem, old) in want.items():
        name = f"{obj.get('database')}.{obj.get('table')}"
        assert shaped[key].row == _shape(name, elem)
        assert shaped[key].old == (_shape(name, old) if old is not None else None)


def test_published_records_against_python(spark):
    base = data_dir("odd")
    want = []
    for obj, elem, _old in _python_changes(base).values():
        name = f"{obj.get('database')}.{obj.get('table')}"
        topic = "cdc-ads" if name == "adtrack.ad_registry" else (
            "cdc-clicks" if name.endswith(".user_click_log") else "cdc-other")
        pk = obj.get("pkNames")
        key = "|".join(elem.get(k) or "" for k in pk) if pk else None
        value = dict(elem, database=obj.get("database"), table=obj.get("table"), op=obj.get("type"))
        want.append((topic, key, json.dumps(value, sort_keys=True)))
    got = [(r.topic, r.key, json.dumps(json.loads(r.value), sort_keys=True))
           for r in changes.publish_routed_changes(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_retention_stream_never_exceeds_exact(spark):
    base = data_dir("odd")
    exact = _exact(duck(base), _clicks_sql("SELECT dt, count(DISTINCT user_id) FROM daily_clicks GROUP BY dt"))
    kept = {r.dt: r.uv for r in streams.uv_retention_stream(spark, base, retention="400 days").collect()}
    assert kept == exact
    short = {r.dt: r.uv for r in streams.uv_retention_stream(spark, base, retention="2 days").collect()}
    assert set(short) <= set(exact) and all(short[d] <= exact[d] for d in short)
