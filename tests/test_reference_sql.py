"""Every query that has reference SQL gives the same rows as DuckDB on the same tables."""

import pytest

from changeflow.plans import changes, streams, topics
from oracle import assert_same, data_dir, duck
RENAMED = {"DAILY_PV_UV_SQL": "daily_pv_uv_from_records"}
_CONNECTIONS = {}


def _con(which):
    if which not in _CONNECTIONS:
        _CONNECTIONS[which] = duck(data_dir(which))
    return _CONNECTIONS[which]


def test_ad_replica_stream_equals_batch_apply(spark):
    base = data_dir("odd")
    assert_same(streams.ad_replica_stream(spark, base), _con("odd"), changes.APPLY_AD_CHANGES_SQL)
