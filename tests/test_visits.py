"""Sessions and blocked users from made-up clicks, which arrive in micro-batches of different sizes."""

import datetime as dt
import json
import random

import pytest

from changeflow.sources.topics import topic_stream
from changeflow.streaming import visits

START = dt.datetime(2025, 3, 3, 4, 0, 0, tzinfo=dt.timezone.utc)  # local noon
SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


@pytest.fixture()
def arrive(spark, scratch):
    """Save clicks (arrival in seconds, user, ad, time) as further records of a topic and return it as a stream."""
    sent = []

    def save(clicks):
        records = []
        for at, user, ad, time in clicks:
            row = {"user_id": user, "ad_id": ad, "c_time": time}
            value = {"isDdl": False, "database": "adtrack", "table": "user_click_log", "type": "INSERT", "data": [row]}
            records.append(("t", 0, len(sent), START + dt.timedelta(seconds=at), None, json.dumps(value)))
            sent.append(row)
        spark.createDataFrame(records, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/records")
        return topic_stream(spark, f"{scratch}/records", fmt="parquet")

    return save


def test_late_click_joins_sessions(spark, arrive, scratch):
    def found():
        rows = visits.read_sessions(spark, f"{scratch}/out").selectExpr(
            "user_id", "unix_seconds(started) AS a", "unix_seconds(ended) AS b", "clicks", "ads").collect()
        noon = int(START.timestamp())
        return sorted((r.user_id, (r.a - noon) // 60, (r.b - noon) // 60, r.clicks, r.ads) for r in rows)

    def run(clicks):
        visits.sessions_job(arrive(clicks), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()

    run([(0, "a", "x", "2025-03-03 12:00:00"), (1, "a", "x", "2025-03-03 12:50:00"), (2, "a", "y", "2025-03-03 13:20:00"),
         (3, "b", None, "2025-03-03 12:00:00"), (4, "b", "x", "0000-00-00 00:00:00"), (5, None, "x", "2025-03-03 12:00:00")])
    assert found() == [("a", 0, 0, 1, 1), ("a", 50, 80, 2, 2), ("b", 0, 0, 1, 0)]
    run([(9000, "a", "x", "2025-03-03 12:25:00"), (9001, "b", "x", "2025-03-03 12:31:00")])
    assert found() == [("a", 0, 80, 4, 2), ("b", 0, 0, 1, 0), ("b", 31, 31, 1, 1)]


def _blocked(clicks, most):
    """The same counts by going through the clicks one by one."""
    seen, blocked, counts = {}, {}, {}
    for _, user, ad, time in clicks:
        if user is None or ad is None or time is None:
            continue
        key = (time[:10], ad)
        good, bad = counts.get(key, (0, 0))
        counts[key] = (good, bad + 1) if user in blocked else (good + 1, bad)
        seen[(user, *key)] = seen.get((user, *key), 0) + 1
        if seen[(user, *key)] == most:
            blocked.setdefault(user, key)
    return sorted((*key, *n) for key, n in counts.items()), sorted((user, *key) for user, key in blocked.items())


@pytest.mark.parametrize("cuts", [[], [40], [10, 11, 90]])
def test_blocking_is_the_same_for_all_micro_batches(spark, arrive, scratch, cuts):
    draw = random.Random(11)
    clicks = [(at // 3, draw.choice(["a", "a", "b", "c", "d", None]), draw.choice(["x", "y", None]),
               draw.choice(["2025-03-03 12:00:00", "2025-03-04 12:00:00", None])) for at in range(150)]
    for begin, end in zip([0, *cuts], [*cuts, len(clicks)], strict=True):
        stream = arrive(clicks[begin:end])
        visits.repeat_clicks_job(stream, f"{scratch}/out", f"{scratch}/checkpoint", most=7).awaitTermination()
    counts, blocked = _blocked(clicks, 7)
    assert blocked
    assert sorted(tuple(r) for r in visits.read_click_counts(spark, f"{scratch}/out").collect()) == counts
    found = visits.blocked_users(spark, f"{scratch}/out").select("user_id", "dt", "ad_id").collect()
    assert sorted(tuple(r) for r in found) == blocked
