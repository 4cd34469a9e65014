"""Daily visitor sets that expire while the stream runs, looked at in regular intervals.

A day's set lives as long as clicks of that day keep coming. Its visitors are
spread over shards, each with a state and a timer of its own, so a busy day is
no single group. Every shard must know when any visitor of the day came: the
clicks that begin and end each stretch of time go to all shards, which is enough
to find every pause, and a visitor's clicks to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from changeflow.operators.clicks import daily_clicks
from changeflow.streaming import runner

SHARDS = 8
CLOCK = "(clock)"  # the day of rows that only say what time it is
MICROS = 1_000_000

STATE = "waiting array<long>, names array<string>, visitors array<string>, latest long, next_look long"
SIZES = "looked_at long, dt string, shard int, visitors long"


def _spread(rows: DataFrame, idle_seconds: int, look_seconds: int, shards: int) -> DataFrame:
    """The clicks that matter to each shard: of a visitor the first before each look, of a day the first and last in each stretch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch[batch["user_id"].notna()].sort_values("at")
            own = own.assign(look=-(-own["at"] // (look_seconds * MICROS))).drop_duplicates(["dt", "user_id", "look"])
            own["shard"] = pd.util.hash_array(own["user_id"].to_numpy(object), categorize=False) % shards
            stretches = batch.groupby(["dt", batch["at"] // (idle_seconds * MICROS)])["at"].agg(["min", "max"]).reset_index("dt")
            signs = pd.concat([stretches[["dt", side]].set_axis(["dt", "at"], axis=1) for side in ("min", "max")]).drop_duplicates()
            every = signs.merge(pd.DataFrame({"shard": np.arange(shards)}), how="cross").assign(user_id=None)
            out = pd.concat([own[["dt", "shard", "user_id", "at"]], every[["dt", "shard", "user_id", "at"]]])
            yield out.assign(shard=out["shard"].astype("int32"), user_id=out["user_id"].astype(object))

    return rows.mapInPandas(run, "dt string, shard int, user_id string, at long")


def _watched(idle_seconds: int, look_seconds: int):
    """What a shard does with new clicks, and when its timer goes off."""
    idle, look = idle_seconds * MICROS, look_seconds * MICROS

    def run(key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, names, visitors, latest, next_look = state.get if state.exists else ([], [], [], None, 0)
        clicks = list(zip(waiting, names, strict=True))
        for batch in batches:
            clicks += zip(batch["at"].tolist(), batch["user_id"].tolist(), strict=True)
        if key[0] == CLOCK:
            return
        clicks.sort(key=lambda c: c[0])
        now, held, sizes, done = state.getCurrentWatermarkMs() * 1000, set(visitors), [], 0

        def look_until(end: int) -> int:
            """Note the set's size at every look from the next one up to ``end`` while it lives."""
            at = next_look
            while latest is not None and at * look <= min(end, latest + idle):
                if held:
                    sizes.append((at * look, len(held)))
                at += 1
            return at

        for at, name in clicks:
            if at > now:
                break  # earlier clicks may still come
            next_look = look_until(at - 1)
            if latest is None or at - latest > idle:
                held, next_look = set(), -(-at // look)
            if name is not None:
                held.add(name)
            latest, done = at, done + 1
        next_look = look_until(now)
        clicks = clicks[done:]
        if not clicks and (latest is None or now > latest + idle):
            state.remove()  # the set has expired
        else:
            state.update(([c[0] for c in clicks], [c[1] for c in clicks], sorted(held), latest, next_look))
            due = clicks[0][0] if latest is None or now > latest + idle else min([next_look * look, *(c[0] for c in clicks[:1])])
            state.setTimeoutTimestamp(max(due // 1000, state.getCurrentWatermarkMs()) + 1)
        at, n = zip(*sizes, strict=True) if sizes else ((), ())
        yield pd.DataFrame({
            "looked_at": np.array(at, np.int64), "dt": key[0], "shard": np.int32(key[1]), "visitors": np.array(n, np.int64)})

    return run


def live_visitors_job(records: DataFrame, clock: DataFrame, out: str, checkpoint: str, idle_seconds: int = 20, look_seconds: int = 5,
                      lateness: str = "5 seconds", shards: int = SHARDS, processing_time: str | None = None) -> StreamingQuery:
    """Keep each day's visitor set, which is empty again after ``idle_seconds`` without a click, and note its size.

    Times are those of the records. Clicks may be ``lateness`` late; what they
    bring shows once the stream's time has passed them. ``clock`` is a stream of
    ``timestamp`` that moves this time on when no click does, so that sets expire
    all the same: a ``rate`` source on a live topic.
    """
    clicks = daily_clicks(records, keep=("timestamp",), columns=("user_id", "c_time"))
    rows = clicks.select("dt", "user_id", F.unix_micros("timestamp").alias("at"))
    ticks = clock.select(F.lit(CLOCK).alias("dt"), F.lit(0).alias("shard"), F.lit(None).cast("string").alias("user_id"),
                         F.unix_micros("timestamp").alias("at"))
    spread = _spread(rows, idle_seconds, look_seconds, shards).unionByName(ticks)
    timed = spread.withColumn("time", F.timestamp_micros("at")).withWatermark("time", lateness)
    sizes = timed.groupBy("dt", "shard").applyInPandasWithState(
        _watched(idle_seconds, look_seconds), SIZES, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return runner.run(sizes, runner.part_sink(out), checkpoint, "append", processing_time)


def read_live_visitors(spark: SparkSession, out: str) -> DataFrame:
    """``looked_at``, ``dt`` and ``uv``: the size of each living set at every look so far."""
    sizes = runner.read_parts(spark, out).groupBy("looked_at", "dt").agg(F.sum("visitors").alias("uv"))
    return sizes.select(F.timestamp_micros("looked_at").alias("looked_at"), "dt", "uv")
