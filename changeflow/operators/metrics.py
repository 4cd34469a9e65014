"""Traffic metrics over click rows: page views, unique visitors and batch counts.

Every metric is a plain ``groupBy`` so Spark aggregates partially before the
shuffle. Exact distinct counts are two-level aggregations (Spark rewrites a
single ``count_distinct`` into a group on ``(key, user)`` and then on key), so
one heavy user never reaches a single task with all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import matches_glob, split_words

# Sketch size of the approximate visitor counts: 2^16 registers, about 0.4%
# relative standard error.
DEFAULT_LG_K = 16


def pv_daily(clicks: DataFrame) -> DataFrame:
    """Page views per day."""
    return clicks.groupBy("dt").agg(F.count(F.lit(1)).alias("pv"))


def pv_uv_daily(clicks: DataFrame, user: str = "user_id") -> DataFrame:
    """Page views and exact unique visitors per day in one aggregation."""
    return clicks.groupBy("dt").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct(user).alias("uv"))


def pv_uv_by(clicks: DataFrame, keys: Sequence[str], user: str = "user_id") -> DataFrame:
    """Page views and exact unique visitors per group of ``keys``."""
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"), F.count_distinct(user).alias("uv"))


def pv_daily_province(clicks: DataFrame) -> DataFrame:
    """Page views per day and province, as the province job's name intends."""
    return clicks.groupBy("dt", "province").agg(F.count(F.lit(1)).alias("pv"))


def batch_distinct(clicks: DataFrame, cols: Sequence[str] = ("dt", "province"), batch: str = "batch_id") -> DataFrame:
    """Remove repeated values of ``cols`` inside each batch only."""
    return clicks.select(batch, *cols).distinct()


def province_active_batches(clicks: DataFrame, batch: str = "batch_id") -> DataFrame:
    """In how many batches each (day, province) appeared: the province job as written."""
    return clicks.groupBy("dt", "province").agg(F.count_distinct(batch).alias("batches"))


def clicks_per_user(clicks: DataFrame) -> DataFrame:
    """All-time clicks per user; its row count is the all-time unique visitors."""
    return clicks.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))


def uv_daily(clicks: DataFrame, day_glob: str | None = None, user: str = "user_id") -> DataFrame:
    """Exact unique visitors per day, optionally only for days matching a glob."""
    rows = clicks if day_glob is None else clicks.filter(matches_glob("dt", day_glob))
    return rows.groupBy("dt").agg(F.count_distinct(user).alias("uv"))


def daily_sketches(clicks: DataFrame, keys: Sequence[str] = ("dt",), user: str = "user_id",
                   lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of the users per group."""
    return clicks.groupBy(*keys).agg(F.hll_sketch_agg(F.col(user), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = ("dt",), name: str = "uv_approx") -> DataFrame:
    """Union sketches per group and estimate the distinct count."""
    merged = sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select(*keys, F.hll_sketch_estimate("sketch").cast("double").alias(name))


def uv_sketch(clicks: DataFrame, keys: Sequence[str] = ("dt",), user: str = "user_id",
              lg_k: int = DEFAULT_LG_K, name: str = "uv_approx", batch: str | None = None) -> DataFrame:
    """Approximate unique visitors per group.

    Sketches are built per (batch, group) when ``batch`` is given, and always
    estimated through a union, so merging the sketches of any split of the
    input gives the same estimate as one pass.
    """
    parts = list(keys) + ([batch] if batch else [])
    return merge_sketches(daily_sketches(clicks, parts, user, lg_k), keys, name)


def datehour(dt: str = "dt", c_time: str = "c_time"):
    """The local date and hour of a click, ``yyyy-MM-dd:HH``."""
    return F.concat_ws(":", F.col(dt), F.substring(F.col(c_time), 12, 2))


def pv_hourly(clicks: DataFrame) -> DataFrame:
    """Page views per local date and hour, keyed ``yyyy-MM-dd:HH``."""
    return clicks.groupBy(datehour().alias("datehour")).agg(F.count(F.lit(1)).alias("pv"))


def count_per_batch(df: DataFrame, keys: Sequence[str], batch: str = "batch_id", name: str = "n") -> DataFrame:
    """Counts per key within each batch alone, not cumulative."""
    return df.groupBy(batch, *keys).agg(F.count(F.lit(1)).alias(name))


def word_count(lines: DataFrame, value: str = "value", batch: str = "batch_id") -> DataFrame:
    """Split lines on single spaces and count words per batch (case-sensitive)."""
    words = lines.select(batch, F.explode(split_words(value)).alias("word"))
    return count_per_batch(words, ["word"], batch)


def running_totals_per_batch(df: DataFrame, keys: Sequence[str], batch: str = "batch_id",
                             name: str = "total") -> DataFrame:
    """For each batch and each key it touched, the key's total up to that batch.

    Counts are aggregated per (batch, key) first; the running sum then runs
    over at most one row per batch and key, which the batch length bounds.
    """
    per_batch = df.groupBy(batch, *keys).agg(F.count(F.lit(1)).alias("_n"))
    return running_sum(per_batch, keys, batch, "_n", name)


def running_sum(counts: DataFrame, keys: Sequence[str], batch: str, value: str, name: str) -> DataFrame:
    """Per key, the sum of ``value`` over its batches up to each batch, from one row per (batch, key)."""
    upto = Window.partitionBy(*keys).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(batch, *keys, F.sum(value).over(upto).cast("bigint").alias(name))


def _with_start(slices: DataFrame, idle_seconds: int, key: str = "dt") -> DataFrame:
    """Per day or other ``key``, the start of the lifetime that each time slice belongs to, from its ``_first`` and ``_last`` arrival."""
    by_key = Window.partitionBy(key).orderBy("_slice")
    gap = F.col("_first") - F.lag("_last").over(by_key)
    slices = slices.withColumn("_new", F.when(gap.isNull() | (gap > idle_seconds * 1_000_000), F.col("_first")))
    upto = by_key.rowsBetween(Window.unboundedPreceding, 0)
    return slices.withColumn("_started", F.max("_new").over(upto)).select(key, "_slice", "_started", "_last")


def lifetime_slices(clicks: DataFrame, arrival: str = "timestamp", idle_seconds: int = 20) -> tuple[DataFrame, DataFrame]:
    """``clicks`` with their arrival (``_us``) and time slice, and per day and slice the start of its lifetime.

    A lifetime ends when more than ``idle_seconds`` pass without a row of its
    day. Rows within one slice of that length are never split, so each day is
    first reduced to its slices, a number bounded by the time span. Times are
    microseconds; ``_last`` is the latest arrival in a slice.
    """
    rows = clicks.withColumn("_us", F.unix_micros(arrival)).withColumn("_slice", F.floor(F.col("_us") / (idle_seconds * 1_000_000)))
    slices = rows.groupBy("dt", "_slice").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    return rows, _with_start(slices, idle_seconds)


def slice_visitors(clicks: DataFrame, arrival: str = "timestamp", idle_seconds: int = 20, user: str = "user_id") -> DataFrame:
    """Who came in each day's time slices of ``idle_seconds``, with their first and latest arrival in microseconds.

    One aggregation, so it runs on a stream as on a table.
    """
    visits = clicks.groupBy("dt", F.window(arrival, f"{idle_seconds} seconds").alias("_window"), user).agg(
        F.min(F.unix_micros(arrival)).alias("_first"), F.max(F.unix_micros(arrival)).alias("_last"))
    return visits.select("dt", F.col("_window.start").alias("_slice"), user, "_first", "_last")


def visitor_lifetimes(visits: DataFrame, idle_seconds: int = 20, user: str = "user_id") -> DataFrame:
    """``(dt, started, uv)`` of each lifetime, from the rows of ``slice_visitors``; outdated rows of a slice do no harm."""
    slices = visits.groupBy("dt", "_slice").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    joined = visits.select("dt", "_slice", user).distinct().join(_with_start(slices, idle_seconds), ["dt", "_slice"])
    return joined.groupBy("dt", "_started").agg(F.count_distinct(user).alias("uv")).select(
        "dt", F.timestamp_micros("_started").alias("started"), "uv"
    )


def idle_lifetimes(clicks: DataFrame, arrival: str = "timestamp", idle_seconds: int = 20,
                   user: str = "user_id") -> DataFrame:
    """Visitor sets per day that restart after ``idle_seconds`` without a row.

    Per day, rows in arrival order; a row arriving more than ``idle_seconds``
    after the previous row of its day starts a new lifetime (exactly
    ``idle_seconds`` does not). Returns ``(dt, started, uv)``.
    """
    return visitor_lifetimes(slice_visitors(clicks, arrival, idle_seconds, user), idle_seconds, user)


def session_slices(clicks: DataFrame, time: str = "event_ts", idle_seconds: int = 1800) -> DataFrame:
    """Clicks per user, ad and time slice of ``idle_seconds``, with the times of the first and last in microseconds.

    Clicks within one slice always share a session. One aggregation, so it runs
    on a stream as on a table.
    """
    slices = clicks.groupBy("user_id", F.window(time, f"{idle_seconds} seconds").alias("_window"), "ad_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.unix_micros(time)).alias("_first"), F.max(F.unix_micros(time)).alias("_last"))
    return slices.select("user_id", F.col("_window.start").alias("_slice"), "ad_id", "_n", "_first", "_last")


def sessions(slices: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Each user's sessions from the rows of ``session_slices``: start, end, clicks and distinct ads.

    A click more than ``idle_seconds`` after the user's previous one begins a new
    session. Only one row per user and slice is put in order, however many clicks it stands for.
    """
    spans = slices.groupBy("user_id", "_slice").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    starts = _with_start(spans, idle_seconds, "user_id").drop("_last")
    ads = slices.join(starts, ["user_id", "_slice"]).groupBy("user_id", "_started", "ad_id").agg(
        F.sum("_n").alias("_n"), F.max("_last").alias("_last"))
    return ads.groupBy("user_id", "_started").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("clicks"), F.count("ad_id").alias("ads")).select(
        "user_id", F.timestamp_micros("_started").alias("started"), F.timestamp_micros("_last").alias("ended"), "clicks", "ads")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a fixed order, as a console preview shows them."""
    return df.orderBy(*order_by).limit(n)
