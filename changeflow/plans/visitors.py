"""Reports on returning visitors, live visitor sets and late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import local_day_end
from changeflow.operators import metrics
from changeflow.operators.clicks import daily_clicks, with_batch
from changeflow.plans.oracle_sql import CLICK_ROWS_CTE
from changeflow.session import read_table

LOOK_SECONDS = 5
IDLE_SECONDS = 20


def visitor_return_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Visitors by the day they first clicked and the days until they clicked again."""
    clicks = daily_clicks(read_table(spark, base, "topic_records"), columns=("user_id", "c_time"))
    visits = clicks.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("dt").alias("first_dt"), F.collect_set("dt").alias("days"))  # as many as there are days
    days = visits.select("first_dt", F.explode("days").alias("dt"))
    since = F.date_diff(F.col("dt").cast("date"), F.col("first_dt").cast("date"))
    return days.groupBy("first_dt", since.alias("days_since")).agg(F.count("*").alias("users"))


VISITOR_RETURN_COHORTS_SQL = CLICK_ROWS_CTE + """
, d AS (SELECT DISTINCT user_id, dt FROM daily_clicks WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(dt) AS first_dt FROM d GROUP BY 1)
SELECT first_dt, CAST(date_diff('day', CAST(first_dt AS DATE), CAST(dt AS DATE)) AS INTEGER) AS days_since, count(*) AS users
FROM d JOIN f USING (user_id) GROUP BY 1, 2"""


def late_batch_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Per day with late clicks: how many there were and how many running totals they corrected."""
    clicks = with_batch(daily_clicks(
        read_table(spark, base, "topic_records"), keep=("timestamp",), columns=("province", "c_time")))
    late = F.count_if(F.col("timestamp") >= local_day_end("dt"))
    batches = clicks.groupBy("dt", "province", "batch_id").agg(late.alias("late"))
    keys = batches.groupBy("dt", "province").agg(
        F.sum("late").alias("late_rows"), F.count_if(F.col("late") > 0).alias("late_totals"),
        F.min_by(F.col("late") > 0, "batch_id").cast("bigint").alias("first_is_late"))
    days = keys.groupBy("dt").agg(
        F.sum("late_rows").alias("late_rows"), F.sum(F.col("late_totals") - F.col("first_is_late")).alias("corrected_totals"))
    return days.filter("late_rows > 0")


LATE_BATCH_CORRECTIONS_SQL = CLICK_ROWS_CTE + """
, b AS (
  SELECT dt, province, floor(epoch_us("timestamp") / 10000000) AS batch_id,
         count(*) FILTER (WHERE epoch_us("timestamp") >= epoch_us(CAST(dt AS TIMESTAMP)) + 57600000000) AS late
  FROM daily_clicks GROUP BY 1, 2, 3
), n AS (SELECT *, row_number() OVER (PARTITION BY dt, province ORDER BY batch_id) AS nth FROM b)
SELECT dt, CAST(sum(late) AS BIGINT) AS late_rows, count(*) FILTER (WHERE late > 0 AND nth > 1) AS corrected_totals
FROM n GROUP BY dt HAVING sum(late) > 0"""


def live_visitor_report(spark: SparkSession, base: str) -> DataFrame:
    """Size of each daily visitor set still alive, every five seconds, worked out from the whole table at once.

    A set lives until 20 seconds pass without a click of its day; every click
    renews it. Users are first reduced to their first arrival in each lifetime,
    then to counts per look, so the running sum covers one row per look.
    """
    clicks = daily_clicks(read_table(spark, base, "topic_records"), keep=("timestamp",), columns=("user_id", "c_time"))
    rows, slices = metrics.lifetime_slices(clicks, "timestamp", IDLE_SECONDS)
    ends = slices.groupBy("dt", "_started").agg(F.max("_last").alias("_last"))
    look = LOOK_SECONDS * 1_000_000
    first = rows.filter(F.col("user_id").isNotNull()).groupBy("dt", "_slice", "user_id").agg(F.min("_us").alias("_us"))
    first = first.join(slices, ["dt", "_slice"]).groupBy("dt", "_started", "user_id").agg(F.min("_us").alias("_us"))
    new = first.groupBy("dt", "_started", F.ceil(F.col("_us") / look).alias("_look")).agg(F.count("*").alias("_new"))
    last_look = F.floor((F.col("_last") + IDLE_SECONDS * 1_000_000) / look)
    first_look = F.ceil(F.col("_started") / look)
    looks = ends.filter(first_look <= last_look).select("dt", "_started", F.explode(F.sequence(first_look, last_look)).alias("_look"))
    upto = Window.partitionBy("dt", "_started").orderBy("_look").rowsBetween(Window.unboundedPreceding, 0)
    seen = looks.join(new, ["dt", "_started", "_look"], "left").withColumn("uv", F.sum("_new").over(upto))
    return seen.filter("uv > 0").select(F.timestamp_micros(F.col("_look") * look).alias("looked_at"), "dt", "uv")

