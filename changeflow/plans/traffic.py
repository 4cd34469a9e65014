"""Traffic reports from the change topic: page views, visitors and batch counts.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. The click rows are decoded from the raw change messages in the
same plan, so Spark reads the topic once per report and parses each value once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import local_day_end
from changeflow.operators import metrics
from changeflow.operators.clicks import ARRIVAL_ORDER, click_rows, daily_clicks, with_batch
from changeflow.operators.envelopes import drop_empty, explode_rows, parse_envelopes
from changeflow.operators.ordering import with_ordinal
from changeflow.plans.oracle_sql import CLICK_ROWS_CTE
from changeflow.session import read_table

# Days the glob report covers by default: the second ten days of March 2025.
UV_GLOB = "2025-03-1*"


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_records")


def daily_pv_uv_from_records(spark: SparkSession, base: str) -> DataFrame:
    """Page views and exact unique visitors per day, from raw change messages."""
    clicks = daily_clicks(_records(spark, base), columns=("user_id", "c_time"))
    return metrics.pv_uv_daily(clicks)


DAILY_PV_UV_SQL = CLICK_ROWS_CTE + """
SELECT dt, count(*) AS pv, count(DISTINCT user_id) AS uv FROM daily_clicks GROUP BY dt"""


def ad_daily_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and exact unique clicking users per day and ad."""
    clicks = daily_clicks(_records(spark, base), columns=("user_id", "ad_id", "c_time"))
    return metrics.pv_uv_by(clicks.filter(F.col("ad_id").isNotNull()), ["dt", "ad_id"])


AD_DAILY_PV_UV_SQL = CLICK_ROWS_CTE + """
SELECT dt, ad_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM daily_clicks WHERE ad_id IS NOT NULL GROUP BY dt, ad_id"""


def uv_daily_glob(spark: SparkSession, base: str, day_glob: str = UV_GLOB) -> DataFrame:
    """Exact unique visitors per day, only for days matching a key glob."""
    clicks = daily_clicks(_records(spark, base), columns=("user_id", "c_time"))
    return metrics.uv_daily(clicks, day_glob)


UV_DAILY_GLOB_SQL = CLICK_ROWS_CTE + """
SELECT dt, count(DISTINCT user_id) AS uv FROM daily_clicks
WHERE dt LIKE '2025-03-1%' GROUP BY dt"""


def uv_daily_sketch(spark: SparkSession, base: str) -> DataFrame:
    """Approximate unique visitors per day from mergeable sketches."""
    return metrics.uv_sketch(daily_clicks(_records(spark, base), columns=("user_id", "c_time")), ["dt"])


def pv_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Page views per local date and hour."""
    return metrics.pv_hourly(daily_clicks(_records(spark, base), columns=("c_time",)))


PV_HOURLY_SQL = CLICK_ROWS_CTE + """
SELECT dt || ':' || substr(c_time, 12, 2) AS datehour, count(*) AS pv FROM daily_clicks GROUP BY 1"""


def preview_daily_pv(spark: SparkSession, base: str) -> DataFrame:
    """The ten earliest days of daily page views, as the console preview shows them."""
    pv = metrics.pv_daily(daily_clicks(_records(spark, base), columns=("c_time",)))
    return metrics.preview(pv, ["dt"], 10)


PREVIEW_DAILY_PV_SQL = CLICK_ROWS_CTE + """
SELECT dt, count(*) AS pv FROM daily_clicks GROUP BY dt ORDER BY dt LIMIT 10"""


def count_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per ad within each 10-second batch alone."""
    clicks = with_batch(click_rows(_records(spark, base), keep=("timestamp",), columns=("ad_id",)))
    return metrics.count_per_batch(clicks, ["ad_id"])


COUNT_PER_BATCH_SQL = CLICK_ROWS_CTE + """
SELECT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) AS batch_id, ad_id, count(*) AS n
FROM click_rows GROUP BY 1, 2"""


def batch_distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (day, province) pairs inside each 10-second batch only."""
    clicks = with_batch(daily_clicks(_records(spark, base), keep=("timestamp",), columns=("province", "c_time")))
    return metrics.batch_distinct(clicks)


BATCH_DISTINCT_ROWS_SQL = CLICK_ROWS_CTE + """
SELECT DISTINCT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) AS batch_id, dt, province
FROM daily_clicks"""


def province_active_batches(spark: SparkSession, base: str) -> DataFrame:
    """In how many 10-second batches each day and province appeared."""
    clicks = with_batch(daily_clicks(_records(spark, base), keep=("timestamp",), columns=("province", "c_time")))
    return metrics.province_active_batches(clicks)


PROVINCE_ACTIVE_BATCHES_SQL = CLICK_ROWS_CTE + """
SELECT dt, province, count(DISTINCT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT)) AS batches
FROM daily_clicks GROUP BY dt, province"""


def province_totals_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per 10-second batch, the running page views of each (day, province) it touched."""
    clicks = with_batch(daily_clicks(_records(spark, base), keep=("timestamp",), columns=("province", "c_time")))
    return metrics.running_totals_per_batch(clicks, ["dt", "province"])


PROVINCE_TOTALS_PER_BATCH_SQL = CLICK_ROWS_CTE + """
, per_batch AS (
  SELECT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) AS batch_id, dt, province, count(*) AS n
  FROM daily_clicks GROUP BY 1, 2, 3
)
SELECT batch_id, dt, province,
       CAST(sum(n) OVER (PARTITION BY dt, province ORDER BY batch_id) AS BIGINT) AS total
FROM per_batch"""


def running_count_per_click(spark: SparkSession, base: str) -> DataFrame:
    """Every click row with its (day, province) page-view total at the moment it arrived."""
    clicks = daily_clicks(_records(spark, base), keep=ARRIVAL_ORDER, columns=("province", "c_time"))
    ranked = with_ordinal(clicks.select(*ARRIVAL_ORDER, "dt", "province"), ["dt", "province"], list(ARRIVAL_ORDER),
                          name="total")
    return ranked.select("partition", "offset", "row_pos", "dt", "province", "total")


RUNNING_COUNT_PER_CLICK_SQL = CLICK_ROWS_CTE + """
SELECT "partition", "offset", row_pos, dt, province,
       row_number() OVER (PARTITION BY dt, province ORDER BY "timestamp", "partition", "offset", row_pos) AS total
FROM daily_clicks"""


def approx_users_per_ad(spark: SparkSession, base: str) -> DataFrame:
    """Approximate all-time distinct clicking users per ad."""
    clicks = click_rows(_records(spark, base), keep=(), columns=("user_id", "ad_id"))
    return metrics.uv_sketch(clicks.filter(F.col("ad_id").isNotNull()), ["ad_id"], name="users_approx")


def late_click_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Days whose click rows kept arriving after the day ended, and the latest delay."""
    clicks = daily_clicks(_records(spark, base), keep=("timestamp",), columns=("c_time",))
    late = clicks.withColumn("_end", local_day_end("dt")).filter(F.col("timestamp") >= F.col("_end"))
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("_end")) / F.lit(1_000_000)).cast("bigint")
    return late.groupBy("dt").agg(F.count(F.lit(1)).alias("late_rows"), F.max(delay).alias("max_delay_seconds"))


LATE_CLICK_ARRIVALS_SQL = CLICK_ROWS_CTE + """
, timed AS (
  SELECT dt, "timestamp", CAST(strptime(dt || ' +08:00', '%Y-%m-%d %z') AS TIMESTAMPTZ) + INTERVAL 1 DAY AS day_end
  FROM daily_clicks
)
SELECT dt, count(*) AS late_rows,
       CAST(max(floor((epoch_us("timestamp") - epoch_us(day_end)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM timed WHERE "timestamp" >= day_end GROUP BY dt"""


def legacy_all_rows_click_count(spark: SparkSession, base: str) -> DataFrame:
    """Page views per day the legacy way: every changed row of any table counts."""
    envelopes = parse_envelopes(drop_empty(_records(spark, base)), ("data", "isDdl", "type"), valid_only=True,
                                row_fields=["c_time"])
    rows = explode_rows(envelopes, keep=())
    c_time = F.col("row").getItem("c_time")
    return (
        rows.filter(c_time.isNotNull())
        .groupBy(F.substring(c_time, 1, 10).alias("dt"))
        .agg(F.count(F.lit(1)).alias("pv"))
    )


LEGACY_ALL_ROWS_CLICK_COUNT_SQL = CLICK_ROWS_CTE.split(", click_rows AS")[0] + """
SELECT substr(elem->>'c_time', 1, 10) AS dt, count(*) AS pv
FROM change_rows WHERE elem->>'c_time' IS NOT NULL GROUP BY 1"""


def uv_idle_expiry_lifetimes(spark: SparkSession, base: str, idle_seconds: int = 20) -> DataFrame:
    """Daily visitor sets that restart from zero after ``idle_seconds`` without a row, as a store's expiry does."""
    clicks = daily_clicks(_records(spark, base), keep=("timestamp",), columns=("user_id", "c_time"))
    return metrics.idle_lifetimes(clicks, "timestamp", idle_seconds)


UV_IDLE_EXPIRY_LIFETIMES_SQL = CLICK_ROWS_CTE + """
, ordered AS (
  SELECT dt, user_id, epoch_us("timestamp") AS us, "timestamp", "partition", "offset", row_pos,
         lag(epoch_us("timestamp")) OVER (PARTITION BY dt ORDER BY "timestamp", "partition", "offset", row_pos) AS prev_us
  FROM daily_clicks
), flagged AS (
  SELECT *, CASE WHEN prev_us IS NULL OR us - prev_us > 20000000 THEN us END AS start_us FROM ordered
), assigned AS (
  SELECT dt, user_id, max(start_us) OVER (
           PARTITION BY dt ORDER BY "timestamp", "partition", "offset", row_pos ROWS UNBOUNDED PRECEDING) AS started_us
  FROM flagged
)
SELECT dt, make_timestamp(started_us) AS started, count(DISTINCT user_id) AS uv FROM assigned GROUP BY 1, 2"""


# Sliding windows of the click job: 30 seconds long, one ending every 20 seconds.
WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "20 seconds"
# Spark windows start on the slide; starting them 10 seconds later makes them end on it.
WINDOW_START = "10 seconds"


def sliding_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per province over 30-second windows ending every 20 seconds, on arrival time."""
    clicks = click_rows(_records(spark, base), keep=("timestamp",), columns=("province",))
    windows = F.window("timestamp", WINDOW_LENGTH, WINDOW_SLIDE, WINDOW_START)
    counts = clicks.groupBy(windows.alias("w"), "province").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "province", "n")


SLIDING_WINDOW_COUNTS_SQL = CLICK_ROWS_CTE + """
, ends AS (
  SELECT province, epoch_us("timestamp") AS us,
         (CAST(floor(epoch_us("timestamp") / 20000000) AS BIGINT) + 1) * 20000000 AS e1
  FROM click_rows
), tagged AS (
  SELECT province, e1 AS e FROM ends
  UNION ALL
  SELECT province, e1 + 20000000 FROM ends WHERE e1 + 20000000 - 30000000 <= us
)
SELECT make_timestamp(e - 30000000) AS window_start, make_timestamp(e) AS window_end, province, count(*) AS n
FROM tagged GROUP BY 1, 2, 3"""


# Ads listed per day by the top-ads report, and the hash buckets its ranking is split over.
TOP_ADS = 10
RANK_BUCKETS = 64


def top_ads_daily(spark: SparkSession, base: str, k: int = TOP_ADS) -> DataFrame:
    """The ``k`` most clicked ads of each day, ranked by clicks then ad id.

    Clicks are first reduced to one row per (day, ad). The ranking then runs
    in two steps so that no day's whole ad list meets in one task: the top
    ``k`` within hash buckets of ads, then the top ``k`` of those candidates
    (at most ``k`` per bucket) per day.
    """
    clicks = daily_clicks(_records(spark, base), columns=("ad_id", "c_time")).filter(F.col("ad_id").isNotNull())
    per_ad = clicks.groupBy("dt", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    by_clicks = (F.col("clicks").desc(), F.col("ad_id"))
    bucket = F.pmod(F.xxhash64("ad_id"), F.lit(RANK_BUCKETS))
    local = F.row_number().over(Window.partitionBy("dt", "_bucket").orderBy(*by_clicks))
    candidates = per_ad.withColumn("_bucket", bucket).withColumn("_local", local).filter(F.col("_local") <= k)
    rank = F.row_number().over(Window.partitionBy("dt").orderBy(*by_clicks))
    ranked = candidates.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
    return ranked.select("dt", "rank", "ad_id", "clicks")


TOP_ADS_DAILY_SQL = CLICK_ROWS_CTE + """
, per_ad AS (SELECT dt, ad_id, count(*) AS clicks FROM daily_clicks WHERE ad_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank FROM per_ad)
SELECT dt, rank, ad_id, clicks FROM ranked WHERE rank <= 10"""


def province_daily_uv(spark: SparkSession, base: str) -> DataFrame:
    """Page views and exact unique visitors per day and province."""
    clicks = daily_clicks(_records(spark, base), columns=("user_id", "province", "c_time"))
    return metrics.pv_uv_by(clicks, ["dt", "province"])


PROVINCE_DAILY_UV_SQL = CLICK_ROWS_CTE + """
SELECT dt, province, count(*) AS pv, count(DISTINCT user_id) AS uv FROM daily_clicks GROUP BY dt, province"""
