"""What campaigns spent: clicks costed at the bid their ad had at that moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.clicks import click_rows, event_time
from changeflow.operators.envelopes import drop_empty, explode_rows, parse_envelopes
from changeflow.operators.ordering import with_next
from changeflow.plans.oracle_sql import CLICK_ROWS_CTE
from changeflow.session import read_table

ALWAYS = -(2**62)  # milliseconds; snapshot rows hold from the beginning
ARRIVAL = ("timestamp", "partition", "offset")


def ad_versions(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each ad's ``campaign`` and ``bid`` from ``since`` until just before ``until`` (epoch ms; null: still valid).

    The snapshot row comes first, then every change of the ad, by source time
    and arrival. A deleted ad has neither campaign nor bid.
    """
    fields = ("data", "database", "table", "type", "isDdl", "es")
    envelopes = parse_envelopes(drop_empty(records), fields, valid_only=True, row_fields=["id", "campaign", "bid_cents"])
    changes = explode_rows(envelopes, keep=(*ARRIVAL, "database", "table", "es")).filter(
        "database = 'adtrack' AND `table` = 'ad_registry' AND es IS NOT NULL")

    def left(field: str) -> Column:
        return F.when(F.col("op") != "DELETE", F.col("row").getItem(field))

    changed = changes.select(
        F.concat(F.lit("ad-"), F.col("row").getItem("id")).alias("ad_id"), F.col("es").alias("since"), *ARRIVAL, "row_pos",
        left("campaign").alias("campaign"), left("bid_cents").try_cast("bigint").alias("bid"))
    first = snapshot.select(
        F.concat(F.lit("ad-"), F.col("id").cast("string")).alias("ad_id"), F.lit(ALWAYS).alias("since"),
        "campaign", F.col("bid_cents").cast("bigint").alias("bid"))
    versions = changed.unionByName(first, allowMissingColumns=True)
    return with_next(versions, ["ad_id"], ["since", *ARRIVAL, "row_pos"], ["since"]).select(
        "ad_id", "since", F.col("next_since").alias("until"), "campaign", "bid")


def campaign_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, spend and unpriced clicks per day and campaign.

    Clicks are first counted per ad and second, so the ads that take most
    clicks send few rows to the join with their versions.
    """
    records = read_table(spark, base, "topic_records")
    clicks = event_time(click_rows(records, keep=(), columns=("ad_id", "c_time"))).filter("event_ts IS NOT NULL")
    clicks = clicks.groupBy("dt", F.col("ad_id").alias("_ad"), F.unix_millis("event_ts").alias("_at")).agg(
        F.count(F.lit(1)).alias("n"))
    valid = (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    priced = clicks.join(
        ad_versions(records, read_table(spark, base, "ad_registry")), (F.col("_ad") == F.col("ad_id")) & valid, "left")
    return priced.groupBy("dt", "campaign").agg(
        F.sum("n").alias("clicks"),
        F.sum(F.col("n") * F.coalesce("bid", F.lit(0))).alias("spend_cents"),
        F.sum(F.when(F.col("bid").isNull(), F.col("n")).otherwise(0)).alias("unpriced_clicks"))


CAMPAIGN_DAILY_SPEND_SQL = CLICK_ROWS_CTE + r"""
, c AS (
  SELECT ad_id, c_time, CAST(epoch_ms(try_strptime(c_time || ' +08:00', '%Y-%m-%d %H:%M:%S %z')) AS BIGINT) AS at, count(*) AS n
  FROM click_rows
  WHERE regexp_full_match(c_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(c_time || ' +08:00', '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
  GROUP BY 1, 2, 3
), v AS (
  SELECT 'ad-' || id AS ad_id, -4611686018427387904 AS es, 0 AS arrived, 0 AS part, 0 AS place, 0 AS row_pos,
         campaign, CAST(bid_cents AS BIGINT) AS bid
  FROM ad_registry
  UNION ALL
  SELECT 'ad-' || (elem->>'id'), es, epoch_us("timestamp"), "partition", "offset", row_pos,
         CASE WHEN op <> 'DELETE' THEN elem->>'campaign' END,
         CASE WHEN op <> 'DELETE' THEN TRY_CAST(elem->>'bid_cents' AS BIGINT) END
  FROM change_rows WHERE database = 'adtrack' AND "table" = 'ad_registry' AND es IS NOT NULL
), priced AS (
  SELECT c.c_time, c.n, v.campaign, v.bid FROM c LEFT JOIN v ON v.ad_id = c.ad_id AND v.es <= c.at
  QUALIFY row_number() OVER (PARTITION BY c.ad_id, c.c_time
    ORDER BY v.es DESC, v.arrived DESC, v.part DESC, v.place DESC, v.row_pos DESC) = 1
)
SELECT substr(c_time, 1, 10) AS dt, campaign, CAST(sum(n) AS BIGINT) AS clicks,
       CAST(sum(n * coalesce(bid, 0)) AS BIGINT) AS spend_cents,
       CAST(coalesce(sum(n) FILTER (WHERE bid IS NULL), 0) AS BIGINT) AS unpriced_clicks
FROM priced GROUP BY 1, 2"""
