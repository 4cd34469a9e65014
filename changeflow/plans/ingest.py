"""Ingesting decoded click rows into tables: typed, day-partitioned, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.clicks import click_rows, event_time
from changeflow.plans.oracle_sql import CLICK_ROWS_CTE
from changeflow.session import read_table, work_dir
from changeflow.sinks.files import write_day_partitions, write_quarantine

INGEST_COLUMNS = ("user_id", "ip", "ad_id", "province", "city", "referrer")
POSITION = ("topic", "partition", "offset", "row_pos")


def ingest_clicks(clicks: DataFrame, table: str, quarantine: str) -> None:
    """Write typed click rows to ``table`` partitioned by day and unreadable ones to ``quarantine``.

    A rerun replaces only the days it writes, and sets aside only rows not yet
    in quarantine; a row is known by the columns ``POSITION`` that ``clicks`` has.
    """
    typed = event_time(clicks)
    good = typed.filter(F.col("reject_reason").isNull()).select(*INGEST_COLUMNS, "event_ts", "dt")
    bad = typed.filter(F.col("reject_reason").isNotNull())
    write_day_partitions(good, table, "dt")
    write_quarantine(bad, quarantine, [c for c in POSITION if c in clicks.columns])


def clicks_to_day_folders(spark: SparkSession, base: str, table: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Typed click rows in a table partitioned by day; rows whose time does not parse set aside."""
    if table is None or quarantine is None:
        work = work_dir(spark, "clicks_to_day_folders")
        table, quarantine = table or f"{work}/clicks", quarantine or f"{work}/quarantine"
    clicks = click_rows(read_table(spark, base, "topic_records"), keep=POSITION,
                        columns=(*INGEST_COLUMNS, "c_time"))
    ingest_clicks(clicks, table, quarantine)
    return spark.read.parquet(table).select(*INGEST_COLUMNS, "event_ts", F.col("dt").cast("string").alias("dt"))


CLICKS_TO_DAY_FOLDERS_SQL = CLICK_ROWS_CTE + r"""
, typed AS (
  SELECT *, CASE WHEN regexp_full_match(c_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(c_time || ' +08:00', '%Y-%m-%d %H:%M:%S %z') END AS ts
  FROM click_rows
)
SELECT user_id, ip, ad_id, province, city, referrer, CAST(ts AS TIMESTAMPTZ) AS event_ts, substr(c_time, 1, 10) AS dt
FROM typed WHERE ts IS NOT NULL"""
