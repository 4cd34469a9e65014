"""Streaming jobs that follow each visitor: sessions, and the blocking of users who click one ad again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import metrics
from changeflow.operators.clicks import click_rows, daily_clicks, event_time
from changeflow.operators.ordering import with_ordinal
from changeflow.streaming import runner

IDLE_SECONDS = 1800
MOST_CLICKS = 100
POSITION = ("timestamp", "topic", "partition", "offset", "row_pos")  # of a click in the topic


def sessions_job(records: DataFrame, out: str, checkpoint: str, idle_seconds: int = IDLE_SECONDS, lateness: str | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Keep every visitor's clicks per half hour and ad, from which ``read_sessions`` gives the sessions so far.

    A click that arrives late changes its own half hour only; sessions it ties
    together are one the next time they are read. With ``lateness`` a half hour
    leaves the state after that time, and later clicks are dropped.
    """
    clicks = event_time(click_rows(records, keep=(), columns=("user_id", "ad_id", "c_time")))
    clicks = clicks.filter("user_id IS NOT NULL AND event_ts IS NOT NULL")
    kept = clicks if lateness is None else clicks.withWatermark("event_ts", lateness)
    return runner.run(metrics.session_slices(kept, idle_seconds=idle_seconds), runner.part_sink(out), checkpoint, "update", processing_time)


def read_sessions(spark: SparkSession, out: str, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Every visitor's sessions, from the clicks that have arrived."""
    return metrics.sessions(runner.read_newest_per_key(spark, out, ["user_id", "_slice", "ad_id"]), idle_seconds)


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The parts in a folder, or no rows when there are none."""
    if runner.live_parts(spark, folder):
        return runner.read_parts(spark, folder, schema)
    return spark.createDataFrame([], f"{schema}, {runner.BATCH} long")


def blocked_users(spark: SparkSession, out: str) -> DataFrame:
    """The blocked users with the day and ad that caused it and the place in the topic of their last click that counts."""
    position = "timestamp: timestamp, topic: string, partition: int, offset: bigint, row_pos: int"
    return _written(spark, f"{out}/blocked", f"user_id string, dt string, ad_id string, since struct<{position}>")


def repeat_clicks_job(records: DataFrame, out: str, checkpoint: str, most: int = MOST_CLICKS,
                      processing_time: str | None = None) -> StreamingQuery:
    """Block users from their click after the ``most``-th on one ad in one day, and count the clicks before and after.

    Records come in the order of their timestamps, in micro-batches of any size.
    Each one files its clicks per day, ad and user, and reads back only the days
    it touches. Just the clicks on ads whose count gets to ``most`` are put in
    order, to find the one that does. ``read_click_counts`` gives the result
    and ``blocked_users`` who was blocked and why.
    """
    keys = ["dt", "ad_id", "user_id"]
    counts = f"{out}/counts"
    write_blocked, write_report = runner.Parts(f"{out}/blocked"), runner.Parts(f"{out}/report")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks = batch.persist()
        try:
            earlier = blocked_users(spark, out).filter(F.col(runner.BATCH) < batch_id).select("user_id")
            free = clicks.join(earlier, "user_id", "left_anti")
            # A micro-batch that runs again makes the same folders again and replaces them.
            free.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn(runner.BATCH, F.lit(batch_id)).write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", runner.BATCH).parquet(counts)
            days = [row["dt"] for row in free.select("dt").distinct().collect()]  # days clicked on in this micro-batch
            if days:
                filed = spark.read.schema(f"ad_id string, user_id string, n long, dt string, {runner.BATCH} long").option(
                    "basePath", counts).parquet(*[f"{counts}/dt={day}" for day in days])
                before = F.sum(F.when(F.col(runner.BATCH) < batch_id, F.col("n")).otherwise(0))
                full = filed.groupBy(*keys).agg(F.sum("n").alias("total"), before.alias("before")).filter(F.col("total") >= most)
                ordered = with_ordinal(free.join(full.drop("total"), keys), keys, POSITION)
                last = ordered.filter(F.col("ordinal") + F.col("before") == most).withColumn("since", F.struct(*POSITION))
                cause = F.min_by(F.struct("dt", "ad_id", "since"), "since")
                write_blocked(last.groupBy("user_id").agg(cause.alias("cause")).select("user_id", "cause.*"), batch_id)
            blocked = blocked_users(spark, out).select("user_id", "since")
            late = F.coalesce(F.struct(*POSITION) > F.col("since"), F.lit(False))
            write_report(clicks.join(blocked, "user_id", "left").groupBy("dt", "ad_id").agg(
                F.count_if(~late).alias("counted_clicks"), F.count_if(late).alias("blocked_clicks")), batch_id)
        finally:
            clicks.unpersist()

    clicks = daily_clicks(records, keep=POSITION, columns=("user_id", "ad_id", "c_time"))
    clicks = clicks.filter("user_id IS NOT NULL AND ad_id IS NOT NULL").drop("c_time")
    return runner.run(clicks, sink, checkpoint, "append", processing_time)


def read_click_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per day and ad, the clicks that count and those of blocked users."""
    report = _written(spark, f"{out}/report", "dt string, ad_id string, counted_clicks long, blocked_clicks long")
    return report.groupBy("dt", "ad_id").agg(
        F.sum("counted_clicks").alias("counted_clicks"), F.sum("blocked_clicks").alias("blocked_clicks"))
