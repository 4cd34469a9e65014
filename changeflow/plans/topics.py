"""Topic jobs: offset-range listings, consumer restarts and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.session import read_table
from changeflow.sources import topics

# Range listed by the offset listing: topic cdc-main, offsets 100 to 500 (exclusive).
LIST_TOPIC = "cdc-main"
LIST_FROM = 100
LIST_TO = 500
# Consumer group restarted by the resume job.
RESUME_GROUP = "uv-daily"


def topic_offset_range_listing(spark: SparkSession, base: str) -> DataFrame:
    """Records of one topic between two offsets in every partition."""
    records = read_table(spark, base, "topic_records")
    listed = topics.offset_range(records, LIST_TOPIC, LIST_FROM, LIST_TO)
    return listed.select("partition", "offset", "key", "value")


TOPIC_OFFSET_RANGE_LISTING_SQL = """
SELECT "partition", "offset", "key", value FROM topic_records
WHERE topic = 'cdc-main' AND "offset" >= 100 AND "offset" < 500"""


def topic_resume_from_commits(spark: SparkSession, base: str) -> DataFrame:
    """The records a consumer group still has to read after a restart."""
    records = read_table(spark, base, "topic_records")
    commits = read_table(spark, base, "group_offsets")
    return topics.resume_from_commits(records, commits, RESUME_GROUP).select(
        "topic", "partition", "offset", "key", "value"
    )


TOPIC_RESUME_FROM_COMMITS_SQL = """
WITH latest AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS c
  FROM group_offsets WHERE group_id = 'uv-daily' GROUP BY 1, 2
)
SELECT r.topic, r."partition", r."offset", r."key", r.value
FROM topic_records r JOIN latest l ON r.topic = l.topic AND r."partition" = l."partition"
WHERE r."offset" >= l.c"""


def consumer_partition_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer group and partition: committed offset, end offset and lag."""
    return topics.partition_lag(read_table(spark, base, "topic_records"), read_table(spark, base, "group_offsets"))


CONSUMER_PARTITION_LAG_SQL = """
WITH latest AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS c
  FROM group_offsets GROUP BY 1, 2, 3
), ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM topic_records GROUP BY 1, 2)
SELECT l.group_id, l.topic, l."partition", l.c AS committed_offset, CAST(coalesce(e.e, 0) AS BIGINT) AS end_offset,
       CAST(coalesce(e.e, 0) - l.c AS BIGINT) AS lag
FROM latest l LEFT JOIN ends e ON l.topic = e.topic AND l."partition" = e."partition\""""
