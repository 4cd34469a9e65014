"""Topic records as DataFrames: live topics, offset ranges and consumer positions.

Records have the layout a topic consumer sees: ``topic, partition, offset,
timestamp, key, value`` with text keys and values. A live topic is read with
Spark's Kafka source; the same functions take a folder of records saved in
that layout (``format="parquet"``), which is how captured topics are replayed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def topic_stream(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    starting: str | Mapping = "latest",
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to topics as a stream of text records.

    With ``fmt="kafka"``, ``source`` is the bootstrap server list and reading
    starts at ``starting`` (``latest`` by default, ``earliest`` or per-partition
    offsets). With ``fmt="parquet"``, ``source`` is a folder of saved records,
    read file by file in arrival order.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", ",".join(topics or ()))
            .option("startingOffsets", starting if isinstance(starting, str) else _offsets_json(starting))
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return _as_text(reader.load())
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    records = reader.load(source)
    if topics:
        records = records.filter(F.col("topic").isin(list(topics)))
    return records


def _offsets_json(offsets: Mapping) -> str:
    return json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in offsets.items()})


def topic_records(spark: SparkSession, source: str, fmt: str = "kafka", topics: Sequence[str] | None = None,
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """All records of topics as a batch DataFrame."""
    if fmt == "kafka":
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", ",".join(topics or ())).option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return _as_text(reader.load())
    records = spark.read.schema(RECORD_SCHEMA).format(fmt).load(source)
    if topics:
        records = records.filter(F.col("topic").isin(list(topics)))
    return records


def offset_range_from_topic(spark: SparkSession, servers: str, topic: str, partitions: Sequence[int],
                            from_offset: int, to_offset: int, options: Mapping[str, str] | None = None) -> DataFrame:
    """Records of a live topic with ``from_offset <= offset < to_offset`` in each listed partition.

    The bounds go to the Kafka source as starting and ending offsets, so only
    the range is fetched from the brokers.
    """
    start = _offsets_json({topic: {p: from_offset for p in partitions}})
    end = _offsets_json({topic: {p: to_offset for p in partitions}})
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("assign", json.dumps({topic: [int(p) for p in partitions]}))
              .option("startingOffsets", start).option("endingOffsets", end))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _as_text(reader.load())


def offset_range(records: DataFrame, topic: str, from_offset: int, to_offset: int) -> DataFrame:
    """Records of ``topic`` with ``from_offset <= offset < to_offset`` in every partition.

    On saved records the range is a filter that reaches the Parquet scan; on a
    live topic the same bounds become ``startingOffsets``/``endingOffsets``.
    """
    return records.filter(
        (F.col("topic") == topic) & (F.col("offset") >= from_offset) & (F.col("offset") < to_offset)
    )


def latest_commits(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Each group's latest commit per topic and partition.

    The latest commit has the greatest ``committed_at``; equal times go to the
    greater offset. One row per (group, topic, partition): a table bounded by
    the number of partitions groups consume.
    """
    rows = commits if group_id is None else commits.filter(F.col("group_id") == group_id)
    order = F.struct(F.col("committed_at"), F.col("committed_offset"))
    return rows.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", order).alias("committed_offset")
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """The next offset to be written per topic and partition (greatest offset plus one)."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def resume_from_commits(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records a consumer group still has to read, from its latest commit per partition.

    Partitions the group never committed start at the end and give nothing.
    The commit table has one row per partition, so Spark broadcasts it.
    """
    start = latest_commits(commits, group_id).select("topic", "partition", F.col("committed_offset").alias("_from"))
    joined = records.join(F.broadcast(start), ["topic", "partition"])
    return joined.filter(F.col("offset") >= F.col("_from")).drop("_from")


def partition_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition it committed on."""
    latest = latest_commits(commits)
    ends = end_offsets(records)
    joined = latest.join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint")
    return joined.select(
        "group_id", "topic", "partition", "committed_offset", end.alias("end_offset"),
        (end - F.col("committed_offset")).alias("lag"),
    )


def starting_offsets(commits: DataFrame, group_id: str, topics: Sequence[str],
                     partitions: Mapping[str, Sequence[int]] | None = None) -> dict:
    """Kafka ``startingOffsets`` for a group: its latest commit per partition.

    Partitions listed in ``partitions`` that the group never committed start
    at the end (-1). The latest commits have one row per partition the group
    consumes, so they are small enough to bring to the driver for the option.
    """
    latest = latest_commits(commits, group_id).filter(F.col("topic").isin(list(topics))).collect()
    offsets: dict[str, dict[int, int]] = {t: {} for t in topics}
    for t, parts in (partitions or {}).items():
        for p in parts:
            offsets.setdefault(t, {})[int(p)] = -1
    for row in latest:
        offsets[row["topic"]][int(row["partition"])] = int(row["committed_offset"])
    return offsets


def next_commits(batch: DataFrame, group_id: str) -> DataFrame:
    """Offset commits after a batch: per topic and partition, the offset after the last record read."""
    return batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"),
    )
