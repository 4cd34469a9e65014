"""Publishing records to topics: key-value text records with acknowledgement from all replicas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(df: DataFrame, servers: str, topic: str | None = None, options: Mapping[str, str] | None = None,
            fmt: str = "kafka", path: str | None = None, partitions: int | None = None) -> None:
    """Publish ``(key, value)`` records, to ``topic`` or to each row's ``topic`` column.

    With ``fmt="kafka"`` the producer waits for all in-sync replicas and the
    topic's partitioner keeps one key in one partition. Any other format saves
    the records in the topic layout under ``path``, one folder per topic, with
    records of one key in the same file.
    """
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if topic is None:
        cols.insert(0, F.col("topic"))
    records = df.select(*cols)
    if fmt == "kafka":
        writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("kafka.acks", "all")
        if topic is not None:
            writer = writer.option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("saving records needs a path")
    if topic is not None:
        records = records.withColumn("topic", F.lit(topic))
    home = F.when(F.col("key").isNull(), F.xxhash64("value")).otherwise(F.xxhash64("key"))  # no key: dealt by value
    by_key = records.repartition(partitions, "topic", home) if partitions else records.repartition("topic", home)
    by_key.write.mode("append").format(fmt).partitionBy("topic").save(path)
