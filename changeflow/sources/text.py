"""Streams of text lines: a socket or a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_stream(spark: SparkSession, host: str | None = None, port: int | None = None,
                path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines arriving on a socket (``host``, ``port``) or in new files under ``path``.

    Each row has the line as ``value`` and its arrival time as ``received_at``.
    """
    if path is None:
        if host is None or port is None:
            raise ValueError("give a host and port, or a path")
        lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    else:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.load(path)
    return lines.select("value", F.current_timestamp().alias("received_at"))
