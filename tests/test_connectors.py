"""File forms of the connectors: publishing and reading topic records, and text streams."""

import os

from pyspark.sql import functions as F

from changeflow.plans import changes
from changeflow.sinks import topics as topic_sink
from changeflow.sources import text as text_source
from changeflow.sources import topics as topic_source
from changeflow.streaming import jobs, runner
from oracle import data_dir


def test_published_records_land_in_one_folder_per_topic(spark, scratch):
    base = data_dir("odd")
    records = changes.publish_routed_changes(spark, base)
    path = os.path.join(scratch, "published")
    topic_sink.publish(records, servers="", fmt="parquet", path=path, partitions=4)
    saved = spark.read.parquet(path)
    assert saved.count() == records.count()
    assert {r.topic for r in saved.select("topic").distinct().collect()} == {
        r.topic for r in records.select("topic").distinct().collect()}
    # Records of one key share a file, so a key's changes keep their order downstream.
    files = saved.withColumn("_file", F.input_file_name()).filter(F.col("key").isNotNull())
    assert files.groupBy("topic", "key").agg(F.count_distinct("_file").alias("n")).filter("n > 1").count() == 0


def test_saved_records_read_back_as_topics(spark, scratch):
    base = data_dir("odd")
    path = os.path.join(scratch, "topics")
    spark.read.parquet(f"{base}/topic_records.parquet").write.parquet(path)
    main = topic_source.topic_records(spark, path, fmt="parquet", topics=["cdc-main"])
    assert main.select("topic").distinct().collect()[0].topic == "cdc-main"
    assert main.count() == spark.read.parquet(path).filter("topic = 'cdc-main'").count()


def test_text_files_stream_into_per_batch_word_counts(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    # Two small made-up files, one micro-batch each.
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("a b\nb  c\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("c\n   \n")
    lines = text_source.text_stream(spark, path=folder, max_files_per_trigger=1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    query = jobs.word_count_job(lines, out, ck)
    query.awaitTermination()
    counts = {(r.batch_id, r.word): r.n for r in runner.read_parts(spark, out).collect()}
    assert sum(counts.values()) == 6
    assert {w for (_b, w) in counts} == {"a", "b", "c", ""}
    assert len({b for (b, _w) in counts}) == 2
