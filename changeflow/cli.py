"""Command-line entry points of the long-running jobs.

    python -m changeflow daily-uv --source broker:9092 --topics cdc-main \\
        --checkpoint s3://bucket/ck/daily-uv --out s3://bucket/out/daily-uv
    python -m changeflow change-audit --entries /data/binlog --out /data/audit
    python -m changeflow word-count --host localhost --port 9999 --out /data/wc --checkpoint /data/ck/wc
    python -m changeflow hour-keys-uv --visits /data/visits --url jdbc:... --table DAILY_UV --checkpoint /data/ck/hk

Each job resumes where it stopped: from its checkpoint folder or, for the audit, its output.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from changeflow.streaming.jobs import CLICK_INTERVAL


def _session() -> SparkSession:
    return SparkSession.builder.appName("changeflow").getOrCreate()


def daily_uv(args: argparse.Namespace) -> None:
    """Run the exact daily-visitor job on a topic, with its quarantine of unreadable records."""
    from changeflow.sinks import kv as kv_sink
    from changeflow.sources.topics import topic_stream
    from changeflow.streaming import jobs

    spark = _session()
    records = topic_stream(spark, args.source, args.topics.split(","), args.starting, fmt=args.format)
    store = None
    if args.store_host:
        factory = kv_sink.default_client_factory(args.store_host, args.store_port)

        def store(members, _batch_id):
            kv_sink.add_set_members(members, factory, ttl_seconds=args.ttl)
    query = jobs.daily_uv_job(records, args.out, args.checkpoint, store=store, processing_time=args.interval)
    quarantine = jobs.quarantine_job(
        topic_stream(spark, args.source, args.topics.split(","), args.starting, fmt=args.format),
        args.out + "_rejects", args.checkpoint + "_rejects", processing_time=args.interval,
    )
    spark.streams.awaitAnyTermination()  # raises when either job fails
    for running in (query, quarantine):
        running.stop()


def change_audit(args: argparse.Namespace) -> None:
    """Audit the log's entries batch by batch, new ones as they come, and stop when idle."""
    from changeflow.streaming import jobs

    spark = _session()
    done, last_input = 0, time.monotonic()
    while time.monotonic() - last_input < args.idle_seconds:
        upto = jobs.change_audit(spark.read.parquet(args.entries), args.out, tuple(args.exclude), args.batch_size)
        if upto > done:
            done, last_input = upto, time.monotonic()
        time.sleep(args.poll_seconds)


def word_count(args: argparse.Namespace) -> None:
    """Count words per one-second batch of a text socket and show each batch."""
    from changeflow.sources.text import text_stream
    from changeflow.streaming import jobs

    spark = _session()
    lines = text_stream(spark, args.host, args.port)
    jobs.word_count_job(lines, args.out, args.checkpoint, show=True, processing_time="1 second").awaitTermination()


def hour_keys_uv(args: argparse.Namespace) -> None:
    """Refresh the hour-keyed feed's daily visitors into a database table every 20 seconds."""
    from changeflow.streaming import jobs

    spark = _session()
    schema = spark.read.parquet(args.visits).schema
    visits = spark.readStream.schema(schema).parquet(args.visits)
    counts = args.checkpoint.rstrip("/") + "_counts"
    jobs.hour_keys_uv_job(visits, args.url, args.table, counts, args.checkpoint).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="changeflow")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("daily-uv", help="exact daily unique visitors from the change topic")
    p.add_argument("--source", required=True, help="bootstrap servers, or a folder of saved records")
    p.add_argument("--topics", default="cdc-main")
    p.add_argument("--starting", default="latest")
    p.add_argument("--format", default="kafka")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--store-host")
    p.add_argument("--store-port", type=int, default=6379)
    p.add_argument("--ttl", type=int)
    p.add_argument("--interval", default=CLICK_INTERVAL)
    p.set_defaults(run=daily_uv)

    p = sub.add_parser("change-audit", help="audit the database log's row changes column by column")
    p.add_argument("--entries", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--exclude", nargs="*", default=[r"mysql\.slave_.*"])
    p.add_argument("--batch-size", type=int, default=1000)
    p.add_argument("--poll-seconds", type=int, default=1)
    p.add_argument("--idle-seconds", type=float, default=1200)
    p.set_defaults(run=change_audit)

    p = sub.add_parser("word-count", help="word counts per one-second batch of a text socket")
    p.add_argument("--host", required=True)
    p.add_argument("--port", type=int, required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.set_defaults(run=word_count)

    p = sub.add_parser("hour-keys-uv", help="daily unique visitors of the hour-keyed feed, refreshed into a database")
    p.add_argument("--visits", required=True)
    p.add_argument("--url", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.set_defaults(run=hour_keys_uv)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
