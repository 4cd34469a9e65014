"""Streaming click and change jobs.

Each job takes a streaming DataFrame of topic records (from a live topic or a
replayed folder), an output folder and a checkpoint folder, and runs with
Structured Streaming. Stateful work stays in Spark's state store (keyed,
partitioned, checkpointed): running counts, the per-day visitor pairs and the
per-day sketches. Results land in per-batch parts (see ``runner``), so a
restart on the same checkpoint neither loses nor double-counts a batch.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import local_day_end, split_words
from changeflow.operators import apply as applying
from changeflow.operators import metrics
from changeflow.operators.clicks import daily_clicks
from changeflow.operators.envelopes import CHANGE_FIELDS, ENVELOPE_FIELDS, drop_empty, explode_rows, parse_envelopes
from changeflow.sources import replay
from changeflow.streaming import runner

# The click job's batch interval.
CLICK_INTERVAL = "10 seconds"
REJECT_COLUMNS = ("topic", "partition", "offset", "value", "reject_reason")  # of a record set aside


def running_totals(stream: DataFrame, keys: Sequence[str], out: str, checkpoint: str,
                   complete: bool = False, processing_time: str | None = None):
    """Keep a running click count per key.

    ``complete`` re-emits every key after each batch; otherwise only the keys
    a batch touched are written, and readers take the newest row per key.
    """
    totals = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    mode = "complete" if complete else "update"
    return runner.run(totals, runner.part_sink(out, newest_only=complete), checkpoint, mode, processing_time)


def daily_visitors(clicks: DataFrame, retention: str | None = None) -> DataFrame:
    """The (day, user) pairs that each batch touched, with the times of their first and latest batch.

    The pairs are the job's state: the exact visitor sets. A pair is new when
    both times are equal. With a ``retention`` the state of days older than it
    (by the day's local midnight, on the watermark of day starts) is freed and
    rows of those days arriving later are dropped; without one nothing expires.
    """
    rows = clicks.filter(F.col("user_id").isNotNull()).select("dt", "user_id", F.current_timestamp().alias("batch_time"))
    keys = ["dt", "user_id"]
    if retention is not None:
        day_start = F.timestamp_micros(F.unix_micros(local_day_end("dt")) - F.lit(86_400_000_000))
        rows, keys = rows.withColumn("day_start", day_start).withWatermark("day_start", retention), [*keys, "day_start"]
    return rows.groupBy(*keys).agg(F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))


def visitor_sink(out: str, store: Callable[[DataFrame, int], None] | None = None):
    """Per batch: send its users to the visitor-set store and count the new ones per day.

    Users seen before are sent again, which renews the expiry of their set and
    fills it anew once it has expired.
    """
    write_counts = runner.Parts(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both outputs come from one update of the state
        try:
            if store is not None:
                store(batch.select(F.concat(F.lit("uv:"), "dt").alias("kv_key"), F.col("user_id").alias("member")), batch_id)
            counts = batch.filter("first_batch = last_batch").groupBy("dt").agg(F.count(F.lit(1)).alias("new_visitors"))
            write_counts(counts, batch_id)
        finally:
            batch.unpersist()
    return sink


def set_store_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A visitor-set store kept as a table: each batch's ``(kv_key, member)`` pairs as one part.

    Writing a batch again replaces its part, so redelivery adds nothing; the
    store's sets are the union of all parts.
    """
    return runner.part_sink(path)


def daily_uv_job(records: DataFrame, out: str, checkpoint: str, store=None, retention: str | None = None,
                 processing_time: str | None = None):
    """The main job: exact daily unique visitors kept as per-day visitor sets.

    Records are decoded with a fixed envelope schema, empty values and schema
    changes skipped, click rows bound and typed by day; each batch's (day, user)
    pairs go to ``store`` (for example the key-value sink's set writer) and
    are counted once.
    """
    clicks = daily_clicks(records, columns=("user_id", "c_time"))
    pairs = daily_visitors(clicks, retention)
    return runner.run(pairs, visitor_sink(out, store), checkpoint, "update", processing_time)


def read_daily_uv(spark: SparkSession, out: str) -> DataFrame:
    """Daily unique visitors: the new (day, user) pairs of all batches counted per day."""
    parts = runner.read_parts(spark, out)
    return parts.groupBy("dt").agg(F.sum("new_visitors").cast("bigint").alias("uv"))


def idle_expiry_job(records: DataFrame, out: str, checkpoint: str, idle_seconds: int = 20, lateness: str | None = None,
                    processing_time: str | None = None):
    """Daily visitor sets that restart after ``idle_seconds`` without a row of their day.

    The state holds who came in each time slice of that length, so a row that
    arrives late joins two lifetimes where it belongs between them. With
    ``lateness`` slices leave the state after that time, and later rows are dropped.
    """
    clicks = daily_clicks(records, keep=("timestamp",), columns=("user_id", "c_time"))
    kept = clicks if lateness is None else clicks.withWatermark("timestamp", lateness)
    visits = metrics.slice_visitors(kept, "timestamp", idle_seconds)
    return runner.run(visits, runner.part_sink(out), checkpoint, "update", processing_time)


def read_idle_lifetimes(spark: SparkSession, out: str, idle_seconds: int = 20) -> DataFrame:
    """Start and unique visitors of every lifetime of each day's set."""
    return metrics.visitor_lifetimes(runner.read_parts(spark, out), idle_seconds)


def quarantine_job(records: DataFrame, out: str, checkpoint: str, processing_time: str | None = None):
    """Set aside records that are not valid envelopes, with the reason."""
    rejects = parse_envelopes(drop_empty(records), ("data", "isDdl"), keep_value=True).filter(
        F.col("reject_reason").isNotNull()
    ).select(*REJECT_COLUMNS)
    return runner.run(rejects, runner.part_sink(out), checkpoint, "append", processing_time)


def daily_sketch_job(records: DataFrame, out: str, checkpoint: str, lg_k: int = metrics.DEFAULT_LG_K,
                     processing_time: str | None = None):
    """Approximate daily visitors: one mergeable sketch per day as the only state."""
    clicks = daily_clicks(records, columns=("user_id", "c_time"))
    sketches = clicks.groupBy("dt").agg(F.hll_sketch_agg(F.col("user_id"), lg_k).alias("sketch"))
    return runner.run(sketches, runner.part_sink(out), checkpoint, "update", processing_time)


def read_daily_sketches(spark: SparkSession, out: str) -> DataFrame:
    """Each day's estimate from the newest sketch the job wrote for it."""
    newest = runner.read_newest_per_key(spark, out, ["dt"])
    return newest.select("dt", F.hll_sketch_estimate("sketch").cast("double").alias("uv_approx"))


def word_count_job(lines: DataFrame, out: str, checkpoint: str, arrival: str | None = None,
                   seconds: int = 1, lateness: str | None = None, show: bool = False,
                   processing_time: str | None = None):
    """Word counts per batch of text lines, not cumulative.

    With ``arrival`` (a timestamp column) a batch is each ``seconds``-long
    interval of arrival time, ``batch_id`` its start in epoch seconds; the
    every line counts for its own interval, however late it comes. With
    ``lateness`` finished intervals leave the job's state after that time and
    later lines are dropped. Without ``arrival`` the micro-batch itself is the
    batch, as a socket job counts.
    """
    if arrival is None:
        write = runner.Parts(out)

        def sink(df: DataFrame, batch_id: int) -> None:
            counts = metrics.word_count(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            if show:
                counts.orderBy(F.col("n").desc(), "word").show(10, truncate=False)
            write(counts, batch_id)
        return runner.run(lines, sink, checkpoint, "append", processing_time)
    kept = lines if lateness is None else lines.withWatermark(arrival, lateness)
    words = kept.select(
        F.window(arrival, f"{seconds} seconds").alias("_w"), F.explode(split_words("value")).alias("word")
    )
    counts = words.groupBy("_w", "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.unix_seconds(F.col("_w.start")).alias("batch_id"), "word", "n"
    )
    return runner.run(counts, runner.part_sink(out), checkpoint, "update", processing_time)


def ad_replica_sink(snapshot: DataFrame, out: str, key: str, order: Sequence[str], columns: dict[str, str],
                    quarantine: str):
    """Per batch: set unreadable records aside, then apply the changes on top of the previous replica version."""
    position = [o for o in order if o != "row_pos"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # decoded once for both outputs
        try:
            runner.write_part(batch.filter("reject_reason IS NOT NULL").select(*REJECT_COLUMNS), quarantine, batch_id)
            earlier = [b for b in runner.list_batches(spark, out) if b < batch_id]
            base = spark.read.parquet(runner.part_path(out, earlier[-1])) if earlier else snapshot
            changes = explode_rows(batch, keep=(*position, "database", "table")).dropna(subset=position)
            runner.write_part(applying.apply_changes(changes, key, order, columns, base=base, keep_order=True), out, batch_id)
        finally:
            batch.unpersist()
    return sink


def ad_replica_job(records: DataFrame, snapshot: DataFrame, out: str, checkpoint: str, columns: dict[str, str],
                   database: str = "adtrack", table: str = "ad_registry",
                   order: Sequence[str] = ("partition", "offset", "row_pos"), processing_time: str | None = None,
                   quarantine: str | None = None):
    """Keep a replica table current from the change stream, one new version per batch.

    Deleted ids stay as tombstones between versions, and each row keeps the
    log position of its last change, so the replica equals one batch run over
    the same records however they were split into batches. Records that are no
    valid envelopes, or lack one of the numbers that ``order`` needs, go to
    ``quarantine`` with the reason (by default the folder ``out`` with ``_rejects`` added).
    """
    numbers = [o for o in order if o in ENVELOPE_FIELDS]
    fields = ("data", "database", "table", "type", "isDdl", *numbers)
    envelopes = parse_envelopes(drop_empty(records), fields, keep_value=True, row_fields=list(columns), numbers=numbers)
    rejected = F.col("reject_reason").isNotNull()
    wanted = ~F.col("isDdl") & (F.col("database") == database) & (F.col("table") == table)
    needed = envelopes.filter(rejected | wanted).withColumn("value", F.when(rejected, F.col("value")))
    sink = ad_replica_sink(snapshot, out, "id", order, columns, quarantine or f"{out.rstrip('/')}_rejects")
    return runner.run(needed, sink, checkpoint, "append", processing_time)


def read_replica(spark: SparkSession, out: str, snapshot: DataFrame) -> DataFrame:
    """The replica's current rows: its newest version without tombstones."""
    batches = runner.list_batches(spark, out)
    table = spark.read.parquet(runner.part_path(out, batches[-1])) if batches else snapshot
    return applying.current_rows(table)


_INTEGER_TYPES = r"(?i)^(tinyint|smallint|mediumint|int|integer|bigint)\b"
_UNSIGNED_TYPES = r"(?i)^bigint\b.*\bunsigned\b"
# Column types of the table folders; each holds every value of those before it.
FOLDER_TYPES = ("bigint", "decimal(20,0)", "string")
NO_NAME = "(none)"  # stands for a missing database or table name in a folder's name


def _folder_type(mysql_type: str) -> Column:
    """The place in ``FOLDER_TYPES`` of a declared source type."""
    declared = F.col(mysql_type)
    return F.when(declared.rlike(_UNSIGNED_TYPES), 1).when(declared.rlike(_INTEGER_TYPES), 0).otherwise(2)


def table_folders_sink(out: str, quarantine: str):
    """Per batch: write each source table's rows, typed from its envelopes, to its own folder.

    Inside it, rows of equal column types share a subfolder, so a column that
    changes its type leaves the rows before readable (see ``read_table_folder``).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        # The decoded batch feeds the quarantine, the schema and every table folder: decode it once.
        rejected = F.col("reject_reason").isNotNull()
        needed = batch.select("topic", "partition", "offset", F.when(rejected, F.col("value")).alias("value"), "reject_reason",
                              "data", "database", "table", "type", "isDdl", "es", "mysqlType")
        with runner.saved(needed, "decoded_changes") as decoded:
            runner.write_part(decoded.filter(rejected).select(*REJECT_COLUMNS), quarantine, batch_id)
            rows = explode_rows(decoded, keep=("topic", "partition", "offset", "database", "table", "es", "mysqlType"))
            # One row per table and declared field (a table without declared fields has one row with
            # none): the schema, bounded by the tables' widths, gathered in a single pass.
            declared = (
                rows.select("database", "table", F.explode_outer("mysqlType").alias("field", "mysql_type"))
                .groupBy("database", "table", "field")
                .agg(F.max(_folder_type("mysql_type")).alias("kind"))
                .collect()
            )
            tables = {(r["database"], r["table"]) for r in declared}
            for database, table in sorted(tables, key=lambda t: (str(t[0]), str(t[1]))):
                fields = sorted((r["field"], FOLDER_TYPES[r["kind"]]) for r in declared
                                if r["database"] == database and r["table"] == table and r["field"] is not None)
                cols = []
                for name, kind in fields:
                    value = F.when(F.map_contains_key("mysqlType", F.lit(name)), F.col("row").getItem(name))
                    cols.append(value.try_cast(kind).alias(name))
                own = rows.filter(F.col("database").eqNullSafe(F.lit(database)) & F.col("table").eqNullSafe(F.lit(table)))
                typed = own.select(*cols, "op", "es", "topic", "partition", "offset", "row_pos")
                folder = ".".join(NO_NAME if name is None else name for name in (database, table))
                layout = hashlib.sha256(repr(fields).encode()).hexdigest()[:12]
                runner.write_part(typed, f"{out}/{folder}/columns-{layout}", batch_id)
    return sink


def table_folders_job(records: DataFrame, out: str, quarantine: str, checkpoint: str,
                      processing_time: str | None = None):
    """Split one mixed change stream into a typed change table per source table."""
    envelopes = parse_envelopes(drop_empty(records), CHANGE_FIELDS + ("mysqlType",), keep_value=True)
    return runner.run(envelopes, table_folders_sink(out, quarantine), checkpoint, "append", processing_time)


def list_table_folders(spark: SparkSession, out: str) -> list[str]:
    """The per-table folders a table-splitting job has written."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(out)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def read_table_folder(spark: SparkSession, path: str) -> DataFrame:
    """All rows of one source table's folder, with every column that it ever had.

    A column whose type changed has the widest of its types.
    """
    parts = [runner.read_parts(spark, f"{path}/{name}") for name in list_table_folders(spark, path)]
    kinds: dict[str, str] = {}
    for name, kind in (column for part in parts for column in part.dtypes):
        if kind in FOLDER_TYPES:
            kinds[name] = max(kinds.get(name, kind), kind, key=FOLDER_TYPES.index)
    same = [part.select(*[F.col(f"`{c}`").cast(kinds.get(c, t)).alias(c) for c, t in part.dtypes]) for part in parts]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), same)


def change_audit(entries: DataFrame, out: str, exclude: Sequence[str], batch_size: int = replay.BATCH_SIZE,
                 step_batches: int = replay.STEP_BATCHES, most_batches: int | None = None) -> int:
    """Audit the log's row changes in bounded batches, in log order: one row per image column, with its ``batch_no``.

    Each step saves the log position it reaches under ``out/_positions`` and then
    writes its rows as one part under ``out``, named by the number of entries
    done with it; that acknowledges them. Called again, the job goes on at the
    position of the last part and reads only what the log has gained since.
    Returns the entries done.
    """
    from changeflow.plans.binlog import audit_columns

    spark, positions = entries.sparkSession, f"{out.rstrip('/')}/_positions"  # readers of ``out`` pass over it

    def handle(rows: DataFrame, reached: replay.LogPosition) -> None:
        saved = spark.createDataFrame([dataclasses.astuple(reached)], "done long, log_file string, log_offset long, repeats long")
        runner.write_part(saved.coalesce(1), positions, reached.done)
        runner.write_part(audit_columns(rows, exclude, keep=("batch_no",)), out, reached.done)

    start = replay.LogPosition()
    if done := max(runner.list_batches(spark, out), default=0):
        start = replay.LogPosition(*spark.read.parquet(runner.part_path(positions, done)).first())
    return replay.replay(entries, handle, start, batch_size, step_batches, most_batches).done


def per_batch_job(stream: DataFrame, compute: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                  processing_time: str | None = None):
    """Run ``compute`` on each micro-batch alone, tagged with the batch id, and keep its result.

    Nothing is remembered across batches: this is how per-batch distinct rows
    and per-batch counts behave, unlike a streaming ``dropDuplicates``.
    """
    write = runner.Parts(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write(compute(tagged), batch_id)
    return runner.run(stream, sink, checkpoint, "append", processing_time)


def batch_distinct_job(stream: DataFrame, cols: Sequence[str], out: str, checkpoint: str,
                       processing_time: str | None = None):
    """Distinct values of ``cols`` inside each micro-batch only."""
    return per_batch_job(stream, lambda df: metrics.batch_distinct(df, cols), out, checkpoint, processing_time)


def count_per_batch_job(stream: DataFrame, keys: Sequence[str], out: str, checkpoint: str,
                        processing_time: str | None = None):
    """Counts per key within each micro-batch alone."""
    return per_batch_job(stream, lambda df: metrics.count_per_batch(df, keys), out, checkpoint, processing_time)


def read_batch_totals(spark: SparkSession, out: str) -> DataFrame:
    """The rows an update-mode running count emitted, one per key and micro-batch that touched it."""
    return runner.read_parts(spark, out).withColumnRenamed(runner.BATCH, "batch_id").withColumnRenamed(
        "_total", "total")


def preview_sink(order_by: Sequence[str], n: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that prints the first ``n`` rows of each batch in a fixed order."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}")
        metrics.preview(batch, order_by, n).show(n, truncate=False)
    return sink


def consume_and_commit(records: DataFrame, group_id: str, out: str, commits: str, checkpoint: str,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       processing_time: str | None = None):
    """Consume records as a group: write each batch's output, then log the group's new offsets.

    Offsets are appended to the ``commits`` table only after the batch's output
    is written, so a consumer restarting from the latest commits never skips
    records whose output is missing.
    """
    from changeflow.sources.topics import next_commits

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            runner.write_part(transform(batch) if transform else batch, out, batch_id)
            next_commits(batch, group_id).write.mode("append").parquet(commits)
        finally:
            batch.unpersist()

    return runner.run(records, sink, checkpoint, "append", processing_time)


def hour_keys_uv_job(visits: DataFrame, url: str, table: str, counts: str, checkpoint: str,
                     processing_time: str | None = "20 seconds"):
    """Exact daily visitors of the hour-keyed feed, refreshed into a database table.

    The day is the text of ``datehour`` before its first colon. The (day, guid)
    pairs are the job's state. Every batch notes how many were new per day under
    ``counts`` and upserts the sums of those days, so a day's row is replaced,
    never added twice.
    """
    from changeflow.sinks import jdbc as jdbc_sink

    seen = visits.filter(F.col("datehour").isNotNull() & (F.col("guid") != "")).select(
        F.substring_index("datehour", ":", 1).alias("dt"), F.col("guid").alias("user_id"))
    count_new = visitor_sink(counts)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        count_new(batch, batch_id)
        touched = batch.sparkSession.read.parquet(runner.part_path(counts, batch_id)).select("dt")
        uv = read_daily_uv(batch.sparkSession, counts).join(touched, "dt").select(F.col("dt").alias("day"), "uv")
        jdbc_sink.upsert(uv, url, table, ["day"], key_types={"day": "VARCHAR(64)"})

    return runner.run(daily_visitors(seen), refresh, checkpoint, "update", processing_time)


def read_active_batches(spark: SparkSession, out: str, keys: Sequence[str] = ("dt", "province")) -> DataFrame:
    """Running count of the batches each key appeared in, from the parts of a per-batch distinct job."""
    parts = runner.read_parts(spark, out)
    return parts.groupBy(*keys).agg(F.count_distinct("batch_id").alias("batches"))


def click_table_job(records: DataFrame, table: str, checkpoint: str, merge_every: int = runner.MERGE_EVERY,
                    processing_time: str | None = None):
    """Append each micro-batch's click rows with a valid day to a table, whose small parts are merged while it is read.

    ``runner.read_parts`` gives the table as it is at that moment: every row
    once, whether its part is merged, being merged or left by an earlier run.
    """
    clicks = daily_clicks(records, keep=("timestamp",))
    return runner.run(clicks, runner.Parts(table, merge_every), checkpoint, "append", processing_time)


BLOCK = "block"


def batch_totals_job(clicks: DataFrame, keys: Sequence[str], counts: str, out: str, checkpoint: str,
                     batch: str = "batch_id", block_batches: int = 8640, processing_time: str | None = None):
    """Running counts per key at each batch (a column of the rows), emitting only the keys a micro-batch touched.

    The stream keeps one count per (batch, key) in its state. Batches are grouped
    into blocks of ``block_batches``, by default a day of ten-second batches.
    Each micro-batch files the counts it changed under their blocks, reads back
    only those blocks and writes ``in_block``, the key's running count since the
    block began. ``read_batch_running_totals`` adds the blocks before it, so a
    late row corrects every later total although later blocks are not touched.
    """
    per_batch = clicks.groupBy(batch, *keys).agg(F.count(F.lit(1)).alias("_n"))
    write_totals = runner.Parts(out)

    def sink(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        filed = changed.withColumn(BLOCK, F.floor(F.col(batch) / block_batches)).persist()
        try:
            # A micro-batch that runs again makes the same folders again and replaces them.
            filed.repartition(BLOCK, *keys).withColumn(runner.BATCH, F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy(BLOCK, runner.BATCH).parquet(counts)
            blocks = [r[BLOCK] for r in filed.select(BLOCK).distinct().collect()]  # days with clicks in this micro-batch
            touched = filed.select(*[F.col(k).alias(f"_of_{k}") for k in (BLOCK, *keys)]).distinct()
            if blocks:
                folders = [f"{counts}/{BLOCK}={b}" for b in blocks]
                history = spark.read.schema(filed.schema.add(runner.BATCH, "long")).option("basePath", counts).parquet(*folders)
                history = history.groupBy(BLOCK, batch, *keys).agg(F.max_by("_n", runner.BATCH).alias("_n"))
                own = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in (BLOCK, *keys)])
                mine = history.join(touched, own, "left_semi")
                write_totals(metrics.running_sum(mine, [BLOCK, *keys], batch, "_n", "in_block"), batch_id)
        finally:
            filed.unpersist()

    return runner.run(per_batch, sink, checkpoint, "update", processing_time)


def read_batch_running_totals(spark: SparkSession, out: str, keys: Sequence[str],
                              batch: str = "batch_id") -> DataFrame:
    """The final running total of every (batch, key): its newest count in the block and the key's blocks before."""
    newest = runner.read_newest_per_key(spark, out, [batch, *keys])
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = newest.groupBy(BLOCK, *keys).agg(F.max("in_block").alias("_in_block"))  # one row per key and day
    before = blocks.select(
        *[F.col(k).alias(f"_of_{k}") for k in (BLOCK, *keys)], F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_before"))
    same = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in (BLOCK, *keys)])
    return newest.join(before, same).select(batch, *keys, (F.col("in_block") + F.col("_before")).cast("bigint").alias("total"))


def sliding_counts_job(rows: DataFrame, keys: Sequence[str], time: str, length: str, slide: str, start: str,
                       out: str, checkpoint: str, lateness: str | None = None,
                       processing_time: str | None = None):
    """Counts per key over sliding windows of ``time``, kept as running window counts.

    Windows are ``length`` long, one starting every ``slide`` offset by
    ``start`` (equal length and slide give tumbling windows). Rows count however
    late they come; with ``lateness`` windows leave the job's state after that
    time, and later rows are dropped.
    """
    kept = rows if lateness is None else rows.withWatermark(time, lateness)
    windowed = kept.groupBy(F.window(time, length, slide, start).alias("_w"), *keys)
    counts = windowed.agg(F.count(F.lit(1)).alias("n")).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, "n"
    )
    return runner.run(counts, runner.part_sink(out), checkpoint, "update", processing_time)


def read_sliding_counts(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """Each window's latest count per key."""
    return runner.read_newest_per_key(spark, out, ["window_start", "window_end", *keys])
