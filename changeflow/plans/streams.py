"""Streaming jobs run over saved topic records, returning their final results.

Each function replays a saved table as a stream (every file available is
processed, then the job stops), with a fresh output and checkpoint folder
under the shared checkpoint folder, and returns the job's result table. The
same job functions run on a live topic with a processing-time trigger.

``max_files`` bounds the files of one micro-batch, so that a run over a large
table which fails goes on from its last finished batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import SOURCE_OFFSET_SECONDS
from changeflow.operators.clicks import click_rows, daily_clicks, with_batch
from changeflow.plans.binlog import AUDIT_EXCLUDE
from changeflow.plans.changes import AD_COLUMNS
from changeflow.plans.oracle_sql import CLICK_ROWS_CTE
# The per-batch totals stream gives the same table as its batch form and shares its reference SQL.
from changeflow.plans.traffic import PROVINCE_TOTALS_PER_BATCH_SQL
from changeflow.session import read_table, table_path, work_dir
from changeflow.sinks import stores
from changeflow.sources import replay
from changeflow.sources.topics import topic_stream
from changeflow.streaming import jobs, live, runner, visits

# Days a day's visitor pairs are kept by the retention job before being freed.
UV_RETENTION = "2 days"


def record_stream(spark: SparkSession, base: str, name: str = "topic_records", max_files: int | None = None) -> DataFrame:
    """A saved topic table replayed as a stream of records, at most ``max_files`` files per micro-batch."""
    return topic_stream(spark, runner.stream_path(table_path(base, name)), fmt="parquet", max_files_per_trigger=max_files)


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A saved table replayed as a stream with its own schema, at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(read_table(spark, base, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(runner.stream_path(table_path(base, name)))


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    work = work_dir(spark, job)
    return f"{work}/out", f"{work}/checkpoint"


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def records_in_two_runs(spark: SparkSession, base: str, work: str) -> Iterator[DataFrame]:
    """The saved topic as a stream for each of two runs of a job, which reads one half by arrival, stops and resumes."""
    records = read_table(spark, base, "topic_records")
    middle = records.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    first = F.col("timestamp") <= F.lit(middle)
    for half in (first, ~first):
        records.filter(half).write.mode("append").parquet(f"{work}/records")
        yield topic_stream(spark, f"{work}/records", fmt="parquet")


def daily_uv_from_change_stream(spark: SparkSession, base: str, store: str | None = None, max_files: int | None = None) -> DataFrame:
    """The main job: exact daily unique visitors from the change stream, nothing expiring.

    Each new (day, user) pair is also added to the visitor set ``uv:<dt>`` of
    a set store kept as a table under ``store`` (one part per micro-batch).
    """
    out, checkpoint = _folders(spark, "daily_uv_from_change_stream")
    sets = store or f"{out}_visitor_sets"
    _wait(jobs.daily_uv_job(record_stream(spark, base, max_files=max_files), out, checkpoint, store=jobs.set_store_writer(sets)))
    return jobs.read_daily_uv(spark, out)


DAILY_UV_FROM_CHANGE_STREAM_SQL = CLICK_ROWS_CTE + """
SELECT dt, count(DISTINCT user_id) AS uv FROM daily_clicks WHERE user_id IS NOT NULL GROUP BY dt"""


def uv_retention_stream(spark: SparkSession, base: str, retention: str = UV_RETENTION, max_files: int | None = None) -> DataFrame:
    """Exact daily unique visitors whose state is freed after a retention delay."""
    out, checkpoint = _folders(spark, "uv_retention_stream")
    _wait(jobs.daily_uv_job(record_stream(spark, base, max_files=max_files), out, checkpoint, retention=retention))
    return jobs.read_daily_uv(spark, out)


def daily_pv_running_totals(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Page-view totals per day, the complete table re-emitted after each batch."""
    out, checkpoint = _folders(spark, "daily_pv_running_totals")
    clicks = daily_clicks(record_stream(spark, base, max_files=max_files), columns=("c_time",))
    _wait(jobs.running_totals(clicks, ["dt"], out, checkpoint, complete=True))
    return runner.read_newest_part(spark, out).select("dt", F.col("_total").alias("pv"))


DAILY_PV_RUNNING_TOTALS_SQL = CLICK_ROWS_CTE + """
SELECT dt, count(*) AS pv FROM daily_clicks GROUP BY dt"""


def province_daily_pv(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Running page views per day and province."""
    out, checkpoint = _folders(spark, "province_daily_pv")
    clicks = daily_clicks(record_stream(spark, base, max_files=max_files), columns=("province", "c_time"))
    _wait(jobs.running_totals(clicks, ["dt", "province"], out, checkpoint))
    newest = runner.read_newest_per_key(spark, out, ["dt", "province"])
    return newest.select("dt", "province", F.col("_total").alias("pv"))


PROVINCE_DAILY_PV_SQL = CLICK_ROWS_CTE + """
SELECT dt, province, count(*) AS pv FROM daily_clicks GROUP BY dt, province"""


def user_click_totals(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """All-time clicks per user, kept as running totals."""
    out, checkpoint = _folders(spark, "user_click_totals")
    clicks = click_rows(record_stream(spark, base, max_files=max_files), keep=(), columns=("user_id",))
    _wait(jobs.running_totals(clicks.filter(F.col("user_id").isNotNull()), ["user_id"], out, checkpoint))
    newest = runner.read_newest_per_key(spark, out, ["user_id"])
    return newest.select("user_id", F.col("_total").alias("clicks"))


USER_CLICK_TOTALS_SQL = CLICK_ROWS_CTE + """
SELECT user_id, count(*) AS clicks FROM click_rows WHERE user_id IS NOT NULL GROUP BY user_id"""


def uv_sketch_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Approximate daily unique visitors with one bounded sketch per day as state."""
    out, checkpoint = _folders(spark, "uv_sketch_stream")
    _wait(jobs.daily_sketch_job(record_stream(spark, base, max_files=max_files), out, checkpoint))
    return jobs.read_daily_sketches(spark, out)


def hourly_pv_state_snapshot(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Running page views per date-hour, read back from the job's state as a table."""
    out, checkpoint = _folders(spark, "hourly_pv_state_snapshot")
    visits = table_stream(spark, base, "visit_log", max_files).filter(F.col("datehour").isNotNull())
    _wait(jobs.running_totals(visits, ["datehour"], out, checkpoint))
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.datehour").alias("datehour"), F.col("value.count").alias("pv"))


HOURLY_PV_STATE_SNAPSHOT_SQL = """
SELECT datehour, count(*) AS pv FROM visit_log WHERE datehour IS NOT NULL GROUP BY datehour"""


def socket_word_count(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Word counts per one-second batch of received lines, not cumulative."""
    out, checkpoint = _folders(spark, "socket_word_count")
    lines = table_stream(spark, base, "text_lines", max_files)
    _wait(jobs.word_count_job(lines, out, checkpoint, arrival="received_at"))
    return runner.read_newest_per_key(spark, out, ["batch_id", "word"]).select("batch_id", "word", "n")


SOCKET_WORD_COUNT_SQL = r"""
WITH lines AS (
  SELECT CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS batch_id,
         CASE WHEN regexp_full_match(value, ' +') THEN []
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS words
  FROM text_lines
)
SELECT batch_id, word, count(*) AS n FROM (SELECT batch_id, unnest(words) AS word FROM lines) GROUP BY 1, 2"""


def ad_replica_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """A replica of the ad table kept current from the change stream, batch by batch."""
    out, checkpoint = _folders(spark, "ad_replica_stream")
    snapshot = read_table(spark, base, "ad_registry").select(*AD_COLUMNS)
    _wait(jobs.ad_replica_job(record_stream(spark, base, max_files=max_files), snapshot, out, checkpoint, AD_COLUMNS))
    return jobs.read_replica(spark, out, snapshot)


def ad_replica_main_and_backfill(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """The newer ads kept current from a main and a backfill topic, whatever order their changes arrive in.

    Changes apply in source order (source time, change id, position), and
    deleted ads stay as tombstones, so a change sent again late undoes nothing.
    """
    out, checkpoint = _folders(spark, "ad_replica_main_and_backfill")
    none = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in AD_COLUMNS.items()))
    records = record_stream(spark, base, "ad_feed_records", max_files=max_files)
    _wait(jobs.ad_replica_job(records, none, out, checkpoint, AD_COLUMNS, order=("es", "id", "row_pos")))
    rows = runner.read_newest_part(spark, out).filter("NOT _deleted")
    return rows.select(*AD_COLUMNS, F.timestamp_millis("_order.es").alias("changed_at"))


def change_audit_replay_stream(spark: SparkSession, base: str) -> DataFrame:
    """The change audit run in bounded batches, stopped after half of them and started again."""
    out, _ = _folders(spark, "change_audit_replay_stream")
    entries = read_table(spark, base, "binlog_entries")
    half = entries.count() // replay.BATCH_SIZE // 2 + 1
    jobs.change_audit(entries, out, AUDIT_EXCLUDE, most_batches=half)
    jobs.change_audit(entries, out, AUDIT_EXCLUDE)
    return runner.read_parts(spark, out).drop(runner.BATCH)


def live_visitor_console(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Size of each daily visitor set still alive, every five seconds, while the clicks stream in.

    A set expires 20 seconds after its day's last click. The job stops when all
    records are read and is then resumed with one tick of the clock, a day after
    the last record, which lets the last sets expire.
    """
    work = work_dir(spark, "live_visitor_console")
    last = read_table(spark, base, "topic_records").agg((F.max("timestamp") + F.expr("INTERVAL 1 DAY")).alias("timestamp"))
    for tick in (last.limit(0), last):
        tick.write.mode("append").parquet(f"{work}/clock")
        clock = spark.readStream.schema("timestamp timestamp").parquet(f"{work}/clock")
        records = record_stream(spark, base, max_files=max_files)
        _wait(live.live_visitors_job(records, clock, f"{work}/out", f"{work}/checkpoint"))
    return live.read_live_visitors(spark, f"{work}/out")


def kv_store_after_uv_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole key-value store after the main job has added its visitors, stopped once and resumed.

    Records are handed over in two halves by arrival; the second run resumes
    from the checkpoint of the first. All other keys and lifetimes stay.
    """
    work = work_dir(spark, "kv_store_after_uv_job")
    for stream in records_in_two_runs(spark, base, work):
        _wait(jobs.daily_uv_job(stream, f"{work}/out", f"{work}/checkpoint", store=jobs.set_store_writer(f"{work}/sets")))
    items = stores.as_items(read_table(spark, base, "kv_entries"))
    members = runner.read_parts(spark, f"{work}/sets", "kv_key string, member string")
    return stores.with_members(items, members).drop("applied_batch")


def changes_to_table_folders(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Split the change stream into one typed folder per source table; rows written per table and op."""
    work = work_dir(spark, "changes_to_table_folders")
    out, quarantine, checkpoint = f"{work}/tables", f"{work}/quarantine", f"{work}/checkpoint"
    _wait(jobs.table_folders_job(record_stream(spark, base, max_files=max_files), out, quarantine, checkpoint))
    counts = None
    for folder in jobs.list_table_folders(spark, out):
        names = [None if name == jobs.NO_NAME else name for name in folder.split(".", 1)]
        database, table = (F.lit(name).cast("string") for name in names)
        part = jobs.read_table_folder(spark, f"{out}/{folder}").groupBy("op").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(database.alias("database"), table.alias("table"), "op", "rows")
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        return spark.createDataFrame([], "database string, `table` string, op string, rows bigint")
    return counts


CHANGES_TO_TABLE_FOLDERS_SQL = CLICK_ROWS_CTE + """
SELECT database, "table", op, count(*) AS rows FROM change_rows GROUP BY 1, 2, 3"""



def province_totals_per_batch(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Per 10-second batch of arrival, the running page views of each (day, province) it touched.

    The topic is read as a stream; each micro-batch emits only the keys it
    touched, with totals recomputed from their per-batch counts, so the final
    table is the same however the records were split into micro-batches.
    """
    work = work_dir(spark, "province_totals_per_batch")
    counts, out, checkpoint = f"{work}/counts", f"{work}/totals", f"{work}/checkpoint"
    clicks = with_batch(daily_clicks(record_stream(spark, base, max_files=max_files), keep=("timestamp",), columns=("province", "c_time")))
    _wait(jobs.batch_totals_job(clicks, ["dt", "province"], counts, out, checkpoint))
    return jobs.read_batch_running_totals(spark, out, ["dt", "province"]).select("batch_id", "dt", "province", "total")


def visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's clicks grouped into visits that end after 30 idle minutes, by click time however late they arrive."""
    work = work_dir(spark, "visitor_sessions")
    for stream in records_in_two_runs(spark, base, work):
        _wait(visits.sessions_job(stream, f"{work}/out", f"{work}/checkpoint"))
    return visits.read_sessions(spark, f"{work}/out")


VISITOR_SESSIONS_SQL = CLICK_ROWS_CTE + """
, c AS (
  SELECT user_id, ad_id, CASE WHEN regexp_full_match(c_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(c_time, '%Y-%m-%d %H:%M:%S') END - INTERVAL 8 HOUR AS clicked
  FROM click_rows WHERE user_id IS NOT NULL
), g AS (
  SELECT *, coalesce(clicked - lag(clicked) OVER (PARTITION BY user_id ORDER BY clicked) > INTERVAL 30 MINUTE, true) AS begins
  FROM c WHERE clicked IS NOT NULL
), n AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY clicked RANGE UNBOUNDED PRECEDING) AS nth FROM g)
SELECT user_id, min(clicked) AS started, max(clicked) AS ended, count(*) AS clicks, count(DISTINCT ad_id) AS ads FROM n GROUP BY user_id, nth"""


def repeat_clicker_blocking(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per day and ad that count, and those of users blocked after clicking one ad 100 times in a day."""
    work = work_dir(spark, "repeat_clicker_blocking")
    for stream in records_in_two_runs(spark, base, work):
        _wait(visits.repeat_clicks_job(stream, f"{work}/out", f"{work}/checkpoint"))
    return visits.read_click_counts(spark, f"{work}/out")


REPEAT_CLICKER_BLOCKING_SQL = CLICK_ROWS_CTE + """
, p AS (
  SELECT dt, ad_id, user_id, row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset", row_pos) AS place
  FROM daily_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
), n AS (SELECT *, row_number() OVER (PARTITION BY user_id, dt, ad_id ORDER BY place) AS nth FROM p),
b AS (SELECT user_id, min(place) AS since FROM n WHERE nth = 100 GROUP BY 1)
SELECT dt, ad_id, count(*) FILTER (WHERE since IS NULL OR place <= since) AS counted_clicks,
       count(*) FILTER (WHERE place > since) AS blocked_clicks
FROM p LEFT JOIN b USING (user_id) GROUP BY 1, 2"""


def click_table_merged_live(spark: SparkSession, base: str, merge_every: int = 5) -> DataFrame:
    """Rows per day that a reader of the streamed click table sees at each midnight, while its small parts are merged.

    The saved topic is handed to the running job a local day at a time. Halfway
    the job is stopped; it resumes with the next day's records.
    """
    work = work_dir(spark, "click_table_merged_live")
    records = read_table(spark, base, "topic_records")
    day = F.floor((F.unix_seconds("timestamp") + SOURCE_OFFSET_SECONDS) / 86_400).alias("day")
    first, last = records.agg(F.min(day), F.max(day)).first()
    if first is None:
        return spark.createDataFrame([], "looked_at timestamp, dt string, rows long")

    def midnight(number: Column) -> Column:
        return F.timestamp_seconds(number * 86_400 - SOURCE_OFFSET_SECONDS)

    query = None
    for number in range(first, last + 1):
        today = records.filter((F.col("timestamp") >= midnight(F.lit(number))) & (F.col("timestamp") < midnight(F.lit(number + 1))))
        today.write.mode("append").parquet(f"{work}/records")
        if query is None:
            stream = topic_stream(spark, f"{work}/records", fmt="parquet")
            query = jobs.click_table_job(stream, f"{work}/table", f"{work}/checkpoint", merge_every, processing_time="0 seconds")
        query.processAllAvailable()
        seen = runner.read_parts(spark, f"{work}/table", "dt string").groupBy("dt").agg(F.count("*").alias("rows"))
        runner.write_part(seen, f"{work}/looks", number)
        if number in ((first + last) // 2, last):
            query.stop()
            query = None
    looks = runner.read_parts(spark, f"{work}/looks", "dt string, rows long").withColumnRenamed(runner.BATCH, "day")
    busy = runner.read_parts(spark, f"{work}/table", "timestamp timestamp").select(day).distinct()
    return looks.join(busy, "day").select(midnight(F.col("day") + 1).alias("looked_at"), "dt", "rows")


CLICK_TABLE_MERGED_LIVE_SQL = CLICK_ROWS_CTE + """
, c AS (SELECT dt, floor((epoch("timestamp") + 28800) / 86400) AS arrived, count(*) AS n FROM daily_clicks GROUP BY 1, 2),
looks AS (SELECT DISTINCT arrived FROM c)
SELECT to_timestamp((looks.arrived + 1) * 86400 - 28800) AS looked_at, dt, CAST(sum(n) AS BIGINT) AS rows
FROM looks JOIN c ON c.arrived <= looks.arrived GROUP BY 1, 2"""
