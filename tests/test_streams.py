"""Streaming jobs over records replayed in several files, stopped and resumed midway,
give the same final result as one batch run."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.envelopes import CHANGE_FIELDS, parse_envelopes
from changeflow.plans import changes, streams
from changeflow.session import read_table
from changeflow.sources.topics import topic_stream
from changeflow.streaming import jobs, runner
from oracle import data_dir

PARTS = 4


def _stage(spark, base, folder, parts):
    """Write the records in ``parts`` files by arrival time; return a writer of part i."""
    records = read_table(spark, base, "topic_records")
    ranked = records.withColumn("_q", F.ntile(PARTS).over(Window.orderBy("timestamp", "partition", "offset")))
    ranked = ranked.cache()

    def write(i):
        ranked.filter(F.col("_q") == i + 1).drop("_q").coalesce(1).write.mode("append").parquet(folder)

    for i in parts:
        write(i)
    return write


def _run_in_two_halves(spark, base, scratch, start_job):
    """Run the job over the first half of the files, stop, add the rest and resume."""
    folder = os.path.join(scratch, "records")
    write = _stage(spark, base, folder, range(2))
    for half in range(2):
        if half == 1:
            write(2)
            write(3)
        stream = topic_stream(spark, folder, fmt="parquet", max_files_per_trigger=1)
        query = start_job(stream)
        query.awaitTermination()
        assert query.exception() is None


def test_daily_uv_resumes_without_loss_or_double_count(spark, scratch):
    base = data_dir("odd")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run_in_two_halves(spark, base, scratch, lambda s: jobs.daily_uv_job(s, out, ck))
    assert len(runner.list_batches(spark, out)) >= 3
    got = sorted(tuple(r) for r in jobs.read_daily_uv(spark, out).collect())
    want = sorted(tuple(r) for r in streams.daily_uv_from_change_stream(spark, base).collect())
    assert got == want


def test_running_totals_resume(spark, scratch):
    base = data_dir("odd")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    from changeflow.operators.clicks import daily_clicks

    def start(stream):
        clicks = daily_clicks(stream, columns=("province", "c_time"))
        return jobs.running_totals(clicks, ["dt", "province"], out, ck)

    _run_in_two_halves(spark, base, scratch, start)
    newest = runner.read_newest_per_key(spark, out, ["dt", "province"])
    got = sorted(((r.dt, r.province, r._total) for r in newest.collect()), key=str)
    want = sorted((tuple(r) for r in streams.province_daily_pv(spark, base).collect()), key=str)
    assert got == want


def test_ad_replica_in_batches_equals_batch_apply(spark, scratch):
    base = data_dir("odd")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    snapshot = read_table(spark, base, "ad_registry").select(*changes.AD_COLUMNS)
    _run_in_two_halves(spark, base, scratch,
                       lambda s: jobs.ad_replica_job(s, snapshot, out, ck, changes.AD_COLUMNS))
    got = sorted((tuple(r) for r in jobs.read_replica(spark, out, snapshot).collect()), key=str)
    want = sorted((tuple(r) for r in changes.apply_ad_changes(spark, base).collect()), key=str)
    assert got == want


def test_state_snapshot_reads_current_totals(spark):
    base = data_dir("odd")
    got = {r.datehour: r.pv for r in streams.hourly_pv_state_snapshot(spark, base).collect()}
    visits = read_table(spark, base, "visit_log").filter(F.col("datehour").isNotNull())
    want = {r.datehour: r["count"] for r in visits.groupBy("datehour").count().collect()}
    assert got == want


def test_table_folders_split_and_type(spark, scratch):
    base = data_dir("odd")
    out, q, ck = (os.path.join(scratch, n) for n in ("tables", "quarantine", "ck"))
    _run_in_two_halves(spark, base, scratch, lambda s: jobs.table_folders_job(s, out, q, ck))
    folders = jobs.list_table_folders(spark, out)
    assert "adtrack.user_click_log" in folders and "adtrack.ad_registry" in folders
    ads = jobs.read_table_folder(spark, os.path.join(out, "adtrack.ad_registry"))
    assert dict(ads.dtypes)["id"] == "bigint" and dict(ads.dtypes)["status"] == "string"
    clicks = jobs.read_table_folder(spark, os.path.join(out, "adtrack.user_click_log"))
    assert "referrer" in clicks.columns
    rejects = runner.read_parts(spark, q)
    assert rejects.filter(F.col("reject_reason").isNull()).count() == 0 and rejects.count() > 0
    total = sum(jobs.read_table_folder(spark, os.path.join(out, f)).count() for f in folders)
    assert total == sum(r.rows for r in streams.changes_to_table_folders(spark, base).collect())


def test_table_folders_survive_a_type_change(spark, scratch):
    def record(offset, kind, value, database='"shop"'):
        return ("t", 0, offset, f'{{"data": [{{"id": "{value}"}}], "database": {database}, "table": "item", "type": "INSERT", '
                                f'"isDdl": false, "es": 1, "mysqlType": {{"id": "{kind}"}}}}')

    source, out, q, ck = (os.path.join(scratch, n) for n in ("records", "tables", "quarantine", "ck"))
    batches = [
        [record(0, "int", "7")], [record(1, "bigint(20) unsigned", "18446744073709551615")], [record(2, "varchar(9)", "x7")],
        [record(3, "int", "8", database="null")],
    ]
    schema = "topic string, partition int, offset bigint, value string"
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        jobs.table_folders_job(spark.readStream.schema(schema).parquet(source), out, q, ck).awaitTermination()
    assert jobs.list_table_folders(spark, out) == ["(none).item", "shop.item"]
    items = jobs.read_table_folder(spark, os.path.join(out, "shop.item"))
    assert sorted(r.id for r in items.collect()) == ["18446744073709551615", "7", "x7"]


def test_table_folders_read_decoded_changes_in_bounded_pieces(spark, scratch, monkeypatch):
    """Cached rows would be read in the pieces they were decoded in, which grow with the input."""
    record = ("t", 0, 0, '{"data": [{"id": "7"}], "database": "shop", "table": "item", "type": "INSERT", "isDdl": false, "es": 1}')
    batch = parse_envelopes(spark.createDataFrame([record], "topic string, partition int, offset bigint, value string"),
                            CHANGE_FIELDS + ("mysqlType",), keep_value=True)
    monkeypatch.setattr(type(batch), "persist", lambda *_: pytest.fail("the batch was cached"))
    folders = []
    monkeypatch.setattr(runner, "work_dir", lambda *_: folders.append(f"{scratch}/decoded") or folders[-1])
    jobs.table_folders_sink(f"{scratch}/tables", f"{scratch}/quarantine")(batch, 0)
    assert jobs.read_table_folder(spark, f"{scratch}/tables/shop.item").count() == 1
    assert len(folders) == 1 and not os.path.exists(folders[0])


def test_change_audit_goes_on_where_it_stopped(spark, scratch):
    from changeflow.plans import binlog

    entries = read_table(spark, data_dir("odd"), "binlog_entries")
    ordered = entries.orderBy("log_file", "log_offset")
    early, out = ordered.limit(entries.count() - 150), os.path.join(scratch, "audit")
    done = jobs.change_audit(early, out, binlog.AUDIT_EXCLUDE, batch_size=40, step_batches=3, most_batches=7)
    assert done == 280
    assert jobs.change_audit(early, out, binlog.AUDIT_EXCLUDE, batch_size=40, step_batches=3) == early.count()
    # Entries added after the first start are audited too, and a further start repeats nothing.
    for _ in range(2):
        assert jobs.change_audit(entries, out, binlog.AUDIT_EXCLUDE, batch_size=40, step_batches=3) == entries.count()
    assert runner.list_batches(spark, out)[:3] == [120, 240, 280]
    got = runner.read_parts(spark, out)
    order = got.groupBy("batch_no").agg(F.min("micro_batch").alias("first"), F.min("log_offset")).orderBy("batch_no").collect()
    assert len(order) >= 30 and [r.first for r in order] == sorted(r.first for r in order)
    got = got.drop(runner.BATCH, "batch_no")
    want = binlog.change_audit_columns(spark, data_dir("odd"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_audit_of_new_entries_reads_only_those(spark, scratch, monkeypatch):
    from changeflow.sources import replay

    numbered, number = [], replay.with_ordinal

    def counting(entries, *args, **named):
        numbered.append(entries.count())
        return number(entries, *args, **named)

    monkeypatch.setattr(replay, "with_ordinal", counting)
    log = spark.range(2000).selectExpr(
        "concat('log.', 1 + id DIV 1000) AS log_file", "id DIV 2 AS log_offset", "'ROWDATA' AS entry_type", "'crm' AS schema_name",
        "'account' AS table_name", "'INSERT' AS event_type", "false AS is_ddl",
        "array(struct(CAST(NULL AS map<string,string>) AS before, map('id', string(id DIV 2)) AS after)) AS rows")
    out = os.path.join(scratch, "audit")
    early = log.filter("log_offset < 995")  # every entry is there twice; a batch of 33 ends between two of them
    assert jobs.change_audit(early, out, (), batch_size=33, step_batches=5, most_batches=3) == 99
    assert jobs.change_audit(early, out, (), batch_size=33, step_batches=5) == 1990
    assert jobs.change_audit(log, out, (), batch_size=33, step_batches=5) == 2000
    assert jobs.change_audit(log, out, (), batch_size=33, step_batches=5) == 2000
    assert numbered == [1990, 1990 - 98, 12]  # what shares the last place is looked at again
    got = runner.read_parts(spark, out)
    places = [(r.batch_no, int(r.value)) for r in got.select("batch_no", "value").collect()]
    assert sorted(places) == [(i // 33, i // 2) for i in range(2000)]


def test_each_micro_batch_updates_its_state_once(spark, scratch):
    folder, out = os.path.join(scratch, "clicks"), os.path.join(scratch, "out")
    spark.range(100).selectExpr("'2025-03-10' AS dt", "string(id) AS user_id").write.parquet(folder)
    clicks = spark.readStream.schema("dt string, user_id string").parquet(folder)
    query = runner.run(jobs.daily_visitors(clicks), jobs.visitor_sink(out, jobs.set_store_writer(out + "-sets")), out + "-ck", "update")
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) == 100


def test_late_rows_count_by_default(spark, scratch):
    """Three made-up files, the oldest rows in the last one."""
    folder = os.path.join(scratch, "lines")
    for hour in (12, 13, 1):
        rows = spark.createDataFrame([(f"2025-03-03 {hour:02d}:00:00", "a b")], "t string, value string")
        rows.selectExpr("CAST(t AS TIMESTAMP) AS received_at", "value").coalesce(1).write.mode("append").parquet(folder)
    lines = spark.readStream.schema("received_at timestamp, value string").option("maxFilesPerTrigger", 1).parquet(folder)
    words, windows = os.path.join(scratch, "words"), os.path.join(scratch, "windows")
    jobs.word_count_job(lines, words, words + "-ck", arrival="received_at").awaitTermination()
    jobs.sliding_counts_job(lines, ["value"], "received_at", "30 seconds", "30 seconds", "0 seconds", windows, windows + "-ck").awaitTermination()
    assert runner.read_newest_per_key(spark, words, ["batch_id", "word"]).agg(F.sum("n")).first()[0] == 6
    assert runner.read_newest_per_key(spark, windows, ["window_start"]).agg(F.sum("n")).first()[0] == 3


def test_retention_drops_late_days_and_returning_users_are_sent_again(spark, scratch):
    """Made-up clicks: a later day arrives first, an old day after it, then a user returns."""
    folder = os.path.join(scratch, "clicks")
    for dt, user in (("2025-03-10", "a"), ("2025-03-11", "b"), ("2025-03-01", "late"), ("2025-03-11", "b")):
        spark.createDataFrame([(dt, user)], "dt string, user_id string").coalesce(1).write.mode("append").parquet(folder)
    clicks = spark.readStream.schema("dt string, user_id string").option("maxFilesPerTrigger", 1).parquet(folder)
    counts = {}
    for retention in (None, "2 days"):
        out = os.path.join(scratch, f"out-{retention}")
        sets = jobs.set_store_writer(out + "-sets")
        runner.run(jobs.daily_visitors(clicks, retention), jobs.visitor_sink(out, sets), out + "-ck", "update").awaitTermination()
        counts[retention] = {r.dt: r.uv for r in jobs.read_daily_uv(spark, out).collect()}
        assert runner.read_parts(spark, out + "-sets").filter("member = 'b'").count() == 2
    assert counts[None] == {"2025-03-10": 1, "2025-03-11": 1, "2025-03-01": 1}
    assert counts["2 days"] == {"2025-03-10": 1, "2025-03-11": 1}


def test_per_batch_metrics_forget_earlier_batches(spark, scratch):
    base = data_dir("odd")
    from changeflow.operators.clicks import daily_clicks

    out_d, out_c, out_t = (os.path.join(scratch, n) for n in ("distinct", "counts", "totals"))
    ck_d, ck_c, ck_t = (os.path.join(scratch, n) for n in ("ck_d", "ck_c", "ck_t"))

    def start_all(stream):
        clicks = daily_clicks(stream, columns=("province", "ad_id", "c_time"))
        q1 = jobs.batch_distinct_job(clicks, ["dt", "province"], out_d, ck_d)
        q1.awaitTermination()
        q2 = jobs.count_per_batch_job(clicks, ["ad_id"], out_c, ck_c)
        q2.awaitTermination()
        return jobs.running_totals(clicks, ["dt", "province"], out_t, ck_t)

    _run_in_two_halves(spark, base, scratch, start_all)
    distinct = runner.read_parts(spark, out_d)
    assert distinct.groupBy("batch_id", "dt", "province").count().filter("count > 1").count() == 0
    batches = distinct.select("batch_id").distinct().count()
    assert batches >= 3
    counts = runner.read_parts(spark, out_c)
    totals = jobs.read_batch_totals(spark, out_t)
    # Running totals: the newest emission per key equals the key's page views.
    final = {(r.dt, r.province): r.total for r in runner.read_newest_per_key(spark, out_t, ["dt", "province"])
             .withColumnRenamed("_total", "total").collect()}
    want = {(r.dt, r.province): r.pv for r in streams.province_daily_pv(spark, base).collect()}
    assert final == want
    assert totals.select("batch_id").distinct().count() == batches
    assert counts.agg(F.sum("n")).first()[0] == sum(want.values())


def test_consumer_commits_follow_output_and_resume(spark, scratch):
    from changeflow.sources import topics as topic_src

    base = data_dir("odd")
    records = read_table(spark, base, "topic_records")
    out, commits, ck = (os.path.join(scratch, n) for n in ("out", "commits", "ck"))
    _run_in_two_halves(spark, base, scratch, lambda s: jobs.consume_and_commit(s, "g1", out, commits, ck))
    logged = spark.read.parquet(commits)
    ends = {(r.topic, r.partition): r.end_offset for r in topic_src.end_offsets(records).collect()}
    latest = {(r.topic, r.partition): r.committed_offset for r in topic_src.latest_commits(logged, "g1").collect()}
    assert latest == ends
    assert runner.read_parts(spark, out).count() == records.count()
    assert topic_src.resume_from_commits(records, logged, "g1").count() == 0
    start = topic_src.starting_offsets(logged, "g1", ["cdc-main"])
    assert start["cdc-main"] == {p: o for (t, p), o in ends.items() if t == "cdc-main"}


def test_main_job_fills_the_visitor_sets(spark, scratch):
    base = data_dir("odd")
    store = os.path.join(scratch, "sets")
    uv = {r.dt: r.uv for r in streams.daily_uv_from_change_stream(spark, base, store=store).collect()}
    sets = runner.read_parts(spark, store).groupBy("kv_key").agg(F.count_distinct("member").alias("n")).collect()
    assert {r.kv_key: r.n for r in sets} == {"uv:" + d: n for d, n in uv.items()}


def test_batch_totals_correct_late_batches(spark, scratch):
    from changeflow.operators.clicks import daily_clicks, with_batch
    from changeflow.plans import traffic

    base = data_dir("odd")
    folder = os.path.join(scratch, "records")
    counts, out, ck = (os.path.join(scratch, n) for n in ("counts", "totals", "ck"))
    # The newer half arrives first, then the older half: every total of the older batches comes late.
    write = _stage(spark, base, folder, [3, 2])
    for half in range(2):
        if half == 1:
            write(1)
            write(0)
        stream = topic_stream(spark, folder, fmt="parquet", max_files_per_trigger=1)
        clicks = with_batch(daily_clicks(stream, keep=("timestamp",), columns=("province", "c_time")))
        query = jobs.batch_totals_job(clicks, ["dt", "province"], counts, out, ck)
        query.awaitTermination()
        assert query.exception() is None
    got = sorted((tuple(r) for r in jobs.read_batch_running_totals(spark, out, ["dt", "province"])
                  .select("batch_id", "dt", "province", "total").collect()), key=str)
    want = sorted((tuple(r) for r in traffic.province_totals_per_batch(spark, base).collect()), key=str)
    assert got == want


def test_batch_totals_read_only_the_blocks_they_touch(spark, scratch):
    """Made-up clicks of three hours: the last file corrects the second, and the first hour's counts are out of reach."""
    folder, counts, out = (os.path.join(scratch, n) for n in ("clicks", "counts", "totals"))

    def add(*batches):
        spark.createDataFrame([(b, k) for b in batches for k in ("a", None)], "batch_id long, k string").write.mode("append").parquet(folder)
        clicks = spark.readStream.schema("batch_id long, k string").parquet(folder)
        jobs.batch_totals_job(clicks, ["k"], counts, out, out + "-ck", block_batches=360).awaitTermination()

    add(1, 5, 5)
    add(400, 800)
    with open(os.path.join(counts, "block=0", "micro_batch=0", "broken.parquet"), "w") as file:
        file.write("reading this fails")
    add(390)
    found = {(r.batch_id, r.k): r.total for r in jobs.read_batch_running_totals(spark, out, ["k"]).collect()}
    want = {1: 1, 5: 3, 390: 4, 400: 5, 800: 6}
    assert found == {(b, k): n for b, n in want.items() for k in ("a", None)}


def test_sliding_counts_stream_equals_batch(spark, scratch):
    from changeflow.operators.clicks import click_rows
    from changeflow.plans import traffic

    base = data_dir("odd")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def start(stream):
        clicks = click_rows(stream, keep=("timestamp",), columns=("province",))
        return jobs.sliding_counts_job(clicks, ["province"], "timestamp", traffic.WINDOW_LENGTH, traffic.WINDOW_SLIDE,
                                       traffic.WINDOW_START, out, ck)

    _run_in_two_halves(spark, base, scratch, start)
    got = sorted((tuple(r) for r in jobs.read_sliding_counts(spark, out, ["province"])
                  .select("window_start", "window_end", "province", "n").collect()), key=str)
    want = sorted((tuple(r) for r in traffic.sliding_window_counts(spark, base).collect()), key=str)
    assert got == want


def test_each_batch_output_of_running_totals(spark, scratch):
    from changeflow.operators import metrics
    from changeflow.operators.clicks import daily_clicks

    base = data_dir("odd")
    folder = os.path.join(scratch, "records")
    _stage(spark, base, folder, range(PARTS))
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(files) == PARTS

    def clicks_of(paths):
        records = spark.read.schema(topic_stream(spark, folder, fmt="parquet").schema).parquet(*paths)
        return daily_clicks(records, columns=("c_time",))

    complete, update = os.path.join(scratch, "complete"), os.path.join(scratch, "update")
    stream = daily_clicks(topic_stream(spark, folder, fmt="parquet", max_files_per_trigger=1), columns=("c_time",))
    jobs.running_totals(stream, ["dt"], complete, os.path.join(scratch, "ck1"), complete=True).awaitTermination()
    stream = daily_clicks(topic_stream(spark, folder, fmt="parquet", max_files_per_trigger=1), columns=("c_time",))
    jobs.running_totals(stream, ["dt"], update, os.path.join(scratch, "ck2")).awaitTermination()
    batches = runner.list_batches(spark, complete)
    assert batches == runner.list_batches(spark, update) == list(range(PARTS))
    # Files are taken in the order they were written, one per micro-batch.
    ordered = sorted(files, key=lambda f: os.path.getmtime(os.path.join(folder, f)))
    for b in batches:
        upto = [os.path.join(folder, f) for f in ordered[: b + 1]]
        want = {r.dt: r.pv for r in metrics.pv_daily(clicks_of(upto)).collect()}
        got = {r.dt: r._total for r in spark.read.parquet(runner.part_path(complete, b)).collect()}
        assert got == want
        touched = {r.dt for r in clicks_of([upto[-1]]).select("dt").distinct().collect()}
        emitted = {r.dt: r._total for r in spark.read.parquet(runner.part_path(update, b)).collect()}
        assert emitted == {d: want[d] for d in touched}


def test_idle_expiry_stream_equals_batch(spark, scratch):
    from changeflow.plans import traffic

    base = data_dir("odd")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run_in_two_halves(spark, base, scratch, lambda s: jobs.idle_expiry_job(s, out, ck))
    assert len(runner.list_batches(spark, out)) >= 3
    got = sorted(tuple(r) for r in jobs.read_idle_lifetimes(spark, out).collect())
    assert got == sorted(tuple(r) for r in traffic.uv_idle_expiry_lifetimes(spark, base).collect())


def test_visitor_sets_expire_in_the_stream(spark, scratch):
    """Over several files, with a stop between them, the console shows what the report over the whole table does."""
    from changeflow.plans import visitors
    from changeflow.streaming import live

    base, clock = data_dir("odd"), os.path.join(scratch, "clock")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    end = read_table(spark, base, "topic_records").agg((F.max("timestamp") + F.expr("INTERVAL 1 DAY")).alias("timestamp"))
    end.limit(0).write.parquet(clock)

    def start(records):
        return live.live_visitors_job(records, spark.readStream.schema(end.schema).parquet(clock), out, ck, shards=3)

    _run_in_two_halves(spark, base, scratch, start)
    end.write.mode("append").parquet(clock)
    last = start(topic_stream(spark, os.path.join(scratch, "records"), fmt="parquet"))
    last.awaitTermination()
    assert last.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= 1  # every set has expired
    got, want = live.read_live_visitors(spark, out), visitors.live_visitor_report(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_files_per_batch_can_be_limited(spark, scratch):
    base = data_dir("odd")
    _stage(spark, base, os.path.join(scratch, "topic_records.parquet"), range(PARTS))
    got = sorted((tuple(r) for r in streams.province_daily_pv(spark, scratch, max_files=1).collect()), key=str)
    assert got == sorted((tuple(r) for r in streams.province_daily_pv(spark, base).collect()), key=str)


def test_ad_replica_sets_aside_what_it_cannot_read(spark, scratch):
    # Made-up messages; only the second and the last are whole changes.
    change = '{"data":[{"id":"7","status":"%s"}],"database":"adtrack","table":"ad_registry","type":"UPDATE","isDdl":false,"es":%s,"id":%s}'
    values = ["{broken", change % ("new", "20", "2"), change % ("text", '"30"', "3"), change % ("none", "30", "null"),
              " ", '{"isDdl":true,"sql":"ALTER"}', change % ("old", "10", "1")]
    folder, out = os.path.join(scratch, "records"), os.path.join(scratch, "out")
    rows = [(v, "feed", 0, i) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, 'value string, topic string, partition int, offset long')
    records.withColumn("timestamp", F.current_timestamp()).write.parquet(folder)
    none = spark.createDataFrame([], "id bigint, status string")
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    jobs.ad_replica_job(stream, none, out, os.path.join(scratch, "ck"), {"id": "bigint", "status": "string"},
                        order=("es", "id", "row_pos")).awaitTermination()
    assert [tuple(r) for r in jobs.read_replica(spark, out, none).select("id", "status").collect()] == [(7, "new")]
    rejects = {r.offset: (r.value, r.reject_reason) for r in runner.read_parts(spark, f"{out}_rejects").collect()}
    assert rejects == {
        0: (values[0], "not a JSON object"), 2: (values[2], "es missing or not a whole number"),
        3: (values[3], "id missing or not a whole number"),
    }
