"""Jobs that also write their result to a target the caller names."""

from changeflow.plans import changes, ingest
from oracle import data_dir


def test_routed_changes_are_published_whole(spark, scratch):
    records = changes.publish_routed_changes(spark, data_dir("odd"), path=f"{scratch}/topics")
    saved = spark.read.parquet(f"{scratch}/topics").select("topic", "key", "value")
    assert saved.count() == records.count() > 0
    assert saved.exceptAll(records).isEmpty()


def test_ingest_again_replaces_only_its_days(spark, scratch):
    table, rejects = f"{scratch}/clicks", f"{scratch}/rejects"
    columns = "user_id string, ip string, ad_id string, province string, city string, referrer string, c_time string"

    def ingest_days(*days):
        rows = [("u", None, day, None, None, None, f"{day} 10:00:00") for day in days]
        ingest.ingest_clicks(spark.createDataFrame(rows, columns), table, rejects)

    ingest_days("2025-03-01", "2025-03-02")
    ingest_days("2025-03-02", "2025-03-02")
    found = spark.read.parquet(table).groupBy("dt").count().collect()
    assert {(str(r.dt), r["count"]) for r in found} == {("2025-03-01", 1), ("2025-03-02", 2)}


def test_ingest_again_repeats_no_rejects(spark, scratch):
    """Made-up clicks with unreadable times, ingested twice and then with one more."""
    columns = "topic string, partition int, offset bigint, row_pos int, user_id string, ip string, ad_id string, " \
              "province string, city string, referrer string, c_time string"
    for n in (2, 2, 3):
        rows = [("t", 0, i, None, "u", None, None, None, None, None, "soon") for i in range(n)]
        ingest.ingest_clicks(spark.createDataFrame(rows, columns), f"{scratch}/clicks", f"{scratch}/rejects")
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/rejects").collect()) == [0, 1, 2]
