"""Change-stream jobs: decode, audit, filter, route and apply captured row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import local_day_of_epoch_ms
from changeflow.operators import apply as applying
from changeflow.operators import routing
from changeflow.operators.clicks import CLICK_COLUMNS, click_rows, event_time, project_fields
from changeflow.operators.envelopes import (
    CHANGE_FIELDS,
    ddl_envelopes,
    drop_empty,
    explode_rows,
    key_profile,
    parse_envelopes,
    row_envelopes,
)
from changeflow.plans.oracle_sql import CHANGE_ROWS_CTE, CLICK_ROWS_CTE
from changeflow.session import read_table
from changeflow.sinks.files import list_versions, read_latest_version, write_quarantine, write_version
from changeflow.sinks.topics import publish

POSITION = ("topic", "partition", "offset")
ROW_POSITION = ("topic", "partition", "offset", "row_pos")

# Table filter of the change audit: every adtrack table except the archive,
# never the replication bookkeeping tables.
ALLOW_TABLES = (r"adtrack.*\..*",)
DENY_TABLES = (r"mysql\.slave_.*", r".*_archive\..*")

# Field rules per table: ads lose their landing page, clicks keep user, ad and time.
FIELD_RULES = {
    "adtrack.ad_registry": ("drop", ("landing_url",)),
    "adtrack.user_click_log": ("keep", ("user_id", "ad_id", "c_time")),
}

# Topic routing, first match wins.
TOPIC_RULES = (
    (r"adtrack\.ad_registry", "cdc-ads"),
    (r"adtrack.*\.user_click_log", "cdc-clicks"),
    (r"mysql\..*", "cdc-system"),
)
DEFAULT_TOPIC = "cdc-default"

# Topics of the published change records, first match wins.
PUBLISH_RULES = (
    (r"adtrack\.ad_registry", "cdc-ads"),
    (r".*\.user_click_log", "cdc-clicks"),
)
PUBLISH_DEFAULT = "cdc-other"

# Output partitions of the routed changes and the key of each keyed table.
ROUTE_PARTITIONS = 6
ROUTE_KEYS = {"adtrack.ad_registry": ("id",)}

# Columns of the ad table and their types.
AD_COLUMNS = {
    "id": "bigint", "ad_code": "string", "campaign": "string", "owner": "string",
    "status": "string", "bid_cents": "int", "landing_url": "string",
}
CHANGE_ORDER = ("partition", "offset", "row_pos")


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_records")


def _changes(spark: SparkSession, base: str, fields=CHANGE_FIELDS, keep=None, row_fields=None) -> DataFrame:
    """Change rows of the topic; with ``row_fields`` only those fields of each row are decoded."""
    envelopes = parse_envelopes(drop_empty(_records(spark, base).drop("key")), fields, valid_only=True,
                                row_fields=row_fields)
    return explode_rows(envelopes, keep=keep)


def drop_empty_records(spark: SparkSession, base: str) -> DataFrame:
    """Topic records whose value has a character other than white space."""
    return drop_empty(_records(spark, base)).select("topic", "partition", "offset", "value")


DROP_EMPTY_RECORDS_SQL = r"""
SELECT topic, "partition", "offset", value FROM topic_records
WHERE value IS NOT NULL AND regexp_matches(value, '[^ \t\r\n]')"""


def parse_envelopes_report(spark: SparkSession, base: str, quarantine: str | None = None,
                           strict: bool = False) -> DataFrame:
    """Every non-blank record decoded into envelope fields, rejects marked with a reason.

    With ``quarantine`` the rejected records are also appended there with
    their value and reason; with ``strict`` the first rejected record fails
    the job.
    """
    records = drop_empty(_records(spark, base)).select(*POSITION, "value")
    if quarantine is not None:
        rejects = parse_envelopes(records, ("data", "isDdl"), keep_value=True)
        write_quarantine(rejects.filter(F.col("reject_reason").isNotNull()).select(*POSITION, "value",
                                                                                   "reject_reason"), quarantine)
    env = parse_envelopes(records, ("data", "database", "table", "type", "isDdl", "es", "ts"), strict=strict,
                          row_fields=[])
    rows = F.when(F.col("reject_reason").isNull(), F.coalesce(F.size("data"), F.lit(0)))
    return env.select(
        *POSITION, "database", "table", "type", F.col("isDdl").alias("is_ddl"), "es", "ts",
        rows.cast("int").alias("rows"), "reject_reason",
    )


def ddl_statements(spark: SparkSession, base: str) -> DataFrame:
    """Schema changes carried in the topic, with table, statement and source time."""
    env = ddl_envelopes(parse_envelopes(drop_empty(_records(spark, base)).select(*POSITION, "value"),
                                        ("database", "table", "type", "isDdl", "sql", "es"), valid_only=True))
    return env.select(*POSITION, "database", "table", "type", "sql",
                      F.timestamp_millis("es").alias("event_time"))


DDL_STATEMENTS_SQL = r"""
WITH env AS (
  SELECT topic, "partition", "offset", CAST(value AS JSON) AS j FROM topic_records
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT topic, "partition", "offset", j->>'$.database' AS database, j->>'$.table' AS "table",
       j->>'$.type' AS type, j->>'$.sql' AS sql, make_timestamp(CAST(j->>'$.es' AS BIGINT) * 1000) AS event_time
FROM env WHERE json_type(j, '$.isDdl') = 'BOOLEAN' AND CAST(j->>'$.isDdl' AS BOOLEAN)"""


def explode_change_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per changed table row, identical rows kept, with earlier values for updates."""
    changes = _changes(spark, base, keep=(*POSITION, "database", "table", "es", "pkNames"))
    return changes.select(*ROW_POSITION, "database", "table", "op", "es",
                          F.col("pkNames").alias("pk_names"), "row", "old")


def filter_change_ops(spark: SparkSession, base: str) -> DataFrame:
    """Change rows of inserts and updates only."""
    changes = _changes(spark, base, ("data", "type", "isDdl"), keep=POSITION, row_fields=[])
    return routing.filter_ops(changes, ("INSERT", "UPDATE")).select(*ROW_POSITION, "op")


FILTER_CHANGE_OPS_SQL = CHANGE_ROWS_CTE + """
SELECT topic, "partition", "offset", row_pos, op FROM change_rows WHERE op IN ('INSERT', 'UPDATE')"""


def filter_row_fields(spark: SparkSession, base: str) -> DataFrame:
    """Change rows with per-table fields kept or dropped, in new and earlier values."""
    changes = _changes(spark, base, ("data", "old", "database", "table", "type", "isDdl"),
                       keep=(*POSITION, "database", "table"))
    return routing.filter_fields(changes, FIELD_RULES).select(*ROW_POSITION, "row", "old")


def filter_tables_regex(spark: SparkSession, base: str) -> DataFrame:
    """Change rows of allowed tables; a deny pattern wins over an allow pattern."""
    changes = _changes(spark, base, ("data", "database", "table", "type", "isDdl"),
                       keep=(*POSITION, "database", "table"), row_fields=[])
    return routing.filter_tables(changes, ALLOW_TABLES, DENY_TABLES).select(*ROW_POSITION, "database", "table")


FILTER_TABLES_REGEX_SQL = CHANGE_ROWS_CTE + r"""
SELECT topic, "partition", "offset", row_pos, database, "table" FROM change_rows
WHERE regexp_full_match(concat_ws('.', database, "table"), 'adtrack.*\..*')
  AND NOT regexp_full_match(concat_ws('.', database, "table"), 'mysql\.slave_.*')
  AND NOT regexp_full_match(concat_ws('.', database, "table"), '.*_archive\..*')"""


def route_changes_to_topics(spark: SparkSession, base: str) -> DataFrame:
    """The topic each change row is routed to by its table."""
    changes = _changes(spark, base, ("data", "database", "table", "type", "isDdl"),
                       keep=(*POSITION, "database", "table"), row_fields=[])
    return routing.route_topic(changes, TOPIC_RULES, DEFAULT_TOPIC).select(*ROW_POSITION, "target_topic")


ROUTE_CHANGES_TO_TOPICS_SQL = CHANGE_ROWS_CTE + r"""
SELECT topic, "partition", "offset", row_pos,
  CASE WHEN regexp_full_match(concat_ws('.', database, "table"), 'adtrack\.ad_registry') THEN 'cdc-ads'
       WHEN regexp_full_match(concat_ws('.', database, "table"), 'adtrack.*\.user_click_log') THEN 'cdc-clicks'
       WHEN regexp_full_match(concat_ws('.', database, "table"), 'mysql\..*') THEN 'cdc-system'
       ELSE 'cdc-default' END AS target_topic
FROM change_rows"""


def route_changes_to_partitions(spark: SparkSession, base: str) -> DataFrame:
    """An output partition per change row that keeps each ad's changes together."""
    keys = sorted({k for ks in ROUTE_KEYS.values() for k in ks})
    changes = _changes(spark, base, ("data", "database", "table", "type", "isDdl"),
                       keep=(*POSITION, "database", "table"), row_fields=keys)
    routed = routing.route_partition(changes, ROUTE_KEYS, ROUTE_PARTITIONS)
    return routed.select(*ROW_POSITION, "target_partition")


ROUTE_CHANGES_TO_PARTITIONS_SQL = CHANGE_ROWS_CTE + r"""
SELECT topic, "partition", "offset", row_pos,
  CAST(CASE WHEN concat_ws('.', database, "table") = 'adtrack.ad_registry'
       THEN (('0x' || substr(md5(coalesce(elem->>'id', '')), 1, 8))::BIGINT) % 6 ELSE 0 END AS INTEGER)
       AS target_partition
FROM change_rows"""


def publish_routed_changes(spark: SparkSession, base: str, servers: str | None = None,
                           path: str | None = None) -> DataFrame:
    """Change records ready to publish: target topic, primary-key text and JSON value.

    With ``servers`` they are published there, acknowledged by all replicas; with
    ``path`` they are saved there as Parquet, one folder per topic.
    """
    changes = _changes(spark, base, ("data", "database", "table", "type", "isDdl", "pkNames"),
                       keep=("database", "table", "pkNames"))
    routed = routing.route_topic(changes, PUBLISH_RULES, PUBLISH_DEFAULT, name="target_topic")
    records = routed.select(
        F.col("target_topic").alias("topic"),
        routing.primary_key_text("row", "pkNames").alias("key"),
        routing.change_record_value("row").alias("value"),
    )
    if servers is not None:
        publish(records, servers)
    if path is not None:
        publish(records, "", fmt="parquet", path=path)
    return records


def project_user_ad_fields(spark: SparkSession, base: str) -> DataFrame:
    """User and ad fields of every change row of the click table, any operation."""
    return project_fields(_records(spark, base).drop("key", "timestamp"))


PROJECT_USER_AD_FIELDS_SQL = CHANGE_ROWS_CTE + """
SELECT topic, "partition", "offset", row_pos, elem->>'user_id' AS user_id, elem->>'ad_id' AS ad_id
FROM change_rows WHERE "table" = 'user_click_log'"""


def bind_click_rows(spark: SparkSession, base: str) -> DataFrame:
    """Inserted click rows bound by field name to the six-column click schema."""
    return click_rows(_records(spark, base).drop("key", "timestamp"))


BIND_CLICK_ROWS_SQL = CLICK_ROWS_CTE + """
SELECT topic, "partition", "offset", row_pos, user_id, ip, ad_id, province, city, c_time FROM click_rows"""


def click_event_time(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Click times typed as an instant and a day; unreadable times left null.

    With ``quarantine`` the rows whose time does not parse are also appended
    there with their reason.
    """
    clicks = click_rows(_records(spark, base).drop("key", "timestamp"), columns=("c_time",))
    typed = event_time(clicks)
    if quarantine is not None:
        write_quarantine(typed.filter(F.col("reject_reason").isNotNull()), quarantine)
    return typed.select(*ROW_POSITION, "c_time", "dt", "event_ts")


CLICK_EVENT_TIME_SQL = CLICK_ROWS_CTE + r"""
, typed AS (
  SELECT *, CASE WHEN regexp_full_match(c_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(c_time || ' +08:00', '%Y-%m-%d %H:%M:%S %z') END AS ts
  FROM click_rows
)
SELECT topic, "partition", "offset", row_pos, c_time,
       CASE WHEN ts IS NOT NULL THEN substr(c_time, 1, 10) END AS dt, CAST(ts AS TIMESTAMPTZ) AS event_ts
FROM typed"""


def envelope_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """How many messages carry each top-level JSON key."""
    return key_profile(_records(spark, base).select("value"))


ENVELOPE_KEY_PROFILE_SQL = r"""
WITH obj AS (
  SELECT value FROM topic_records
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT json_key, count(*) AS messages
FROM (SELECT DISTINCT rowid_ AS r, unnest(json_keys(value)) AS json_key
      FROM (SELECT row_number() OVER () AS rowid_, value FROM obj))
GROUP BY json_key"""


def first_deliveries(records: DataFrame) -> DataFrame:
    """The record of the smallest offset among those of equal topic, partition, key and value.

    Copies are found by the SHA-256 of key and value: a task that reads very
    many long values then holds only a short digest for each. The digests of a
    large group of copies leave every task as one row. Whole records move once,
    spread by their offset, to meet the digests that stay.
    """
    hashes = [F.coalesce(F.sha2(name, 256), F.lit("null")) for name in ("key", "value")]
    marked = records.select("topic", "partition", "offset", "key", "value",
                            F.unhex(F.sha2(F.concat(*hashes), 256)).alias("_digest"))
    first = marked.groupBy("topic", "partition", "_digest").agg(F.min("offset").alias("offset"))
    place = ["topic", "partition", "offset", "_digest"]
    kept = marked.join(first, place, "left_semi").dropDuplicates(place)
    return kept.select("topic", "partition", "offset", "key", "value")


def dedupe_redelivered_records(spark: SparkSession, base: str) -> DataFrame:
    """The first delivery of each message; later copies (same topic, partition, key, value) dropped."""
    return first_deliveries(_records(spark, base))


DEDUPE_REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", min("offset") AS "offset", "key", value
FROM topic_records GROUP BY topic, "partition", "key", value"""


def table_op_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Change rows and messages per local day, table and operation."""
    env = row_envelopes(parse_envelopes(drop_empty(_records(spark, base).select("value")),
                                        ("data", "database", "table", "type", "isDdl", "es"), valid_only=True,
                                        row_fields=[]))
    return env.groupBy(
        local_day_of_epoch_ms("es").alias("day"), "database", "table", F.col("type").alias("op")
    ).agg(F.sum(F.size("data")).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("messages"))


TABLE_OP_DAILY_COUNTS_SQL = CHANGE_ROWS_CTE.split(", change_rows AS")[0] + """
SELECT strftime(make_timestamp((es + 8 * 3600 * 1000) * 1000), '%Y-%m-%d') AS day, database, "table", op,
       CAST(sum(len(arr)) AS BIGINT) AS rows, count(*) AS messages
FROM envelopes GROUP BY 1, 2, 3, 4"""


def capture_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of capture lag (ts - es) per table."""
    env = row_envelopes(parse_envelopes(drop_empty(_records(spark, base).select("value")),
                                        ("data", "database", "table", "isDdl", "es", "ts"), valid_only=True,
                                        row_fields=[]))
    q = F.percentile_approx(F.col("ts") - F.col("es"), [0.5, 0.95, 0.99], accuracy)
    agg = env.groupBy("database", "table").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("database", "table", "n", *[F.col("_q")[i].cast("double").alias(n)
                                                  for i, n in enumerate(("p50", "p95", "p99"))])


def row_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per table and field name: rows carrying it, first and last source time seen."""
    changes = _changes(spark, base, ("data", "database", "table", "type", "isDdl", "es"),
                       keep=("database", "table", "es"))
    fields = changes.select("database", "table", "es", F.explode(F.map_keys("row")).alias("field"))
    return fields.groupBy("database", "table", "field").agg(
        F.count(F.lit(1)).alias("rows"), F.min("es").alias("first_es"), F.max("es").alias("last_es")
    )


ROW_FIELD_PROFILE_SQL = CHANGE_ROWS_CTE + """
SELECT database, "table", field, count(*) AS rows, min(es) AS first_es, max(es) AS last_es
FROM (SELECT database, "table", es, unnest(json_keys(elem)) AS field FROM change_rows)
GROUP BY 1, 2, 3"""


def apply_ad_changes(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Current ad rows: the snapshot with its captured inserts, updates and deletes applied.

    With ``table`` (a versioned table folder) the changes are applied on top of
    its latest version, or of the snapshot when it has none, and the result is
    written as its next version, deleted ids kept as tombstones and each row
    with the log position of its last change, so later batches apply in log
    order on top of it.
    """
    changes = _changes(spark, base, ("data", "database", "table", "type", "isDdl"),
                       keep=("partition", "offset", "database", "table"), row_fields=list(AD_COLUMNS))
    ads = changes.filter((F.col("database") == "adtrack") & (F.col("table") == "ad_registry"))
    start = read_table(spark, base, "ad_registry")
    if table is not None and list_versions(spark, table):
        start = read_latest_version(spark, table)
    applied = applying.apply_changes(ads, "id", CHANGE_ORDER, AD_COLUMNS, base=start, keep_order=table is not None)
    if table is not None:
        return applying.current_rows(spark.read.parquet(write_version(applied, table)))
    return applying.current_rows(applied)


APPLY_AD_CHANGES_SQL = CHANGE_ROWS_CTE + """
, events AS (
  SELECT id, 0 AS src, -1 AS p, -1 AS o, -1 AS r, 'SNAPSHOT' AS op, ad_code, campaign, owner, status, bid_cents, landing_url
  FROM ad_registry
  UNION ALL
  SELECT TRY_CAST(elem->>'id' AS BIGINT), 1, "partition", "offset", row_pos, op, elem->>'ad_code', elem->>'campaign',
         elem->>'owner', elem->>'status', TRY_CAST(elem->>'bid_cents' AS INTEGER), elem->>'landing_url'
  FROM change_rows WHERE database = 'adtrack' AND "table" = 'ad_registry'
), last AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, p DESC, o DESC, r DESC) AS k
  FROM events WHERE id IS NOT NULL
)
SELECT id, ad_code, campaign, owner, status, bid_cents, landing_url FROM last WHERE k = 1 AND op <> 'DELETE'"""


def ad_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Every captured change of each ad with the interval during which it held."""
    changes = _changes(spark, base, ("data", "database", "table", "type", "isDdl", "es"),
                       keep=("partition", "offset", "database", "table", "es"), row_fields=["id", "status", "bid_cents"])
    ads = changes.filter((F.col("database") == "adtrack") & (F.col("table") == "ad_registry"))
    history = applying.version_history(
        ads, F.col("row").getItem("id"), CHANGE_ORDER, F.timestamp_millis("es"),
        carry=["op", "row"],
    )
    return history.select(
        F.col("_key").alias("id"), "op", F.col("row").getItem("status").alias("status"),
        F.col("row").getItem("bid_cents").alias("bid_cents"), "valid_from", "valid_to", *CHANGE_ORDER,
    )


AD_CHANGE_HISTORY_SQL = CHANGE_ROWS_CTE + """
, ads AS (
  SELECT elem->>'id' AS id, op, elem->>'status' AS status, elem->>'bid_cents' AS bid_cents,
         make_timestamp(es * 1000) AS valid_from, "partition", "offset", row_pos
  FROM change_rows WHERE database = 'adtrack' AND "table" = 'ad_registry'
)
SELECT id, op, status, bid_cents, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY "partition", "offset", row_pos) AS valid_to,
       "partition", "offset", row_pos
FROM ads"""


def click_table_net_rows(spark: SparkSession, base: str) -> DataFrame:
    """Current rows of the keyless click table per day after all captured changes."""
    changes = _changes(spark, base, ("data", "old", "database", "table", "type", "isDdl"),
                       keep=("timestamp", "partition", "offset", "database", "table"))
    clicks = changes.filter((F.col("database") == "adtrack") & (F.col("table") == "user_click_log"))
    copies = applying.net_copies(clicks, CLICK_COLUMNS, ("timestamp", "partition", "offset", "row_pos"))
    return (
        copies.filter(F.col("c_time").isNotNull())
        .groupBy(F.substring("c_time", 1, 10).alias("dt"))
        .agg(F.sum("copies").cast("bigint").alias("rows"))
    )


CLICK_TABLE_NET_ROWS_SQL = CHANGE_ROWS_CTE + """
, clicks AS (
  SELECT "timestamp", "partition", "offset", row_pos, op, elem,
         json_extract(j, '$.old[' || row_pos || ']') AS old_e
  FROM change_rows WHERE database = 'adtrack' AND "table" = 'user_click_log'
), images AS (
  SELECT "timestamp", "partition", "offset", row_pos, op, 1 AS sub, elem AS img, 1 AS step FROM clicks
  WHERE op IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT "timestamp", "partition", "offset", row_pos, op, 0, elem, -1 FROM clicks WHERE op = 'DELETE'
  UNION ALL
  SELECT "timestamp", "partition", "offset", row_pos, op, 0, json_merge_patch(elem, old_e), -1 FROM clicks
  WHERE op = 'UPDATE' AND old_e IS NOT NULL
  UNION ALL
  SELECT "timestamp", "partition", "offset", row_pos, op, 0, elem, -1 FROM clicks WHERE op = 'UPDATE' AND old_e IS NULL
), steps AS (
  SELECT "timestamp", "partition", "offset", row_pos, sub, step,
         img->>'user_id' AS user_id, img->>'ip' AS ip, img->>'ad_id' AS ad_id, img->>'province' AS province,
         img->>'city' AS city, img->>'c_time' AS c_time
  FROM images
), walk AS (
  SELECT *, sum(step) OVER (PARTITION BY user_id, ip, ad_id, province, city, c_time
                            ORDER BY "timestamp", "partition", "offset", row_pos, sub
                            ROWS UNBOUNDED PRECEDING) AS run
  FROM steps
), per_value AS (
  SELECT c_time, sum(step) - least(0, min(run)) AS copies FROM walk
  GROUP BY user_id, ip, ad_id, province, city, c_time
)
SELECT substr(c_time, 1, 10) AS dt, CAST(sum(copies) AS BIGINT) AS rows
FROM per_value WHERE c_time IS NOT NULL AND copies > 0 GROUP BY 1"""


def reject_reasons_daily(spark: SparkSession, base: str) -> DataFrame:
    """Rejected topic records per local day of arrival, topic and reason: the decoder's quarantine over time."""
    records = drop_empty(_records(spark, base)).select("topic", "timestamp", "value")
    env = parse_envelopes(records, ("data", "isDdl"), row_fields=[])
    rejects = env.filter(F.col("reject_reason").isNotNull())
    day = local_day_of_epoch_ms(F.unix_millis("timestamp")).alias("day")
    return rejects.groupBy(day, "topic", F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("records")
    )


REJECT_REASONS_DAILY_SQL = r"""
WITH blank_free AS (
  SELECT topic, "timestamp", value FROM topic_records
  WHERE value IS NOT NULL AND regexp_matches(value, '[^ \t\r\n]')
), judged AS (
  SELECT topic, "timestamp",
         CASE WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'not a JSON object'
              WHEN json_type(value, '$.isDdl') IS DISTINCT FROM 'BOOLEAN' THEN 'isDdl missing or not a boolean'
              WHEN NOT CAST(json_extract_string(value, '$.isDdl') AS BOOLEAN)
                   AND json_type(value, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'data missing or not an array'
         END AS reason
  FROM blank_free
)
SELECT strftime(make_timestamp(epoch_us("timestamp") + CAST(28800000000 AS BIGINT)), '%Y-%m-%d') AS day, topic, reason,
       count(*) AS records
FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2, 3"""
