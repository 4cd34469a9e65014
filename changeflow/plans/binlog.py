"""Jobs over the database log's row-change entries: audit, replay and apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import binlog
from changeflow.operators.ordering import with_ordinal
from changeflow.session import read_table

# Tables the change audit never reports: the replication bookkeeping tables.
AUDIT_EXCLUDE = (r"mysql\.slave_.*",)
# Entries per replay batch, as the replay reader fetches them.
REPLAY_BATCH = 1000
# The moment that the account table is taken back to unless another is given.
ROLLBACK_TO = "2025-03-24 00:00:00+08:00"
ACCOUNT_COLUMNS = ("id", "name", "tier", "region", "balance_cents", "note")

AUDIT_KEEP = ("log_file", "log_offset", "schema_name", "table_name", "event_type", "row_pos")


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "binlog_entries")


def drop_transaction_markers(spark: SparkSession, base: str) -> DataFrame:
    """Log entries other than transaction begin and end markers."""
    kept = binlog.drop_markers(_entries(spark, base))
    return kept.select("log_file", "log_offset", "entry_type", "event_type", "is_ddl")


DROP_TRANSACTION_MARKERS_SQL = """
SELECT log_file, log_offset, entry_type, event_type, is_ddl FROM binlog_entries
WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')"""


def change_row_images(spark: SparkSession, base: str) -> DataFrame:
    """One audit row per changed row, with the before and after images its type calls for."""
    images = binlog.row_images(binlog.row_entries(_entries(spark, base)))
    return images.select("log_file", "log_offset", "row_pos", "schema_name", "table_name", "event_type",
                         "before", "after")


CHANGE_ROW_IMAGES_SQL = """
WITH r AS (
  SELECT log_file, log_offset, schema_name, table_name, event_type,
         CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos, unnest(rows) AS rw
  FROM binlog_entries WHERE entry_type = 'ROWDATA' AND NOT is_ddl
)
SELECT log_file, log_offset, row_pos, schema_name, table_name, event_type,
       CASE WHEN event_type IS DISTINCT FROM 'INSERT' THEN rw.before END AS before,
       CASE WHEN event_type IS DISTINCT FROM 'DELETE' THEN rw.after END AS after
FROM r"""


def audit_columns(entries: DataFrame, exclude=AUDIT_EXCLUDE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Column rows of the change audit for a frame of log entries, after its columns ``keep``."""
    rows = binlog.exclude_tables(binlog.row_entries(binlog.drop_markers(entries)), exclude)
    images = binlog.row_images(rows, (*keep, *[c for c in AUDIT_KEEP if c != "row_pos"]))
    return binlog.image_columns(images, (*keep, *AUDIT_KEEP)).select(
        *keep, "log_file", "log_offset", "schema_name", "table_name", "event_type", "row_pos", "image",
        "column_name", "value", "updated",
    )


def change_audit_columns(spark: SparkSession, base: str) -> DataFrame:
    """Every image column of every row change, with its log position and changed flag."""
    return audit_columns(_entries(spark, base))


CHANGE_AUDIT_COLUMNS_SQL = r"""
WITH r AS (
  SELECT log_file, log_offset, schema_name, table_name, event_type,
         CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos, unnest(rows) AS rw
  FROM binlog_entries
  WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND') AND entry_type = 'ROWDATA' AND NOT is_ddl
    AND NOT regexp_full_match(schema_name || '.' || table_name, 'mysql\.slave_.*')
), imgs AS (
  SELECT *, 'before' AS image, rw.before AS m FROM r WHERE event_type IS DISTINCT FROM 'INSERT'
  UNION ALL
  SELECT *, 'after' AS image, rw.after AS m FROM r WHERE event_type IS DISTINCT FROM 'DELETE'
), cols AS (
  SELECT log_file, log_offset, schema_name, table_name, event_type, row_pos, image, rw.before AS before,
         unnest(map_keys(m)) AS column_name, unnest(map_values(m)) AS value
  FROM imgs WHERE m IS NOT NULL
)
SELECT log_file, log_offset, schema_name, table_name, event_type, row_pos, image, column_name, value,
       CASE WHEN image = 'before' THEN false
            WHEN event_type = 'INSERT' THEN true
            ELSE before IS NULL OR NOT map_contains(before, column_name)
                 OR (before[column_name] IS DISTINCT FROM value) END AS updated
FROM cols"""


def binlog_column_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Which columns of each table change most often in updates."""
    return binlog.column_change_counts(_entries(spark, base))


BINLOG_COLUMN_CHANGE_COUNTS_SQL = """
WITH r AS (
  SELECT schema_name, table_name, unnest(rows) AS rw FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND NOT is_ddl AND event_type = 'UPDATE'
), c AS (
  SELECT schema_name, table_name, rw.before AS before, unnest(map_keys(rw.after)) AS column_name,
         unnest(map_values(rw.after)) AS value FROM r
)
SELECT schema_name, table_name, column_name, count(*) AS updates,
       count(*) FILTER (WHERE before IS NULL OR NOT map_contains(before, column_name)
                        OR before[column_name] IS DISTINCT FROM value) AS changed
FROM c GROUP BY 1, 2, 3"""


def _account_entries(spark: SparkSession, base: str) -> DataFrame:
    return binlog.row_entries(_entries(spark, base)).filter(
        (F.col("schema_name") == "crm") & (F.col("table_name") == "account")
    )


def account_current_rows(spark: SparkSession, base: str) -> DataFrame:
    """Current rows of the account table after applying the log's row changes."""
    return binlog.apply_row_changes(_account_entries(spark, base), "id", ACCOUNT_COLUMNS)


ACCOUNT_CURRENT_ROWS_SQL = """
WITH r AS (
  SELECT log_file, log_offset, event_type, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos,
         unnest(rows) AS rw
  FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND NOT is_ddl AND schema_name = 'crm' AND table_name = 'account'
), ev AS (
  SELECT log_file, log_offset, row_pos, 0 AS sub, rw.before['id'] AS k, true AS removed, rw.after AS img
  FROM r WHERE event_type IN ('DELETE', 'UPDATE')
  UNION ALL
  SELECT log_file, log_offset, row_pos, 1, rw.after['id'], false, rw.after
  FROM r WHERE event_type IN ('INSERT', 'UPDATE')
), last AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY log_file DESC, log_offset DESC, row_pos DESC, sub DESC) AS n
  FROM ev WHERE k IS NOT NULL
)
SELECT img['id'] AS id, img['name'] AS name, img['tier'] AS tier, img['region'] AS region,
       img['balance_cents'] AS balance_cents, img['note'] AS note
FROM last WHERE n = 1 AND NOT removed"""


def account_table_rollback(spark: SparkSession, base: str, moment: str = ROLLBACK_TO) -> DataFrame:
    """The row changes that take the account table back to how it was at ``moment`` (a timestamp with its offset)."""
    earlier = F.col("execute_time") < F.to_timestamp(F.lit(moment))
    return binlog.rollback_changes(_account_entries(spark, base), "id", ACCOUNT_COLUMNS, earlier)


def _account_rows_sql(condition: str) -> str:
    """The account table's rows from the entries that meet a condition."""
    return ACCOUNT_CURRENT_ROWS_SQL.replace("entry_type = 'ROWDATA'", f"entry_type = 'ROWDATA' AND {condition}")


ACCOUNT_TABLE_ROLLBACK_SQL = f"""
WITH present AS ({_account_rows_sql("true")}),
earlier AS ({_account_rows_sql(f"execute_time < TIMESTAMPTZ '{ROLLBACK_TO}'")})
SELECT coalesce(e.id, p.id) AS id, CASE WHEN p.id IS NULL THEN 'insert' WHEN e.id IS NULL THEN 'delete' ELSE 'update' END AS action,
       e.name, e.tier, e.region, e.balance_cents, e.note
FROM present p FULL JOIN earlier e ON p.id = e.id
WHERE p IS DISTINCT FROM e"""


def account_log_continuity(spark: SparkSession, base: str) -> DataFrame:
    """Account changes whose earlier image does not fit the rows replayed so far: gaps in the log."""
    return binlog.replay_problems(_account_entries(spark, base), "id")


ACCOUNT_LOG_CONTINUITY_SQL = """
WITH e AS (
  SELECT DISTINCT ON (log_file, log_offset) log_file, log_offset, event_type, rows FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND NOT is_ddl AND schema_name = 'crm' AND table_name = 'account'
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), r AS (
  SELECT log_file, log_offset, event_type, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos,
         unnest(rows) AS rw FROM e
), ev AS (
  SELECT log_file, log_offset, row_pos, 0 AS sub, event_type, rw.before AS seen,
         CASE WHEN event_type = 'INSERT' THEN rw.after['id'] ELSE rw.before['id'] END AS id,
         CASE WHEN event_type = 'INSERT' OR (event_type = 'UPDATE' AND rw.after['id'] IS NOT DISTINCT FROM rw.before['id'])
              THEN rw.after END AS held
  FROM r
  UNION ALL
  SELECT log_file, log_offset, row_pos, 1, event_type, NULL, rw.after['id'], rw.after FROM r
  WHERE event_type = 'UPDATE' AND rw.after['id'] IS DISTINCT FROM rw.before['id']
), p AS (
  SELECT *, lag(held) OVER (PARTITION BY id ORDER BY log_file, log_offset, row_pos, sub) AS earlier FROM ev
), q AS (
  SELECT log_file, log_offset, row_pos, event_type, id,
         CASE WHEN event_type = 'INSERT' THEN CASE WHEN earlier IS NOT NULL THEN 'present' END
              WHEN earlier IS NULL THEN 'missing'
              WHEN earlier['name'] IS DISTINCT FROM seen['name'] OR earlier['tier'] IS DISTINCT FROM seen['tier']
                OR earlier['region'] IS DISTINCT FROM seen['region'] OR earlier['note'] IS DISTINCT FROM seen['note']
                OR earlier['balance_cents'] IS DISTINCT FROM seen['balance_cents'] THEN 'differs' END AS problem
  FROM p WHERE sub = 0
)
SELECT * FROM q WHERE problem IS NOT NULL"""


def replay_batches(entries: DataFrame, batch_size: int = REPLAY_BATCH) -> DataFrame:
    """Number entries in log order and cut them into batches of ``batch_size``."""
    numbered = with_ordinal(entries.select("log_file", "log_offset", "entry_type"), [], ["log_file", "log_offset"],
                            name="_n")
    return numbered.select("log_file", "log_offset", "entry_type",
                           F.floor((F.col("_n") - 1) / batch_size).cast("bigint").alias("batch_no"))


def change_replay_batches(spark: SparkSession, base: str) -> DataFrame:
    """Log entries in bounded batches of 1,000, numbered in log order."""
    return replay_batches(_entries(spark, base))


CHANGE_REPLAY_BATCHES_SQL = """
SELECT log_file, log_offset, entry_type,
       CAST(floor((row_number() OVER (ORDER BY log_file, log_offset) - 1) / 1000) AS BIGINT) AS batch_no
FROM binlog_entries"""
