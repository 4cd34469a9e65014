"""Click rows: the inserted rows of the click table, bound to a fixed schema.

The click table has six text columns and no key. Rows arrive as change rows
(text maps); binding takes each column by exact field name, a missing field
giving null, and ignores unknown fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.columns import day_of, local_time_to_instant, ten_second_batch
from changeflow.operators.envelopes import CLICK_FIELDS, drop_empty, explode_rows, parse_envelopes

CLICK_COLUMNS = ("user_id", "ip", "ad_id", "province", "city", "c_time")
CLICK_DATABASE = "adtrack"
CLICK_TABLE = "user_click_log"

# Position of a record in arrival order: record time, then topic position,
# then the element's place inside its envelope.
ARRIVAL_ORDER = ("timestamp", "partition", "offset", "row_pos")


def bind_rows(
    changes: DataFrame,
    columns: Sequence[str] = CLICK_COLUMNS,
    database: str | None = CLICK_DATABASE,
    table: str | None = CLICK_TABLE,
    ops: Sequence[str] | None = ("INSERT",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bind one table's change rows to ``columns`` by field name.

    ``database``, ``table`` or ``ops`` set to None accept any value, which gives
    the legacy count where every changed row of any table is a click.
    """
    cond = F.lit(True)
    if database is not None:
        cond = cond & (F.col("database") == database)
    if table is not None:
        cond = cond & (F.col("table") == table)
    if ops is not None:
        cond = cond & F.col("op").isin(list(ops))
    rows = changes.filter(cond)
    return rows.select(*keep, *[F.col("row").getItem(c).alias(c) for c in columns])


def click_rows(
    messages: DataFrame,
    keep: Sequence[str] = ("topic", "partition", "offset", "row_pos"),
    columns: Sequence[str] = CLICK_COLUMNS,
) -> DataFrame:
    """Topic records to click rows: the click table's INSERT rows, repeats kept.

    Only the requested click fields of each row are decoded.
    """
    envelopes = parse_envelopes(drop_empty(messages), CLICK_FIELDS, valid_only=True, row_fields=list(columns))
    changes = explode_rows(envelopes)
    return bind_rows(changes, columns=columns, keep=keep)


def with_day(clicks: DataFrame, c_time: str = "c_time", name: str = "dt") -> DataFrame:
    """Add the local day and drop rows whose time has no valid day prefix."""
    return clicks.withColumn(name, day_of(c_time)).filter(F.col(name).isNotNull())


def daily_clicks(messages: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = CLICK_COLUMNS) -> DataFrame:
    """Click rows with a valid day ``dt``."""
    return with_day(click_rows(messages, keep=keep, columns=columns))


def event_time(clicks: DataFrame, c_time: str = "c_time") -> DataFrame:
    """Type the click time: ``event_ts`` (the instant), ``dt`` and ``reject_reason``.

    Times are local text ``yyyy-MM-dd HH:mm:ss`` at UTC+08:00. A null, zero
    date or otherwise unreadable time leaves ``dt`` and ``event_ts`` null and
    sets the reason.
    """
    c = F.col(c_time)
    ts = local_time_to_instant(c)
    reason = (
        F.when(c.isNull(), F.lit("c_time is null"))
        .when(ts.isNull(), F.lit("c_time is not a real yyyy-MM-dd HH:mm:ss time"))
    )
    return clicks.select(
        "*",
        F.when(ts.isNotNull(), F.substring(c, 1, 10)).alias("dt"),
        ts.alias("event_ts"),
        reason.alias("reject_reason"),
    )


def with_batch(df: DataFrame, ts: str = "timestamp", seconds: int = 10, name: str = "batch_id") -> DataFrame:
    """Tag rows with their micro-batch: ``seconds``-long intervals of arrival time."""
    return df.withColumn(name, ten_second_batch(ts, seconds))


def project_fields(messages: DataFrame, fields: Sequence[str] = ("user_id", "ad_id"), table: str = CLICK_TABLE) -> DataFrame:
    """Only the named fields of one table's change rows, any database and operation."""
    envelopes = parse_envelopes(drop_empty(messages), ("data", "table", "type", "isDdl", "database"), valid_only=True,
                                row_fields=list(fields))
    changes = explode_rows(envelopes, keep=("topic", "partition", "offset", "table"))
    return bind_rows(changes, columns=fields, database=None, table=table, ops=None,
                     keep=("topic", "partition", "offset", "row_pos"))


def arrival_struct(cols: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """A struct that sorts like the arrival order, for ``max_by`` and ``min_by``."""
    return F.struct(*[F.col(c) for c in cols])
