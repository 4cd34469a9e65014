"""Row-change entries read from the database log: markers, images and columns.

An entry is identified by ``(log_file, log_offset)``. Row entries carry a list
of row changes, each with a ``before`` and an ``after`` image (text maps).
Transaction begin and end markers carry no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.columns import full_match, null_safe_differs
from changeflow.operators.ordering import with_previous

MARKERS = ("TRANSACTIONBEGIN", "TRANSACTIONEND")
ENTRY_POSITION = ("log_file", "log_offset")


def drop_markers(entries: DataFrame) -> DataFrame:
    """Skip the transaction begin and end entries."""
    return entries.filter(~F.col("entry_type").isin(*MARKERS))


def row_entries(entries: DataFrame) -> DataFrame:
    """Entries of row changes: ROWDATA and not a schema change."""
    return entries.filter((F.col("entry_type") == "ROWDATA") & ~F.col("is_ddl"))


def table_name(schema: str = "schema_name", table: str = "table_name") -> Column:
    """The qualified ``schema.table`` name of an entry."""
    return F.concat_ws(".", F.col(schema), F.col(table))


def exclude_tables(entries: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Drop entries whose ``schema.table`` fully matches any pattern."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(full_match(table_name(), p), F.lit(False))
    return entries.filter(~cond)


def row_images(entries: DataFrame, keep: Sequence[str] = ("log_file", "log_offset", "schema_name",
                                                         "table_name", "event_type")) -> DataFrame:
    """One row per row change with the images its type calls for.

    DELETE keeps only ``before``, INSERT only ``after``, any other type both.
    """
    rows = entries.select(*keep, F.posexplode("rows").alias("row_pos", "_r"))
    et = F.col("event_type")
    before = F.when(et != "INSERT", F.col("_r.before")).when(et.isNull(), F.col("_r.before"))
    after = F.when(et != "DELETE", F.col("_r.after")).when(et.isNull(), F.col("_r.after"))
    return rows.select(*keep, F.col("row_pos").cast("int").alias("row_pos"), before.alias("before"),
                       after.alias("after"))


def changed_flag(before: Column, column: Column, value: Column) -> Column:
    """True when ``column`` is missing from ``before`` or its value differs, null-safely."""
    present = F.coalesce(F.map_contains_key(before, column), F.lit(False))
    return ~present | ~F.try_element_at(before, column).eqNullSafe(value)


def image_columns(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per image and column: name, value and whether it changed.

    ``updated`` is false in a before image, true in an INSERT's after image,
    and otherwise true when the column is missing from the before image or
    its value differs null-safely. The before image comes first.
    """
    et = F.col("_event_type")
    parts = F.array(
        F.struct(F.lit(0).alias("_k"), F.lit("before").alias("image"), F.col("before").alias("_m")),
        F.struct(F.lit(1).alias("_k"), F.lit("after").alias("image"), F.col("after").alias("_m")),
    )
    carried = [*keep, F.col("event_type").alias("_event_type"), "before"]
    per_image = images.select(*carried, F.inline(parts)).filter(F.col("_m").isNotNull())
    cols = per_image.select(*keep, "_event_type", "before", "_k", "image",
                            F.explode("_m").alias("column_name", "value"))
    updated = (
        F.when(F.col("image") == "before", F.lit(False))
        .when(et == "INSERT", F.lit(True))
        .otherwise(changed_flag(F.col("before"), F.col("column_name"), F.col("value")))
    )
    return cols.select(*keep, "image", "column_name", "value", updated.alias("updated"))


def column_change_counts(entries: DataFrame) -> DataFrame:
    """Per table and column: updates carrying it and updates that changed it."""
    updates = row_entries(entries).filter(F.col("event_type") == "UPDATE")
    rows = updates.select("schema_name", "table_name", F.explode("rows").alias("_r"))
    cols = rows.select("schema_name", "table_name", F.col("_r.before").alias("before"),
                       F.explode("_r.after").alias("column_name", "value"))
    changed = changed_flag(F.col("before"), F.col("column_name"), F.col("value"))
    return cols.groupBy("schema_name", "table_name", "column_name").agg(
        F.count(F.lit(1)).alias("updates"), F.count(F.when(changed, F.lit(1))).alias("changed")
    )


def _row_actions(entries: DataFrame, key: str, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """What each row change does to its keys: ``_key``, ``_order`` in the log and ``_act``, a removal or a new image.

    INSERT sets the row under the after image's key; UPDATE removes the before
    image's key and sets the after image under its key (so a key change moves
    the row); DELETE removes the before image's key.
    """
    rows = entries.select(*ENTRY_POSITION, *keep, "event_type", F.posexplode("rows").alias("row_pos", "_r"))
    et = F.col("event_type")
    image = F.struct(*[F.col("_r.after").getItem(c).alias(c) for c in columns])
    removal = F.struct(F.lit(0).alias("_sub"), F.col("_r.before").getItem(key).alias("_key"),
                       F.lit(True).alias("_removed"), image.alias("_image"))
    setting = F.struct(F.lit(1).alias("_sub"), F.col("_r.after").getItem(key).alias("_key"),
                       F.lit(False).alias("_removed"), image.alias("_image"))
    actions = (
        F.when(et == "INSERT", F.array(setting))
        .when(et == "DELETE", F.array(removal))
        .when(et == "UPDATE", F.array(removal, setting))
    )
    return rows.select(*ENTRY_POSITION, *keep, "row_pos", F.explode(actions).alias("_a")).select(
        *keep,
        F.col("_a._key").alias("_key"),
        F.struct(*[F.col(c) for c in ENTRY_POSITION], "row_pos", F.col("_a._sub")).alias("_order"),
        F.struct(F.col("_a._removed").alias("_removed"), F.col("_a._image").alias("_image")).alias("_act"),
    ).filter(F.col("_key").isNotNull())


def apply_row_changes(entries: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Current rows of one table after applying its row changes in log order.

    Per key the last action wins, found with one ``max_by`` aggregation. Columns stay text.
    """
    last = _row_actions(entries, key, columns).groupBy("_key").agg(F.max_by("_act", "_order").alias("_act"))
    return last.filter(~F.col("_act._removed")).select("_act._image.*")


def rollback_changes(entries: DataFrame, key: str, columns: Sequence[str], earlier: Column) -> DataFrame:
    """The row changes that take a table from its present rows back to an earlier state.

    ``earlier`` tells which entries had happened by then. One row per key that
    differs: ``action`` is ``insert`` for a row to bring back, ``delete`` for one
    to remove, else ``update``; the other ``columns`` are those of the earlier row,
    null for a deletion. Both states of a key come from one aggregation.
    """
    actions = _row_actions(entries.withColumn("_earlier", earlier), key, columns, keep=("_earlier",))

    def image(order: Column) -> Column:
        last = F.max_by("_act", order)
        return F.when(~last["_removed"], last["_image"])

    states = actions.groupBy("_key").agg(
        image(F.col("_order")).alias("now"), image(F.when(F.col("_earlier"), F.col("_order"))).alias("then"))
    action = F.when(F.col("now").isNull(), "insert").when(F.col("then").isNull(), "delete").otherwise("update")
    values = [F.col("then")[c].alias(c) for c in columns if c != key]
    return states.filter(null_safe_differs(F.col("now"), F.col("then"))).select(F.col("_key").alias(key), action.alias("action"), *values)


def _values(image: Column) -> Column:
    """An image's columns and values in a comparable form; an absent column is like a null one."""
    return F.array_sort(F.map_entries(F.map_filter(image, lambda _, value: value.isNotNull())))


def replay_problems(entries: DataFrame, key: str) -> DataFrame:
    """Row changes of one table that do not fit the rows replayed before them, with the ``problem``.

    ``present``: an inserted key exists already. ``missing``: the key of an
    update or delete does not exist. ``differs``: it exists, but with other
    values than the before image. A change applies in any case. Entries
    delivered again count once. Each change is compared with the one before it
    on the same key, so a key with very many changes is spread over all tasks.
    """
    once = entries.filter(F.col("event_type").isin("INSERT", "UPDATE", "DELETE")).dropDuplicates([*ENTRY_POSITION])
    rows = once.select(*ENTRY_POSITION, "event_type", F.posexplode("rows").alias("row_pos", "_r"))
    before, after = (F.coalesce(F.col(f"_r.{image}"), F.create_map().cast("map<string,string>")) for image in ("before", "after"))
    gone = F.lit(None).cast("map<string,string>")

    def action(sub: int, image: Column, held: Column) -> Column:
        return F.struct(F.lit(sub).alias("_sub"), image.getItem(key).alias(key), image.alias("_seen"), held.alias("_held"))

    moved = ~before.getItem(key).eqNullSafe(after.getItem(key))
    actions = (
        F.when(F.col("event_type") == "INSERT", F.array(action(0, after, after)))
        .when(F.col("event_type") == "DELETE", F.array(action(0, before, gone)))
        .when(moved, F.array(action(0, before, gone), action(1, after, after)))
        .otherwise(F.array(action(0, before, after)))
    )
    steps = rows.select(*ENTRY_POSITION, "row_pos", "event_type", F.inline(actions))
    steps = with_previous(steps, [key], [*ENTRY_POSITION, "row_pos", "_sub"], ["_held"], prefix="_earlier")
    earlier, insert = F.col("_earlier_held"), F.col("event_type") == "INSERT"
    problem = (
        F.when(insert, F.when(earlier.isNotNull(), "present"))
        .when(earlier.isNull(), "missing")
        .when(_values(earlier) != _values(F.col("_seen")), "differs")
    )
    return steps.filter("_sub = 0").select(
        *ENTRY_POSITION, F.col("row_pos").cast("int").alias("row_pos"), "event_type", key, problem.alias("problem"),
    ).filter("problem IS NOT NULL")
