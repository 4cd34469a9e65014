"""Applying captured inserts, updates and deletes to give a table's current rows.

A keyed table is reduced with one aggregation: per key, the last change in
log order wins (``max_by`` over the order), so a hot key is combined
partially on every executor before the shuffle. Deleted keys are kept as
tombstones (``_deleted``) so that a later batch can be applied on top of the
result; readers filter them out.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators.ordering import subset_ordinals, with_next
from changeflow.session import checkpoint_root

DELETED = "_deleted"


def apply_changes(
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Mapping[str, str],
    base: DataFrame | None = None,
    op: str = "op",
    row: str = "row",
    keep_order: bool = False,
) -> DataFrame:
    """Current rows, with tombstones, after applying ``changes`` to ``base``.

    ``changes`` has an operation column, a text map ``row`` and the ``order``
    columns. ``columns`` maps each output column to its Spark type; text
    values are cast to it (null when missing or unreadable). ``base`` holds
    earlier current rows (with or without ``_deleted``); they come before
    every change. The result has one row per key seen and ``_deleted`` true
    where the last change was a DELETE.

    With ``keep_order`` the result also keeps ``_order``, the position of the
    change that won, so applying later batches on top of it orders changes by
    their log position whatever batch they arrived in.
    """
    typed = [F.col(row).getItem(c).try_cast(t).alias(c) for c, t in columns.items()]
    events = changes.select(
        F.col(row).getItem(key).try_cast(columns[key]).alias("_key"),
        F.struct(F.lit(1).alias("_src"), *[F.col(o) for o in order]).alias("_order"),
        F.struct(*typed, (F.col(op) == "DELETE").alias(DELETED)).alias("_image"),
    )
    if base is not None:
        deleted = F.col(DELETED) if DELETED in base.columns else F.lit(False)
        if "_order" in base.columns:
            base_order = F.col("_order")
        else:
            nulls = [F.lit(None).cast(changes.schema[o].dataType).alias(o) for o in order]
            base_order = F.struct(F.lit(0).alias("_src"), *nulls)
        events = base.select(
            F.col(key).cast(columns[key]).alias("_key"),
            base_order.alias("_order"),
            F.struct(*[F.col(c).cast(t).alias(c) for c, t in columns.items()], deleted.alias(DELETED)).alias("_image"),
        ).unionByName(events)
    latest = events.filter(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.max_by(F.struct("_image", "_order"), "_order").alias("_win")
    )
    return latest.select("_win._image.*", *(["_win._order"] if keep_order else []))


def current_rows(table: DataFrame) -> DataFrame:
    """Drop the tombstones (and change positions) of an applied table."""
    return table.filter(~F.col(DELETED)).drop(DELETED, "_order")


def version_history(changes: DataFrame, key: Column, order: Sequence[str], time: Column,
                    carry: Sequence[str]) -> DataFrame:
    """One row per change with its validity interval: until the key's next change."""
    events = changes.select(key.alias("_key"), *order, time.alias("valid_from"), *carry)
    with_to = with_next(events, ["_key"], list(order), ["valid_from"], prefix="_next_")
    return with_to.withColumnRenamed("_next_valid_from", "valid_to")


def overlay(row: str, old: str) -> Column:
    """The row as it was before an update: ``old``'s values laid over the row.

    Keys only in ``old`` are added, keys in both take ``old``'s value (null
    included), and the other keys of the row stay as they are.
    """
    earlier = F.coalesce(F.col(old), F.create_map().cast("map<string,string>"))
    unchanged = F.map_filter(F.col(row), lambda k, _v: ~F.map_contains_key(earlier, k))
    return F.map_concat(unchanged, earlier)


def _same(fields: Sequence[str], prefix: str) -> Column:
    """Whether ``fields`` equal the columns named with ``prefix``, null equal to null."""
    return functools.reduce(Column.__and__, [F.col(f).eqNullSafe(F.col(f"{prefix}{f}")) for f in fields])


def net_copies(changes: DataFrame, fields: Sequence[str], order: Sequence[str], op: str = "op") -> DataFrame:
    """Copies of each row value left in a keyless table after its inserts, deletes and updates.

    INSERT adds a copy; DELETE removes one equal copy if any; UPDATE removes
    one copy of its earlier image if any and adds the new one. Values compare
    on ``fields`` with null equal to null.

    For one value the changes form a walk of +1 and -1 steps that cannot go
    below zero; it ends at the sum of the steps minus the lowest running sum
    (when that is negative). The running sum only falls at a -1 step, where it
    equals the step's position among all the value's steps minus twice its
    position among the value's -1 steps. Both positions are distributed
    ordinals, so even a value holding a large share of all rows is spread
    over every task. Values without a -1 step need no order: they are summed only.
    """
    before = overlay("row", "old")

    def step(sub: int, image, delta: int):
        return F.struct(F.lit(sub).alias("_sub"), image.alias("_img"), F.lit(delta).alias("_step"))

    kind = F.col(op)
    steps = changes.select(
        *order,
        F.explode(
            F.when(kind == "INSERT", F.array(step(0, F.col("row"), 1)))
            .when(kind == "DELETE", F.array(step(0, F.col("row"), -1)))
            .when(kind == "UPDATE", F.array(step(0, before, -1), step(1, F.col("row"), 1)))
        ).alias("_e"),
    ).select(*order, "_e._sub", "_e._step", *[F.col("_e._img").getItem(f).alias(f) for f in fields])
    checkpoint_root(changes.sparkSession)
    steps = steps.checkpoint()  # decoded once for the sums, the removed values and their walks
    walk_order = [*order, "_sub"]
    totals = steps.groupBy(*fields).agg(F.sum("_step").alias("_total"))
    removed = steps.filter(F.col("_step") < 0).select(*[F.col(f).alias(f"_removed_{f}") for f in fields]).distinct()
    walks = steps.join(removed, _same(fields, "_removed_"), "left_semi")
    removals = subset_ordinals(walks, list(fields), walk_order, F.col("_step") < 0, "_pos", "_removal")
    lows = removals.groupBy(*[F.col(f).alias(f"_low_{f}") for f in fields]).agg(
        F.min(F.col("_pos") - 2 * F.col("_removal")).alias("_low"))
    joined = totals.join(lows, _same(fields, "_low_"), "left")
    copies = F.col("_total") - F.least(F.lit(0), F.coalesce(F.col("_low"), F.lit(0)))
    return joined.select(*fields, copies.cast("bigint").alias("copies")).filter(F.col("copies") > 0)
