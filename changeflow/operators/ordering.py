"""Positions of rows in an order, without sending a key's rows to one task.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one
task; with a hot key (one user holding a tenth of all clicks, a handful of
days and provinces holding everything) that task holds a large share of the
data. The operators here compute the same positions as a distributed prefix
count:

1. range-partition the rows on ``(keys, order)`` and sort each partition, so a
   key's rows form consecutive runs that may span several partitions;
2. number the rows of each partition with ``monotonically_increasing_id``;
3. per (partition, key) keep the first id and the row count, a table whose
   size is bounded by the number of partitions plus the number of keys;
4. a row's position is its distance from the first id of its run plus the
   rows of the same key in earlier partitions.

The numbered rows are checkpointed to the shared checkpoint folder, so that a
lost executor recomputes the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import checkpoint_root

_ID_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _sort_cols(keys: Sequence[str], order: Sequence[str], descending: bool) -> list[Column]:
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    if descending:
        return key_cols + [F.col(o).desc_nulls_last() for o in order]
    return key_cols + [F.col(o).asc_nulls_first() for o in order]


def _numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool,
              partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``(keys, order)``, number each partition's rows, checkpoint."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_cols(keys, order, descending)
    return (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_row_id"), _ID_BITS))
    )


def _runs(numbered: DataFrame, keys: Sequence[str], id_col: str, prefix: str) -> DataFrame:
    """Per (partition, key): the first id and the rows of the key in earlier partitions."""
    runs = numbered.groupBy("_part", *keys).agg(
        F.min(id_col).alias("_first_id"), F.count(F.lit(1)).alias("_run_rows")
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_rows_before", F.coalesce(F.sum("_run_rows").over(before), F.lit(0)))
    return runs.select(
        F.col("_part").alias(f"{prefix}part"), *[F.col(k).alias(f"{prefix}{k}") for k in keys],
        F.col("_first_id").alias(f"{prefix}first"), F.col("_rows_before").alias(f"{prefix}before"),
    )


def _place(rows: DataFrame, runs: DataFrame, keys: Sequence[str], id_col: str, prefix: str,
           name: str) -> DataFrame:
    cond = rows["_part"] == runs[f"{prefix}part"]
    for k in keys:
        cond = cond & rows[k].eqNullSafe(runs[f"{prefix}{k}"])
    joined = rows.join(runs, cond, "inner")
    position = F.col(id_col) - F.col(f"{prefix}first") + F.col(f"{prefix}before") + F.lit(1)
    return joined.withColumn(name, position.cast("bigint")).drop(*runs.columns)


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "ordinal",
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row among rows of equal ``keys``.

    Rows are ordered by ``order`` (ascending, or descending when asked); rows
    tied on every order column are interchangeable. Null keys form a group of
    their own. With no keys the position is global.
    """
    numbered = _numbered(df, keys, order, descending, partitions)
    placed = _place(numbered, _runs(numbered, keys, "_row_id", "_r_"), keys, "_row_id", "_r_", name)
    return placed.select(*df.columns, name)


def subset_ordinals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    subset: Column,
    name: str = "ordinal",
    subset_name: str = "subset_ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """The rows matching ``subset``, each with two positions among rows of equal ``keys``.

    ``name`` is the position among all rows of the key, ``subset_name`` among
    the key's rows matching ``subset``; both in ``order``. One range
    partitioning and one checkpoint serve both: the subset is numbered again
    inside the same sorted partitions.
    """
    numbered = _numbered(df, keys, order, False, partitions)
    chosen = numbered.filter(subset).withColumn("_sub_id", F.monotonically_increasing_id())
    placed = _place(chosen, _runs(numbered, keys, "_row_id", "_r_"), keys, "_row_id", "_r_", name)
    placed = _place(placed, _runs(chosen, keys, "_sub_id", "_s_"), keys, "_sub_id", "_s_", subset_name)
    return placed.select(*df.columns, name, subset_name)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add the ``carry`` columns of the next row of the same key in ``order``.

    The last row of a key gets nulls. The lookup is an equi-join on
    ``(keys, position)``, which spreads a hot key over all tasks.
    """
    return _with_neighbour(df, keys, order, carry, prefix, 1)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add the ``carry`` columns of the row of the same key just before in ``order``; nulls for the first."""
    return _with_neighbour(df, keys, order, carry, prefix, -1)


def _with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], prefix: str,
                    distance: int) -> DataFrame:
    numbered = with_ordinal(df, keys, order, name="_pos")
    other = numbered.select(
        *[F.col(k).alias(f"_n_{k}") for k in keys],
        (F.col("_pos") - distance).alias("_n_pos"),
        *[F.col(c).alias(prefix + c) for c in carry],
    )
    cond = numbered["_pos"] == other["_n_pos"]
    for k in keys:
        cond = cond & numbered[k].eqNullSafe(other[f"_n_{k}"])
    return numbered.join(other, cond, "left").select(*df.columns, *[prefix + c for c in carry])
