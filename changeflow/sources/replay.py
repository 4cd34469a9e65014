"""Replaying captured log entries in bounded, acknowledged batches, in log order.

Entries are numbered in log order and cut into batches of ``batch_size``. A step
hands one or more whole batches to the caller's function, together with the
position in the log that it reaches; what that function writes acknowledges it.
A run that begins at a saved position reads, counts and sorts only the entries
from there on, so the cost of new entries does not grow with the log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.ordering import with_ordinal
from changeflow.session import work_dir

BATCH_SIZE = 1000
STEP_BATCHES = 100
ENTRY_NO = "entry_no"


@dataclass(frozen=True)
class LogPosition:
    """How far a log is done: the number of entries, and where the last of them stands.

    An entry can be in the log more than once; ``repeats`` of those at the last
    place are done.
    """

    done: int = 0
    log_file: str | None = None
    log_offset: int | None = None
    repeats: int = 0


def entries_from(entries: DataFrame, start: LogPosition) -> DataFrame:
    """The entries at and after a position. The condition reaches the files' statistics."""
    if start.log_file is None:
        return entries
    file, offset = F.col("log_file"), F.col("log_offset")
    return entries.filter((file >= start.log_file) & ((file > start.log_file) | (offset >= start.log_offset)))


def number_batches(entries: DataFrame, start: LogPosition = LogPosition(), batch_size: int = BATCH_SIZE) -> DataFrame:
    """The entries after ``start`` with ``entry_no`` (from 1, in log order) and ``batch_no`` (from 0).

    Numbers are the same wherever numbering starts.
    """
    numbered = with_ordinal(entries_from(entries, start), [], ["log_file", "log_offset"], name=ENTRY_NO)
    numbered = numbered.withColumn(ENTRY_NO, F.col(ENTRY_NO) + (start.done - start.repeats)).filter(F.col(ENTRY_NO) > start.done)
    return numbered.withColumn("batch_no", F.floor((F.col(ENTRY_NO) - 1) / batch_size).cast("bigint"))


def _position_after(rows: DataFrame, upto: int, before: LogPosition) -> LogPosition:
    last = rows.groupBy("log_file", "log_offset").count().orderBy(F.desc("log_file"), F.desc("log_offset")).first()
    same = (last.log_file, last.log_offset) == (before.log_file, before.log_offset)
    return LogPosition(upto, last.log_file, last.log_offset, last["count"] + (before.repeats if same else 0))


def replay(entries: DataFrame, handle: Callable[[DataFrame, LogPosition], None], start: LogPosition = LogPosition(),
           batch_size: int = BATCH_SIZE, step_batches: int = STEP_BATCHES, most_batches: int | None = None) -> LogPosition:
    """Hand ``entries`` after ``start`` to ``handle(rows, position)``, whole batches in order, and return the last position.

    ``handle`` must record the position, which its step reaches, together with
    what it writes; a run that starts there repeats nothing. ``most_batches``
    stops the run early. An entry that is added later at a place already passed
    was delivered before and is not handed over again.
    """
    total = start.done - start.repeats + entries_from(entries, start).count()
    if total <= start.done:
        return start
    last = total if most_batches is None else min(total, (start.done // batch_size + most_batches) * batch_size)
    folder = work_dir(entries.sparkSession, "replay")
    step = F.floor(F.col("batch_no") / step_batches)
    number_batches(entries, start, batch_size).filter(F.col(ENTRY_NO) <= last).withColumn(
        "step", step).write.partitionBy("step").parquet(folder)
    staged = entries.sparkSession.read.parquet(folder)
    while start.done < last:
        number = start.done // batch_size // step_batches
        rows = staged.filter(F.col("step") == number).drop("step", ENTRY_NO)
        start = _position_after(rows, min(last, (number + 1) * step_batches * batch_size), start)
        handle(rows, start)
    return start
