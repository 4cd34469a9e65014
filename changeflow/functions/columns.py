"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall clock of the source database: UTC+08:00.
SOURCE_OFFSET = "+08:00"
SOURCE_OFFSET_SECONDS = 8 * 3600

_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def day_of(c_time: str | Column) -> Column:
    """The local day ``yyyy-MM-dd`` of a click time, or null.

    The day is the first ten characters of the text; it must be a real
    calendar date, so null, ``0000-00-00`` and junk give null.
    """
    c = col_of(c_time)
    prefix = F.substring(c, 1, 10)
    ok = c.rlike(_DAY_PREFIX) & F.try_to_date(prefix, "yyyy-MM-dd").isNotNull()
    return F.when(ok, prefix)


def local_time_to_instant(c_time: str | Column, offset: str = SOURCE_OFFSET) -> Column:
    """Parse local ``yyyy-MM-dd HH:mm:ss`` text at a fixed offset into an instant.

    The offset is part of the parsed text, so the result does not depend on the
    session time zone. Impossible dates and any other form give null.
    """
    c = col_of(c_time)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(offset)), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(c.rlike(_LOCAL_TIME), parsed)


def local_day_of_epoch_ms(ms: str | Column, offset_seconds: int = SOURCE_OFFSET_SECONDS) -> Column:
    """Local calendar day ``yyyy-MM-dd`` of an epoch-millisecond value.

    Computed with integer arithmetic on days since the epoch, independent of
    the session time zone.
    """
    days = F.floor((col_of(ms) + F.lit(offset_seconds * 1000)) / F.lit(86_400_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def local_day_end(dt: str | Column, offset: str = SOURCE_OFFSET) -> Column:
    """The instant of midnight after local day ``dt``."""
    start = F.to_timestamp(F.concat(col_of(dt), F.lit(" 00:00:00" + offset)), "yyyy-MM-dd HH:mm:ssXXX")
    # Whole microseconds, so a daylight-saving change of the session zone cannot shorten the day.
    return F.timestamp_micros(F.unix_micros(start) + F.lit(86_400_000_000))


def ten_second_batch(ts: str | Column, seconds: int = 10) -> Column:
    """The micro-batch a record belongs to: whole ``seconds`` intervals of its timestamp."""
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def glob_to_like(glob: str) -> str:
    """Turn a key glob (``*`` any run, ``?`` one character) into a LIKE pattern.

    Every other character is literal, so ``%``, ``_`` and the escape character
    are escaped.
    """
    out = []
    for ch in glob:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def matches_glob(c: str | Column, glob: str) -> Column:
    """Whether the text matches a key glob (``*`` and ``?`` wildcards)."""
    return col_of(c).like(glob_to_like(glob))


def full_match(c: str | Column, pattern: str) -> Column:
    """Regular expression matched against the whole text, case-sensitive."""
    return col_of(c).rlike(rf"\A(?:{pattern})\z")


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, a null differing from any non-null value."""
    return ~a.eqNullSafe(b)


def split_words(line: str | Column) -> Column:
    """Split a line on single spaces after removing its trailing spaces.

    Leading and inner empty tokens stay; a line of only spaces gives no word and
    an empty line one empty word. Tabs and carriage returns belong to words.
    """
    trimmed = F.regexp_replace(col_of(line), r" +\z", "")
    only_spaces = col_of(line).rlike(r"\A +\z")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
