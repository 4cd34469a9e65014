"""Decoding of change messages: one JSON change envelope per topic record.

A change envelope holds the rows changed by one statement (``data``), the
earlier values of updated columns (``old``), the origin (``database``,
``table``), the operation (``type``), a schema-change flag (``isDdl``) and two
epoch-millisecond times (``es`` at the source, ``ts`` at capture).

The value text is parsed exactly once per record: the parsed struct is carried
through a one-element ``explode``, which keeps Catalyst from pushing later
filters below it and evaluating ``from_json`` again for every condition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())

# Every field an envelope may carry, with the type it is decoded to. Scalar
# times and ids are decoded as text and cast afterwards, so that a number
# written as a JSON string does not make the whole record unreadable.
ENVELOPE_FIELDS: dict[str, T.DataType] = {
    "data": T.ArrayType(_TEXT_MAP),
    "old": T.ArrayType(_TEXT_MAP),
    "database": T.StringType(),
    "table": T.StringType(),
    "type": T.StringType(),
    "isDdl": T.BooleanType(),
    "sql": T.StringType(),
    "es": T.StringType(),
    "ts": T.StringType(),
    "id": T.StringType(),
    "pkNames": T.ArrayType(T.StringType()),
    "mysqlType": _TEXT_MAP,
    "sqlType": _TEXT_MAP,
}
_NUMERIC_TEXT = ("es", "ts", "id")
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fields the click and change jobs need; parsing fewer fields builds fewer maps.
CHANGE_FIELDS = ("data", "old", "database", "table", "type", "isDdl", "es", "ts", "pkNames")
CLICK_FIELDS = ("data", "database", "table", "type", "isDdl")



def envelope_schema(fields: Iterable[str] | None = None, row_fields: Sequence[str] | None = None) -> T.StructType:
    """The decoding schema for the given envelope fields (all when None).

    With ``row_fields`` the changed rows (``data`` and ``old``) are decoded as
    structs of just those text fields instead of full maps: the parser then
    skips every other field of every row, which is markedly cheaper.
    """
    names = list(ENVELOPE_FIELDS) if fields is None else list(fields)
    for required in ("isDdl",):
        if required not in names:
            names.append(required)
    types = dict(ENVELOPE_FIELDS)
    if row_fields is not None:
        narrow = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in row_fields]))
        types["data"] = types["old"] = narrow
    return T.StructType([T.StructField(n, types[n]) for n in names])


def alone_in_array(value: str = "value"):
    """A JSON text as the first of two array elements; parsed, there are two only if it is one whole value."""
    return F.concat(F.lit("["), F.col(value), F.lit(",{}]"))


def not_blank(value: str = "value"):
    """True when the text has a character other than space, tab, CR or LF."""
    return F.col(value).isNotNull() & F.col(value).rlike("[^ \t\r\n]")


def drop_empty(messages: DataFrame, value: str = "value") -> DataFrame:
    """Skip records whose value is null, empty or only white space."""
    return messages.filter(not_blank(value))


def _passthrough(messages: DataFrame, value: str) -> list[str]:
    return [c for c in messages.columns if c != value]


def parse_envelopes(
    messages: DataFrame,
    fields: Iterable[str] | None = None,
    value: str = "value",
    keep_value: bool = False,
    strict: bool = False,
    valid_only: bool = False,
    row_fields: Sequence[str] | None = None,
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Decode each record's value into envelope columns plus ``reject_reason``.

    A record is a valid envelope when its value is a JSON object whose
    ``isDdl`` is a boolean and, when ``isDdl`` is false, whose ``data`` is an
    array. Valid records have a null ``reject_reason``; for the others the
    reason is set and every envelope column is null. The other columns of
    ``messages`` pass through unchanged. With ``strict`` the first rejected
    record fails the job instead, naming the reason.

    With ``valid_only`` only the valid envelopes are returned, filtered right
    after the parse; the fields need no masking then, which keeps the
    expressions of jobs that only read row changes short. ``row_fields``
    decodes only those fields of each changed row (see ``envelope_schema``).

    Row changes are also rejected when one of the times and ids in ``numbers``
    is missing or not a whole JSON number; numbers written as text are not taken.
    """
    schema = envelope_schema(fields, row_fields)
    schema = T.StructType([T.StructField(f.name, T.LongType() if f.name in numbers else f.dataType) for f in schema])
    names = schema.names
    keep = _passthrough(messages, value) + ([value] if keep_value else [])
    parsed = messages.select(
        *keep, F.explode(F.array(F.from_json(alone_in_array(value), T.ArrayType(schema), STRICT_JSON))).alias("_env"))
    env = F.get("_env", F.lit(0))
    reason = (
        F.when(env.isNull() | (F.size("_env") != 2), F.lit("not a JSON object"))
        .when(env["isDdl"].isNull(), F.lit("isDdl missing or not a boolean"))
    )
    if "data" in names:
        reason = reason.when(~env["isDdl"] & env["data"].isNull(), F.lit("data missing or not an array"))
    for name in numbers:
        reason = reason.when(~env["isDdl"] & env[name].isNull(), F.lit(f"{name} missing or not a whole number"))
    if strict:
        failure = F.raise_error(F.concat(F.lit("rejected change message: "), reason))
        reason = F.when(reason.isNull(), F.lit(None).cast("string")).otherwise(failure.cast("string"))

    def field(n: str):
        c = env[n]
        return c.try_cast("bigint") if n in _NUMERIC_TEXT else c

    if valid_only:
        return parsed.filter(reason.isNull()).select(
            *keep, *[field(n).alias(n) for n in names], F.lit(None).cast("string").alias("reject_reason")
        )
    out = parsed.select(*keep, "_env", reason.alias("reject_reason"))
    valid = F.col("reject_reason").isNull()
    return out.select(*keep, *[F.when(valid, field(n)).alias(n) for n in names], "reject_reason")


def row_envelopes(envelopes: DataFrame) -> DataFrame:
    """Valid envelopes of row changes: ``isDdl`` false and ``data`` an array."""
    if "data" not in envelopes.columns:
        raise ValueError("row changes need the data field decoded")
    return envelopes.filter(F.col("reject_reason").isNull() & ~F.col("isDdl"))


def ddl_envelopes(envelopes: DataFrame) -> DataFrame:
    """Valid envelopes of schema changes."""
    return envelopes.filter(F.col("reject_reason").isNull() & F.col("isDdl"))


def explode_rows(envelopes: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per element of ``data``, identical elements kept apart.

    Adds ``row_pos`` (from 0), ``op`` (the envelope type), ``row`` (the element
    as a text map) and ``old`` (element ``row_pos`` of ``old``, or null when
    ``old`` is null or shorter). Envelope columns in ``keep`` pass through.
    """
    rows = row_envelopes(envelopes)
    keep = [c for c in (keep if keep is not None else rows.columns) if c not in ("data", "old", "type")]
    has_old = "old" in rows.columns
    exploded = rows.select(
        *keep,
        F.col("type").alias("op"),
        *([F.col("old").alias("_old")] if has_old else []),
        F.posexplode("data").alias("row_pos", "row"),
    )
    old = F.get(F.col("_old"), F.col("row_pos")) if has_old else F.lit(None).cast(_TEXT_MAP)
    return exploded.select(*keep, "op", F.col("row_pos").cast("int").alias("row_pos"), "row", old.alias("old"))


def message_changes(messages: DataFrame, fields: Iterable[str] = CHANGE_FIELDS) -> DataFrame:
    """Records to change rows in one plan: skip blanks, decode, keep row changes, explode."""
    return explode_rows(parse_envelopes(drop_empty(messages), fields, valid_only=True))


def json_object_keys_strict(value: str = "value"):
    """Distinct top-level keys of a value that is one strict JSON object, else null.

    Leading byte-order marks, non-objects and text after the closing brace
    make the value unreadable.
    """
    v = F.col(value)
    only = F.from_json(alone_in_array(value), "array<struct<isDdl: string>>", STRICT_JSON)
    strict = v.rlike(r"^[ \t\r\n]*\{") & (F.size(only) == 2)
    return F.when(strict, F.array_distinct(F.json_object_keys(v)))


def key_profile(messages: DataFrame, value: str = "value") -> DataFrame:
    """How many messages carry each top-level key, over a whole message log."""
    keys = messages.select(F.explode(json_object_keys_strict(value)).alias("json_key"))
    return keys.groupBy("json_key").agg(F.count(F.lit(1)).alias("messages"))
