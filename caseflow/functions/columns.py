"""Scalar column expressions: lenient JSON numbers, dates and time zones.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal integer, optionally negative, with nothing around it, line breaks included.
_INTEGER = r"^-?[0-9]+\z"

_STRICT = {"allowSingleQuotes": "false"}


def integer_text(text: Column, kind: str = "bigint") -> Column:
    """The integer a JSON member holds, or NULL when it holds none.

    ``text`` is the member read as a string: a JSON integer arrives as its
    digits and a JSON string as its content, so ``5`` and ``"5"`` both give 5.
    Anything else (``"-"``, ``"n/a"``, ``1.5``, ``true``) and values outside
    the target type give NULL.
    """
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def valid_integer(text: Column, kind: str = "bigint") -> Column:
    """True when the member is absent, null or holds an integer of ``kind``."""
    return text.isNull() | integer_text(text, kind).isNotNull()


def lenient_count(text: Column) -> Column:
    """A measure as BIGINT: absent, null or unreadable counts as 0."""
    return F.coalesce(integer_text(text), F.lit(0).cast("bigint"))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date (``yyyy-MM-dd`` text) of an instant in time zone ``tz``.

    The instant is first rendered as wall-clock time in the session zone and
    then moved to ``tz``, so the result does not depend on the session setting.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd")


def parse_day(text: Column) -> Column:
    """A ``yyyyMMdd`` day id as a DATE, NULL when it is not one."""
    return F.try_to_date(text, "yyyyMMdd")


def day_id(day: Column) -> Column:
    """A DATE back to its ``yyyyMMdd`` text."""
    return F.date_format(day, "yyyyMMdd")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive per-row expression so Spark evaluates it exactly once per row.

    Catalyst pushes filters below projections by substituting column aliases
    with their expressions, so a filter on fields of a parsed JSON struct
    would re-parse the message once per reference. A generator output is
    never substituted: selecting ``evaluate_once(expr).alias(name)`` (an
    explode of a one-element array) pins the evaluation to one place.
    """
    return F.explode(F.array(expr))


def json_object(text: Column, schema: T.StructType) -> Column:
    """The JSON object that ``text`` is, or NULL if it is anything else: blank, cut, followed by more text."""
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), _STRICT)
    return F.transform(F.array(whole), lambda found: F.when(F.size(found) == 1, F.get(found, 0)))[0]


def json_objects(text: Column, schema: T.StructType) -> Column:
    """The array of JSON objects that ``text`` is, or NULL if it is anything else, such as an array with a null."""
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.ArrayType(schema)), _STRICT)
    return F.transform(F.array(whole), lambda found: F.when(
        (F.size(found) == 1) & ~F.exists(F.get(found, 0), F.isnull), F.get(found, 0)))[0]


# The same rules as SQL expression text, for projections built with ``selectExpr``:
# a projection of many such columns then costs one call into the JVM instead of one
# per expression node.

def integer_sql(field: str, kind: str = "BIGINT") -> str:
    """SQL text of :func:`integer_text` for the field reference ``field``."""
    return f"CASE WHEN {field} RLIKE r'{_INTEGER}' THEN TRY_CAST({field} AS {kind}) END"


def valid_integer_sql(field: str, kind: str = "BIGINT") -> str:
    """SQL text of :func:`valid_integer`."""
    return f"({field} IS NULL OR {integer_sql(field, kind)} IS NOT NULL)"


def lenient_count_sql(field: str) -> str:
    """SQL text of :func:`lenient_count`."""
    return f"COALESCE({integer_sql(field)}, CAST(0 AS BIGINT))"


def int_key_bytes(key: Column) -> Column:
    """An integer message key as the 4-byte big-endian value a Kafka producer writes."""
    return F.unhex(F.lpad(F.hex(key.cast("bigint").bitwiseAND(F.lit(4294967295))), 8, "0"))


def key_from_bytes(raw: Column) -> Column:
    """A 4-byte big-endian message key back to a signed INT (two's complement)."""
    unsigned = F.conv(F.hex(raw), 16, 10).cast("bigint")
    return (((unsigned + F.lit(2147483648)) % F.lit(4294967296)) - F.lit(2147483648)).cast("int")
