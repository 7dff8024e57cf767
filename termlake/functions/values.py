"""Helpers for quoting a feed's column names and casting its values to strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

# Nine significant digits (one before the decimal point) are enough to round-trip any 32-bit float.
FLOAT_FRACTION_DIGITS = 8


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that dots, hyphens, spaces and reserved words are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (ArrayType, MapType, StructType))


def cast_to_string(field: StructField) -> Column:
    """Cast a column to string, keeping its name. The result is independent of the session time zone and JVM."""
    return F.expr(f"{cast_to_string_sql(field)} AS {quoted(field.name)}")


def cast_to_string_sql(field: StructField) -> str:
    """Return the SQL expression for :func:`cast_to_string`. Nested values are serialized as JSON."""
    name = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        return f"string(timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    if isinstance(field.dataType, FloatType):
        return _shortest_float_sql(name)
    return f"to_json({name})" if is_nested(field.dataType) else f"string({name})"


def _shortest_float_sql(name: str) -> str:
    """Build SQL for a float's shortest round-trip string. Java before 19 prints extra digits in scientific notation.

    The rounding interval of a power of two extends twice as far above it as below. At each precision, therefore,
    try the decimal nearest to the float first, then the one nearest to the midpoint of that interval.
    """
    format_exprs = [
        f"format_string('%.{precision}E', {value})"
        for precision in range(1, FLOAT_FRACTION_DIGITS + 1)
        for value in (f"double({name})", f"double({name}) * {1 + 2**-26!r}D")
    ]
    shortest_expr = (
        "CASE "
        + " ".join(f"WHEN float({expr}) = {name} THEN {expr}" for expr in format_exprs)
        + " END"
    )
    normalized_expr = f"regexp_replace({shortest_expr}, 'E[+]?(-?)0?', 'E$1')"
    return f"if(contains(string({name}), 'E'), {normalized_expr}, string({name}))"
