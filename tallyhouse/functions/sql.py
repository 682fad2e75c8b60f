"""Helpers for building columns from SQL strings, quoting, and common expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | bool | int | float | date | datetime | timedelta | None


def exprs(**expressions: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping from SQL strings. Each may reference earlier columns."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL strings to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def identifier(name: str) -> str:
    """Quote a column, table or database name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` values in UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        naive_utc = (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
        return f"TIMESTAMP_NTZ '{naive_utc.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}")


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def is_finite(number: str) -> str:
    """Return true if the number is not null, NaN or infinite."""
    return f"coalesce(abs(double({number})) < double('inf'), false)"


def round_half_up(number: str) -> str:
    """Round to the nearest integer, with ties away from zero.

    Doubling is exact and casting truncates towards zero, so this matches ``round`` while avoiding
    its slow decimal conversion.
    """
    return f"(bigint(2 * ({number})) - bigint({number}))"
