"""Expressions for date keys (yyyymmdd integers) and calendar periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quayline.functions.core import ColumnOrName, as_column


def date_from_key(key_col: str) -> Column:
    """Convert a date key column to a date, returning null for invalid keys such as -1 or February 30.

    The date is computed arithmetically. An out-of-range day or month rolls over into a different month, so
    invalid keys are detected without string parsing or errors in ANSI mode.
    """
    month_sql = f"`{key_col}` DIV 100 % 100"
    epoch_months_sql = (
        f"CAST((`{key_col}` DIV 10000 - 1970) * 12 + {month_sql} - 1 AS INT)"
    )
    date_sql = f"date_add(add_months(DATE'1970-01-01', {epoch_months_sql}), CAST(`{key_col}` % 100 - 1 AS INT))"
    return F.expr(
        f"CASE WHEN `{key_col}` BETWEEN 10000101 AND 99991231 AND month({date_sql}) = {month_sql} THEN {date_sql} END"
    )


def resolve_date_column(df: DataFrame, column: str) -> Column:
    """Return a date expression for a column containing either date keys or dates."""
    is_date_key = isinstance(df.schema[column].dataType, IntegralType)
    return date_from_key(column) if is_date_key else F.col(column).cast("date")


def to_date_key(date_col: ColumnOrName) -> Column:
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before a date or TIMESTAMP_NTZ value, regardless of the session time zone."""
    return F.trunc(as_column(date_col).cast("date"), "week")


def iso_year(date_col: ColumnOrName) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), date_col)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is unaffected by the session or system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch."""
    seconds_sql = f"CAST(`{timestamp_col}` - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    return F.expr(f"CAST({seconds_sql} * 1000000 AS BIGINT)")
