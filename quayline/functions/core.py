"""Flag, sum and ratio expressions shared by all reports.

A flag is set when it is positive or true, a sum over no rows is 0, and division by zero returns null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

MILLION = 1e6


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_set(*flags: str) -> Column:
    """Check that all given integer or boolean flags are set. Never null; supports Parquet predicate pushdown."""
    return F.expr(
        " AND ".join(
            f"`{flag}` IS NOT NULL AND CAST(`{flag}` AS BIGINT) > 0" for flag in flags
        )
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null when the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``ratio`` as a percentage."""
    return ratio(as_column(numerator) * 100.0, denominator)


def in_millions(amount_col: str) -> Column:
    """Convert a dollar column to millions and suffix its name with ``_m``."""
    return (F.col(amount_col) / MILLION).alias(f"{amount_col}_m")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round dollars to cents so that rankings do not depend on floating-point summation order."""
    return F.round(amount, 2)


def row_count() -> Column:
    return F.expr("count(*)")


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    return or_zero(F.sum(value if where is None else F.when(where, as_column(value))))


def share(condition: Column) -> Column:
    """Return the fraction of a group's rows that match the condition, or null for empty input."""
    return ratio(F.count_if(condition), row_count())


def percent(condition: Column) -> Column:
    """Return the percentage of a group's rows that match the condition, or null for empty input."""
    return percent_of(F.count_if(condition), row_count())


def content_hash(df: DataFrame) -> Column:
    """Return an aggregate hash of the schema and values that is independent of row order and file layout.

    Row hashes are summed, which avoids shuffling the rows and, unlike XOR, does not cancel out duplicates.
    """
    # Spark's hash functions skip nulls, so hash a null indicator alongside each value.
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in df.columns)
    hash_sum = F.expr(f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(38)))")
    return F.sha2(
        F.concat_ws(" ", F.lit(df.schema.simpleString()), row_count(), hash_sum), 256
    )
