"""Exact bitmap-based distinct counts that shuffle up to 64 times fewer rows than ``count_distinct``.

IDs are mostly sequential, so 64 consecutive IDs can be packed into one row as a 64-bit word. Tasks combine their
words with bitwise OR before the shuffle, and the set bits are counted after it. Sparse or non-integer IDs fall
back to one word each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quayline.functions.core import row_count

ID_WORD = "id_word"
ID_BIT = "id_bit"


def with_id_bits(df: DataFrame, key: str) -> DataFrame:
    """Add each key's word index (``id_word``) and bit mask (``id_bit``). Both are null for a null key."""
    if isinstance(df.schema[key].dataType, IntegralType):
        word_sql = f"shiftright(CAST(`{key}` AS BIGINT), 6)"
        bit_sql = f"shiftleft(1L, CAST(`{key}` & 63 AS INT))"
    else:
        word_sql = f"`{key}`"
        bit_sql = f"IF(`{key}` IS NULL, NULL, 1L)"
    return df.selectExpr("*", f"{word_sql} AS {ID_WORD}", f"{bit_sql} AS {ID_BIT}")


def id_bitmap_agg(condition: Column | None = None) -> Column:
    """Return an aggregate expression for the bitmap of IDs in one ``id_word`` with a row matching ``condition``."""
    return F.bit_or(ID_BIT if condition is None else F.when(condition, F.col(ID_BIT)))


def count_bitmap_ids(bitmap_col: str) -> Column:
    """Return an aggregate expression that counts the IDs in an ``id_bitmap_agg`` column across distinct words."""
    return F.expr(f"coalesce(sum(bit_count({bitmap_col})), 0)")


def sums_and_distinct_counts(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    distinct: Mapping[str, Column | None],
    **sums: Column,
) -> DataFrame:
    """Compute distinct counts of ``key`` and the given ``sums`` for each group.

    ``distinct`` maps each count's column name to a filter condition (None for all rows). ``sums`` must be additive
    aggregates, such as totals and row counts. Aggregates over zero rows are 0.
    """
    bitmaps_df = (
        with_id_bits(df, key)
        .groupBy(*by, ID_WORD)
        .agg(
            *(
                id_bitmap_agg(condition).alias(name)
                for name, condition in distinct.items()
            ),
            *(aggregate.alias(name) for name, aggregate in sums.items()),
        )
    )
    return bitmaps_df.groupBy(*by).agg(
        *(count_bitmap_ids(name).alias(name) for name in distinct),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sums),
    )


def count_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``surplus``: the row count minus distinct non-null keys, 0 for a valid primary key."""
    counts_df = sums_and_distinct_counts(
        df.select(key), [], key, {"keys": None}, all_rows=row_count()
    )
    return counts_df.selectExpr("all_rows - keys AS surplus")
