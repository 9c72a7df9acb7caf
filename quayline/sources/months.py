"""Monthly partitioning of fact tables, so date range reads prune other months without listing or opening them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.sources.stored import StoredTable

# Entry in a stored table's metadata (``note``) naming the date key that its monthly partitions are derived from.
MONTH_PARTITION_KEY = "months_of"


class KeyRange(NamedTuple):
    """An inclusive range from ``first`` to ``last`` on the date key column ``key``."""

    key: str
    first: int
    last: int


def month_partition(date_key: str) -> Column:
    """Return the yyyymm partition value of a date key. Null keys and invalid months map to partition 0."""
    month = F.expr(f"try_cast(`{date_key}` AS BIGINT) DIV 100")
    return F.when(
        month.between(1000_01, 9999_12) & (month % 100).between(1, 12), month
    ).otherwise(0)


def month_partitions_in_range(
    table: StoredTable, key_range: KeyRange
) -> list[str] | None:
    """Return the partitions overlapping the range, or None if the table is not partitioned by month on that key."""
    if not table.exists() or table.note().get(MONTH_PARTITION_KEY) != key_range.key:
        return None
    return [
        month
        for month in table.partitions()
        if key_range.first // 100 <= int(month) <= key_range.last // 100
    ]
