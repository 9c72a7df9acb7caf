"""Deduplicate rows by key with minimal shuffling."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import row_count
from quayline.operators.combine import union_by_name
from quayline.operators.ranking import first_per_group
from quayline.sources.workspace import CountedFrame, materialize_counted

# The keys are integers, so this bounds the broadcast to a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def find_duplicate_keys(df: DataFrame, key: str) -> CountedFrame:
    """Return the values of an integer key that occur more than once. Only the key column is read and shuffled."""
    return materialize_counted(
        df.groupBy(key).agg(row_count().alias("_rows")).where("_rows > 1").select(key)
    )


def latest_per_key(
    df: DataFrame,
    key: str,
    version_col: str,
    duplicate_keys: CountedFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each non-null key.

    ``duplicate_keys`` must include every key that occurs more than once. If there are at most
    ``max_broadcast_keys``, they are broadcast and only their rows are shuffled. Otherwise all rows are shuffled.
    """
    if not duplicate_keys.size:
        return df
    if duplicate_keys.size > max_broadcast_keys:
        return first_per_group(df, [key], [F.desc(version_col)])
    duplicate_keys_df = F.broadcast(duplicate_keys.rows)
    latest_df = first_per_group(
        df.join(duplicate_keys_df, key, "left_semi"), [key], [F.desc(version_col)]
    )
    return union_by_name(
        [df.join(duplicate_keys_df, key, "left_anti"), latest_df]
    ).select(*df.columns)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle or state. Rows sharing a key must be identical.

    Streaming ``dropDuplicates`` has no map-side step, so it would shuffle all duplicates of a hot key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
