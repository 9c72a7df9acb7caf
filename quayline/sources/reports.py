"""Report sinks. Each evaluates its input once and returns the result for reuse."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.workspace import materialize

Record = dict[str, Any]
Headline = Callable[[list[Record]], Record]


def collect_records(df: DataFrame) -> list[Record]:
    """Collect rows to the driver as dicts.

    Use only for results that do not grow with data volume, such as one row per check, table or column.
    """
    return [row.asDict(recursive=True) for row in df.collect()]


def write_summary(
    df: DataFrame, path: str, summary_fn: Headline | None = None
) -> DataFrame:
    """Write a fixed-size result as one JSON document: the fields from ``summary_fn``, followed by ``rows``."""
    records = collect_records(df)
    files.write_json(
        df.sparkSession,
        path,
        {**(summary_fn(records) if summary_fn else {}), "rows": records},
    )
    return literal_frame(df.sparkSession, records, df.schema)


def write_snapshot(df: DataFrame, folder: str, file_format: str = "json") -> DataFrame:
    """Write a result of any size from the executors as a new timestamped snapshot under ``folder``."""
    materialized_df = materialize(df)
    writer = materialized_df.write.format(file_format).options(
        header=True, ignoreNullFields=False
    )
    writer.save(files.join(folder, files.unique_name()))
    return materialized_df
