"""SparkSession setup for CLI jobs, and temporary configuration overrides."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from quayline.sources import files

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression would double the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Sized so that a partition still fits in memory after Parquet expands several times over on decoding.
INPUT_BYTES_PER_PARTITION = 128 << 20
MAX_SHUFFLE_PARTITIONS = 100_000
# Spark sizes tasks by compressed bytes, but a hash table of narrow distinct rows needs about 20x that in memory.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("quayline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    AQE coalesces small partitions but cannot increase the partition count of an aggregation or a stream.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        num_partitions = min(
            files.total_bytes(spark, data_dir) // INPUT_BYTES_PER_PARTITION,
            MAX_SHUFFLE_PARTITIONS,
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def small_task_settings(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for high-cardinality aggregations.

    Uses small input splits and at least ``partitions`` shuffle partitions, with that minimum capped at
    ``MAX_SHUFFLE_PARTITIONS``.
    """
    num_partitions = max(
        min(partitions, MAX_SHUFFLE_PARTITIONS), int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return temporary_settings(
        spark, {**_SMALL_TASK_SETTINGS, SHUFFLE_PARTITIONS: str(num_partitions)}
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = True
) -> Iterator[None]:
    """Apply settings and restore the previous values on exit. If ``override`` is False, skip keys already set."""
    with _settings_lock:
        previous_values = {key: spark.conf.get(key, None) for key in settings}
        changed_keys = [
            key for key in settings if override or previous_values[key] is None
        ]
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in changed_keys:
                if previous_values[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_values[key])
