"""Shared storage for checkpoints and job output, so that data survives executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


class CountedFrame(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    size: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or active_dir
            or _create_local_temp_dir(sc.master)
        )
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for the job under the checkpoint directory."""
    return out_dir or files.join(
        get_checkpoint_dir(spark), job_name, files.unique_name()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and return it with its lineage truncated."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_counted(df: DataFrame) -> CountedFrame:
    """Materialize ``df`` and count its rows in the same pass."""
    observation = Observation()
    checkpointed = materialize(df.observe(observation, F.expr("count(*) AS size")))
    return CountedFrame(checkpointed, observation.get["size"])


def _create_local_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="quayline-")
