"""Bounded, deterministic sampling of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.core import row_count
from quayline.sources.workspace import materialize, materialize_counted

MAX_LABELS = 256
LOTS = 8
_HASH_RANGE = 1 << 53


def balanced_sample(
    df: DataFrame, key: str, max_rows: int, max_key_bytes: int | None = None
) -> DataFrame:
    """Sample distinct (``label``, ``key``) pairs by hash, giving each label an equal quota of ``max_rows``.

    Rows with a null label are dropped. The sample is split into ``LOTS`` hash buckets. Each row has its bucket
    (``lot``), its row number within that label and bucket (``place``) and its inverse sampling rate (``weight``).
    In each bucket, a label is capped at its share of ``max_rows`` and ``max_key_bytes``, but always keeps its first row.
    """
    labelled = df.select("label", key).where(F.col("label").isNotNull())
    label_counts, num_labels = materialize_counted(
        labelled.groupBy("label").agg(row_count().alias("rows"))
    )
    if num_labels > MAX_LABELS:
        raise ValueError(
            f"{num_labels} distinct labels are more than the {MAX_LABELS} that a classifier can take"
        )
    num_strata = max(num_labels, 1)
    weights = label_counts.select(
        "label",
        F.greatest(F.col("rows") * num_strata / max_rows, F.lit(1.0)).alias("weight"),
    )
    sampled = (
        labelled.join(F.broadcast(weights), "label")
        .withColumn("draw", F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)))
        .where(F.col("draw") * F.col("weight") < _HASH_RANGE)
        .distinct()
        .withColumn("lot", F.col("draw") % LOTS)
    )
    window = Window.partitionBy("label", "lot").orderBy("draw")
    key_bytes = F.octet_length(F.col(key).cast("string"))
    ranked = sampled.withColumns(
        {
            "place": F.row_number().over(window),
            "before": F.sum(key_bytes).over(window) - key_bytes,
        }
    )
    within_quota = F.col("place") <= max(max_rows // (num_strata * LOTS), 1)
    if max_key_bytes is not None:
        within_quota &= F.col("before") <= max_key_bytes // (num_strata * LOTS)
    return materialize(
        ranked.where(within_quota).select("label", key, "weight", "lot", "place")
    )
