"""Language identification using sparse logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled texts. The classifier trains on a bounded sample that stays on
the executors: each shard (the ``lot`` column) runs FTRL from the shared state, and the updates are averaged after
each epoch. A holdout split of the sample calibrates the temperature. Prediction needs no shuffle.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from quayline.llm.sampling import balanced_sample
from quayline.llm.texts import (
    MEGABYTE,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    map_slices,
    map_texts,
    lookup_indices,
    sanitize_text,
    slice_by_bytes,
    to_struct_array,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
HASH_BITS = 18

_NUM_BUCKETS = 1 << HASH_BITS
# A slice's row index and the bucket must fit in 32 bits together. Small slices also fit in the CPU cache.
_SLICE_BYTES = MEGABYTE // 4
_BATCH_BYTES = MEGABYTE // 16
_HOLDOUT_INTERVAL = 8
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_rows`` and ``max_bytes`` limit the size of the training sample."""

    max_rows: int = 16_000
    max_bytes: int = 128 * MEGABYTE
    epochs: int = 3
    learner: FtrlOptimizer = FtrlOptimizer()


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout. A text without letters has no entries."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram hash ``buckets`` seen in training, each with its ``idf`` and one weight per language."""

    languages: list[str]
    buckets: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def tf_idf(self, counts: SparseVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's row index in ``weights`` and its L2-normalized TF-IDF value."""
        row_by_bucket = np.zeros(_NUM_BUCKETS, np.int32)
        idf_by_bucket = np.zeros(_NUM_BUCKETS, np.float32)
        row_by_bucket[self.buckets], idf_by_bucket[self.buckets] = (
            np.arange(len(self.buckets)),
            self.idf,
        )
        values = (1 + np.log(counts.values, dtype=np.float32)) * idf_by_bucket[
            counts.buckets
        ]
        norms = np.sqrt(_sum_ranges(values**2, counts.offsets))
        return row_by_bucket[counts.buckets], values / np.repeat(
            np.maximum(norms, 1), np.diff(counts.offsets)
        )

    def logits(self, counts: SparseVectors) -> np.ndarray:
        rows, values = self.tf_idf(counts)
        columns = [
            _sum_ranges(weights[rows] * values, counts.offsets)
            for weights in self.weights.T
        ]
        return np.stack(columns, axis=1, dtype=np.float64)


def fit_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on the text and language columns only. Rows with a null language or no letters are ignored."""
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    )
    labelled = labelled.where(F.col("label").isNotNull())
    sample = balanced_sample(labelled, "text", config.max_rows, config.max_bytes).where(
        r"text RLIKE r'\p{L}'"
    )
    languages, n_shards = sample.agg(
        F.sort_array(F.collect_set("label")), F.size(F.collect_set("lot"))
    ).first()
    buckets, idf = _compute_idf(labelled.select("text"))
    state = np.zeros((2, len(buckets), len(languages)), np.float32)
    model = LanguageModel(languages, buckets, idf, state[0].copy())
    if not languages:
        return model
    is_holdout = F.col("place") % _HOLDOUT_INTERVAL == 0
    for _ in range(config.epochs):
        state += (
            _sum_epoch_updates(sample.where(~is_holdout), model, state, config.learner)
            / n_shards
        )
    model = replace(model, weights=np.asfortranarray(config.learner.weights(state)))
    return replace(
        model, temperature=_calibrate_temperature(sample.where(is_holdout), model)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the predicted language ``lang_pred`` of its full text, and probability ``score``.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the model had no training
    data. Ties are broken by language name, ascending. Null ids and duplicate rows are preserved, empty input yields
    empty output, and other columns are ignored.
    """
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict(texts: pa.StringArray) -> pa.Array:
        label_indices = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages:
            counts = count_ngrams(texts)
            has_letter = np.diff(counts.offsets) > 0
            probabilities = softmax(
                model.logits(counts)[has_letter] / model.temperature
            )
            label_indices[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return to_struct_array(lang_pred=labels.take(label_indices), score=scores)

    prediction = map_texts(
        predict, text_col, "lang_pred string, score double", _SLICE_BYTES
    )
    return docs.select(
        F.col(id_col).alias("doc_id"), prediction.alias("prediction")
    ).select("doc_id", "prediction.*")


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the hashed n-grams in each text after normalizing it to lowercase words delimited by single spaces."""
    codes, offsets = _to_normalized_code_points(texts)
    row_bits = offsets_to_parent_indices(offsets).view(np.uint32) << HASH_BITS
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for end_offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[end_offset:]) * _GOLDEN_RATIO
        hashes ^= hashes >> 15
        start_row_bits = row_bits[: len(hashes)]
        keys.append(
            (start_row_bits | hashes >> (32 - HASH_BITS))[
                start_row_bits == row_bits[end_offset:]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.arange(len(texts) + 1, dtype=np.uint32) << HASH_BITS
    return SparseVectors(
        np.searchsorted(unique_keys, bounds),
        (unique_keys & (_NUM_BUCKETS - 1)).astype(np.int64),
        counts,
    )


def _to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of all texts and per-text offsets. Texts without letters become empty."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))
    raw_codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    code_counts = np.bincount(raw_codes)
    code_map = np.full(len(code_counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(code_counts), bool)
    for code in np.flatnonzero(code_counts).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            code_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    codes = code_map[raw_codes]
    keep = codes != _SPACE
    keep[1:] |= keep[:-1].copy()
    keep[offsets[:-1]] = True
    keep &= np.repeat(
        np.logical_or.reduceat(is_letter[raw_codes], offsets[:-1]), np.diff(offsets)
    )
    return codes[keep], offsets - np.searchsorted(np.flatnonzero(~keep), offsets)


def _sum_ranges(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def _compute_idf(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and their smoothed IDF. An extra sentinel bucket tracks the document count."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
            counts = count_ngrams(batch["text"][rows])
            np.add.at(totals, counts.buckets, 1)
            totals[_NUM_BUCKETS] += np.count_nonzero(np.diff(counts.offsets))
        return pa.record_batch(
            {"bucket": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = map_slices(
        count_doc_frequencies, texts, "bucket long, texts long", 64 * MEGABYTE
    )
    table = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets = table["bucket"].to_numpy()
    frequencies = table["texts"].to_numpy()
    return buckets[:-1], (
        1 + np.log((1 + frequencies[-1:]) / (1 + frequencies[:-1]))
    ).astype(np.float32)


def _sum_epoch_updates(
    sample: DataFrame, model: LanguageModel, state: np.ndarray, optimizer: FtrlOptimizer
) -> np.ndarray:
    """Train each shard for one epoch and return the sum of their state updates."""

    def train_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by([("place", "descending"), ("label", "ascending")])
        local_state = state.copy()
        texts = rows["text"].combine_chunks()
        classes = lookup_indices(rows["label"], model.languages)
        for batch in slice_by_bytes(texts, _BATCH_BYTES):
            counts = count_ngrams(texts[batch])
            features, values = model.tf_idf(counts)
            features, columns = np.unique(features, return_inverse=True)
            examples = np.zeros((len(counts.offsets) - 1, len(features)), np.float32)
            examples[offsets_to_parent_indices(counts.offsets), columns] = values
            optimizer.learn(local_state, features, examples, classes[batch])
        delta = (local_state - state).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    deltas = sample.groupBy("lot").applyInArrow(train_shard, "cell long, change float")
    table = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    total_delta = np.zeros(state.size, np.float32)
    total_delta[table["cell"].to_numpy()] = table["change"].to_numpy()
    return total_delta.reshape(state.shape)


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    n_languages = len(model.languages)

    def compute_logits(texts: pa.StringArray) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * n_languages,
            model.logits(count_ngrams(texts)).ravel(),
        )

    table = holdout.select(
        "label",
        map_texts(compute_logits, "text", "array<double>", _SLICE_BYTES).alias(
            "logits"
        ),
    ).toArrow()
    logits = pc.list_flatten(table["logits"]).to_numpy().reshape(-1, n_languages)
    return fit_temperature(logits, lookup_indices(table["label"], model.languages))
