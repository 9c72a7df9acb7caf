"""Score text toxicity using ordinal regression on words and word stems.

Spark draws a bounded sample of the labelled documents, counts all its terms and selects those that are significantly
more frequent in abusive texts. The model is fitted on sparse counts of the selected terms. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import ColumnOrName
from quayline.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from quayline.llm.sampling import balanced_sample
from quayline.llm.texts import (
    MEGABYTE,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    map_slices,
    map_texts,
    lookup_indices,
    split_words,
    to_struct_array,
)
from quayline.sources.workspace import materialize

# Word prefixes of these lengths approximate stems in any language.
STEM_LENGTHS = (3, 4, 5, 6, 7)
_SLICE_BYTES = 2 * MEGABYTE


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the labelled sample and ``max_terms`` caps the vocabulary.

    A term needs a G statistic of at least ``min_evidence``, and a rate in abusive texts of at least ``min_lift`` times
    its rate in clean texts.
    """

    max_rows: int = 24_000
    max_terms: int = 4_000
    min_evidence: float = 15.0
    min_lift: float = 3.0
    l2: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression model with one weight per term and a threshold between each pair of adjacent ``grades``."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def rate(self, text: ColumnOrName) -> Column:
        """Return a struct of the expected ``severity``, the median ``grade`` and ``toxic_probability``, P(grade > 0)."""

        def score_texts(texts: pa.StringArray) -> pa.Array:
            exceedance_probs = exceedance_probabilities(
                _extract_features(texts, self.terms).times(self.weights),
                self.thresholds,
            )
            grade_probs = -np.diff(exceedance_probs, prepend=1.0, append=0.0)
            return to_struct_array(
                severity=grade_probs @ self.grades,
                grade=self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(
                    np.int32
                ),
                toxic_probability=grade_probs[:, self.grades > 0]
                .sum(axis=1)
                .clip(0, 1),
            )

        return map_texts(
            score_texts,
            text,
            "severity double, grade int, toxic_probability double",
            _SLICE_BYTES,
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    grade_col: str = "toxic",
    split_top_grade: bool = False,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on integer grades, where 0 is clean and higher is more severe.

    Binary labels carry no severity information. For these, ``split_top_grade`` promotes the top-grade texts that score
    above their median in an initial fit by one grade, then refits. Labels with a null id, a null grade or no matching
    document are ignored; a text with two grades counts under both. With no labels, the model predicts all texts clean.
    """
    valid_labels_df = labels_df.select(
        F.col(id_col).alias("doc_id"), F.col(grade_col).cast("int").alias("label")
    ).dropna()
    sampled_labels_df = F.broadcast(
        balanced_sample(valid_labels_df, "doc_id", config.max_rows)
    )
    texts_df = docs_df.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    # Keep one text per id so that duplicate ids cannot push the sample over its size limit.
    examples_df = materialize(
        texts_df.join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
    )
    terms = _select_discriminative_terms(examples_df, config)
    features, grades, sample_weights = _build_training_data(examples_df, terms)

    def fit(grades: np.ndarray) -> ToxicityModel:
        levels, ranks = np.unique(grades, return_inverse=True)
        weights, thresholds = fit_ordinal(features, ranks, sample_weights, config.l2)
        return ToxicityModel(
            terms, weights, thresholds, levels if len(levels) else np.zeros(1, np.int32)
        )

    model = fit(grades)
    if not (split_top_grade and terms):
        return model
    scores = features.times(model.weights)
    is_top_grade = grades == grades.max()
    return fit(grades + (is_top_grade & (scores > np.median(scores[is_top_grade]))))


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, a ``toxic`` flag and the fields of ``ToxicityModel.rate``.

    A row is toxic only if its probability is strictly greater than ``threshold``. Null or empty texts score the same
    as any text with no model terms. Long texts are not truncated, and scores are not normalised by length. Null ids
    and duplicate rows pass through, empty input produces empty output, and other columns are ignored.
    """
    scored_df = docs_df.select(
        F.col(id_col).alias("doc_id"), model.rate(text_col).alias("rating")
    )
    return scored_df.select(
        "doc_id",
        (F.col("rating.toxic_probability") > threshold).alias("toxic"),
        "rating.*",
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, preserving all columns."""
    return docs_df.where(model.rate(text_col)["toxic_probability"] <= threshold)


def _select_discriminative_terms(
    examples_df: DataFrame, config: TrainingConfig
) -> list[str]:
    """Return the terms associated with abusive texts, by descending G statistic. Duplicate texts count once."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, terms = _count_terms(batch["text"])
        is_abusive = batch["abusive"].to_numpy(zero_copy_only=False)[counts.rows]
        abusive, clean = (
            np.bincount(counts.columns[mask], minlength=len(terms))
            for mask in (is_abusive, ~is_abusive)
        )
        return pa.record_batch({"term": terms, "abusive": abusive, "clean": clean})

    texts_df = examples_df.select(
        "text", (F.col("label") > 0).alias("abusive")
    ).distinct()
    n_abusive, n_clean = texts_df.agg(
        F.count_if("abusive"), F.count_if(~F.col("abusive"))
    ).first()
    if not n_abusive or not n_clean:
        return []
    abusive, clean = F.col("abusive"), F.col("clean")
    unpooled_log_likelihood = _log_likelihood(abusive, n_abusive) + _log_likelihood(
        clean, n_clean
    )
    ranked_df = (
        map_slices(
            count_doc_frequencies,
            texts_df,
            "term string, abusive long, clean long",
            _SLICE_BYTES,
        )
        .groupBy("term")
        .agg(F.sum(abusive).alias("abusive"), F.sum(clean).alias("clean"))
        .where(abusive / n_abusive >= config.min_lift * clean / n_clean)
        .withColumn(
            "evidence",
            2
            * (
                unpooled_log_likelihood
                - _log_likelihood(abusive + clean, n_abusive + n_clean)
            ),
        )
        .where(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "term")
    )
    return [row.term for row in ranked_df.take(config.max_terms)]


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood at the observed rate, ``successes / trials``."""
    return sum(
        F.when(count > 0, count * F.log(count / trials)).otherwise(0.0)
        for count in (successes, trials - successes)
    )


def _build_training_data(
    examples_df: DataFrame, terms: list[str]
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the features, grades and sample weights. The weights correct for sampling and have a mean of 1."""

    def vectorize(texts: pa.StringArray) -> pa.Array:
        features = _extract_features(texts, terms)
        offsets = sizes_to_offsets(np.bincount(features.rows, minlength=len(texts)))
        return to_struct_array(
            columns=to_list_array(offsets, features.columns),
            values=to_list_array(offsets, features.values),
        )

    vector = map_texts(
        vectorize, "text", "columns array<long>, values array<double>", _SLICE_BYTES
    )
    vectors_df = examples_df.withColumn("vector", vector).select(
        "doc_id", "label", "weight", "vector.*"
    )
    table = vectors_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    column_indices, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    row_indices = offsets_to_parent_indices(
        sizes_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
    )
    weights = table["weight"].to_numpy()
    features = SparseMatrix(
        row_indices, column_indices, values, (len(table), len(terms))
    )
    return (
        features,
        table["label"].to_numpy(),
        weights * len(table) / max(weights.sum(), 1),
    )


def _extract_features(texts: pa.Array, terms: list[str]) -> SparseMatrix:
    counts, _ = _count_terms(texts, pa.array(terms, pa.string()))
    return counts._replace(values=np.log1p(counts.values))


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array]:
    """Return the document-term count matrix and its vocabulary, which is built from the texts if not given."""
    tokens = split_words(texts)
    encoded = tokens.values.dictionary_encode()
    terms, token_indices = _extract_terms(encoded.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    column_indices = lookup_indices(terms, vocabulary)
    column_indices, token_indices = (
        column_indices[column_indices >= 0],
        token_indices[column_indices >= 0],
    )
    terms_per_token = np.bincount(token_indices, minlength=len(encoded.dictionary))
    matched_terms = to_list_array(
        sizes_to_offsets(terms_per_token),
        column_indices[np.argsort(token_indices, kind="stable")],
    ).take(encoded.indices)
    row_indices = offsets_to_parent_indices(
        matched_terms.offsets.to_numpy()[tokens.offsets.to_numpy()]
    )
    cell_keys, counts = np.unique(
        row_indices.astype(np.int64) << 32 | matched_terms.values.to_numpy(),
        return_counts=True,
    )
    return (
        SparseMatrix(
            cell_keys >> 32,
            cell_keys & 0xFFFFFFFF,
            counts,
            (len(texts), len(vocabulary)),
        ),
        vocabulary,
    )


def _extract_terms(tokens: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Extract lowercase words and their stems (suffixed with ``*``), along with each term's source token index."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    words = parts.values
    token_indices = offsets_to_parent_indices(parts.offsets.to_numpy())
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    source_indices = [token_indices[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
        source_indices.append(token_indices[lengths >= length])
    return pa.concat_arrays(terms), np.concatenate(source_indices)
