import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from quayline.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from quayline.llm.language_id import fit_language_model, identify_language, count_ngrams
from quayline.llm.queries import document_languages
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    write_tables,
)
from tests.support import by_key, make_df, values

# Three synthetic languages, each with its own alphabet.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cy": "абвгдежз"}


def labelled_rows(rows_per_language):
    languages = list(LETTERS) * rows_per_language
    return [
        (doc_id, random_text(doc_id, 25, letters=LETTERS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *labelled_rows(80),
        (900, None, "aa"),
        (901, "123", "zz"),
        (902, "abc", None),
    ]
    return fit_language_model(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )


def test_ngrams_are_counted_per_text():
    texts = ["Abab, AB!", "", "12 \u0301", "é", "x" * 1000]
    normalized = [" abab ab ", "", "", " é ", f" {'x' * 1000} "]
    counts = count_ngrams(pa.array(texts))
    for text, start, stop in zip(normalized, counts.offsets, counts.offsets[1:]):
        ngrams = Counter(
            text[pos : pos + n] for n in (1, 2, 3) for pos in range(len(text) - n + 1)
        )
        assert sorted(counts.values[start:stop]) == sorted(ngrams.values())


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(2)
    optimizer = FtrlOptimizer(l1=25.0)
    state = np.zeros((2, 20, 2))
    for _ in range(200):
        examples = rng.normal(size=(4, 20))
        optimizer.learn(
            state, np.arange(20), examples, (examples[:, 0] > 0).astype(int)
        )
    weights = optimizer.weights(state)
    assert weights[0, 0] < 0 < weights[0, 1] and np.count_nonzero(weights[1:]) <= 4


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(size=(5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.12)


def test_idf_is_computed_over_all_labelled_docs(model):
    assert model.languages == list(LETTERS)
    doc_freqs = Counter(
        bucket
        for _, text, _ in labelled_rows(80)
        for bucket in count_ngrams(pa.array([text])).buckets
    )
    expected = {
        bucket: 1 + np.log(241 / (1 + count)) for bucket, count in doc_freqs.items()
    }
    assert dict(zip(model.buckets, model.idf)) == pytest.approx(expected)


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    mixed_text = f"{random_text(1, 5000, letters=LETTERS['aa'][:2])} {random_text(2, 100_000, letters=LETTERS['cy'])}"
    uppercase_text = random_text(3, 20, letters=LETTERS["bb"]).upper()
    predicted = identify_language(
        documents(spark, [(1, mixed_text), (2, uppercase_text)]), model
    )
    assert values(predicted, "doc_id", "lang_pred") == [(1, "cy"), (2, "bb")]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (30, "12 + ² _ 🚚 \u0301")]
    predicted = identify_language(documents(spark, rows), model).collect()
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predicted
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.33 < row.score <= 1
        for row in predicted
    )


def test_ties_are_broken_by_language_name(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert values(
        identify_language(documents(spark, [(1, "x")]), zero_weight_model),
        "lang_pred",
        "score",
    ) == [("aa", 1 / 3)]


def test_language_is_undetermined_without_training_data(spark, tmp_path):
    assert document_languages(spark, write_tables(tmp_path / "none")).count() == 0
    unlabelled_dir = write_tables(tmp_path / "unlabelled", documents=[(1, "text")])
    assert values(document_languages(spark, unlabelled_dir), "lang_pred", "score") == [
        ("und", 0.0)
    ]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = labelled_rows(4)
    held_out = {
        doc_id for doc_id, _, _ in rows if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    data_dir = write_tables(
        tmp_path,
        documents=[
            (n, text, "xx" if n in held_out else lang) for n, text, lang in rows
        ],
    )
    predicted = values(
        document_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert held_out and predicted == [
        (doc_id, doc_id in held_out, lang) for doc_id, _, lang in rows
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = by_key(document_languages(spark, sample_dir).where("held_out"), "doc_id")
    accuracy = np.mean(
        [row.lang_pred == true_labels[doc_id] for doc_id, row in held_out.items()]
    )
    assert accuracy > 0.95
    assert np.mean([row.score for row in held_out.values()]) == pytest.approx(
        accuracy, abs=0.04
    )
