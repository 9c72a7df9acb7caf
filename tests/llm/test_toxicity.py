import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.llm.ordinal import SparseMatrix, fit_ordinal
from quayline.llm.queries import read_corpus_table
from quayline.llm.sampling import balanced_sample
from quayline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import by_key, make_df, values

# Made-up placeholder words for mild and severe toxicity.
TOXIC_WORDS = ["", "zwokky", "jyxxvor"]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 30)} {TOXIC_WORDS[doc_id % 3]}")
        for doc_id in range(240)
    ]
    labels = [(doc_id, doc_id % 3) for doc_id in range(240)] + [
        (None, 2),
        (0, None),
        (999, 2),
        (1, 1),
    ]
    return documents(spark, rows), make_df(spark, "doc_id long, toxic int", labels)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_ordinal_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.0, 0.5]
    thresholds = [-1.0, 0.5, 2.5]
    examples = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, examples @ weights + rng.logistic(size=len(examples))
    )
    features = SparseMatrix(*examples.nonzero(), examples.ravel(), examples.shape)
    fitted_params = fit_ordinal(features, grades, np.ones(len(grades)), l2=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.07
    )


def test_predicted_severity_matches_grades(spark, model):
    texts = [
        random_text(900, 20),
        "ZWOKKY!",
        "you «jyxxvors»",
        f"{random_text(901, 200_000)} jyxxvor",
    ]
    scores = by_key(score_toxicity(documents(spark, enumerate(texts)), model), "doc_id")
    assert [scores[doc_id].grade for doc_id in range(4)] == [0, 1, 2, 2]
    assert [scores[doc_id].toxic for doc_id in range(4)] == [False, True, True, True]
    assert [scores[doc_id].severity for doc_id in range(4)] == pytest.approx(
        [0, 1, 2, 2], abs=0.2
    )


def test_edge_case_rows_are_scored_non_toxic(spark, model):
    docs_df = documents(spark, edge_case_rows())
    scored_df = score_toxicity(docs_df, model)
    assert values(scored_df, "doc_id") == values(docs_df, "doc_id")
    assert len(set(values(scored_df, "toxic", "severity"))) == 1
    filtered_df = drop_toxic(docs_df.union(documents(spark, [(50, "zwokky")])), model)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs_df.columns,
        values(docs_df, "doc_id"),
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_probability_equal_to_threshold_is_not_toxic(spark, model):
    docs_df = documents(spark, [(1, "zwokky")])
    assert (
        not score_toxicity(
            docs_df, model, score_toxicity(docs_df, model).first().toxic_probability
        )
        .first()
        .toxic
    )


@pytest.mark.parametrize(
    "condition, severity", [("false", 0.0), ("toxic = 0", 0.0), ("toxic = 2", 2.0)]
)
def test_empty_or_single_class_labels_yield_constant_severity(
    corpus, condition, severity
):
    docs_df, labels_df = corpus
    assert set(
        values(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels_df.where(condition))),
            "severity",
        )
    ) == {severity}


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "int(id % 100 = 1) AS label"
    )
    sample_df = balanced_sample(df, "key", max_rows=800)
    label_counts = dict(values(sample_df.groupBy("label").count(), "label", "count"))
    assert (
        200 < label_counts[0] <= 400
        and label_counts[1] == df.where("label = 1").distinct().count()
    )
    assert values(sample_df, "key") == values(
        balanced_sample(df.repartition(5), "key", max_rows=800), "key"
    )
    assert balanced_sample(df, "key", max_rows=800, max_key_bytes=320).count() < 120


def test_predicts_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(
        docs_df, labels_df.where("doc_id % 4 > 0"), split_top_grade=True
    )
    assert list(model.grades) == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    holdout_df = labels_df.where("doc_id % 4 = 0").select(
        "doc_id", (F.col("toxic") == 1).alias("flagged")
    )
    outcomes = values(
        score_toxicity(docs_df, model).join(holdout_df, "doc_id"), "flagged", "toxic"
    )
    assert outcomes.count((False, True)) <= 1 and outcomes.count(
        (True, True)
    ) > outcomes.count((True, False))
