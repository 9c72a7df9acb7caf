import math
import random
import time
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from statistics import fmean

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles

from quayline import llm
from quayline.llm import lm_scoring, sequences
from quayline.llm.lm_scoring import SuffixTreeConfig, fit_suffix_tree, score_texts
from quayline.llm.queries import suffix_tree_scores
from quayline.session import temporary_settings
from quayline.sources.workspace import get_checkpoint_dir
from tests.llm.support import documents, edge_case_rows, random_text, write_tables
from tests.support import assert_same_rows, values

START, END = b"\t", b"\n"
GROWTH = SuffixTreeConfig()
# The token after "the quay" depends on the word before it, so predicting it requires a three-token context.
PHRASES = ["on the quay stood cranes", "off the quay lay ships", "the end"]


def corpus(seed, num_docs):
    rng = random.Random(seed)
    parts = (
        f"{random_text(rng.random(), 3, 400)} {rng.choice(PHRASES)}"
        for _ in range(4 * num_docs)
    )
    return [" ".join(text) for text in zip(*[parts] * 4)]


def tokens_of(text):
    return (START, *(text or "").encode().lower().split(), END)


class ReferenceContextTree:
    """Pure-Python reference implementation of the suffix tree model, using one dictionary per context."""

    def __init__(self, texts):
        lengths = range(1, GROWTH.max_depth + 2)
        ngrams = (
            t[i : i + n]
            for t in map(tokens_of, texts)
            for n in lengths
            for i in range(len(t) - n + 1)
        )
        self.counts = Counter(ngrams)
        self.vocabulary = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != (START,)
        ]
        self.size = sum(self.counts[(token,)] for token in self.vocabulary)
        self.successors = defaultdict(list)
        for ngram, count in self.counts.items():
            if count >= GROWTH.min_count:
                self.successors[ngram[:-1]].append(ngram[-1])
        self.state = cache(self.state)

    def state(self, context):
        """Return the context's explicit next-token probabilities and backoff weight, or None if it is pruned."""
        count, prior = self.counts[context], GROWTH.prior
        parent = {
            token: self.probability(context[1:], token)
            for token in self.successors[context]
        }
        probs = {
            token: (self.counts[(*context, token)] + prior * parent[token])
            / (count + prior)
            for token in parent
        }
        remaining_mass = 1 - sum(probs.values())
        backoff = remaining_mass / (1 - sum(parent.values()))
        divergence = sum(
            probs[token] * math.log(probs[token] / parent[token]) for token in probs
        ) + remaining_mass * math.log(backoff)
        return (
            (probs, backoff)
            if count * divergence >= len(probs) * math.log(self.size) / 2
            else None
        )

    def probability(self, history, token):
        for start in range(len(history)):
            if history[start:] in self.successors and (
                state := self.state(history[start:])
            ):
                return state[0].get(token) or state[1] * self.probability(
                    history[start + 1 :], token
                )
        return (self.counts[(token,)] + 1) / (self.size + len(self.vocabulary) + 1)

    def score(self, text, depth):
        tokens = tokens_of(text)
        token_probs = (
            self.probability(tokens[max(n - depth, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        )
        return sum(map(math.log10, token_probs))

    def mean_context(self, text):
        def get_context_length(history):
            is_state = not history or (
                history in self.successors and self.state(history)
            )
            return len(history) if is_state else get_context_length(history[1:])

        tokens = tokens_of(text)
        return fmean(
            get_context_length(tokens[max(n - GROWTH.max_depth, 0) : n])
            for n in range(1, len(tokens))
        )


@pytest.fixture(scope="module")
def plain():
    return ReferenceContextTree(corpus(1, 150))


@pytest.fixture(scope="module")
def model(spark):
    return fit_suffix_tree(documents(spark, enumerate(corpus(1, 150))))


@pytest.mark.parametrize("history", ["on the quay", "the", "never seen"])
def test_next_token_probabilities_sum_to_one(plain, history):
    context = tokens_of(history)[1:-1]
    assert sum(
        plain.probability(context, token) for token in [*plain.vocabulary, b"unknown"]
    ) == pytest.approx(1)


@pytest.mark.parametrize("common_share", [1e-6, 0.01, 1])
def test_edge_case_scores_match_reference(spark, model, plain, common_share):
    rows = [*edge_case_rows(), *enumerate(corpus(2, 20), start=100)]
    vocabulary, expected = set(plain.vocabulary), []
    for doc_id, text in rows:
        is_known = [token in vocabulary for token in tokens_of(text)[1:]]
        metrics = plain.score(text, 0), plain.score(text, 3), plain.mean_context(text)
        expected.append((doc_id, len(is_known), sum(is_known), *metrics))
    scores = score_texts(documents(spark, rows), model, common_share=common_share)
    columns = "doc_id", "n_tokens", "n_known", "base_score", "score", "mean_context"
    assert_same_rows(scores.select(*columns).collect(), expected)


def test_scores_are_independent_of_partitioning_and_batching(
    spark, model, plain, monkeypatch
):
    monkeypatch.setattr(sequences, "MIN_BUCKET_TOKENS", 1000)
    monkeypatch.setattr(lm_scoring, "MIN_BUCKET_TOKENS", 1000)
    monkeypatch.setattr(lm_scoring, "_MIN_TURN_GROUPS", 4)
    rows = list(enumerate(corpus(3, 400)))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        scores = score_texts(documents(spark, rows), model, common_share=0.01)
    assert_same_rows(
        scores.select("doc_id", "score").collect(),
        [(doc_id, plain.score(text, 3)) for doc_id, text in rows],
    )


def test_scoring_leaves_only_aggregates_on_disk(spark, model):
    def list_temp_files():
        shuffle_files = (
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )
        return set(shuffle_files), set(
            Path(get_checkpoint_dir(spark)).rglob("*.parquet")
        )

    rng = random.Random(5)
    # Random out-of-vocabulary words that take up 400 kB even when compressed.
    text = " ".join(rng.randbytes(8).hex() for _ in range(50_000))
    shuffle_files_before, checkpoint_files_before = list_temp_files()
    assert score_texts(documents(spark, [(1, text)]), model).first().n_tokens == 50_001
    assert (
        sum(
            path.stat().st_size
            for path in list_temp_files()[1] - checkpoint_files_before
        )
        < 20_000
    )
    # Spark removes shuffle files in the background.
    deadline = time.monotonic() + 10
    while list_temp_files()[0] - shuffle_files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_temp_files()[0] - shuffle_files_before


def test_ngrams_with_colliding_hashes_are_counted_separately():
    tokens = sequences.TokenBatch.of_names(pa.array(["a b a b c b"]))
    starts, hashes = tokens.sequences(2)
    bigrams = tokens.tally(starts, np.zeros_like(hashes), 2)
    assert Counter(np.repeat(bigrams.names.to_pylist(), bigrams.counts)) == {
        "a b": 2,
        "b a": 1,
        "b c": 1,
        "c b": 1,
    }


def test_learns_rare_phrase_in_large_corpus(spark):
    phrase = "seven amber lanterns"
    large_model = fit_suffix_tree(
        documents(spark, enumerate([random_text(1, 100_000, 8)] * 32 + [phrase] * 3))
    )
    scored = score_texts(documents(spark, [(1, phrase)]), large_model).first()
    assert large_model.train_tokens > 3_000_000 and scored.mean_context == 1
    # The phrase starts 3 of the 35 texts, and each of its words has the same next token in all 3 occurrences.
    assert 10**scored.score == pytest.approx(
        3 / (35 + GROWTH.prior) * (3 / (3 + GROWTH.prior)) ** 3, rel=1e-3
    )


def test_uses_longer_context_when_shorter_is_ambiguous(spark, model):
    texts = ["on the quay stood cranes", "on the quay lay ships"]
    (_, seen_score), (_, unseen_score) = values(
        score_texts(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert seen_score > unseen_score + 1.5


def test_prunes_all_contexts_for_independent_tokens(spark):
    noise_model = fit_suffix_tree(
        documents(
            spark, [(doc_id, random_text(doc_id, 2000, 8)) for doc_id in range(10)]
        )
    )
    assert len(noise_model.contexts) == 3 and all(
        level.isEmpty() for level in noise_model.contexts
    )


def test_model_fitted_on_empty_input_scores_zero(spark, tmp_path):
    docs = documents(spark, [(1, "some words"), (2, None)])
    scores = score_texts(docs, fit_suffix_tree(docs.limit(0)))
    assert values(scores, "n_tokens", "n_known", "train_tokens", "score") == [
        (1, 0, 0, 0.0),
        (3, 0, 0, 0.0),
    ]
    assert suffix_tree_scores(spark, write_tables(tmp_path)).count() == 0


def test_sample_matches_reference_sql_and_held_out_scores_beat_baseline(
    spark, sample_dir
):
    scores = suffix_tree_scores(spark, sample_dir)
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            (Path(llm.__file__).parent / "sql" / "unigram_scores.sql").read_text()
        )
        assert_same_rows(
            scores.select(*expected.columns).collect(), expected.fetchall()
        )
    assert scores.where("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
