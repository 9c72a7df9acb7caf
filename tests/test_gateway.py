"""Gateway tests. All prompts and models are synthetic."""

import hashlib
from datetime import datetime
from pathlib import Path

import pytest

from quayline.guard.gateway import Gateway, Provider, offline_answer
from quayline.guard.queries import prompt_batch_completion
from tests.support import by_key, table, values, write_extracts


def make_request(request_id, minute, text, surface="prompt"):
    return {
        "request_id": request_id,
        "ts": datetime(2018, 1, 1, 0, minute),
        "request_text": text,
        "surface": surface,
    }


def recording_model(log_path: str, failures: int = 0):
    """Return a mock model that logs each prompt and times out on the first `failures` attempts per prompt."""

    def mock_model(route, prompt):
        with Path(log_path).open("a") as log_file:
            log_file.write(f"{prompt}\n")
        if Path(log_path).read_text().splitlines().count(prompt) <= failures:
            raise TimeoutError
        return f"{route} says yes"

    return mock_model


def test_prompts_are_routed_and_deduplicated_by_cache_key(spark, tmp_path):
    texts = ["é" * 119, "x" * 120, "x" * 799, "x" * 800, None, " a b\n", "jailbreak"]
    requests = [
        make_request(request_id, 5, text) for request_id, text in enumerate(texts)
    ]
    requests += [
        requests[0],
        make_request(9, 1, ""),
        make_request(8, 1, ""),
        make_request(7, 0, "", surface="sql"),
    ]
    completions_df = prompt_batch_completion(
        spark, write_extracts(tmp_path, request_log=requests)
    )
    assert values(
        completions_df,
        "request_id",
        "route",
        "first_request_id",
        "cache_hit",
        "tokens_in",
    ) == [
        (0, "mock", 0, False, 1),
        (1, "small", 1, False, 1),
        (2, "small", 2, False, 1),
        (3, "large", 3, False, 1),
        (4, "mock", 8, True, 1),
        (5, "mock", 5, False, 2),
        (6, "blocked", None, False, 0),
        (8, "mock", 8, False, 1),
        (9, "mock", 8, True, 1),
    ]
    rows = by_key(completions_df, "request_id")
    assert rows[0].cache_key == hashlib.sha256(f"mock::{texts[0]}".encode()).hexdigest()
    assert rows[4].tokens_out == len(rows[8].completion.split())
    assert (rows[6].cache_key, rows[6].completion, rows[6].tokens_out) == (
        None,
        None,
        0,
    )


def test_blocked_and_cached_prompts_skip_model_call(spark, tmp_path):
    provider = Provider(
        recording_model(str(tmp_path / "asked")), prices={"mock": (1.0, 2.0)}
    )
    gateway = Gateway(spark, str(tmp_path), provider)
    first_batch = [
        make_request(1, 0, "a b"),
        make_request(2, 1, "a b"),
        make_request(3, 0, "jailbreak"),
    ]
    gateway.complete(table(spark, "request_log", first_batch)).collect()
    gateway.complete(
        table(
            spark,
            "request_log",
            [*first_batch, make_request(4, 0, "a b"), make_request(5, 0, "c")],
        )
    ).collect()
    assert (tmp_path / "asked").read_text().splitlines() == ["a b", "c"]
    assert values(gateway.calls.read(), "request_id", "cost_usd") == [
        (1, 0.008),
        (2, 0),
        (4, 0),
        (5, 0.007),
    ]


@pytest.mark.parametrize(
    "failures, completion", [(2, "mock says yes"), (3, offline_answer("mock", "a"))]
)
def test_failed_calls_are_retried_and_fallback_is_not_cached(
    spark, tmp_path, failures, completion
):
    provider = Provider(
        recording_model(str(tmp_path / "asked"), failures), first_pause_seconds=0
    )
    gateway = Gateway(spark, str(tmp_path), provider)
    requests_df = table(spark, "request_log", [make_request(1, 0, "a")])
    assert values(gateway.complete(requests_df), "completion") == [completion]
    assert values(gateway.complete(requests_df), "completion") == ["mock says yes"]


def test_empty_input_returns_no_completions(spark, empty_dir):
    assert prompt_batch_completion(spark, empty_dir).count() == 0
