"""Check that operators return the same rows when tasks fail partway and input arrives in many small batches."""

import pytest

from quayline.llm.__main__ import main
from quayline.llm.bpe import encode_and_decode
from quayline.llm.decontamination import flag_contamination
from quayline.llm.exact_dedup import drop_exact_copies
from quayline.llm.html_extraction import extract_main_text
from quayline.llm.language_id import fit_language_model, identify_language
from quayline.llm.lm_scoring import fit_suffix_tree, score_texts
from quayline.llm.pieces import resolve_tokenizer_path
from quayline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from quayline.llm.sharding import assign_shards
from quayline.llm.simhash import group_near_copies
from quayline.llm.token_files import read_token_files, write_token_files
from quayline.llm.toxicity import fit_toxicity, score_toxicity
from quayline.session import temporary_settings
from quayline.sources.workspace import resolve_output_dir
from tests.llm.support import random_text, write_tables
from tests.support import assert_same_rows, make_df, values
from tests.test_retries import fail_first_task_attempt


def through_token_files(docs):
    output_dir = resolve_output_dir(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER))
    return read_token_files(docs.sparkSession, output_dir)


def main_texts(docs):
    return extract_main_text(
        docs.selectExpr("doc_id", "'<nav>Home</nav><main><p>' || text AS html"),
        keep=["doc_id"],
    )


def severities(docs):
    # "zwokky" is a made-up word used as a placeholder for abusive language.
    labelled_df = docs.selectExpr(
        "doc_id", "doc_id % 2 AS toxic", "text || repeat(' zwokky', int(toxic)) AS text"
    )
    return score_toxicity(labelled_df, fit_toxicity(labelled_df, labelled_df))


def languages(docs):
    multilingual_df = docs.selectExpr(
        "doc_id",
        "string(doc_id % 2) AS lang",
        "if(doc_id % 2 = 0, text, translate(text, 'aeiou', 'qwxyz')) AS text",
    )
    return identify_language(multilingual_df, fit_language_model(multilingual_df))


def leaks(docs):
    return flag_contamination(
        docs, docs.where("doc_id < 3").withColumnRenamed("doc_id", "item_id")
    )


OPERATORS = {
    "main texts": main_texts,
    "severities": severities,
    "token ids": lambda docs: encode_and_decode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER)
    ),
    "languages": languages,
    "leaks": leaks,
    "exact copies": drop_exact_copies,
    "shards": lambda docs: assign_shards(docs, 4),
    "near copies": group_near_copies,
    "token files": through_token_files,
    "scores": lambda docs: score_texts(docs, fit_suffix_tree(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(doc_id, random_text(doc_id % 25, 30)) for doc_id in range(60)],
    )
    expected = OPERATORS[name](docs).collect()
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_same_rows(
            OPERATORS[name](fail_first_task_attempt(docs)).collect(), expected
        )


def test_cli_resumes_from_saved_state(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(1, "same"), (2, "same")])
    for run in ("first", "second"):
        main(
            [
                "exact_copies",
                "--data",
                data_dir,
                "--out",
                str(tmp_path / "state"),
                "--save",
                str(tmp_path / run),
            ],
            spark,
        )
        assert (
            values(spark.read.parquet(str(tmp_path / run)), "keep_id", "group_size")
            == [(2, 2)] * 2
        )
