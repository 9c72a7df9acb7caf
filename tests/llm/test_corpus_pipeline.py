import pytest

import corpus_pipeline
from quayline.sources.stored import StoredTable
from tests.llm.support import (
    SCHEMAS,
    documents,
    edge_case_rows,
    random_text,
    write_tables,
)
from tests.support import values

# A made-up word used as a placeholder for abusive language.
TOXIC_WORD = "zwokky"
BENCHMARK_ITEM = random_text(500, 20)
CLEAN_DOCS = [(doc_id, random_text(doc_id, 40)) for doc_id in range(60)]
BAD_DOCS_BY_STAGE = {
    "toxicity": [
        (doc_id, f"{random_text(doc_id, 40)} {TOXIC_WORD} {TOXIC_WORD}")
        for doc_id in range(100, 130)
    ],
    "exact_dedup": [(-1, CLEAN_DOCS[1][1]), (-2, CLEAN_DOCS[1][1])],
    "simhash_near_dedup": [(200, CLEAN_DOCS[2][1].upper().replace(" ", "\n"))],
    "benchmark_decontamination": [(300, f"{random_text(300, 40)} {BENCHMARK_ITEM}")],
    "bpe_encoding_and_decoding": [],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [
        (doc_id, 1, int(doc_id >= 100)) for doc_id in (*range(50), *range(100, 125))
    ]
    rows = sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_interrupted_run_resumes_and_each_stage_drops_expected_docs(
    spark, tmp_path, folder, stop_before_commit
):
    stop_before_commit("benchmark_decontamination")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    result = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert all(
        row.n_tokens == len(row.ids) == len(row.decoded.split()) > 0
        for row in result.collect()
    )

    remaining_ids = {
        doc_id for doc_id, _ in sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)
    }
    for name, _ in corpus_pipeline.STAGES:
        remaining_ids -= {doc_id for doc_id, _ in BAD_DOCS_BY_STAGE[name]}
        stage_table = StoredTable(spark, str(tmp_path / name))
        assert (values(stage_table.read(), "doc_id"), stage_table.version()) == (
            sorted(remaining_ids),
            1,
        )
        assert stage_table.read().columns in (
            SCHEMAS["documents"].names,
            result.columns,
        )


@pytest.mark.parametrize(
    "stage, dropped", list(zip(dict(corpus_pipeline.STAGES).values(), [0, 3, 4, 0, 0]))
)
def test_each_stage_handles_edge_case_rows(spark, folder, stage, dropped):
    assert (
        stage(spark, documents(spark, edge_case_rows()), folder).count()
        == len(edge_case_rows()) - dropped
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0
