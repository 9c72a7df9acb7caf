import hashlib
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quayline import llm
from quayline.llm.exact_dedup import ExactDedup, drop_exact_copies
from quayline.llm.queries import exact_copies
from quayline.sources.stored import StoredTable
from tests.llm.support import (
    documents,
    edge_case_rows,
    uses_python_udf,
    write_rows,
    write_tables,
)
from tests.support import assert_same_rows, values

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        groups[text or ""].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, text)
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            (Path(llm.__file__).parent / "sql" / "exact_copies.sql").read_text()
        )
        groups = exact_copies(spark, sample_dir)
        assert groups.columns == expected.columns and not uses_python_udf(groups)
        assert_same_rows(groups.collect(), expected.fetchall())


def test_deduplicates_edge_case_rows_and_large_duplicate_group(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        (30, "One"),
        (31, "one "),
        (32, "no id"),
        *((doc_id, "flood") for doc_id in range(40, 400)),
    ]
    docs = documents(spark, rows)
    expected = reference_dedup(rows)
    docs.write.parquet(str(tmp_path / "in box"))
    groups = ExactDedup(spark, str(tmp_path / "in box")).update().groups()
    expected_with_digests = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in expected
    ]
    assert_same_rows(
        groups.select(*RESULT_COLUMNS, "digest").collect(), expected_with_digests
    )
    deduplicated_df = drop_exact_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(row[0], row[4]) for row in expected if row[3]],
    )


def test_state_persists_across_runs_and_failures_and_only_changes_are_written(
    spark, tmp_path, stop_before_commit
):
    def ingest_batch(name, rows):
        write_rows(tmp_path / "documents.parquet" / name, "documents", rows)
        return exact_copies(spark, str(tmp_path), str(tmp_path / "out"))

    ingest_batch("a", [(5, "x"), (6, "y"), (7, "z")])
    stop_before_commit("collisions")
    with pytest.raises(StreamingQueryException):
        ingest_batch("b", [(1, "x")])
    groups = ingest_batch("c", [(9, "y")])
    assert values(groups, "doc_id", "keep_id", "group_size") == [
        (1, 5, 2),
        (5, 5, 2),
        (6, 9, 2),
        (7, 7, 1),
        (9, 9, 2),
    ]
    assert values(groups.where("kept"), "doc_id") == [5, 7, 9]
    assert (
        StoredTable(spark, str(tmp_path / "out" / "changes")).read(["2"]).count() == 1
    )
    assert list((tmp_path / "out" / "state").rglob("*.changelog"))


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    batches = [[(1, "ab"), (2, "xyz"), (3, "q")], [(4, "cd"), (5, "xyz")], [(6, "ab")]]
    for batch_id, batch in enumerate(batches):
        write_rows(tmp_path / "in box" / str(batch_id), "documents", batch)
        dedup = ExactDedup(
            spark, str(tmp_path / "in box"), str(tmp_path / "out"), digest=F.length
        ).update()
    assert_same_rows(
        dedup.groups().select(*RESULT_COLUMNS).collect(),
        [row[:4] for row in reference_dedup(sum(batches, []))],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert exact_copies(spark, write_tables(tmp_path)).count() == 0
