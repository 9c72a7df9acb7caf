"""All documents and questions in this file are synthetic test data."""

import hashlib
import math
import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.functions.text import WHITE_SPACE
from quayline.knowledge import queries, retrieval
from quayline.knowledge.chunks import split_sections
from quayline.knowledge.embeddings import with_embedding
from quayline.knowledge.memory import search_notes
from quayline.knowledge.notes import NoteStore
from quayline.knowledge.scoring import dense_scores
from quayline.knowledge.vector_index import VectorIndex
from quayline.operators.matching import Matcher, top_k_matches, top_k_matches_in_cells
from tests.support import (
    assert_same_rows,
    by_key,
    make_df,
    table,
    values,
    write_extracts,
)

WORDS = [
    *"late Late carrier stock OTIF vendor dock Über freight, 2017 audit".split(),
    *(f"sku{n}" for n in range(40)),
]


def vector(text):
    counts = np.zeros(64)
    for word in filter(None, re.split(f"[{WHITE_SPACE}]", (text or "").lower())):
        counts[int(hashlib.md5(word.encode()).hexdigest(), 16) % 64] += 1
    return counts / (np.linalg.norm(counts) or 1)


def tokens(text):
    return set(re.findall("[a-z0-9]+", text.lower()))


def phrase(rng, length):
    return " ".join(rng.choices(WORDS, k=length))


def documents(count):
    """Generate documents, using each random body twice to exercise tie-breaking."""
    rng = random.Random(count)
    bodies = [
        "\n## ".join(f"{phrase(rng, 2)}\n{phrase(rng, 9)}" for _ in range(3))
        for _ in range(count // 2)
    ]
    return [
        {"doc_name": f"{i:03d}.md", "body": body}
        for i, body in enumerate([None, "", *bodies, *bodies])
    ]


@pytest.fixture(scope="module")
def chunks(spark):
    return split_sections(table(spark, "knowledge_docs", documents(20)))


@pytest.fixture(scope="module")
def questions(spark):
    rng = random.Random(5)
    texts = ["", "為什麼", *(phrase(rng, length) for length in range(1, 9))]
    return make_df(
        spark,
        "case_id string, question string",
        ((f"q{i}", text) for i, text in enumerate(texts)),
    )


def test_split_sections_preserves_section_numbers_and_full_text(spark):
    long_section = "## Rule\r\n" + "\U0001f4e6" * 31
    nested_section = f"{long_section}\u2003\n### inner\n##glued"
    body = f"#  # Dock policy \r\n\n## short\n{nested_section}\xa0\n{long_section[:-1]}\n{long_section}"
    chunks_df = split_sections(
        make_df(spark, "doc_name string, body string", [("a.md", body)])
    )
    assert values(chunks_df, "chunk_id", "chunk_text") == [
        ("a.md#sec2", nested_section),
        ("a.md#sec4", long_section),
    ]
    assert values(chunks_df, "title") == ["Dock policy"] * 2


def test_knowledge_chunks_reads_markdown_files_from_directory(spark, tmp_path):
    body = "# Returns\nEvery return is inspected within two days."
    for filename in ("a+b 100%.md", "notes.txt"):
        (tmp_path / filename).write_text(body)
    chunks_df = queries.knowledge_chunks(spark, str(tmp_path))
    assert values(chunks_df, "chunk_id", "chunk_text") == [("a+b 100%.md#sec0", body)]


def test_embeddings_match_hashed_term_frequencies(spark):
    texts = [
        None,
        "",
        WHITE_SPACE,
        f"A{WHITE_SPACE}a ",
        "ΟΔΟΣ \u0130 \U00010400",
        "one\x1fwo\u200brd",
        "late " * 999,
    ]
    embedded = by_key(
        with_embedding(
            make_df(spark, "n int, text string", enumerate(texts)).coalesce(1), "text"
        ),
        "n",
    )
    assert [embedded[n].token_count for n in range(len(texts))] == [
        0,
        0,
        0,
        2,
        3,
        1,
        999,
    ]
    for i, text in enumerate(texts):
        assert embedded[i].embedding == pytest.approx(vector(text))


def test_hybrid_retrieval_matches_brute_force_scoring(questions, chunks):
    expected, chunk_rows = [], chunks.collect()
    for case_id, question in questions.collect():
        query_tokens, candidates = tokens(question), []
        for chunk in chunk_rows:
            lexical_score = len(query_tokens & tokens(chunk.chunk_text)) / (
                math.sqrt(len(query_tokens)) + 1e-6
            )
            heading_boost = 0.05 * len(
                query_tokens & tokens(chunk.chunk_text.split("\n")[0])
            )
            score = (
                0.45 * lexical_score
                + 0.55 * float(vector(question) @ vector(chunk.chunk_text))
                + heading_boost
            )
            candidates.append(
                (
                    -round(score, 9),
                    heading_boost,
                    chunk.doc_name,
                    chunk.section,
                    chunk.chunk_id,
                    score,
                )
            )
        expected += [
            (case_id, rank, *hit[-2:])
            for rank, hit in enumerate(sorted(candidates)[:3], 1)
        ]
    hits_df = retrieval.retrieve_hybrid(questions, chunks)
    assert_same_rows(
        hits_df.select("case_id", "rank", "chunk_id", "score").collect(), expected
    )


def test_tiled_top_k_matches_broadcast_result(questions, chunks):
    probes_df, items_df = with_embedding(questions, "question"), with_embedding(
        chunks, "chunk_text"
    )
    matcher = Matcher(dense_scores, ("similarity",), "case_id", ("chunk_id",))
    expected = top_k_matches(probes_df, items_df, matcher, 3).collect()
    assert len(expected) == 3 * questions.count()
    assert_same_rows(
        top_k_matches(probes_df, items_df, matcher, 3, max_broadcast_bytes=0).collect(),
        expected,
    )
    probes_df, items_df = (
        df.withColumn("cell", F.lit(0)) for df in (probes_df, items_df)
    )
    tiled_df = top_k_matches_in_cells(
        probes_df, items_df, matcher, 3, probes_per_tile=2, items_per_tile=7
    )
    assert_same_rows(tiled_df.collect(), expected)


@pytest.mark.parametrize("size", [0, 2, 400])
def test_approximate_search_covers_all_questions_with_near_exact_quality(
    spark, tmp_path, size
):
    rng = random.Random(size)
    texts = [phrase(rng, rng.randint(1, 8)) for _ in range(60)] + [
        "late",
        "late",
        "為什麼",
        None,
        " \xa0",
    ]
    rag_requests = [
        {"request_id": i, "surface": "rag", "request_text": text}
        for i, text in enumerate(texts)
    ]
    sql_requests = [{"request_id": -1, "surface": "sql", "request_text": "late"}]
    data_dir = write_extracts(
        tmp_path,
        knowledge_docs=documents(size),
        request_log=rag_requests * 2 + sql_requests,
    )
    vectors = {
        row.chunk_id: vector(row.chunk_text)
        for row in queries.knowledge_chunks(spark, data_dir).collect()
    }
    hits = by_key(queries.dense_retrieval_approx(spark, data_dir), "request_id", "rank")

    assert set(hits) == {
        (request_id, rank)
        for request_id in range(63)
        for rank in (1, 2, 3)[: len(vectors)]
    }
    assert len({(hit.request_id, hit.chunk_id) for hit in hits.values()}) == len(hits)
    for (request_id, rank), hit in hits.items():
        assert hit.similarity == pytest.approx(
            vector(texts[request_id]) @ vectors[hit.chunk_id]
        )
        assert (
            rank == 1 or hit.similarity <= hits[request_id, rank - 1].similarity + 1e-9
        )
    exact_similarity_sum = sum(
        sum(sorted(map(vector(text).dot, vectors.values()))[-3:]) for text in texts
    )
    assert sum(hit.similarity for hit in hits.values()) >= 0.9 * exact_similarity_sum


def test_index_is_rebuilt_only_when_chunks_change(spark, tmp_path, chunks):
    index = VectorIndex(spark, str(tmp_path))
    for df in (chunks.where("section > 0"), chunks, chunks.repartition(3)):
        index.refresh(df)
    assert index.vectors.version() == 2
    self_matches_df = index.search(
        chunks.withColumnRenamed("chunk_id", "asked"), "asked", "chunk_text", k=1
    )
    assert values(self_matches_df, "similarity") == pytest.approx(
        [1.0] * chunks.count()
    )


def test_notes_rank_by_term_matches_then_recency(spark):
    notes = [
        {"doc_name": "undated", "body": "related"},
        {"doc_name": "old", "body": "LATE", "written_at": datetime(2016, 1, 1)},
        {
            "doc_name": "tagged",
            "tags": [None, "dock?", "la", "te"],
            "written_at": datetime(2017, 1, 1),
        },
        {"doc_name": "other", "body": "is dock"},
    ]
    questions_df = make_df(
        spark, "case_id string, question string", [("q", "is late\xa0Late dock?")]
    )
    hits_df = search_notes(questions_df, table(spark, "knowledge_docs", notes))
    assert values(hits_df, "rank", "doc_name", "score") == [
        (1, "old", 2),
        (2, "undated", 2),
        (3, "tagged", 1),
    ]


def test_notes_are_added_idempotently_and_searchable(
    spark, tmp_path, stop_before_commit
):
    note = {
        "doc_name": "a",
        "kind": "incident",
        "body": " Flood \r\nDock wet\n\n",
        "tags": ["x", None, "x"],
    }
    store = NoteStore(spark, str(tmp_path))
    store.add(table(spark, "knowledge_docs", [note, note]))
    next_batch_df = table(
        spark,
        "knowledge_docs",
        [{**note, "body": "changed"}, {"doc_name": "b", "kind": "action"}],
    )
    stop_before_commit("commits")
    with pytest.raises(InterruptedError):
        store.add(next_batch_df)
    assert [
        store.add(next_batch_df),
        store.add(next_batch_df),
        store.table.version(),
    ] == [1, 0, 2]

    new_note_id = store.enter("action", "Dry it", "Pump the dock", ["urgent"])
    assert values(
        store.newest_first(), "position", "note_id", "title", "note_text", "tags"
    ) == [
        (1, new_note_id, "Dry it", "Pump the dock", ["urgent"]),
        (2, "a", " Flood \r", "Dock wet\n\n", ["x", "x"]),
        (3, "b", "", "", []),
    ]
    questions_df = make_df(
        spark, "case_id string, question string", [("q", "urgent dock")]
    )
    assert values(store.search(questions_df), "rank", "doc_name", "score") == [
        (1, new_note_id, 2),
        (2, "a", 1),
    ]
