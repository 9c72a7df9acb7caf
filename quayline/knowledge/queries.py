"""Knowledge base queries over a directory of tables. Indexes and reports are written under ``out_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.knowledge import evaluation, memory, retrieval
from quayline.knowledge.chunks import split_sections
from quayline.knowledge.embeddings import with_embedding
from quayline.knowledge.notes import NoteStore, filter_notes
from quayline.knowledge.vector_index import PROBED_CELLS, VectorIndex
from quayline.sources.reports import write_snapshot
from quayline.sources.tables import has_table, read_markdown_folder, read_table
from quayline.sources.workspace import resolve_output_dir


def knowledge_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``knowledge_docs`` into citable chunks, falling back to the directory's Markdown files if it is absent."""
    if has_table(spark, data_dir, "knowledge_docs"):
        return split_sections(read_table(spark, data_dir, "knowledge_docs"))
    return split_sections(read_markdown_folder(spark, data_dir))


def chunk_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature-hashed embedding of every chunk."""
    embedded = with_embedding(knowledge_chunks(spark, data_dir), "chunk_text")
    return embedded.select("chunk_id", "token_count", "embedding")


def lexical_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three chunks for each test question by token overlap."""
    return retrieval.retrieve_lexical(
        _read_eval_cases(spark, data_dir), knowledge_chunks(spark, data_dir)
    )


def dense_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three chunks for each test question by cosine similarity."""
    return retrieval.retrieve_dense(
        _read_eval_cases(spark, data_dir), knowledge_chunks(spark, data_dir)
    )


def hybrid_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three chunks for each test question by lexical, dense and heading scores, with citations."""
    return retrieval.retrieve_hybrid(
        _read_eval_cases(spark, data_dir), knowledge_chunks(spark, data_dir)
    )


def dense_retrieval_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probed_cells: int = PROBED_CELLS,
) -> DataFrame:
    """Refresh the vector index and return the approximate top three chunks for every logged RAG question."""
    index = VectorIndex(spark, resolve_output_dir(spark, "vector_index", out_dir))
    index.refresh(knowledge_chunks(spark, data_dir))
    questions = read_table(spark, data_dir, "request_log").where("surface = 'rag'")
    return index.search(
        questions, key="request_id", text="request_text", probed_cells=probed_cells
    )


def retrieval_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate hybrid retrieval on relevant documents and required terms. Only the written report has citations."""
    results = evaluation.evaluate_retrieval(
        _read_eval_cases(spark, data_dir), hybrid_retrieval(spark, data_dir)
    )
    return write_snapshot(
        results, resolve_output_dir(spark, "retrieval_evaluation", out_dir)
    ).drop("citations")


def gold_question_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each test question passes the guardrails and its evidence contains all required terms."""
    return evaluation.evaluate_evidence(
        _read_eval_cases(spark, data_dir), lexical_retrieval(spark, data_dir)
    )


def memory_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all notes matching each test question's terms, ranked by score. Policies are excluded."""
    notes = filter_notes(read_table(spark, data_dir, "knowledge_docs"))
    return memory.search_notes(_read_eval_cases(spark, data_dir), notes)


def remember_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new notes into the note store and return all stored notes, ranked newest first."""
    store = NoteStore(spark, resolve_output_dir(spark, "notes", out_dir))
    store.add(filter_notes(read_table(spark, data_dir, "knowledge_docs")))
    return store.newest_first()


def _read_eval_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_cases")
