"""Score a block of questions against a block of chunks, returning matrices with one row per question."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hybrid score weights for token overlap and cosine similarity, and the bonus per matching heading token.
LEXICAL_WEIGHT = 0.45
DENSE_WEIGHT = 0.55
HEADING_BONUS = 0.05

# Scores are compared to nine decimal places, so that floating-point error cannot break a tie.
_SCORE_SCALE = 1e9
_HEADING_BITS = 16


def lexical_scores(questions: pa.Table, chunks: pa.Table) -> dict[str, np.ndarray]:
    """Compute token overlap, normalized by the square root of question length. Zero overlap is not a match."""
    overlap = _count_shared_tokens(questions["tokens"], chunks["tokens"])
    return {
        "overlap": overlap,
        "score": _normalize_overlap(overlap, questions),
        "merit": overlap - 1,
    }


def dense_scores(questions: pa.Table, chunks: pa.Table) -> dict[str, np.ndarray]:
    """Compute the cosine similarity between question and chunk embeddings."""
    similarity = to_embedding_matrix(questions) @ to_embedding_matrix(chunks).T
    return {"similarity": similarity, "merit": _quantize_score(similarity)}


def hybrid_scores(questions: pa.Table, chunks: pa.Table) -> dict[str, np.ndarray]:
    """Compute a weighted sum of lexical and dense scores plus a heading bonus. Ties go to the smaller bonus."""
    lexical = _normalize_overlap(
        _count_shared_tokens(questions["tokens"], chunks["tokens"]), questions
    )
    dense = to_embedding_matrix(questions) @ to_embedding_matrix(chunks).T
    heading_overlap = _count_shared_tokens(
        questions["tokens"], chunks["heading_tokens"]
    )
    bonus = HEADING_BONUS * heading_overlap
    score = LEXICAL_WEIGHT * lexical + DENSE_WEIGHT * dense + bonus
    rank_key = ((_quantize_score(score) + 1) << _HEADING_BITS) - heading_overlap
    return {
        "score": score,
        "lexical_score": lexical,
        "dense_score": dense,
        "bonus": bonus,
        "merit": rank_key,
    }


def to_embedding_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``embedding`` column of a non-empty table to a matrix."""
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def _quantize_score(score: np.ndarray) -> np.ndarray:
    return np.rint(score * _SCORE_SCALE).astype(np.int64)


def _normalize_overlap(overlap: np.ndarray, questions: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(questions["tokens"]).to_numpy()
    return overlap / (np.sqrt(lengths) + 1e-6)[:, None]


def _count_shared_tokens(
    question_tokens: pa.ChunkedArray, chunk_tokens: pa.ChunkedArray
) -> np.ndarray:
    """Count the tokens shared by each question-chunk pair, using an inverted index of the block."""
    encoded_tokens = (
        pc.list_flatten(question_tokens).combine_chunks().dictionary_encode()
    )
    token_ids = (
        pc.index_in(pc.list_flatten(chunk_tokens), encoded_tokens.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    chunk_indices = pc.list_parent_indices(chunk_tokens).to_numpy()[token_ids >= 0]
    token_ids = token_ids[token_ids >= 0]
    postings = np.split(
        chunk_indices[np.argsort(token_ids)],
        np.bincount(token_ids, minlength=len(encoded_tokens.dictionary)).cumsum(),
    )
    overlap = np.zeros((len(question_tokens), len(chunk_tokens)), dtype=np.int64)
    for question_index, token_id in zip(
        pc.list_parent_indices(question_tokens).to_numpy(),
        encoded_tokens.indices.to_numpy(),
    ):
        overlap[question_index, postings[token_id]] += 1
    return overlap
