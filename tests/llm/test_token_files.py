import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from tokenizers import Tokenizer

from quayline.llm.pieces import resolve_tokenizer_path
from quayline.llm.queries import BYTE_TOKENIZER, token_file_round_trip
from quayline.llm.rans import (
    PRECISION,
    CorruptBlockError,
    RansCoder,
    normalize_frequencies,
)
from quayline.llm.token_files import (
    library_encoder,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS,
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    write_tables,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def packed_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / BYTE_TOKENIZER)
    )

    def encode_and_pack(text, eos_id=0):
        return np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        ).tobytes()

    return encode_and_pack


@pytest.fixture(scope="module")
def encoder():
    return library_encoder(
        (Path(os.environ["TOKENIZER_DIR"]) / BYTE_TOKENIZER).read_text(encoding="utf-8")
    )


@given(TEXTS)
@example([*EDGE_CASE_TEXTS[1:], random_text(1, 5000)])
@example([""])
@settings(max_examples=600, deadline=None)
def test_cached_piecewise_encoding_matches_full_text_encoding(
    encoder, packed_ids, texts
):
    for _ in range(2):
        token_ids = encoder(pa.array(texts, pa.string())).to_pylist()
        assert [np.array([*ids, 0], "<u4").tobytes() for ids in token_ids] == list(
            map(packed_ids, texts)
        )


def encode_symbols(symbols):
    coder = RansCoder(normalize_frequencies(np.bincount(symbols)))
    return coder, *coder.encode(symbols)


def skewed_symbols(count):
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


@pytest.mark.parametrize(
    "symbols",
    [*map(skewed_symbols, (1, 513, 1025, 100_003)), np.full(5000, 3)],
    ids=len,
)
def test_checkpoints_decode_independently(symbols):
    coder, stream, checkpoints = encode_symbols(symbols)
    decoded = [coder.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)]
    assert np.array_equal(np.concatenate(decoded[::-1]), symbols)


def test_compressed_block_size_is_near_entropy_bound():
    symbols = skewed_symbols(500_000)
    counts = np.bincount(symbols)
    _, stream, checkpoints = encode_symbols(symbols)
    assert normalize_frequencies(counts).sum() == 1 << PRECISION
    size_bytes = len(stream) + sum(len(checkpoint.states) for checkpoint in checkpoints)
    assert 8 * size_bytes < -1.04 * np.log2(counts[symbols] / len(symbols)).sum()


def test_rejects_corrupt_streams_and_zero_frequency_symbols():
    coder, stream, checkpoints = encode_symbols(skewed_symbols(5000))
    # These streams are corrupted on purpose.
    for corrupt_stream in (
        stream[:40] + bytes([stream[40] ^ 0xFF]) + stream[41:],
        stream[:101],
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupt_stream, checkpoints[0])
    with pytest.raises(ValueError, match="no frequency"):
        RansCoder(normalize_frequencies(np.array([1, 0, 1]))).encode(np.array([1]))


def test_edge_case_rows_round_trip_in_order_for_full_and_range_reads(
    spark, tmp_path, packed_ids, stop_before_commit
):
    rows = [*edge_case_rows(), *((i, random_text(i, 40)) for i in range(300, 100, -1))]
    output_dir = str(tmp_path)

    def write():
        write_token_files(
            documents(spark, rows),
            output_dir,
            resolve_tokenizer_path(BYTE_TOKENIZER),
            70_000,
            block_tokens=2000,
        )

    stop_before_commit("manifest")
    with pytest.raises(InterruptedError):
        write()
    write()
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in actual],
        [(doc_id, packed_ids(text, 70_000)) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    range_df = read_token_files(
        spark, output_dir, actual[60].start, actual[90].start - 1
    )
    assert range_df.orderBy("start").collect() == actual[60:90]
    with pytest.raises(FileExistsError):
        write()


def test_missing_part_file_raises(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "text")]),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    for part_file in tmp_path.rglob("part-*"):
        part_file.unlink()
    with pytest.raises(CorruptBlockError):
        read_token_files(spark, str(tmp_path))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert token_file_round_trip(spark, write_tables(tmp_path)).count() == 0


def test_sample_data_round_trips_across_partitions(spark, small_dir, packed_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(read_rows(small_dir, "documents", "doc_id", "text")):
        token_bytes = packed_ids(text)
        expected.append(
            (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(token_file_round_trip(session, small_dir).collect(), expected)
