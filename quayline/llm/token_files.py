"""Store token ids in compressed files that support parallel reads and random access.

A token folder contains ``manifest.json``, with the frequency table shared by all blocks, and ``blocks``: Parquet files
with one row per block of consecutive whole documents. Each row has the block's global ``start`` and ``stop`` token
offsets, its ``doc_ids`` and their ``lengths``, and the rANS ``stream`` with its ``checkpoints``. The manifest is
written last and acts as the commit marker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayline.llm.pieces import (
    Encode,
    PieceCache,
    supports_piecewise_encoding,
    encode_joined,
    cache_per_worker,
)
from quayline.llm.rans import (
    Checkpoint,
    CorruptBlockError,
    RansCoder,
    normalize_frequencies,
)
from quayline.llm.texts import (
    MEGABYTE,
    to_list_array,
    sizes_to_offsets,
    sanitize_text,
    chunk_by_size,
    iter_batch_slices,
    slice_by_bytes,
)
from quayline.sources import files
from quayline.sources.workspace import resolve_output_dir

FORMAT = "rans-blocks-1"
BLOCK_TOKENS = 2 << 20

_SLICE_BYTES = 4 * MEGABYTE
_CACHE_BYTES = 40 * MEGABYTE
_STAGED_SCHEMA = "part int, start long, tokens long, doc_ids array<long>, lengths array<long>, ids binary"
_BLOCKS_SCHEMA = (
    "start long, stop long, doc_ids array<long>, lengths array<long>, stream binary,"
    " checkpoints array<struct<first: long, symbols: long, word: long, states: binary, crc32: long>>"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Rows are megabytes each, so Parquet must check the size after every row to keep row groups small.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * MEGABYTE),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new folder, sorted by integer document id.

    A null or empty text produces only ``eos_id``; a very long text extends its block rather than being split. Null ids
    sort first, and ties are broken by text hash. Duplicate rows are kept, empty input produces a folder with no blocks,
    and other columns are ignored. Texts are shuffled once, and the frequency table counts every token.
    """
    spark = docs_df.sparkSession
    manifest_path = files.join(folder, "manifest.json")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = files.read_text(spark, tokenizer_path)
    vocabulary_size = (
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), eos_id) + 1
    )
    id_dtype = np.min_scalar_type(vocabulary_size - 1)
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
    )
    staged_df = _stage_blocks(texts_df, tokenizer_json, eos_id, block_tokens, id_dtype)

    frequencies = normalize_frequencies(
        _count_ids(staged_df, id_dtype, vocabulary_size)
    )
    # This collects only one row per shuffle partition.
    partition_stats = sorted(
        staged_df.groupBy("part").agg(F.sum("tokens"), F.count("*")).collect()
    )
    offsets = list(
        accumulate((n_tokens for _, n_tokens, _ in partition_stats), initial=0)
    )
    partition_offsets = {
        partition_id: start
        for (partition_id, _, _), start in zip(partition_stats, offsets)
    }
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for block in _iter_rows(batches):
            stream, checkpoints = coder.encode(np.frombuffer(block["ids"], id_dtype))
            start = partition_offsets[block["part"]] + block["start"]
            block |= {
                "start": start,
                "stop": start + block["tokens"],
                "stream": stream,
                "checkpoints": checkpoints,
            }
            yield pa.RecordBatch.from_pylist([block], schema)

    # Write each attempt to a unique folder so that an interrupted write does not block a retry.
    location = files.join("blocks", files.unique_name())
    writer = staged_df.mapInArrow(encode_blocks, _BLOCKS_SCHEMA).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    )
    writer.parquet(files.join(folder, location), compression="none")
    manifest = {
        "format": FORMAT,
        "location": location,
        "blocks": sum(n_blocks for _, _, n_blocks in partition_stats),
        "tokens": offsets[-1],
        "end_id": eos_id,
        "frequencies": frequencies.tolist(),
    }
    files.create_json(spark, manifest_path, manifest)


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents whose starting token offset is in ``[start, stop)``, or all documents by default.

    Each row has ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32). Only the blocks and checkpoints
    that cover those documents are decoded. A missing block or a checksum mismatch fails the job.
    """
    manifest = files.read_json(spark, files.join(folder, "manifest.json"))
    if manifest["format"] != FORMAT:
        raise ValueError(
            f"{folder} is in the format {manifest['format']}, not {FORMAT}"
        )
    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(
        files.join(folder, manifest["location"])
    )
    if blocks_df.count() != manifest["blocks"]:
        raise CorruptBlockError(
            f"{folder} does not have the {manifest['blocks']} blocks that were written"
        )
    frequencies, stop = np.array(manifest["frequencies"]), (
        manifest["tokens"] if stop is None else stop
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for block in _iter_rows(batches):
            offsets = sizes_to_offsets(block["lengths"])
            low, high = np.searchsorted(offsets[:-1] + block["start"], [start, stop])
            if low < high:
                yield _decode_documents(
                    coder, block, block["doc_ids"][low:high], offsets[low : high + 1]
                )

    return blocks_df.where(
        (F.col("stop") > start) & (F.col("start") < stop)
    ).mapInArrow(decode_blocks, _DOCUMENTS_SCHEMA)


def _decode_documents(
    coder: RansCoder, block: dict, doc_ids: list[int | None], offsets: np.ndarray
) -> pa.RecordBatch:
    """Decode a contiguous range of documents in a block, starting from the nearest preceding checkpoint."""
    checkpoints = [Checkpoint(**checkpoint) for checkpoint in block["checkpoints"]]
    overlapping = [
        checkpoint
        for checkpoint in checkpoints
        if checkpoint.first < offsets[-1]
        and checkpoint.first + checkpoint.symbols > offsets[0]
    ]
    ids = np.concatenate(
        [coder.decode(block["stream"], checkpoint) for checkpoint in overlapping]
    )
    byte_offsets = ((offsets - overlapping[0].first) * ids.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": offsets[:-1] + block["start"],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_ids),
                [None, *map(pa.py_buffer, (byte_offsets, ids))],
            ),
        }
    )


def _stage_blocks(
    texts_df: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    block_tokens: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Sort and tokenize texts into a staging table of raw blocks. ``start`` is relative to the partition, ``part``."""
    spark = texts_df.sparkSession
    get_encoder = cache_per_worker(spark, library_encoder, tokenizer_json)
    schema = to_arrow_schema(StructType.fromDDL(_STAGED_SCHEMA))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in iter_batch_slices(batches, _SLICE_BYTES):
            encoded = get_encoder()(batch["text"].cast(pa.string()))
            lengths = encoded.value_lengths().to_numpy() + 1
            ids = np.insert(
                encoded.values.to_numpy().astype(id_dtype),
                encoded.offsets.to_numpy()[1:],
                eos_id,
            )
            offsets = sizes_to_offsets(lengths)
            for chunk in chunk_by_size(lengths, block_tokens):
                chunk_tokens = ids[offsets[chunk.start] : offsets[chunk.stop]]
                block = (
                    batch["part"][0].as_py(),
                    start,
                    len(chunk_tokens),
                    batch["doc_id"][chunk],
                    lengths[chunk],
                    chunk_tokens.tobytes(),
                )
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, block))], schema
                )
                start += len(chunk_tokens)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_df = sorted_df.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        F.spark_partition_id().alias("part"),
    )
    path = resolve_output_dir(spark, "token_blocks")
    partitioned_df.mapInArrow(tokenize, _STAGED_SCHEMA).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(path, compression="zstd")
    return spark.read.schema(_STAGED_SCHEMA).parquet(path)


def library_encoder(tokenizer_json: str) -> Encode:
    """Build an encoder backed by ``tokenizers``, caching results per distinct piece if the tokenizer supports it."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.StringArray) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in slice_by_bytes(texts, MEGABYTE // 4):
            ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts[row_slice].to_pylist(), add_special_tokens=False
                )
            ]
            chunks.append(
                to_list_array(
                    sizes_to_offsets(list(map(len, ids))),
                    np.fromiter(chain.from_iterable(ids), np.int32),
                )
            )
        return pa.concat_arrays(chunks)

    spec = json.loads(tokenizer_json)
    if not supports_piecewise_encoding(spec):
        return encode
    token_byte_lengths = _bytes_per_id(spec)
    return PieceCache(
        (
            encode
            if token_byte_lengths is None
            else partial(encode_joined, encode, token_byte_lengths)
        ),
        _CACHE_BYTES,
    )


def _bytes_per_id(spec: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a lossless byte-level BPE."""
    model = spec["model"]
    has_subword_affix = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    is_plain_byte_bpe = (
        model["type"] == "BPE"
        and spec["pre_tokenizer"]["type"] == "ByteLevel"
        and not has_subword_affix
    )
    if not is_plain_byte_bpe or not all(
        byte in model["vocab"] for byte in ByteLevel.alphabet()
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in spec["added_tokens"]
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int32)


def _count_ids(
    staged_df: DataFrame, id_dtype: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for block in _iter_rows(batches):
            counts += np.bincount(
                np.frombuffer(block["ids"], id_dtype), minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = staged_df.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    table = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[table["id"].to_numpy()] = table["uses"].to_numpy()
    return counts


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each holds a large block."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()
