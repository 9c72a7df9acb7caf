"""Apply NumPy and Arrow functions to a text column in size-bounded slices, without splitting individual texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.functions.core import ColumnOrName, as_column

MEGABYTE = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256
BATCH_BYTES = 8 * MEGABYTE

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def sanitize_text(text: ColumnOrName) -> Column:
    """Make text safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    text: ColumnOrName,
    return_type: str,
    slice_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives an array of non-null texts and must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice].cast(pa.string()))
            _release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(sanitize_text(text))


def map_slices(
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    df: DataFrame,
    output_schema: StructType | str,
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column, e.g. to compute partial aggregates."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, iter_batch_slices(batches, slice_bytes))

    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        process_batches, output_schema
    )


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], slice_bytes):
            yield batch[row_slice]
        _release_memory()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures one.

    The JVM and Python each buffer several batches of full texts off-heap. The setting must remain in place because
    lazy evaluation uses the session config at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy each retain freed memory, and workers are reused across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, slice_bytes)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous chunks. A chunk may exceed ``target_size`` by less than the size of its last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def filter_list_elements(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the elements of each list using a boolean ``mask`` over the flattened values."""
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return to_list_array(
        offsets - np.searchsorted(np.flatnonzero(~mask), offsets),
        lists.flatten().filter(mask),
    )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets of the texts within it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return filter_list_elements(parts, pc.binary_length(parts.values).to_numpy() > 0)


def lookup_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if not found."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
