"""Apply vectorized kernels to a text column in batches of a few megabytes."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and boundary offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``get_text_buffers``, without UTF-8 validation."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(values: Any, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def slice_by_size(
    values: pa.Array, sizes: pa.Array, max_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield values[start:stop]
        start = stop


def apply_text_kernel(
    kernel: Callable[[pa.Array], Mapping[str, Any]],
    schema: pa.StructType,
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Build a struct column with ``kernel``, which maps an array of texts to one array per field of ``schema``.

    The kernel receives whole texts, with nulls replaced by empty strings. Each call gets at most ``slice_bytes``,
    or a single oversized text. A task holds several off-heap copies of each Arrow batch, so this sets a small
    batch size on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    @F.arrow_udf(from_arrow_type(schema))
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch), slice_bytes):
                fields = kernel(texts.fill_null(""))
                yield pa.record_batch(
                    {name: fields[name] for name in schema.names}
                ).to_struct_array().cast(schema)
        pa.default_memory_pool().release_unused()

    # The kernel is deterministic. It is marked otherwise only to stop the optimizer re-evaluating it for a filter.
    return run_kernel.asNondeterministic()(text.cast("string"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
