"""Helpers for running NumPy code on Arrow batches with bounded working memory."""

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Vectorized text processing needs tens of bytes of working memory per input byte.
SLICE_BYTES = 2 * 2**20


def slices(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most `max_bytes` bytes. An oversized row is yielded as its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        mid = len(batch) // 2
        yield from slices(batch.slice(0, mid), max_bytes)
        yield from slices(batch.slice(mid), max_bytes)
    elif len(batch):
        yield batch


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of roughly `max_bytes` bytes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, max_bytes))

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `data` delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(rows: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(-1, num_columns)
