"""Convert array columns between Arrow and NumPy within Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array; nulls become NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def as_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive slices of ``values`` with the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values.ravel()
    )


def pack_array(values: np.ndarray) -> pa.Array:
    """Serialize an array to a single-row binary column, which Spark shuffles much faster than one row per element."""
    return pa.array([values.tobytes()], pa.binary())


def unpack_array(blobs: pa.Array | pa.ChunkedArray, dtype: type = float) -> np.ndarray:
    """Deserialize and concatenate binary values produced by :func:`pack_array`."""
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), dtype)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows; the last table may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered_rows := n_buffered_rows + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)
