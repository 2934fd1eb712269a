"""Helpers for serialising, segmenting and aggregating NumPy arrays in Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardsift.session import scratch, written

PARTIAL_SUMS_SCHEMA = "start long, cells binary"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_CELLS_PER_ROW = 4096


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB, unless the session already sets a limit.

    A task's intermediate arrays are many times larger than its batch. The setting must remain in place after the
    operator returns, because the result is evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment ``values[offsets[i]:offsets[i + 1]]`` as one Arrow binary value."""
    values = np.ascontiguousarray(values)
    byte_offsets = (
        np.asarray(offsets, np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. This is the inverse of :func:`to_binary`."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(memoryview(data)[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and offsets of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    offsets = np.flatnonzero(is_boundary)
    return sorted_values[offsets[:-1]], offsets


def to_partial_sums(array: np.ndarray) -> pa.RecordBatch:
    """Encode one task's partial sums as ``PARTIAL_SUMS_SCHEMA`` rows for :func:`total` to aggregate."""
    values = np.asarray(array, np.float64).ravel()
    starts = np.arange(0, len(values), _CELLS_PER_ROW)
    return pa.record_batch(
        {"start": starts, "cells": to_binary(values, np.append(starts, len(values)))}
    )


def total(partial_sums_df: DataFrame, shape: int | tuple[int, ...]) -> np.ndarray:
    """Sum the :func:`to_partial_sums` output of all tasks.

    Each chunk is summed on the executors, and only the final result is collected to the driver.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            sums = sums + from_binary(batch["cells"], np.float64)[0].reshape(
                len(batch), -1
            ).sum(axis=0)
        yield pa.record_batch({"start": batch["start"][:1], "cells": [sums.tobytes()]})

    result = np.zeros(shape)
    # Materialising the sum releases the shuffle files, which would otherwise accumulate on executors during training.
    with scratch(partial_sums_df.sparkSession):
        for start, chunk in written(
            partial_sums_df.groupBy("start").applyInArrow(
                sum_batches, PARTIAL_SUMS_SCHEMA
            )
        ).collect():
            result.reshape(-1)[start : start + _CELLS_PER_ROW] = np.frombuffer(chunk)
    return result
