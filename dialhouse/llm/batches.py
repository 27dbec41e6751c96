"""Helpers for running NumPy code over a DataFrame's Arrow batches in bounded-size slices."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

MAX_BATCH_BYTES_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch"

_MAX_SLICE_BYTES = 2 << 20
_ESTIMATED_ROW_BYTES = 256
_VALUES_PER_STRIPE = 4096
_STRIPE_SCHEMA = pa.schema({"first": pa.int64(), "values": pa.binary()})


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield mappings of column name to values."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)
        release_freed_memory()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about `_MAX_SLICE_BYTES`.

    An executor holds several copies of each batch off-heap, where Spark's memory limits don't apply.
    """
    previous_limit = spark.conf.get(MAX_BATCH_BYTES_CONFIG)
    spark.conf.set(MAX_BATCH_BYTES_CONFIG, str(_MAX_SLICE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(MAX_BATCH_BYTES_CONFIG, previous_limit)


def release_freed_memory() -> None:
    """Release unused pages from the Arrow and libc allocators to the operating system.

    Python workers are reused across tasks, and one allocator can't reuse memory freed by the other.
    Without this, the peak memory usage of successive jobs would accumulate on an executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def rows_to_columns(rows: Iterable[tuple], schema: pa.Schema) -> Columns:
    """Transpose row tuples into columns keyed by the schema's field names."""
    return dict(zip(schema.names, list(zip(*rows)) or [()] * len(schema)))


def batch_rows(
    rows: Iterable[tuple],
    schema: pa.Schema,
    weigh: Callable[[tuple], int] = lambda row: 0,
) -> Iterator[Columns]:
    """Group a stream of rows into bounded-size batches. `weigh` estimates a large row's size in bytes."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _ESTIMATED_ROW_BYTES + weigh(row)
        if batch_bytes >= _MAX_SLICE_BYTES:
            yield rows_to_columns(batch, schema)
            batch, batch_bytes = [], 0
    yield rows_to_columns(batch, schema)


def as_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def slice_batches(
    batches: Batches, column: str = "text", limit: int = _MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with at most `limit` bytes of `column`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = offsets(sizes)[:-1] // limit
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def sum_over_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that `func` yields across all partitions.

    Each partition computes a partial sum and splits it into stripes, which are shuffled by offset and
    reduced in parallel. The driver collects only one array's worth of data, regardless of partition count.
    """

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        partial = sum(func(batches), np.zeros(shape)).ravel()
        stripes = (
            (i, partial[i : i + _VALUES_PER_STRIPE])
            for i in range(0, len(partial), _VALUES_PER_STRIPE)
        )
        yield rows_to_columns(
            ((i, values.tobytes()) for i, values in stripes if values.any()),
            _STRIPE_SCHEMA,
        )

    def sum_stripes(batches: Batches) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, values in as_tuples(batch):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(values)
        yield rows_to_columns(
            ((offset, values.tobytes()) for offset, values in totals.items()),
            _STRIPE_SCHEMA,
        )

    stripes_df = map_batches(df, sum_partition, _STRIPE_SCHEMA).repartition("first")
    total = np.zeros(shape)
    for offset, values in map_batches(
        stripes_df, sum_stripes, _STRIPE_SCHEMA
    ).collect():
        total.ravel()[offset : offset + _VALUES_PER_STRIPE] = np.frombuffer(values)
    return total


def offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to Arrow-style offsets: each segment's start, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(segment_offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element, given the segments' `offsets`."""
    return np.repeat(np.arange(len(segment_offsets) - 1), np.diff(segment_offsets))


def build_binary_array(data: bytes | np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and its value offsets, without copying the data."""
    buffers = [None, pa.py_buffer(value_offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(value_offsets) - 1, buffers)


def build_struct_list_array(
    row_indices: np.ndarray, row_count: int, **fields: Any
) -> pa.Array:
    """Build an Arrow array with one list of structs per row. Field values must be sorted by row index."""
    list_offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )
