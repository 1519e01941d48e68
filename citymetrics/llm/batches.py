"""Helpers for batched text processing in Python workers."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 512


def iter_array_slices(
    values: pa.Array, max_bytes: int, max_rows: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_rows`` and, if binary, about ``max_bytes``."""
    slice_ids = np.arange(len(values)) // max_rows
    if values.type in (pa.binary(), pa.large_binary()):
        slice_ids += (
            np.cumsum(pc.binary_length(values).fill_null(0).to_numpy()) // max_bytes
        )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


def iter_list_slices(values: pa.Array) -> Iterator[list]:
    """Yield the values as Python lists of a few megabytes each, regardless of Arrow batch size."""
    return (
        chunk.to_pylist()
        for chunk in iter_array_slices(values, _SLICE_BYTES, _SLICE_ROWS)
    )


def map_batches(
    column: Column, result_type: pa.DataType, func: Callable[[Iterator], Iterator]
) -> Column:
    """Apply ``func`` to each task's Arrow batches. It must preserve the total row count."""

    @arrow_udf(from_arrow_type(result_type))
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        # The worker outlives the task and would otherwise retain the memory of its largest batch.
        pa.default_memory_pool().release_unused()

    # The UDF is pure. It is marked nondeterministic only so Catalyst does not rerun it per use.
    return batch_udf.asNondeterministic()(column)


def map_column(
    column: Column,
    result_type: pa.DataType,
    func_factory: Callable[[], Callable[[Any], Any]],
) -> Column:
    """Apply a function to each value in Arrow batches. ``func_factory`` builds it once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for chunk in (chunk for batch in batches for chunk in iter_list_slices(batch)):
            yield pa.array([func(value) for value in chunk], result_type)

    return map_batches(column, result_type, apply)


def cache_per_worker(
    spark: SparkSession, factory: Callable, *args: Any
) -> Callable[[], Any]:
    """Broadcast plain-data ``args`` and return a getter that lazily caches ``factory(*args)``.

    A Python worker reuses a broadcast across tasks, so it builds the result only once.
    """
    broadcast = spark.sparkContext.broadcast((args, []))

    def get_or_create() -> Any:
        factory_args, cache = broadcast.value
        if not cache:
            cache.append(factory(*factory_args))
        return cache[0]

    return get_or_create


def utf8(text: Column | str) -> Column:
    """Cast a string column to binary, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def valid_utf8(text: str) -> Column:
    """Like `utf8`, but replace invalid UTF-8 sequences with U+FFFD."""
    return utf8(make_valid_utf8(text))


class BoundedCache(dict):
    """Memoizes a function for short keys and evicts all entries when full."""

    def __init__(self, func: Callable, capacity: int = 250_000, longest_key: int = 64):
        super().__init__()
        self._function = func
        self._capacity = capacity
        self._longest_key = longest_key

    def __missing__(self, key):
        result = self._function(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = result
        return result
