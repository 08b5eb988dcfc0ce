"""Limit the memory usage of Python workers, which share executor memory and outlive their tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

# By default, a text batch uses up to 64 MB, held once in the worker and twice in JVM off-heap memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and NumPy each retain it in a separate allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(task: Task) -> Task:
    """Wrap a ``mapInArrow`` function to release unused memory before the worker is reused."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper
