"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termbook.sinks.folder import Folder

T = TypeVar("T")

# Sorting or grouping this many narrow rows uses only a small fraction of a task's memory.
ROWS_PER_TASK = 500_000

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the application ends, or the :func:`scratch_scope` that it is made in.
    """
    name = f"{prefix}-{uuid.uuid4().hex}"
    if scope_dir := _scope.get():
        return f"{scope_dir}/{name}"
    return Folder(spark, _shared_root(spark)).make_temporary(name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Required for long-running jobs."""
    with Folder(spark, _shared_root(spark)).temporary(
        f"scope-{uuid.uuid4().hex}"
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using ``spark`` if given.

    This truncates lineage like a checkpoint, but the table is columnar and has accurate size
    statistics. Downstream queries can therefore prune columns and choose join strategies without
    relying on compounded estimates.
    """
    spark = spark or rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return SQL aggregate metrics observed in the same pass."""
    observation = Observation()
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    return materialize(rows.observe(observation, *aggregates)), observation.get


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for repartitioning before expanding rows."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to one task per :data:`ROWS_PER_TASK` rows.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
    count. Narrow rows use many times their compressed size when sorted or grouped.
    """
    num_tasks = max(math.ceil(rows / ROWS_PER_TASK), 1)
    num_cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": num_cores,
        "spark.sql.files.minPartitionNum": num_cores,
    }
    keys_to_raise = (
        key
        for key, default in defaults.items()
        if int(spark.conf.get(key, str(default))) < num_tasks
    )
    with session_settings(spark, dict.fromkeys(keys_to_raise, str(num_tasks))):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
