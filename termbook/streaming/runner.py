"""Exactly-once micro-batch processing and replay of archived tables through streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from termbook.sinks.folder import Folder
from termbook.sinks.store import TableStore, hash_shard_expr
from termbook.sources.schemas import SCHEMAS
from termbook.sources.tables import Tables
from termbook.workspace import run_concurrently, scratch_folder, scratch_scope

# Per-table expression used as a proxy for arrival order during replay.
_ARRIVAL_EXPRS = {
    "agreement_change": "unix_date(date(received_at))",
    "agreement": "unix_date(date(sub_start))",
    "sales_quote": "unix_date(date(created_at))",
    "order_item": "order_item_id",
}


def read_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream Parquet files from ``path`` using the table's declared schema."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(path)


def exactly_once_writer(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[TableStore, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch exactly once to the tables in ``folder``.

    The batch ID is committed atomically with the changes made by ``process_batch``. If Spark
    retries a batch after a failure, it is either skipped or applied to tables it has not yet
    modified. Scratch tables are removed when the batch ends. The caller sets the trigger and
    starts the writer.
    """

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, folder)
        if batch_id > store.notes.get("batch", -1):
            with scratch_scope(store.spark):
                process_batch(store, batch)
            store.commit(batch=batch_id)

    return stream.writeStream.foreachBatch(apply_batch_once).option(
        "checkpointLocation", f"{folder}/_progress"
    )


class StreamReplay:
    """Replays archived tables through a streaming job in batches, as in a backfill.

    The batches are stored with the job's tables in ``folder``, which defaults to scratch space. A
    later replay into the same folder includes only rows that have not been delivered yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        folder: str | None = None,
        num_batches: int = 3,
    ) -> None:
        self.folder = folder or scratch_folder(spark, "stream")
        self._spark = spark
        self._tables = tables
        self._deliveries = num_batches
        self._feed = Folder(spark, f"{self.folder}/replay")
        self._run = uuid.uuid4().hex

    def stream(self, table: str) -> DataFrame:
        """Stage ``table`` in roughly equal batches and return the stream that will read them."""
        df = self._tables.raw(table)
        inbox_glob = f"{self._feed.path}/inbox/{table}/*"
        if self._feed.children(f"inbox/{table}"):
            df = df.exceptAll(self._spark.read.schema(df.schema).parquet(inbox_glob))
        arrival_expr = f"double({_ARRIVAL_EXPRS[table]})"
        probabilities = [n / self._deliveries for n in range(1, self._deliveries)]
        bounds = df.selectExpr(f"{arrival_expr} AS arrival").approxQuantile(
            "arrival", probabilities, 0.01
        )
        batch_index_expr = " + ".join(
            ["0", *(f"IF({arrival_expr} > {bound}, 1, 0)" for bound in bounds)]
        )
        df.selectExpr("*", f"{batch_index_expr} AS delivery").write.parquet(
            f"{self._feed.path}/{self._run}/{table}", partitionBy="delivery"
        )
        return read_feed(self._spark, inbox_glob, table)

    def run(self, writer: DataStreamWriter) -> TableStore:
        """Process the staged batches one at a time and return the job's table store.

        The query stops after each batch and resumes from its checkpoint for the next.
        """
        tables = self._feed.children(self._run)
        for batch_index in range(self._deliveries):
            for table in tables:
                staged_path = f"{self._run}/{table}/delivery={batch_index}"
                if self._feed.has(staged_path):
                    self._feed.rename(
                        staged_path, f"inbox/{table}/{self._run}-{batch_index}"
                    )
            writer.trigger(availableNow=True).start().awaitTermination()
        return TableStore(self._spark, self.folder)


def initialize_tables(
    spark: SparkSession,
    folder: str,
    keys: Mapping[str, str] | None = None,
    **tables: DataFrame,
) -> None:
    """Write and commit a job's initial tables, unless ``folder`` is already initialized.

    ``keys`` maps table names to shard keys, for tables that need key lookups.
    """
    store = TableStore(spark, folder)
    if not store.version:
        shard_exprs = {
            name: hash_shard_expr(tables[name], key)
            for name, key in (keys or {}).items()
        }
        write_tasks = (
            partial(store.write, name, df, shard_by=shard_exprs.get(name))
            for name, df in tables.items()
        )
        run_concurrently(spark, *write_tasks)
        store.commit()


def date_range_filter(
    column: str, batch: DataFrame, time_column: str, before: int = 0, after: int = 0
) -> Column:
    """Return a predicate restricting ``column`` to the date range of ``time_column`` in ``batch``.

    The range is extended by ``before`` and ``after`` days. The predicate is pushed down to the
    table scan, which skips files outside the range.
    """
    start_date, end_date = batch.selectExpr(
        f"string(date(min({time_column})) - {before})",
        f"string(date(max({time_column})) + {after + 1})",
    ).first()
    if start_date is None:
        return lit(False)
    return expr(
        f"{column} >= TIMESTAMP_NTZ '{start_date}' AND {column} < TIMESTAMP_NTZ '{end_date}'"
    )


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the columns and types of ``stream``."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in stream.schema
    )
    return stream.sparkSession.range(1).selectExpr(*null_exprs).limit(0)
