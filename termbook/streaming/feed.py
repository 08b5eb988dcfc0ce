"""Ingest the agreement change feed and monitor its volume and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, open_tables
from termbook.streaming.runner import (
    StreamReplay,
    exactly_once_writer,
    empty_like,
    initialize_tables,
    date_range_filter,
)


def batch_date_filter(batch: DataFrame) -> Column:
    """Return a predicate restricting ``changed_at`` to the date range of ``batch``.

    A redelivered change keeps its original event time, so deduplication only needs this range.
    """
    return date_range_filter("changed_at", batch, "changed_at")


def append_deduplicated(
    store: TableStore, table: str, batch: DataFrame, date_filter: Column
) -> None:
    """Append distinct changes, skipping those already in ``table`` within ``date_filter``."""
    existing_df = store.read(table).where(date_filter)
    store.append(table, batch.distinct().join(existing_df, "change_id", "anti"))


def ingest_changes(changes: DataFrame, folder: str) -> DataStreamWriter:
    """Append deduplicated changes, with all columns, to the ``changes`` table in ``folder``."""

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        append_deduplicated(store, "changes", batch, batch_date_filter(batch))

    initialize_tables(changes.sparkSession, folder, changes=empty_like(changes))
    return exactly_once_writer(changes, folder, process_batch)


def count_daily_changes(changes: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain change counts by event date and type in the ``days`` table in ``folder``.

    Each batch's date range is recomputed from the ingested changes, so a late change counts toward
    its event date and the distinct agreement count stays exact.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        date_filter = batch_date_filter(batch)
        append_deduplicated(store, "changes", batch, date_filter)
        daily_counts = _aggregate_by_day(store.read("changes").where(date_filter))
        store.upsert("days", daily_counts, keys=["change_day", "change_type"])

    empty_df = empty_like(changes)
    initialize_tables(
        changes.sparkSession, folder, changes=empty_df, days=_aggregate_by_day(empty_df)
    )
    return exactly_once_writer(changes, folder, process_batch)


def stream_change_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the feed through :func:`ingest_changes`; return each stored change with its delay."""
    replay = StreamReplay(spark, open_tables(spark, source), output)
    store = replay.run(ingest_changes(replay.stream("agreement_change"), replay.folder))
    delays = store.read("changes").selectExpr(
        "change_id",
        "agreement_id",
        "change_type",
        "changed_at",
        "CAST(received_at - changed_at AS BIGINT) AS delay_seconds",
    )
    return delays.selectExpr("*", "delay_seconds > 24 * 60 * 60 AS late")


def stream_daily_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the feed through :func:`count_daily_changes` and return the final counts."""
    replay = StreamReplay(spark, open_tables(spark, source), output)
    writer = count_daily_changes(replay.stream("agreement_change"), replay.folder)
    return replay.run(writer).read("days")


def _aggregate_by_day(changes: DataFrame) -> DataFrame:
    return changes.groupBy(expr("date(changed_at) AS change_day"), "change_type").agg(
        expr("count(*) AS change_count"),
        expr("count(DISTINCT agreement_id) AS agreement_count"),
        expr("count_if(received_at > changed_at + INTERVAL 24 HOURS) AS late_count"),
        expr("max(received_at) AS last_received"),
    )
