"""Track renewal quote conversions by joining out-of-order quote and agreement streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from termbook.operators.joins import join_group_summary
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, open_tables
from termbook.streaming.runner import (
    StreamReplay,
    exactly_once_writer,
    empty_like,
    initialize_tables,
    date_range_filter,
)
from termbook.workspace import run_concurrently


def match_quotes(
    quotes: DataFrame, agreements: DataFrame, folder: str, within_days: int = 180
) -> DataStreamWriter:
    """Record in ``folder`` each agreement that starts within ``within_days`` of its renewal quote.

    Both sides of the join are persisted on arrival. A match is appended by the batch in which its
    second row arrives, so it is emitted exactly once regardless of lateness. Each batch reads only
    the date range that could contain a match.
    """

    def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            events.where("agreement_id IS NULL").select("quote_id", "created_at"),
            events.where("agreement_id IS NOT NULL").drop("created_at"),
        )

    def find_conversions(quotes_df: DataFrame, agreements_df: DataFrame) -> DataFrame:
        window_end = f"created_at + INTERVAL {24 * within_days} HOURS"
        matched_df = quotes_df.join(agreements_df, "quote_id").where(
            f"sub_start BETWEEN created_at AND {window_end}"
        )
        days_to_start = "datediff(date(sub_start), date(created_at)) AS days_to_start"
        return matched_df.selectExpr(
            "quote_id", "agreement_id", "created_at", days_to_start
        )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        old_quotes, old_agreements = split_events(store.read("arrivals"))
        new_quotes, new_agreements = split_events(batch)
        old_quotes = old_quotes.where(
            date_range_filter("created_at", batch, "sub_start", before=within_days)
        )
        old_agreements = old_agreements.where(
            date_range_filter("sub_start", batch, "created_at", after=within_days)
        )
        conversions = find_conversions(
            old_quotes.union(new_quotes), new_agreements
        ).union(find_conversions(new_quotes, old_agreements))
        run_concurrently(
            store.spark,
            lambda: store.append("conversions", conversions),
            lambda: store.append("arrivals", batch),
        )

    renewal_quotes = quotes.where(
        "origin_quote_id IS NOT NULL AND created_at IS NOT NULL"
    )
    quoted_agreements = agreements.selectExpr(
        "origin_quote_id AS quote_id", "agreement_id", "sub_start"
    ).dropna()
    events = renewal_quotes.select("quote_id", "created_at").unionByName(
        quoted_agreements, allowMissingColumns=True
    )
    empty_df = empty_like(events)
    initialize_tables(
        quotes.sparkSession,
        folder,
        arrivals=empty_df,
        conversions=find_conversions(*split_events(empty_df)),
    )
    return exactly_once_writer(events, folder, process_batch)


def read_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversions so far, plus unconverted quotes with a null ``agreement_id``."""
    store = TableStore(spark, folder)
    conversions = store.read("conversions")
    quotes = (
        store.read("arrivals")
        .where("agreement_id IS NULL")
        .select("quote_id", "created_at")
    )
    unconverted = join_group_summary(
        quotes, conversions.select("quote_id").distinct(), "quote_id", "anti"
    )
    return conversions.unionByName(unconverted, allowMissingColumns=True)


def stream_quote_conversion(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay quotes and agreements through :func:`match_quotes` and return the conversions."""
    replay = StreamReplay(spark, open_tables(spark, source), output)
    stream_builders = (
        partial(replay.stream, table) for table in ("sales_quote", "agreement")
    )
    replay.run(match_quotes(*run_concurrently(spark, *stream_builders), replay.folder))
    return read_conversions(spark, replay.folder)
