"""Incrementally aggregate booked value from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc
from pyspark.sql.streaming import DataStreamWriter

from termbook.functions.money import to_cents
from termbook.plans.book import booked_agreements, eligible_lines
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, Tables, open_tables
from termbook.streaming.runner import (
    StreamReplay,
    exactly_once_writer,
    empty_like,
    initialize_tables,
)

_GROUP_KEYS = ("start_month", "order_type", "product_class")


def track_order_values(
    lines: DataFrame, tables: Tables, folder: str, settings: Settings
) -> DataStreamWriter:
    """Maintain the ``totals`` table in ``folder`` by start month, order type and product class.

    The other tables are treated as static. A lookup table with one row per order and start month
    is written once, sorted so that each batch reads only its own range of order IDs. Totals are
    stored unrounded, so batch boundaries cannot introduce rounding differences.
    """

    def compute_line_values(batch: DataFrame, orders: DataFrame) -> DataFrame:
        eligible_df = eligible_lines(tables.replacing(order_item=batch), settings)
        return eligible_df.join(orders, "order_id").selectExpr(
            *_GROUP_KEYS, "agreements AS line_count", "line_value * rates AS exact_usd"
        )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        min_id, max_id = batch.selectExpr("min(order_id)", "max(order_id)").first()
        deltas = compute_line_values(
            batch, store.read("orders").where(col("order_id").between(min_id, max_id))
        )
        store.write("totals", _aggregate_totals(deltas.union(store.read("totals"))))

    grouped_agreements = booked_agreements(tables, settings).groupBy(
        "order_id", trunc("start_date", "month").alias("start_month")
    )
    orders = grouped_agreements.agg(
        expr("count(*) AS agreements"), expr("sum(fx) AS rates")
    )
    orders = orders.join(tables["sales_order"], "order_id", "left")
    empty_totals = _aggregate_totals(compute_line_values(empty_like(lines), orders))
    initialize_tables(
        lines.sparkSession,
        folder,
        orders=orders.orderBy("order_id"),
        totals=empty_totals,
    )
    return exactly_once_writer(lines, folder, process_batch)


def stream_order_values(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Replay order lines through :func:`track_order_values`; return totals rounded to cents."""
    tables = open_tables(spark, source)
    replay = StreamReplay(spark, tables, output)
    writer = track_order_values(
        replay.stream("order_item"), tables, replay.folder, settings
    )
    totals = replay.run(writer).read("totals")
    return totals.select(
        *_GROUP_KEYS, "line_count", to_cents("exact_usd").alias("value_usd")
    )


def _aggregate_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_GROUP_KEYS).agg(
        expr("sum(line_count) AS line_count"),
        expr("coalesce(sum(exact_usd), 0) AS exact_usd"),
    )
