"""Annualized USD seat prices: percentiles, outliers and price history per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from termbook.functions.money import MONEY_TYPE
from termbook.operators.joins import join_group_summary
from termbook.operators.ordering import (
    in_blocks,
    with_group_start,
    with_global_row_number,
)
from termbook.plans.book import booked_agreements, live_agreements, seat_prices
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables

_PEER_GROUP = ("product_id", "start_year")
_PRICE_ORDER = (*_PEER_GROUP, "seat_usd", "order_item_id")
_PERCENTILES = {"p10_usd": 10, "median_usd": 50, "p90_usd": 90}


def price_benchmarks(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compute the exact p10, p50 and p90 of seat prices per product and start year.

    Uses the nearest-rank method on sorted prices, so each percentile is an observed price.
    Spark's built-in exact percentile would buffer all prices of the base product in one task.
    """
    tables = open_tables(spark, source)
    lines = _with_start_year(
        seat_prices(booked_agreements(tables, settings), tables, settings)
    )
    blocks = in_blocks(
        lines.select(*_PEER_GROUP, "seat_usd", "order_item_id"), *_PRICE_ORDER
    )
    numbered = with_global_row_number(blocks, "place")
    numbered = with_group_start(
        numbered, "place", _PEER_GROUP, start="first", size="line_count"
    )
    ranked = numbered.withColumn("up_to", expr("place - first + 1"))
    return ranked.groupBy(*_PEER_GROUP, "line_count").agg(
        *(
            expr(
                f"min(IF(up_to * 100 >= line_count * {percentile}, seat_usd, NULL)) AS {name}"
            )
            for name, percentile in _PERCENTILES.items()
        )
    )


def underpriced_lines(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    min_lines: int = 10,
) -> DataFrame:
    """Return live lines priced below half the median seat price, with the annual revenue shortfall.

    Only medians based on at least ``min_lines`` lines for the product and year are used.
    """
    tables = open_tables(spark, source)
    medians = price_benchmarks(spark, tables, settings).where(
        f"line_count >= {min_lines}"
    )
    lines = _with_start_year(
        seat_prices(live_agreements(tables, settings), tables, settings)
    )
    underpriced = join_group_summary(lines, medians, _PEER_GROUP, "inner").where(
        "seat_usd * 2 < median_usd"
    )
    return underpriced.selectExpr(
        "agreement_id",
        "order_item_id",
        "account_id",
        "product_id",
        "seat_usd",
        "median_usd",
        f"CAST((median_usd - seat_usd) * quantity AS {MONEY_TYPE}) AS shortfall_usd",
    )


def price_changes(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compare the maximum seat price per customer and product across consecutive start dates.

    Aggregating to one row per start date first limits each window partition to one row per day.
    """
    tables = open_tables(spark, source)
    agreements = booked_agreements(tables, settings).where("account_id IS NOT NULL")
    by_start_date = seat_prices(agreements, tables, settings).groupBy(
        "account_id", "product_id", "start_date"
    )
    window_sql = "OVER (PARTITION BY account_id, product_id ORDER BY start_date)"
    price_history = by_start_date.agg(expr("max(seat_usd) AS seat_usd")).selectExpr(
        "*",
        f"lag(start_date) {window_sql} AS previous_start",
        f"lag(seat_usd) {window_sql} AS previous_usd",
    )
    return price_history.selectExpr(
        "*", "try_divide(double(seat_usd), double(previous_usd)) AS change_ratio"
    )


def _with_start_year(lines: DataFrame) -> DataFrame:
    return lines.withColumn("start_year", year("start_date"))
