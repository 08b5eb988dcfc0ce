"""Approximate aggregates over the full history, using sketches mergeable across tasks and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, percentile_approx, year

from termbook.plans.book import booked_agreements, get_order_lines
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, open_tables
from termbook.workspace import scratch_folder

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Bounds a quantile's rank error at 1/5,000 of the group size.
_QUANTILE_ACCURACY = 5000


def approx_product_reach(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct customers per product and start year, and across all years (null year).

    Writes one HyperLogLog sketch per product and year to ``output``. The all-years estimates union
    these sketches, so a customer who buys in several years is counted once.
    """
    tables = open_tables(spark, source)
    agreements = booked_agreements(tables, settings).where(
        "account_id IS NOT NULL AND sub_start IS NOT NULL"
    )
    by_product_year = get_order_lines(agreements, tables, settings).groupBy(
        "product_id", year("start_date").alias("start_year")
    )
    sketches = by_product_year.agg(
        expr("count(*) AS line_count"),
        expr(f"hll_sketch_agg(account_id, {_HLL_LG_CONFIG_K}) AS accounts"),
    )
    store = TableStore(spark, output or scratch_folder(spark, "reach"))
    store.write("reach", sketches)
    store.commit()

    yearly_sketches = store.read("reach")
    merged_sketches = yearly_sketches.groupBy("product_id").agg(
        expr("sum(line_count) AS line_count"),
        expr("hll_union_agg(accounts) AS accounts"),
    )
    return yearly_sketches.unionByName(
        merged_sketches, allowMissingColumns=True
    ).selectExpr(
        "product_id",
        "start_year",
        "line_count",
        "hll_sketch_estimate(accounts) AS account_estimate",
    )


def approx_value_quantiles(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Estimate the p50, p90 and p99 of annualized USD line values per product class."""
    tables = open_tables(spark, source)
    lines = get_order_lines(booked_agreements(tables, settings), tables, settings)
    class_stats = lines.groupBy("product_class").agg(
        count("annualized_usd").alias("line_count"),
        percentile_approx("annualized_usd", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "usd"
        ),
    )
    return class_stats.where("line_count > 0").selectExpr(
        "product_class",
        "line_count",
        "usd[0] AS p50_usd",
        "usd[1] AS p90_usd",
        "usd[2] AS p99_usd",
    )
