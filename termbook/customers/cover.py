"""Continuous subscription periods and customer survival analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, product

from termbook.plans.accounts import with_sector
from termbook.plans.book import HAS_VALID_TERM, booked_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables


def customer_cover_spans(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each customer's continuous subscription spans and the gap in days before each.

    Overlapping or adjacent terms are merged (gaps and islands). Terms are pre-aggregated by start
    date, so an account's window partition is bounded by the number of dates, not of agreements.
    """
    agreements = booked_agreements(open_tables(spark, source), settings)
    terms_by_start = (
        agreements.where(f"account_id IS NOT NULL AND {HAS_VALID_TERM}")
        .groupBy("account_id", "start_date")
        .agg(expr("max(end_date) AS end_date"), expr("count(*) AS agreements"))
    )
    window_prefix = "PARTITION BY account_id ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gaps = terms_by_start.selectExpr(
        "*",
        f"datediff(start_date, max(end_date) OVER ({window_prefix} 1 PRECEDING)) - 1 AS gap",
    )
    spans = gaps.selectExpr(
        "*", f"count_if(gap > 0) OVER ({window_prefix} CURRENT ROW) AS span"
    )
    merged = spans.groupBy("account_id", "span").agg(
        expr("min(start_date) AS span_start"),
        expr("max(end_date) AS span_end"),
        expr("sum(agreements) AS agreement_count"),
        expr("min_by(gap, start_date) AS lapse_days"),
    )
    return merged.drop("span")


def customer_survival(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Estimate Kaplan-Meier subscription survival by sector and duration in days.

    Spans still active on the day before the run are right-censored: they are at risk for their
    observed duration but do not count as lapsed. Windows run over one row per sector and duration.
    """
    tables = open_tables(spark, source)
    censor_date = f"DATE '{settings.run_date - timedelta(days=1)}'"
    spans = customer_cover_spans(spark, tables, settings).where(
        f"span_start <= {censor_date}"
    )
    duration = expr(
        f"datediff(least(span_end, {censor_date}), span_start) + 1 AS duration_days"
    )
    durations = with_sector(spans, tables).groupBy("subclass", duration)
    durations = durations.agg(
        expr("count(*) AS spans"), expr(f"count_if(span_end < {censor_date}) AS lapsed")
    )
    risk_table = durations.selectExpr(
        "subclass",
        "duration_days",
        "sum(spans) OVER (PARTITION BY subclass ORDER BY duration_days DESC) AS at_risk",
        "lapsed",
    ).where("lapsed > 0")
    cumulative_window = Window.partitionBy("subclass").orderBy("duration_days")
    return risk_table.withColumn(
        "survival", product(expr("1 - lapsed / at_risk")).over(cumulative_window)
    )
