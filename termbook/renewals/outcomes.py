"""Renewal outcomes, renewal rates and price test results for ended agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

from termbook.functions.money import total_or_zero
from termbook.operators.joins import join_group_summary
from termbook.plans.accounts import with_sector
from termbook.plans.renewals import ended_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables


def renewal_outcomes(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Classify ended agreements as ``renewed``, ``lost`` (quoted but not renewed) or ``unquoted``.

    ``gap_days`` is 0 for contiguous terms and negative for overlapping terms.
    """
    return ended_agreements(open_tables(spark, source), settings).selectExpr(
        "agreement_id",
        "account_id",
        "end_date",
        "annualized_usd",
        "outcome",
        "successor_id",
        "successor_usd",
        "gap_days",
    )


def renewal_rates(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compute renewal rates by count and by value for each quarter, sector and term type.

    ``value_rate`` divides the successors' value by the value due for renewal, so it can exceed 1.
    """
    tables = open_tables(spark, source)
    ended = with_sector(ended_agreements(tables, settings), tables)
    quarter = trunc("end_date", "quarter").alias("due_quarter")
    totals = ended.groupBy(quarter, "subclass", "term_type").agg(
        expr("count(*) AS due_count"),
        expr("count(successor_id) AS renewed_count"),
        expr("count_if(gap_days > 0) AS late_count"),
        total_or_zero("annualized_usd").alias("due_usd"),
        total_or_zero("successor_usd").alias("renewed_usd"),
    )
    return totals.selectExpr(
        "*",
        "renewed_count / due_count AS count_rate",
        "IF(due_usd > 0, double(renewed_usd) / double(due_usd), NULL) AS value_rate",
    )


def price_test_results(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compute the renewal rate and revenue impact per sector and randomly assigned price increase.

    ``revenue_index`` is the renewed revenue per unit due, including the increase, and ``margin`` is
    the half-width of its 95% confidence interval. ``gain`` is the index minus that of the sector's
    control group (no price increase).
    """
    tables = open_tables(spark, source)
    assignments = tables["price_test"].where("rise_pct IS NOT NULL")
    ended = with_sector(ended_agreements(tables, settings), tables).join(
        assignments, "agreement_id"
    )
    test_arms = ended.groupBy("subclass", "rise_pct").agg(
        expr("count(*) AS due_count"),
        expr("count(successor_id) / count(*) AS renewal_rate"),
    )
    price_factor = "(1 + rise_pct / 100D)"
    arm_metrics = test_arms.selectExpr(
        "*",
        f"{price_factor} * renewal_rate AS revenue_index",
        f"1.96D * {price_factor} * sqrt(renewal_rate * (1 - renewal_rate) / due_count) AS margin",
    )
    control = arm_metrics.where("rise_pct = 0").selectExpr(
        "subclass", "revenue_index AS control"
    )
    return join_group_summary(arm_metrics, control, "subclass").selectExpr(
        *arm_metrics.columns, "revenue_index - control AS gain"
    )
