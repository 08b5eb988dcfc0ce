"""Trace the grouping, aggregation, sorting and column labels of the agreement-level report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from termbook.plans.report_lines import agreement_lines
from termbook.reports.layout import AGREEMENT_ORDER, ascending, with_labels
from termbook.reports.levels import (
    AGREEMENT_GRAIN,
    agreement_rows,
    report_agreement_level,
)
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables

# Columns that identify a report row, including the renewal period, which the report omits.
_REPORT_ROW_KEYS = (
    "customer_code",
    "agreement_key",
    "contact_email",
    "renewal_start",
    "renewal_end",
)


def agg_agreement_grain(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the grouping keys and line count for each report row."""
    lines = agreement_lines(open_tables(spark, source), settings)
    return lines.groupBy(*AGREEMENT_GRAIN).agg(count("*").alias("line_count"))


def agg_order_value(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the unrounded order total for each report row."""
    rows = agreement_rows(open_tables(spark, source), settings)
    return rows.selectExpr(
        *_REPORT_ROW_KEYS, "CAST(line_value AS DECIMAL(18,4)) AS order_total"
    )


def agg_renewal_value(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each report row's unrounded renewal total, or null (not 0) without renewal lines."""
    rows = agreement_rows(open_tables(spark, source), settings)
    return rows.selectExpr(
        *_REPORT_ROW_KEYS, "CAST(renewal_value AS DECIMAL(18,4)) AS renewal_total"
    )


def agg_usd_totals(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each report row's order and renewal totals in USD, with the exchange rate used."""
    rows = agreement_rows(open_tables(spark, source), settings)
    return rows.selectExpr(
        *_REPORT_ROW_KEYS, "currency", "fx", "value_usd", "renewal_usd"
    )


def agg_annualized_totals(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each report row's annualized order and renewal totals, with the term lengths used."""
    return agreement_rows(open_tables(spark, source), settings).selectExpr(
        *_REPORT_ROW_KEYS,
        "term_months",
        "annualized_doc",
        "annualized_usd",
        "renewal_months",
        "annualized_renewal_doc",
        "annualized_renewal_usd",
    )


def sort_agreements(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return report rows in published order, with the agreement number and revision sort keys."""
    rows = agreement_rows(open_tables(spark, source), settings)
    return rows.selectExpr(*AGREEMENT_ORDER, "annualized_usd").orderBy(
        *ascending(*AGREEMENT_ORDER)
    )


def project_labels(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the agreement-level report with its published column labels."""
    return with_labels(report_agreement_level(spark, source, settings))
