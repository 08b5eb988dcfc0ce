"""Revenue recognition schedules, deferred revenue and remaining commitments for agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, sequence

from termbook.functions.dates import month_number, month_start
from termbook.functions.money import prorate, to_cents, total
from termbook.plans.accounts import with_unit_and_sector
from termbook.plans.book import (
    HAS_VALID_TERM,
    valued_agreements,
    live_valued_agreements,
)
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables
from termbook.workspace import get_shuffle_partitions

_TERM_DAYS = "datediff(end_date, start_date) + 1"


def revenue_schedule(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Prorate each agreement's value by day across the calendar months of its term.

    Monthly revenue is the difference between two rounded cumulative amounts, so the months sum to
    the agreement value to the cent. Both amounts are derived from the dates alone, so the exploded
    rows are never shuffled.
    """
    return _earned_by_month(
        valued_agreements(open_tables(spark, source), settings)
    ).select(
        "agreement_id",
        "month_start",
        expr("days_through - days_before AS covered_days"),
        to_cents("through - before").alias("earned_usd"),
        to_cents("value_usd - through").alias("deferred_usd"),
    )


def revenue_deferred_balance(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the monthly deferred revenue roll-forward per business unit, for the finance close.

    The closing balance reconciles to the cent: opening balance, plus the value of terms starting
    that month, minus the revenue recognized by :func:`revenue_schedule`.
    """
    tables = open_tables(spark, source)
    monthly_df = _earned_by_month(
        with_unit_and_sector(valued_agreements(tables, settings), tables)
    )
    return monthly_df.groupBy("month_start", "bu_name").agg(
        total("IF(days_before > 0, value_usd - before, 0)").alias("opening_usd"),
        total("IF(days_before = 0, value_usd, 0)").alias("started_usd"),
        total("through - before").alias("earned_usd"),
        total("value_usd - through").alias("closing_usd"),
    )


def remaining_commitment(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each live agreement's remaining commitment for its current and any later terms."""
    live_df = live_valued_agreements(open_tables(spark, source), settings).where(
        HAS_VALID_TERM
    )
    first_day_sql = f"greatest(start_date, DATE '{settings.run_date}')"
    day_counts_df = live_df.selectExpr(
        "*",
        f"datediff(end_date, {first_day_sql}) + 1 AS remaining_days",
        """IF(multi_term_flag = 'Y', greatest(datediff(date(multi_term_end), end_date), 0), 0)
           AS later_days""",
    )
    return day_counts_df.select(
        "agreement_id",
        "account_id",
        "remaining_days",
        prorate("value_usd", "remaining_days", _TERM_DAYS).alias("remaining_usd"),
        "later_days",
        prorate("annualized_usd", "later_days", "365").alias("later_usd"),
    )


def _earned_by_month(agreements_df: DataFrame) -> DataFrame:
    """Return one row per term month, with cumulative days and revenue before and through it."""
    month_col = explode(sequence(month_number("start_date"), month_number("end_date")))
    monthly_df = (
        agreements_df.where(f"value_usd IS NOT NULL AND {HAS_VALID_TERM}")
        .repartition(get_shuffle_partitions(agreements_df), "agreement_id")
        .withColumn("month", month_col)
        .withColumn("month_start", month_start("month"))
        .selectExpr(
            "*",
            "greatest(datediff(month_start, start_date), 0) AS days_before",
            "datediff(least(last_day(month_start), end_date), start_date) + 1 AS days_through",
        )
    )
    return monthly_df.withColumns(
        {
            "before": prorate("value_usd", "days_before", _TERM_DAYS),
            "through": prorate("value_usd", "days_through", _TERM_DAYS),
        }
    )
