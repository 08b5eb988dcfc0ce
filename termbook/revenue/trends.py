"""Recurring revenue trends, measured on the first day of each month up to the run date.

An account's balance is the annualized USD value of its agreements covering that day. Agreements are
never exploded into months. Each is a single range, overlapping ranges are summed into disjoint
ones, and only the small final aggregates are exploded into one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.functions.dates import month_number, month_number_of, month_start
from termbook.functions.money import to_cents
from termbook.operators.ranges import explode_ranges, sum_overlapping_ranges
from termbook.plans.accounts import with_sector, with_unit_and_sector
from termbook.plans.book import valued_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, Tables, open_tables


def revenue_by_month(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return agreement count, account count and annual recurring revenue per unit and month."""
    tables = open_tables(spark, source)
    unit_totals_df = sum_overlapping_ranges(
        with_unit_and_sector(
            _account_balance_ranges(tables, settings).where("agreements > 0"), tables
        ),
        per=["bu_name"],
        agreement_count="agreements",
        account_count="int(account_id IS NOT NULL)",
        balance="balance",
    )
    return _explode_months(
        unit_totals_df.where("agreement_count > 0"), settings
    ).select(
        "month_start",
        "bu_name",
        "agreement_count",
        "account_count",
        to_cents("balance").alias("recurring_usd"),
    )


def revenue_movements(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Classify monthly account balance changes: new, returned, churn, expansion or contraction."""
    balances_df = _account_balance_ranges(open_tables(spark, source), settings).where(
        f"account_id IS NOT NULL AND start <= {month_number_of(settings.run_date)}"
    )
    window_sql = "OVER (PARTITION BY account_id ORDER BY start)"
    changes_df = balances_df.selectExpr(
        "*", f"lag(balance, 1, 0) {window_sql} AS opening"
    )
    return changes_df.where("balance != opening").select(
        "account_id",
        month_start("start").alias("month_start"),
        to_cents("opening").alias("opening_usd"),
        to_cents("balance").alias("closing_usd"),
        expr(f"""CASE WHEN row_number() {window_sql} = 1 THEN 'new'
                     WHEN opening = 0 THEN 'returned'
                     WHEN balance = 0 THEN 'churn'
                     WHEN balance > opening THEN 'expansion'
                     ELSE 'contraction' END AS movement"""),
    )


def revenue_retention(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return retention per month and sector for accounts that were paying twelve months earlier.

    Net retention includes expansion. Gross retention clamps each account's balance between zero
    and its prior-year balance.
    """
    tables = open_tables(spark, source)
    ranges_df = _agreement_month_ranges(tables, settings).where(
        "account_id IS NOT NULL"
    )
    current_and_lagged_df = ranges_df.selectExpr(
        "*", "explode(array(0, 12)) AS delay"
    ).selectExpr(
        "account_id", "usd", "delay", "start + delay AS start", "stop + delay AS stop"
    )
    balances_df = sum_overlapping_ranges(
        current_and_lagged_df,
        per=["account_id"],
        balance="IF(delay = 0, usd, 0)",
        earlier="IF(delay = 0, 0, usd)",
    )
    sector_totals_df = sum_overlapping_ranges(
        with_sector(balances_df.where("earlier > 0"), tables),
        per=["subclass"],
        base_accounts="1",
        kept_accounts="int(balance > 0)",
        base="earlier",
        net="balance",
        gross="least(greatest(balance, 0), earlier)",
    )
    return _explode_months(
        sector_totals_df.where("base_accounts > 0"), settings
    ).select(
        "month_start",
        "subclass",
        "base_accounts",
        "kept_accounts",
        to_cents("base").alias("base_usd"),
        expr("double(net) / double(base) AS net_retention"),
        expr("double(gross) / double(base) AS gross_retention"),
    )


def cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return paying accounts and recurring revenue by month for each monthly acquisition cohort."""
    paying_df = _account_balance_ranges(open_tables(spark, source), settings).where(
        "account_id IS NOT NULL AND balance > 0"
    )
    cohorts_df = sum_overlapping_ranges(
        paying_df.selectExpr(
            "*", "min(start) OVER (PARTITION BY account_id) AS cohort"
        ),
        per=["cohort"],
        active_accounts="1",
        balance="balance",
    )
    size_sql = "first(active_accounts) OVER (PARTITION BY cohort ORDER BY start) AS cohort_size"
    return _explode_months(cohorts_df.selectExpr("*", size_sql), settings).select(
        month_start("cohort").alias("cohort_month"),
        expr("month - cohort AS months_since"),
        "cohort_size",
        "active_accounts",
        to_cents("balance").alias("recurring_usd"),
    )


def _agreement_month_ranges(tables: Tables, settings: Settings) -> DataFrame:
    """Return each agreement's annual ``usd`` and the range of months whose first day it covers."""
    ranges_df = valued_agreements(tables, settings).select(
        "account_id",
        expr("coalesce(annualized_usd, 0) AS usd"),
        (month_number("date_sub(start_date, 1)") + 1).alias("start"),
        (month_number("end_date") + 1).alias("stop"),
    )
    return ranges_df.where(
        f"start < stop AND start <= {month_number_of(settings.run_date)}"
    )


def _account_balance_ranges(tables: Tables, settings: Settings) -> DataFrame:
    ranges_df = _agreement_month_ranges(tables, settings)
    return sum_overlapping_ranges(
        ranges_df, per=["account_id"], agreements="1", balance="usd"
    )


def _explode_months(ranges_df: DataFrame, settings: Settings) -> DataFrame:
    monthly_df = explode_ranges(
        ranges_df, "month", last=month_number_of(settings.run_date)
    )
    return monthly_df.withColumn("month_start", month_start("month"))
