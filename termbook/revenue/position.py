"""Current recurring revenue by agreement, market segment and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from termbook.functions.money import MONEY_TYPE, total_or_zero
from termbook.operators.ordering import in_blocks, with_row_number, with_running_sum
from termbook.plans.accounts import with_unit_and_sector
from termbook.plans.book import valued_agreements, live_valued_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, Tables, open_tables


def agreement_book(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return current and past agreement values for all business units, without double counting."""
    return valued_agreements(open_tables(spark, source), settings).selectExpr(
        "agreement_id",
        "account_id",
        "live",
        "start_date",
        "end_date",
        "currency",
        "term_months",
        "line_count",
        "value_usd",
        "annualized_usd",
    )


def revenue_rollup(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Roll up live recurring revenue by business unit, sector and size, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by. Each account belongs to one group
    per depth, so pre-aggregating by account avoids a distinct count.
    """
    tables = open_tables(spark, source)
    dimensions = ("bu_name", "subclass", "secondary_subclass")
    accounts = with_unit_and_sector(_aggregate_by_account(tables, settings), tables)
    totals = accounts.rollup(*dimensions).agg(
        expr(f"{len(dimensions)} - bit_count(grouping_id()) AS depth"),
        expr("sum(agreements) AS agreement_count"),
        expr("count(account_id) AS account_count"),
        total_or_zero("annualized_usd").alias("annualized_usd"),
    )
    return totals.select(
        "depth", *dimensions, "agreement_count", "account_count", "annualized_usd"
    )


def customer_concentration(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Rank paying customers by live recurring revenue and compute their cumulative share."""
    accounts = _aggregate_by_account(open_tables(spark, source), settings).drop(
        "agreements"
    )
    paying_accounts = accounts.where("account_id IS NOT NULL AND annualized_usd > 0")
    sorted_df = in_blocks(paying_accounts, desc("annualized_usd"), "account_id")
    cumulative_df = with_running_sum(
        sorted_df, "so_far", "annualized_usd", total="whole"
    )
    return with_row_number(cumulative_df, "revenue_rank").selectExpr(
        "account_id",
        "annualized_usd",
        "revenue_rank",
        f"CAST(so_far AS {MONEY_TYPE}) AS cumulative_usd",
        "double(so_far) / double(whole) AS cumulative_share",
    )


def _aggregate_by_account(tables: Tables, settings: Settings) -> DataFrame:
    by_account = live_valued_agreements(tables, settings).groupBy("account_id")
    return by_account.agg(
        expr("count(*) AS agreements"),
        total_or_zero("annualized_usd").alias("annualized_usd"),
    )
