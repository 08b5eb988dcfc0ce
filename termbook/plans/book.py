"""The book of business: all current and past paid agreements across units, each valued once.

Unlike the reports, it does not require a matching account, contact or order row, and its joins do
not duplicate lines. Revisions and duplicate entries are kept as separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from termbook.functions.dates import term_months
from termbook.functions.money import (
    annualize,
    fx_rate,
    line_value,
    prorate,
    to_usd,
    total_or_zero,
)
from termbook.functions.scope import has_status, is_live, is_non_trial
from termbook.operators.joins import join_group_summary
from termbook.plans.report_lines import eligible_products, with_product
from termbook.settings import Settings
from termbook.sources.tables import Tables

# Start and end dates are inclusive. An agreement that ends before it starts covers no days.
HAS_VALID_TERM = "start_date <= end_date"


def booked_agreements(tables: Tables, settings: Settings) -> DataFrame:
    """Return active and expired non-trial agreements with their dates, term and exchange rate."""
    return _agreements(
        tables, settings, has_status(settings.status, "Expired") & is_non_trial()
    )


def live_agreements(tables: Tables, settings: Settings) -> DataFrame:
    """Return the ``live`` :func:`booked_agreements`, with the filter pushed down to the scan."""
    return _agreements(tables, settings, is_live(settings))


def valued_agreements(tables: Tables, settings: Settings) -> DataFrame:
    """Return :func:`booked_agreements` with ``line_count``, ``value_usd``, ``annualized_usd``."""
    return tables.derive(_build_valued_agreements, settings)


def live_valued_agreements(tables: Tables, settings: Settings) -> DataFrame:
    """Return the live rows of :func:`valued_agreements`."""
    return valued_agreements(tables, settings).where(is_live(settings))


def eligible_lines(
    tables: Tables, settings: Settings, table_name: str = "order_item"
) -> DataFrame:
    """Return order or quote lines of eligible products, with product columns and ``line_value``."""
    lines = tables[table_name].withColumn("line_value", line_value())
    return with_product(lines, eligible_products(tables, settings))


def get_order_lines(
    agreements: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Join agreements to their eligible order lines and add ``annualized_usd`` per line."""
    lines = agreements.join(eligible_lines(tables, settings), "order_id")
    return lines.withColumn(
        "annualized_usd", annualize("line_value", "term_months", "fx")
    )


def seat_prices(agreements: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Return lines with positive value, quantity and term, plus annual seat price ``seat_usd``."""
    lines = get_order_lines(agreements, tables, settings)
    return lines.where(
        "line_value > 0 AND quantity > 0 AND term_months > 0"
    ).withColumn("seat_usd", prorate("line_value * fx", "12", "term_months * quantity"))


def holdings(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per account and product on live agreements, regardless of line value."""
    return tables.derive(_build_holdings, settings)


def _build_holdings(tables: Tables, settings: Settings) -> DataFrame:
    agreements = live_agreements(tables, settings).where("account_id IS NOT NULL")
    by_account_product = get_order_lines(agreements, tables, settings).groupBy(
        "account_id", "product_id"
    )
    return by_account_product.agg(
        expr("count(DISTINCT agreement_id) AS agreement_count"),
        total_or_zero("quantity").alias("quantity"),
        total_or_zero("annualized_usd").alias("annualized_usd"),
        expr("min(end_date) AS next_end"),
    )


def _agreements(tables: Tables, settings: Settings, condition: Column) -> DataFrame:
    return tables.where("agreement", condition).withColumns(
        {
            "live": is_live(settings).eqNullSafe(True),
            "start_date": expr("date(sub_start)"),
            "end_date": expr("date(sub_end)"),
            "term_months": term_months("sub_start", "sub_end"),
            "fx": fx_rate("currency", settings.rates),
        }
    )


def _build_valued_agreements(tables: Tables, settings: Settings) -> DataFrame:
    """Aggregate lines per order before joining, to avoid fan-out on shared or very large orders."""
    lines = eligible_lines(tables, settings).where("order_id IS NOT NULL")
    order_totals = lines.groupBy("order_id").agg(
        expr("count(*) AS line_count"),
        expr("sum(line_value) AS order_value"),
    )
    return join_group_summary(
        booked_agreements(tables, settings), order_totals, "order_id"
    ).withColumns(
        {
            "line_count": expr("coalesce(line_count, 0)"),
            "value_usd": to_usd("order_value", "fx"),
            "annualized_usd": annualize("order_value", "term_months", "fx"),
        }
    )
