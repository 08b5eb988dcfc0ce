"""Compare each agreement with its latest renewal quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from termbook.functions.money import annualize, prorate, to_cents
from termbook.operators.joins import join_group_summary
from termbook.plans.book import valued_agreements, eligible_lines, live_agreements
from termbook.plans.renewals import latest_quotes, with_latest_quote
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, Tables, open_tables


def renewal_book(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each booked agreement with its latest quote (including new products) and uplift."""
    tables = open_tables(spark, source)
    return with_latest_quote(
        valued_agreements(tables, settings), tables, settings
    ).selectExpr(
        "agreement_id",
        "account_id",
        "live",
        "end_date",
        "annualized_usd",
        "quote_count",
        "quote_id",
        "renewal_months",
        "annualized_renewal_usd",
        "uplift",
    )


def renewal_bridge(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Build a price-volume bridge from current to quoted annualized revenue.

    Returns one row per live, quoted agreement and product, classified as ``added``, ``dropped`` or
    ``kept``. For ``kept`` products, ``volume_usd`` is the change in seats valued at the current
    price and ``price_usd`` is the remainder.
    """
    tables = open_tables(spark, source)
    return build_renewal_bridge(live_agreements(tables, settings), tables, settings)


def build_renewal_bridge(
    agreements: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Compute :func:`renewal_bridge` for the given booked ``agreements``."""
    quoted = join_group_summary(
        agreements, latest_quotes(tables), "origin_quote_id", "inner"
    )
    keys = ("agreement_id", "product_id", "fx", "term_months", "renewal_months")
    order_lines = quoted.join(eligible_lines(tables, settings), "order_id")
    quote_lines = quoted.join(
        eligible_lines(tables, settings, "quote_item"), "quote_id"
    )
    lines = order_lines.selectExpr(
        *keys, "quantity", "line_value", "true AS is_current"
    ).union(quote_lines.selectExpr(*keys, "quantity", "line_value", "false"))
    totals = lines.groupBy(*keys).agg(
        *_bridge_side_aggregates("current", "is_current", "term_months"),
        *_bridge_side_aggregates("renewal", "NOT is_current", "renewal_months"),
    )
    is_comparable = expr(
        "in_renewal AND current_quantity > 0 AND renewal_usd IS NOT NULL"
    )
    volume_usd = prorate(
        "current_usd", "renewal_quantity - current_quantity", "current_quantity"
    )
    return totals.withColumn("volume_usd", when(is_comparable, volume_usd)).select(
        "agreement_id",
        "product_id",
        expr("IF(in_current, IF(in_renewal, 'kept', 'dropped'), 'added') AS movement"),
        "current_quantity",
        "renewal_quantity",
        "current_usd",
        "renewal_usd",
        "volume_usd",
        to_cents("renewal_usd - current_usd - volume_usd").alias("price_usd"),
    )


def _bridge_side_aggregates(
    side: str, predicate: str, months_col: str
) -> tuple[Column, ...]:
    """Return aggregate expressions for one side of the bridge, with zeros for absent products."""
    is_present = expr(f"any({predicate})")
    quantity = to_cents(f"sum(IF({predicate}, quantity, NULL))")
    annualized_usd = annualize(
        f"sum(IF({predicate}, line_value, NULL))", months_col, "fx"
    )
    return (
        is_present.alias(f"in_{side}"),
        when(is_present, quantity).otherwise(0).alias(f"{side}_quantity"),
        when(is_present, annualized_usd).otherwise(0).alias(f"{side}_usd"),
    )
