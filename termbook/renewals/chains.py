"""Model subscriptions as chains of quotes, each renewing the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.functions.money import total_or_zero
from termbook.operators.graph import find_roots
from termbook.plans.book import valued_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables


def renewal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each quote to the root quote of its subscription, at any chain depth.

    A quote that is in a cycle, or leads into one, has no root and is flagged as ``circular``.
    """
    quotes = open_tables(spark, source)["sales_quote"]
    roots = find_roots(
        quotes.selectExpr("quote_id AS node", "origin_quote_id AS parent")
    )
    return roots.selectExpr(
        "node AS quote_id", "root AS root_quote_id", "depth", "root IS NULL AS circular"
    )


def subscription_lifetime_value(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compute each subscription's lifetime value and its first and latest annualized values."""
    tables = open_tables(spark, source)
    chains = renewal_chains(spark, tables).where("NOT circular")
    terms = valued_agreements(tables, settings).join(
        chains, expr("origin_quote_id = quote_id")
    )
    return terms.groupBy("root_quote_id").agg(
        expr("count(*) AS agreement_count"),
        expr("max(depth) AS renewal_depth"),
        expr("min(start_date) AS first_start"),
        expr("max(end_date) AS last_end"),
        total_or_zero("value_usd").alias("lifetime_usd"),
        expr("max_by(annualized_usd, struct(-depth, agreement_id)) AS first_usd"),
        expr("max_by(annualized_usd, struct(depth, agreement_id)) AS latest_usd"),
        expr("any(live) AS live"),
    )
