"""Coverage check for the manually maintained product lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from termbook.functions.money import total_or_zero
from termbook.plans.book import get_order_lines, live_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.lookup import parse_lookup
from termbook.sources.tables import Source, open_tables


def audit_lookup_coverage(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Find product codes on live agreements that do not map to exactly one product family.

    Each code is returned with its revenue and a finding: ``unlisted`` (not in the lookup),
    ``no_family`` (none of its records has a family) or ``conflicting`` (its records disagree).
    """
    tables = open_tables(spark, source)
    lines = get_order_lines(live_agreements(tables, settings), tables, settings)
    product_sales = lines.groupBy("product_code").agg(
        count("*").alias("line_count"),
        total_or_zero("annualized_usd").alias("annualized_usd"),
    )
    lookup = parse_lookup(tables["lookup_csv"])
    lookup_stats = lookup.groupBy("product_code").agg(
        expr("count(*) AS records"),
        expr("count(product_family) AS placed"),
        expr("min(product_family) < max(product_family) AS differs"),
    )
    findings = product_sales.join(lookup_stats, "product_code", "left").selectExpr(
        "product_code",
        """CASE WHEN records IS NULL THEN 'unlisted'
                WHEN placed = 0 THEN 'no_family'
                WHEN differs OR placed < records THEN 'conflicting' END AS finding""",
        "line_count",
        "annualized_usd",
    )
    return findings.where("finding IS NOT NULL")
