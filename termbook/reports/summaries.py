"""Report summaries: cross-level reconciliation, product family totals and FX restatement."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from termbook.functions.money import annualize, fx_rate, to_cents, total
from termbook.operators.joins import join_group_summary
from termbook.reports.levels import AGREEMENT_GRAIN, agreement_rows, product_rows
from termbook.settings import OPENING_2025, Rates, Settings
from termbook.sources.lookup import parse_lookup
from termbook.sources.tables import Source, open_tables

# Exchange rates at the start of 2025. Other currencies get a null USD value so they stand out.
OPENING_RATES = Rates(
    {
        "GBP": Decimal("1.25"),
        "EUR": Decimal("1.04"),
        "USD": Decimal(1),
        "CHF": Decimal("1.1"),
    },
    default=None,
)


def report_levels_reconcile(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Reconcile the product-level and agreement-level reports by customer and agreement.

    The former rounds each line and the latter rounds after summing. ``rounding_gap`` is the
    resulting difference in annualized USD value. Both are computed in one pass over the lines.
    """
    lines = product_rows(open_tables(spark, source), settings)
    report_rows = lines.groupBy(
        *AGREEMENT_GRAIN, "agreement_key", "term_months", "fx"
    ).agg(
        count("*").alias("lines"),
        F.sum("annualized_usd").alias("lines_usd"),
        annualize("sum(line_value)", "term_months", "fx").alias("row_usd"),
    )
    totals = report_rows.groupBy("customer_code", "agreement_key").agg(
        count("*").alias("agreement_rows"),
        F.sum("lines").alias("product_rows"),
        total("row_usd").alias("agreement_usd"),
        total("lines_usd").alias("product_usd"),
    )
    return totals.withColumn("rounding_gap", to_cents("product_usd - agreement_usd"))


def report_by_product_family(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Aggregate the product-level report by the product families in the lookup table.

    Each product code uses its first lookup record. Unmatched codes have a null family.
    """
    tables = open_tables(spark, source)
    families = parse_lookup(tables["lookup_csv"]).where("product_code IS NOT NULL")
    families = families.groupBy("product_code").agg(
        min_by("product_family", "record_id").alias("product_family")
    )
    lines = product_rows(tables, settings)
    product_totals = lines.groupBy("product_code").agg(
        count("*").alias("lines"),
        F.sum("annualized_usd").alias("current"),
        F.sum("annualized_renewal_usd").alias("quoted"),
    )
    return (
        join_group_summary(product_totals, families, "product_code")
        .groupBy("product_family")
        .agg(
            F.sum("lines").alias("line_count"),
            count("product_code").alias("product_count"),
            total("current").alias("annualized_usd"),
            total("quoted").alias("annualized_renewal_usd"),
        )
    )


def report_restated_rates(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    restated_rates: Rates = OPENING_RATES,
) -> DataFrame:
    """Compare annualized USD value per currency at the standard rates and at ``restated_rates``.

    The standard rates treat an unknown currency as USD; by default, its restated value is null.
    """
    report_df = agreement_rows(open_tables(spark, source), settings)
    report_df = report_df.withColumn("other_fx", fx_rate("currency", restated_rates))
    report_df = report_df.withColumn(
        "other_usd", annualize("line_value", "term_months", "other_fx")
    )
    totals = report_df.groupBy("currency").agg(
        count("*").alias("row_count"),
        total("annualized_usd").alias("standard_usd"),
        total("other_usd").alias("restated_usd"),
    )
    return totals.withColumn("difference_usd", to_cents("restated_usd - standard_usd"))
