"""Apply each report filter in isolation and return the rows that pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termbook.functions.scope import (
    ends_after,
    has_status,
    in_business_unit,
    in_scope,
    is_non_trial,
)
from termbook.plans.book import eligible_lines
from termbook.plans.report_lines import (
    with_account,
    with_business_unit,
    with_order_items,
    with_product,
)
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables


def filter_business_unit(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return accounts in the configured business unit."""
    tables = open_tables(spark, source)
    business_units = tables.where(
        "business_unit", in_business_unit(settings.business_unit)
    )
    accounts = with_business_unit(tables["customer_account"], business_units)
    return accounts.select("account_id", "customer_code", "bu_name")


def filter_non_trial(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-trial agreements."""
    agreements = open_tables(spark, source).where("agreement", is_non_trial())
    return agreements.select("agreement_id", "trial_flag")


def filter_future_end(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return agreements that end after the as-of time, including those not yet started."""
    agreements = open_tables(spark, source).where(
        "agreement", ends_after(settings.as_of)
    )
    return agreements.select("agreement_id", "sub_start", "sub_end")


def filter_status(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return agreements with the configured status."""
    agreements = open_tables(spark, source).where(
        "agreement", has_status(settings.status)
    )
    return agreements.select("agreement_id", "status")


def filter_excluded_products(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return order lines with an eligible product."""
    lines = eligible_lines(open_tables(spark, source), settings)
    return lines.select("order_item_id", "order_id", "product_code")


def filter_report_scope(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return agreement lines that pass all filters, even if other report joins have no match."""
    tables = open_tables(spark, source)
    accounts = with_business_unit(
        tables.raw("customer_account"), tables.raw("business_unit")
    )
    lines = with_order_items(
        with_account(tables.raw("agreement"), accounts), tables["order_item"]
    )
    in_scope_lines = with_product(lines, tables.raw("product")).where(
        in_scope(settings)
    )
    return in_scope_lines.select(
        "agreement_id", "order_item_id", "account_id", "product_id"
    )
