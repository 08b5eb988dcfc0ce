"""Trace the output of each report join before any filters are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termbook.plans import report_lines as joins
from termbook.sources.tables import Source, open_tables


def join_account(spark: SparkSession, source: Source) -> DataFrame:
    """Join agreements to their customer accounts."""
    tables = open_tables(spark, source)
    return joins.with_account(tables["agreement"], tables["customer_account"]).select(
        "agreement_id", "account_id", "customer_code", "customer_name", "subclass"
    )


def join_business_unit(spark: SparkSession, source: Source) -> DataFrame:
    """Join accounts to their business units."""
    tables = open_tables(spark, source)
    accounts = joins.with_business_unit(
        tables["customer_account"], tables["business_unit"]
    )
    return accounts.select("account_id", "bu_id", "bu_name")


def join_position(spark: SparkSession, source: Source) -> DataFrame:
    """Join accounts to their sales positions, which may be vacant."""
    tables = open_tables(spark, source)
    accounts = joins.with_position(tables["customer_account"], tables["sales_position"])
    return accounts.select("account_id", "position_id", "owner_id")


def join_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Join accounts to the employees who own them."""
    tables = open_tables(spark, source)
    return joins.with_owner(join_position(spark, tables), tables["contact"]).select(
        "account_id",
        "owner_id",
        "owner_last_name",
        "owner_first_name",
        "owner_job_title",
    )


def join_contact(spark: SparkSession, source: Source) -> DataFrame:
    """Join each agreement to all contact rows for its person."""
    tables = open_tables(spark, source)
    return joins.with_contact(tables["agreement"], tables["contact"]).select(
        "agreement_id",
        "contact_id",
        "contact_last_name",
        "contact_first_name",
        "contact_email",
    )


def join_order(spark: SparkSession, source: Source) -> DataFrame:
    """Join agreements to their sales orders."""
    tables = open_tables(spark, source)
    agreements = joins.with_order(tables["agreement"], tables["sales_order"])
    return agreements.select("agreement_id", "order_id", "order_type")


def join_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Join orders to their order lines."""
    tables = open_tables(spark, source)
    lines = joins.with_order_items(tables["sales_order"], tables["order_item"])
    return lines.select("order_id", "order_item_id", "product_id", "line_value")


def join_product(spark: SparkSession, source: Source) -> DataFrame:
    """Join order lines to their products."""
    tables = open_tables(spark, source)
    lines = joins.with_product(tables["order_item"], tables["product"])
    return lines.select("order_item_id", "product_id", "product_code", "product_name")


def join_renewal_quote(spark: SparkSession, source: Source) -> DataFrame:
    """Left join agreements to all of their renewal quotes."""
    tables = open_tables(spark, source)
    agreements = joins.with_renewal_quotes(tables["agreement"], tables["sales_quote"])
    return agreements.select("agreement_id", "quote_id", "renewal_start", "renewal_end")


def join_renewal_items(spark: SparkSession, source: Source) -> DataFrame:
    """Left join agreement lines to all renewal quotes and their lines for the same product."""
    tables = open_tables(spark, source)
    agreements = joins.with_renewal_quotes(tables["agreement"], tables["sales_quote"])
    lines = joins.with_order_items(agreements, tables["order_item"])
    return joins.with_renewal_items(lines, tables["quote_item"]).select(
        "agreement_id", "order_item_id", "quote_id", "quote_item_id", "renewal_value"
    )
