"""Audits of the rows that the reports drop or double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from termbook.functions.money import line_value
from termbook.functions.scope import (
    ends_after,
    has_status,
    in_business_unit,
    is_non_trial,
)
from termbook.operators.joins import join_group_summary
from termbook.plans.book import eligible_lines
from termbook.plans.report_lines import (
    agreement_lines,
    eligible_products,
    reported_agreements,
)
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables


def audit_dropped_agreements(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Label each agreement as ``reported`` or with the first filter or join that drops it."""
    tables = open_tables(spark, source)
    units = tables.where("business_unit", in_business_unit(settings.business_unit))
    owners = tables["contact"].selectExpr(
        "contact_id AS employee_id", "true AS has_owner"
    )
    positions = tables["sales_position"].join(owners, "employee_id", "left")
    accounts = (
        tables["customer_account"]
        .selectExpr("account_id", "bu_id", "position_id", "true AS has_account")
        .join(units.selectExpr("bu_id", "true AS in_unit"), "bu_id", "left")
        .join(positions.selectExpr("*", "true AS has_position"), "position_id", "left")
    )
    person_ids = (
        tables["contact"].where("person_id IS NOT NULL").select("person_id").distinct()
    )
    lines = tables["order_item"].join(
        _flag_counted_products(eligible_products(tables, settings)),
        "product_id",
        "left",
    )
    lines = lines.groupBy("order_id").agg(
        expr("true AS has_lines"), expr("bool_or(is_counted) AS has_counted")
    )
    orders = tables["sales_order"].selectExpr("order_id", "true AS has_order")

    agreements = tables["agreement"].join(accounts, "account_id", "left")
    agreements = join_group_summary(
        agreements, person_ids.selectExpr("*", "true AS has_contact"), "person_id"
    )
    agreements = join_group_summary(
        agreements, orders.join(lines, "order_id", "left"), "order_id"
    )

    inclusion_checks = {
        "not_active": has_status(settings.status),
        "trial": is_non_trial(),
        "ended": ends_after(settings.as_of),
        "no_account": col("has_account"),
        "other_unit": col("in_unit"),
        "no_position": col("has_position"),
        "no_owner": col("has_owner"),
        "no_contact": col("has_contact"),
        "no_order": col("has_order"),
        "no_lines": col("has_lines"),
        "no_counted_product": col("has_counted"),
    }
    failures = (
        when(passes, None).otherwise(name) for name, passes in inclusion_checks.items()
    )
    return agreements.select(
        "agreement_id", coalesce(*failures, lit("reported")).alias("outcome")
    )


def audit_double_counting(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compare each reported agreement's totals before and after deduplicating its lines.

    Multiple quotes, a product repeated on an order or quote, and duplicate contact rows all cause
    join fan-out that inflates the reported totals. Amounts are in the billing currency.
    """
    order_columns = ("agreement_id", "order_item_id", "line_value")
    quote_columns = ("agreement_id", "quote_item_id", "renewal_value")
    lines = agreement_lines(open_tables(spark, source), settings)
    items = lines.groupingSets(
        [order_columns, quote_columns], *order_columns, *quote_columns[1:]
    )
    items = items.agg(expr("count(*) AS copies"))
    return items.groupBy("agreement_id").agg(
        expr("sum(IF(order_item_id IS NULL, 0, copies)) AS joined_rows"),
        expr("count(order_item_id) AS order_lines"),
        expr("CAST(sum(line_value * copies) AS DECIMAL(18,4)) AS joined_value"),
        expr("CAST(sum(line_value) AS DECIMAL(18,4)) AS single_value"),
        expr("CAST(sum(renewal_value * copies) AS DECIMAL(18,4)) AS joined_renewal"),
        expr("CAST(sum(renewal_value) AS DECIMAL(18,4)) AS single_renewal"),
        expr(
            "any(copies > 1 AND coalesce(order_item_id, quote_item_id) IS NOT NULL) AS repeated"
        ),
    )


def audit_lost_renewal_lines(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Find renewal lines of reported agreements that the reports omit, such as new products."""
    tables = open_tables(spark, source)
    renewal_lines = (
        reported_agreements(tables, settings)
        .join(tables["sales_quote"], "origin_quote_id")
        .join(tables["quote_item"], "quote_id")
    )
    order_products = (
        eligible_lines(tables, settings).select("order_id", "product_id").distinct()
    )
    unmatched = join_group_summary(
        renewal_lines, order_products, order_products.columns, "anti"
    )
    return unmatched.join(
        _flag_counted_products(eligible_products(tables, settings)),
        "product_id",
        "left",
    ).select(
        "agreement_id",
        "quote_item_id",
        "quote_id",
        "product_id",
        expr("IF(is_counted, 'not_on_order', 'uncounted_product') AS reason"),
        line_value().alias("renewal_value"),
    )


def _flag_counted_products(products: DataFrame) -> DataFrame:
    return products.selectExpr("product_id", "true AS is_counted")
