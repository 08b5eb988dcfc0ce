"""Nested customer documents for account teams and downstream systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.functions.money import total_or_zero
from termbook.operators.ordering import in_blocks, with_running_sum
from termbook.plans.book import get_order_lines, live_agreements, live_valued_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import scratch_folder


def customer_profiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Export one JSON document per customer with its live agreements and products.

    Returns the documents read back from storage. Each lists all of a customer's live agreements, at
    about 80 bytes each, and must fit in one row. For customers with millions of agreements, use
    :func:`customer_profile_pages`.
    """
    tables = open_tables(spark, source)
    agreements = (
        live_valued_agreements(tables, settings)
        .where("account_id IS NOT NULL")
        .groupBy("account_id")
    )
    agreements = agreements.agg(*_agreement_aggregates())
    order_lines = get_order_lines(live_agreements(tables, settings), tables, settings)
    products = order_lines.groupBy("account_id").agg(
        expr("collect_set(product_code) AS codes")
    )
    profiles = (
        _get_customer_names(tables)
        .join(agreements, "account_id")
        .join(products, "account_id", "left")
    )
    profiles = profiles.withColumn(
        "product_codes", expr("sort_array(coalesce(codes, array()))")
    )
    return _export(profiles.drop("codes"), "profiles", output)


def customer_profile_pages(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Export each customer's live agreements as paginated JSON, ordered by end date.

    No single task or document has to hold all of a customer's agreements. ``annualized_usd`` is the
    page subtotal.
    """
    tables = open_tables(spark, source)
    sort_keys = ("account_id", "end_date", "agreement_id")
    agreements = live_valued_agreements(tables, settings).where(
        "account_id IS NOT NULL"
    )
    blocks = in_blocks(agreements.select(*sort_keys, "annualized_usd"), *sort_keys)
    numbered = with_running_sum(
        blocks, "number", "1", per=["account_id"], total="count"
    )
    pages = numbered.groupBy(
        "account_id",
        expr(f"(number - 1) DIV {page_size} + 1 AS page_no"),
        expr(f"(count - 1) DIV {page_size} + 1 AS page_count"),
    ).agg(*_agreement_aggregates())
    return _export(
        _get_customer_names(tables).join(pages, "account_id"), "profile_pages", output
    )


def _get_customer_names(tables: Tables) -> DataFrame:
    return tables["customer_account"].select(
        "account_id", "customer_code", "customer_name"
    )


def _agreement_aggregates() -> tuple[Column, Column]:
    sorted_agreements_sql = """
        transform(sort_array(collect_list(struct(end_date, agreement_id, annualized_usd))),
                  row -> struct(row.agreement_id, row.end_date, row.annualized_usd))"""
    revenue = total_or_zero("annualized_usd").alias("annualized_usd")
    return revenue, expr(f"{sorted_agreements_sql} AS agreements")


def _export(documents: DataFrame, table_name: str, output: str | None) -> DataFrame:
    spark = documents.sparkSession
    store = TableStore(spark, output or scratch_folder(spark, table_name))
    store.write(
        table_name, documents, format="json", options={"ignoreNullFields": False}
    )
    store.commit()
    return store.read(table_name)
