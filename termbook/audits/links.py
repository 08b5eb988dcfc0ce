"""Referential integrity checks for the source tables."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from termbook.sources.tables import Source, Tables, open_tables

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "agreement.account_id": "customer_account.account_id",
    "agreement.order_id": "sales_order.order_id",
    "agreement.person_id": "contact.person_id",
    "agreement.origin_quote_id": "sales_quote.quote_id",
    "customer_account.bu_id": "business_unit.bu_id",
    "customer_account.position_id": "sales_position.position_id",
    "sales_position.employee_id": "contact.contact_id",
    "order_item.order_id": "sales_order.order_id",
    "order_item.product_id": "product.product_id",
    "sales_quote.origin_quote_id": "sales_quote.quote_id",
    "quote_item.quote_id": "sales_quote.quote_id",
    "quote_item.product_id": "product.product_id",
}


def audit_broken_links(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, orphaned and ambiguous references for each foreign key.

    No joins are needed. Each table is scanned once, and both sides of every foreign key are counted
    per value in one aggregation. Partial aggregation collapses hot keys before the shuffle.
    """
    key_rows = _explode_link_keys(open_tables(spark, source))
    zero_counts = spark.range(len(FOREIGN_KEYS)).selectExpr(
        "int(id) AS link", "0 AS pointing", "0 AS targets"
    )
    by_value = key_rows.unionByName(zero_counts, allowMissingColumns=True).groupBy(
        "link", "value"
    )
    by_value = by_value.agg(
        expr("sum(pointing) AS pointing"), expr("sum(targets) AS targets")
    )
    is_orphan = "value IS NOT NULL AND targets = 0"
    counts = by_value.groupBy("link").agg(
        expr("sum(pointing) AS row_count"),
        expr("sum(IF(value IS NULL, pointing, 0)) AS null_rows"),
        expr(f"sum(IF({is_orphan}, pointing, 0)) AS orphan_rows"),
        expr(f"count_if({is_orphan}) AS orphan_ids"),
        expr(
            "sum(IF(value IS NOT NULL AND targets > 1, pointing, 0)) AS ambiguous_rows"
        ),
    )
    return counts.withColumn("link", lit(list(FOREIGN_KEYS))[col("link")])


def _explode_link_keys(tables: Tables) -> DataFrame:
    """Explode each source row into one row per foreign key side that its table is on."""
    structs = defaultdict(list)
    for link_index, link in enumerate(FOREIGN_KEYS.items()):
        for is_target, qualified_column in enumerate(link):
            table, column = qualified_column.split(".")
            structs[table].append(
                f"struct({link_index} AS link, {column} AS value,"
                f" {1 - is_target} AS pointing, {is_target} AS targets)"
            )
    scans = (
        tables.raw(name).selectExpr(f"inline(array({', '.join(structs[name])}))")
        for name in structs
    )
    return reduce(DataFrame.union, scans)
