"""Data quality checks for order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.functions.money import line_value
from termbook.operators.joins import join_group_summary
from termbook.sources.tables import Source, open_tables

_CONTENT_COLUMNS = [
    "order_id",
    "product_id",
    "extended_price",
    "quantity",
    "unit_price",
]

_LINE_CHECKS = {
    "unpriced": "line_value IS NULL",
    "negative": "line_value < 0",
    "price_mismatch": "abs(extended_price - quantity * unit_price) > 0.01",
    "repeat": "first_item_id < order_item_id",
}


def audit_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines that are unpriced, negative, inconsistently priced or duplicated."""
    lines = open_tables(spark, source)["order_item"]
    groups = lines.where("order_id IS NOT NULL").groupBy(*_CONTENT_COLUMNS)
    groups = groups.agg(
        expr("min(order_item_id) AS first_item_id"), expr("count(*) AS entries")
    )
    valued = join_group_summary(
        lines, groups.where("entries > 1"), _CONTENT_COLUMNS
    ).withColumn("line_value", line_value())
    checks_sql = ", ".join(
        f"IF({check}, '{name}', NULL)" for name, check in _LINE_CHECKS.items()
    )
    findings = valued.selectExpr("*", f"explode(array({checks_sql})) AS finding")
    return findings.where("finding IS NOT NULL").selectExpr(
        "order_item_id",
        "finding",
        "order_id",
        "line_value",
        "IF(finding = 'repeat', first_item_id, NULL) AS first_item_id",
    )
