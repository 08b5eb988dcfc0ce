"""Deduplicated agreement-level report that avoids the standard report's double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from termbook.functions.money import line_value
from termbook.plans.renewals import latest_quotes
from termbook.plans.report_lines import reported_agreements
from termbook.reports.levels import report_agreement_level
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables
from termbook.workspace import materialize


def report_counted_once(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Build the agreement-level report, counting each agreement and line once.

    Runs the standard report, with the same layout, on inputs deduplicated to prevent join fan-out.
    The latest revision of each agreement number is chosen from those in the standard report, so no
    agreement number is lost. Only each person's latest contact record and the latest renewal quote
    are kept, and the lines of each order or quote are aggregated by product.
    """
    tables = open_tables(spark, source)
    in_scope_df = tables["agreement"].join(
        reported_agreements(tables, settings), "agreement_id", "semi"
    )
    fallback_key = expr("IF(agreement_num IS NULL, agreement_id, NULL)")
    by_agreement_num = in_scope_df.groupBy("agreement_num", fallback_key)
    latest_revisions = by_agreement_num.agg(
        expr("max(struct(revision, agreement_id)) AS entry")
    )
    latest_revisions = materialize(latest_revisions.select("entry.agreement_id"))
    latest_contacts = (
        tables["contact"]
        .groupBy("person_id")
        .agg(F.max("contact_id").alias("contact_id"))
    )
    deduplicated_tables = tables.replacing(
        agreement=tables.raw("agreement").join(
            latest_revisions, "agreement_id", "semi"
        ),
        contact=tables.raw("contact")
        .drop("person_id")
        .join(latest_contacts, "contact_id", "left"),
        sales_quote=tables["sales_quote"].join(
            latest_quotes(tables), "quote_id", "semi"
        ),
        order_item=_aggregate_lines_by_product(tables["order_item"], "order"),
        quote_item=_aggregate_lines_by_product(tables["quote_item"], "quote"),
    )
    return report_agreement_level(spark, deduplicated_tables, settings)


def _aggregate_lines_by_product(lines: DataFrame, document_type: str) -> DataFrame:
    return lines.groupBy(f"{document_type}_id", "product_id").agg(
        F.min(f"{document_type}_item_id").alias(f"{document_type}_item_id"),
        F.sum(line_value()).alias("extended_price"),
        expr("sum(quantity) AS quantity"),
        expr("CAST(NULL AS DECIMAL(18,4)) AS unit_price"),
    )
