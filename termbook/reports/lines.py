"""Report lines keyed by source IDs, for lineage, product flagging and pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termbook.operators.ordering import (
    in_blocks,
    with_group_start,
    with_global_row_number,
)
from termbook.plans.report_lines import agreement_lines, with_product_flag
from termbook.reports.layout import LINE_IDS, PRODUCT_ORDER, ascending
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables

BASE_PRODUCT = "P146"


def join_agreement_lines(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each report line's source IDs and values, to trace the lineage of reported figures."""
    return agreement_lines(open_tables(spark, source), settings).selectExpr(
        *LINE_IDS, "account_id", "owner_id", "product_id", "line_value", "renewal_value"
    )


def window_has_product(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Flag lines whose agreement includes ``settings.flag_product`` (default: the base product)."""
    tables = open_tables(spark, source)
    product_code = settings.flag_product or BASE_PRODUCT
    flagged_df = with_product_flag(
        agreement_lines(tables, settings), tables, settings, product_code
    )
    return flagged_df.selectExpr(*LINE_IDS, "account_id", "product_code", "has_product")


def sort_product_lines(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Assign row numbers to the lines in report order, for pagination.

    ``row_no`` is unique and consecutive. Lines with equal sort keys share the same ``sort_rank``.
    """
    lines = agreement_lines(open_tables(spark, source), settings)
    lines = lines.selectExpr(*LINE_IDS, *PRODUCT_ORDER)
    numbered_df = with_global_row_number(
        in_blocks(lines, *ascending(*PRODUCT_ORDER), *LINE_IDS), "row_no"
    )
    ranked_df = with_group_start(
        numbered_df, "row_no", PRODUCT_ORDER, start="sort_rank"
    )
    return ranked_df.select(*lines.columns, "sort_rank", "row_no")
