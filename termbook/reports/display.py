"""Display formatting for text exports. The underlying reports keep their data types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from termbook.functions.text import format_amount, format_date, sql_text
from termbook.reports.layout import (
    AGREEMENT_SHEET,
    DATE_COLUMNS,
    LABELS,
    MONEY_COLUMNS,
    PRODUCT_SHEET,
)
from termbook.reports.levels import report_agreement_level, report_product_level
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables

_TIME_WIDTH = len("2025-01-01 00:00:00")

# Enough decimal places to format the smallest double without scientific notation.
_DOUBLE_DECIMALS = 340


def format_dates(report: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Format ``columns`` as date strings such as ``05-Mar-24``."""
    return report.withColumns({name: format_date(name) for name in columns})


def format_amounts(
    report: DataFrame, columns: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Format ``columns`` as amounts such as ``-1,235``, with a dash for exactly zero."""
    return report.withColumns({name: format_amount(name) for name in columns})


def blank_missing(
    report: DataFrame, columns: Sequence[str] = ("multi_term_end",)
) -> DataFrame:
    """Cast ``columns`` to strings, replacing nulls with empty strings."""
    return report.withColumns(
        {name: expr(f"coalesce(string({name}), '')") for name in columns}
    )


def format_for_display(report: DataFrame) -> DataFrame:
    """Format the dates and amounts of either report as strings."""
    return blank_missing(format_amounts(format_dates(report)))


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to strings, without scientific notation or trailing fractional zeros."""

    def build_cast_expr(field: StructField) -> str:
        column_sql = _quote_identifier(field)
        if isinstance(field.dataType, DecimalType) and field.dataType.scale:
            format_sql = (
                f"format_number({column_sql}, '0.{'#' * field.dataType.scale}')"
            )
            return f"{format_sql} AS {column_sql}"
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return f"format_number({column_sql} + 0D, '0.{'#' * _DOUBLE_DECIMALS}') AS {column_sql}"
        return f"string({column_sql}) AS {column_sql}"

    return df.selectExpr(*map(build_cast_expr, df.schema))


def column_widths(
    df: DataFrame, labels: Mapping[str, str] = LABELS, padding: int = 5
) -> DataFrame:
    """Compute each column's maximum header or value length, plus ``padding``, in a single pass.

    Nulls and zeros are ignored.
    """
    widths_sql = ", ".join(
        f"struct({sql_text(field.name)} AS column_name,"
        f" greatest({len(labels.get(field.name, field.name))}, {_max_length_sql(field)})"
        f" + {padding} AS width)"
        for field in df.schema
    )
    return df.selectExpr(f"array({widths_sql}) AS widths").selectExpr("inline(widths)")


def _quote_identifier(field: StructField) -> str:
    return "`" + field.name.replace("`", "``") + "`"


def _max_length_sql(field: StructField) -> str:
    column_sql = _quote_identifier(field)
    if isinstance(field.dataType, TimestampNTZType):
        return f"IF(count({column_sql}) > 0, {_TIME_WIDTH}, 0)"
    if isinstance(field.dataType, NumericType):
        column_sql = f"IF({column_sql} = 0, NULL, {column_sql})"
    if isinstance(field.dataType, (DecimalType, IntegralType)):
        # With a fixed scale, the longest string comes from either the minimum or the maximum.
        return f"greatest(length(string(min({column_sql}))), length(string(max({column_sql}))))"
    return f"max(length(string({column_sql})))"


def display_report(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the agreement-level report with formatted dates and amounts."""
    return format_for_display(report_agreement_level(spark, source, settings))


def display_dates(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the product-level report with formatted dates, leaving amounts numeric."""
    return format_dates(report_product_level(spark, source, settings))


def display_amounts(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the product-level report with formatted amounts, leaving dates as timestamps."""
    return format_amounts(report_product_level(spark, source, settings))


def display_blank_missing(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the agreement-level report with dates formatted and null multi-term ends blank."""
    return blank_missing(format_dates(report_agreement_level(spark, source, settings)))


def agg_column_widths(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compute the width needed to fit each column's header and longest value in both reports."""
    tables = open_tables(spark, source)
    reports = {
        PRODUCT_SHEET: report_product_level(spark, tables, settings),
        AGREEMENT_SHEET: report_agreement_level(spark, tables, settings),
    }
    widths = (
        column_widths(report).selectExpr(f"{sql_text(sheet)} AS sheet", "*")
        for sheet, report in reports.items()
    )
    return reduce(DataFrame.union, widths)
