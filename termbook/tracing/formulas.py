"""Evaluate each report formula on unfiltered agreements or lines, showing inputs and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from termbook.functions import dates, money
from termbook.functions.scope import ends_after
from termbook.functions.text import agreement_key
from termbook.plans.report_lines import with_order_items
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, Tables, open_tables


def measure_term_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the term in months of each agreement and quote, inclusive of the end date."""
    tables = open_tables(spark, source)
    agreements = tables["agreement"].selectExpr(
        "'agreement' AS kind",
        "agreement_id AS source_id",
        "sub_start AS first",
        "sub_end AS last",
    )
    quotes = tables["sales_quote"].selectExpr(
        "'quote'", "quote_id", "renewal_start", "renewal_end"
    )
    months = dates.term_months("first", "last").alias("term_months")
    return agreements.union(quotes).select("kind", "source_id", months)


def measure_monthly_commitment(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each agreement's manually entered total divided by its term in months."""
    monthly = money.monthly_commitment("total_value", "term_months", settings.strict)
    return _agreements(open_tables(spark, source), settings).select(
        "agreement_id",
        "total_value",
        "term_months",
        monthly.alias("monthly_commitment"),
    )


def measure_line_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's value: extended price, falling back to quantity times unit price."""
    lines = open_tables(spark, source)["order_item"].drop("order_id", "product_id")
    return lines.withColumn("line_value", money.line_value())


def measure_annualized(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each agreement line's annualized value in its billing currency."""
    lines = _build_formula_inputs(open_tables(spark, source), settings).drop("fx")
    return lines.withColumn(
        "annualized_doc", money.annualize("line_value", "term_months")
    )


def measure_usd(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each agreement line's value in USD."""
    lines = _build_formula_inputs(open_tables(spark, source), settings).drop(
        "term_months"
    )
    return lines.withColumn("value_usd", money.to_usd("line_value", "fx"))


def measure_annualized_usd(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each agreement line's annualized value in USD, rounding only the final result."""
    annualized = money.annualize("line_value", "term_months", "fx")
    return _build_formula_inputs(open_tables(spark, source), settings).withColumn(
        "annualized_usd", annualized
    )


def agreement_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each agreement's business key."""
    return open_tables(spark, source)["agreement"].select(
        "agreement_id",
        "agreement_num",
        "revision",
        agreement_key().alias("agreement_key"),
    )


def effective_trial_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each agreement's trial flag, defaulting null to ``N`` as the reports do."""
    return open_tables(spark, source)["agreement"].selectExpr(
        "agreement_id", "trial_flag", "coalesce(trial_flag, 'N') AS effective_flag"
    )


def term_divisors(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each agreement's divisor: its term in months, or null if the term is zero."""
    return _agreements(open_tables(spark, source), settings).selectExpr(
        "agreement_id", "term_months", "nullif(term_months, 0) AS divisor"
    )


def applied_rates(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return the exchange rate applied to each agreement."""
    return _agreements(open_tables(spark, source), settings).select(
        "agreement_id", "currency", "fx"
    )


def exclusive_ends(spark: SparkSession, source: Source) -> DataFrame:
    """Return each term's exclusive end: ``sub_end`` plus one day, so the end date is included."""
    return open_tables(spark, source)["agreement"].select(
        "agreement_id", "sub_end", dates.next_day("sub_end").alias("exclusive_end")
    )


def months_from_start_to_end(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unrounded calendar months between each agreement's start and end dates."""
    months = dates.months_between("sub_end", "sub_start").alias("months")
    return open_tables(spark, source)["agreement"].select(
        "agreement_id", "sub_start", "sub_end", months
    )


def rounded_line_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's value rounded to cents, with ties rounded away from zero."""
    rounded_value = money.to_cents("line_value").alias("rounded_value")
    return measure_line_value(spark, source).select(
        "order_item_id", "line_value", rounded_value
    )


def implied_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's exact quantity times unit price, and its extended price per unit."""
    return open_tables(spark, source)["order_item"].select(
        "order_item_id",
        expr("quantity * unit_price AS implied_total"),
        money.prorate("extended_price", "1", "quantity").alias("implied_unit_price"),
    )


def run_clock(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compare each agreement's end to the as-of time and add the run stamp used in output names."""
    return open_tables(spark, source)["agreement"].select(
        "agreement_id",
        "sub_end",
        dates.time_literal(settings.as_of).alias("as_of"),
        lit(settings.run_stamp).alias("run_stamp"),
        ends_after(settings.as_of).alias("ends_later"),
    )


def _agreements(tables: Tables, settings: Settings) -> DataFrame:
    return tables["agreement"].withColumns(
        {
            "term_months": dates.term_months("sub_start", "sub_end"),
            "fx": money.fx_rate("currency", settings.rates),
        }
    )


def _build_formula_inputs(tables: Tables, settings: Settings) -> DataFrame:
    lines = with_order_items(_agreements(tables, settings), tables["order_item"])
    return lines.select(
        "agreement_id", "order_item_id", "line_value", "term_months", "fx"
    )
