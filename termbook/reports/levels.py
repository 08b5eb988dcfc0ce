"""Agreement-level and product-level reports of live agreement values and quoted renewals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr

from termbook.functions.money import (
    annualize,
    fx_rate,
    monthly_commitment,
    to_cents,
    to_usd,
)
from termbook.functions.scope import ends_after, is_live
from termbook.functions.text import agreement_key
from termbook.plans.report_lines import (
    agreement_lines,
    agreement_totals,
    with_product_flag,
    with_terms,
    prune_to_report_scope,
)
from termbook.reports.layout import (
    AGREEMENT_COLUMNS,
    AGREEMENT_ORDER,
    AGREEMENT_SHEET,
    LABELS,
    PRODUCT_ORDER,
    PRODUCT_SHEET,
    ascending,
)
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, Tables, open_tables

# Grouping keys of the agreement-level report. They include no ID, so agreements that match on
# every key are merged. They do include the renewal period, although it is not in the output, so an
# agreement quoted for two periods produces two rows, each with its full value.
AGREEMENT_GRAIN = (
    "customer_code",
    "customer_name",
    "subclass",
    "secondary_subclass",
    "owner_last_name",
    "owner_first_name",
    "agreement_num",
    "revision",
    "multi_term_flag",
    "multi_term_end",
    "sub_start",
    "sub_end",
    "renewal_start",
    "renewal_end",
    "contact_last_name",
    "contact_first_name",
    "contact_email",
    "contact_phone",
    "term_type",
    "aar_pct",
    "order_type",
    "currency",
    "total_value",
)


def report_agreement_level(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Report each live agreement's term, annualized and renewal values in its currency and USD."""
    totals = agreement_totals(open_tables(spark, source), settings)
    return agreement_report(totals, settings)


def report_product_level(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Report the term, annualized and renewal values for each order line of each live agreement.

    ``total_value`` and ``monthly_commitment`` are agreement-level measures repeated on every
    line, so they must not be summed.
    """
    return product_report(
        _build_report_lines(open_tables(spark, source), settings), settings
    )


@contextmanager
def both_reports(
    tables: Tables, settings: Settings, lines: DataFrame | None = None
) -> Iterator[dict[str, DataFrame]]:
    """Yield both reports keyed by sheet name, reading and joining the source only once.

    Pass ``lines`` to reuse an existing :func:`cached_lines` result for this run.
    """
    with (
        cached_lines(tables, settings) if lines is None else nullcontext(lines)
    ) as cached_df:
        yield {
            PRODUCT_SHEET: product_report(cached_df, settings),
            AGREEMENT_SHEET: agreement_report(cached_df, settings),
        }


@contextmanager
def cached_lines(tables: Tables, settings: Settings) -> Iterator[DataFrame]:
    """Yield the lines shared by both reports, cached on the executors until the context exits.

    The lines are not written to shared storage, where an interrupted protected export would leave
    them readable.
    """
    lines = _build_report_lines(prune_to_report_scope(tables, settings), settings)
    required_cols = {
        *LABELS,
        *AGREEMENT_GRAIN,
        "renewal_months",
        "line_value",
        "renewal_value",
    }
    lines = lines.selectExpr(
        *(name for name in lines.columns if name in required_cols)
    ).persist()
    try:
        lines.count()
        yield lines
    finally:
        lines.unpersist()


def reuse_cached_lines(
    lines: DataFrame, tables: Tables, earlier: Settings, as_of: datetime
) -> DataFrame | None:
    """Filter the :func:`cached_lines` of an ``earlier`` run for reuse in a later run at ``as_of``.

    The runs differ only in which terms have expired. Returns ``None`` if agreements with the same
    ID include both expired and active terms, since they share lines that cannot be separated.
    """
    is_active = ends_after(as_of)
    by_id = tables.where("agreement", is_live(earlier)).groupBy("agreement_id")
    expiry_flags = by_id.agg(
        (bool_or(is_active) & bool_or(~is_active)).alias("partly_ended")
    )
    return (
        None if expiry_flags.where("partly_ended").count() else lines.where(is_active)
    )


def agreement_report(lines: DataFrame, settings: Settings) -> DataFrame:
    """Build the sorted agreement-level report from detailed or pre-aggregated ``lines``."""
    sorted_df = sum_by_agreement(lines).orderBy(*ascending(*AGREEMENT_ORDER))
    return with_agreement_measures(sorted_df, settings).selectExpr(*AGREEMENT_COLUMNS)


def product_report(lines: DataFrame, settings: Settings) -> DataFrame:
    """Build the sorted product-level report from ``lines``."""
    report_df = with_measures(lines.orderBy(*ascending(*PRODUCT_ORDER)), settings)
    available_cols = set(report_df.columns)
    return report_df.selectExpr(*(name for name in LABELS if name in available_cols))


def agreement_rows(
    tables: Tables, settings: Settings, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return unsorted agreement-level report rows, including intermediate columns."""
    sums = sum_by_agreement(agreement_totals(tables, settings), also_by)
    return with_agreement_measures(sums, settings)


def product_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Return unsorted product-level report rows, including intermediate columns."""
    return with_measures(agreement_lines(tables, settings), settings)


def sum_by_agreement(lines: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Sum ``line_value`` and ``renewal_value`` per report row, unrounded; null if all are null."""
    return lines.groupBy(*also_by, *AGREEMENT_GRAIN).agg(
        expr("sum(line_value) AS line_value"),
        expr("sum(renewal_value) AS renewal_value"),
    )


def with_agreement_measures(sums: DataFrame, settings: Settings) -> DataFrame:
    """Apply :func:`with_measures` to summed lines and round document-currency values to cents."""
    return with_measures(with_terms(sums), settings).withColumns(
        {"value_doc": to_cents("value_doc"), "renewal_doc": to_cents("renewal_doc")}
    )


def with_measures(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add the computed report columns. The agreement's currency also applies to its renewal."""
    return rows.withColumn("fx", fx_rate("currency", settings.rates)).withColumns(
        {
            "agreement_key": agreement_key(),
            "monthly_commitment": monthly_commitment(
                "total_value", "term_months", settings.strict
            ),
            "value_doc": col("line_value"),
            "annualized_doc": annualize("line_value", "term_months"),
            "renewal_doc": col("renewal_value"),
            "annualized_renewal_doc": annualize("renewal_value", "renewal_months"),
            "value_usd": to_usd("line_value", "fx"),
            "annualized_usd": annualize("line_value", "term_months", "fx"),
            "renewal_usd": to_usd("renewal_value", "fx"),
            "annualized_renewal_usd": annualize(
                "renewal_value", "renewal_months", "fx"
            ),
        }
    )


def _build_report_lines(tables: Tables, settings: Settings) -> DataFrame:
    lines = agreement_lines(tables, settings)
    if settings.flag_product is None:
        return lines
    return with_product_flag(lines, tables, settings, settings.flag_product)
