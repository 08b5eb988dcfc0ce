"""Join agreements to their latest renewal quotes and successor agreements.

An agreement and its renewal quotes share the join key ``origin_quote_id``. Quotes and successors
are each aggregated to one row per origin before joining to agreements, to avoid fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termbook.functions.dates import term_months
from termbook.functions.money import annualize
from termbook.operators.joins import join_group_summary
from termbook.plans.book import (
    valued_agreements,
    eligible_lines,
    live_valued_agreements,
)
from termbook.settings import Settings
from termbook.sources.tables import Tables


def renewal_quotes(tables: Tables) -> DataFrame:
    """Return renewal quotes, excluding quotes for an initial term."""
    return tables["sales_quote"].where("origin_quote_id IS NOT NULL")


def unquoted_renewals(
    tables: Tables, settings: Settings, months_ahead: int
) -> DataFrame:
    """Return live valued agreements that end within ``months_ahead`` and have no renewal quote."""
    horizon_sql = f"add_months(DATE '{settings.run_date}', {months_ahead})"
    due_agreements = live_valued_agreements(tables, settings).where(
        f"end_date < {horizon_sql}"
    )
    quoted_origins = renewal_quotes(tables).select("origin_quote_id").distinct()
    return join_group_summary(due_agreements, quoted_origins, "origin_quote_id", "anti")


def latest_quotes(tables: Tables) -> DataFrame:
    """Return ``quote_count`` and the latest ``quote_id`` with its term, per ``origin_quote_id``."""
    by_origin = renewal_quotes(tables).groupBy("origin_quote_id")
    latest = by_origin.agg(
        expr("count(*) AS quote_count"),
        expr("max(struct(created_at, quote_id, renewal_start, renewal_end)) AS latest"),
    )
    months = term_months("latest.renewal_start", "latest.renewal_end").alias(
        "renewal_months"
    )
    return latest.select("origin_quote_id", "quote_count", "latest.quote_id", months)


def with_latest_quote(
    agreements: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Add the latest renewal quote, its annualized value and ``uplift`` to valued agreements.

    The quote value includes all eligible lines, even for products that are not on the order.
    """
    quote_totals = eligible_lines(tables, settings, "quote_item").groupBy("quote_id")
    quote_totals = quote_totals.agg(expr("sum(line_value) AS quote_value"))
    quotes = latest_quotes(tables).join(quote_totals, "quote_id", "left")
    enriched = join_group_summary(agreements, quotes, "origin_quote_id").withColumns(
        {
            "quote_count": expr("coalesce(quote_count, 0)"),
            "annualized_renewal_usd": annualize("quote_value", "renewal_months", "fx"),
        }
    )
    uplift_sql = "double(annualized_renewal_usd - annualized_usd) / annualized_usd"
    return enriched.withColumn(
        "uplift", expr(f"IF(annualized_usd > 0, {uplift_sql}, NULL)")
    )


def with_outcome(
    agreements: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Add the renewal ``outcome`` to date and the successor, if any, to valued agreements.

    The successor is the earliest other valued agreement created from one of the renewal quotes.
    """
    joined = join_group_summary(
        agreements, _first_successors(tables, settings), "origin_quote_id"
    )
    joined = joined.withColumn(
        "successor",
        expr("IF(earliest.agreement_id = agreement_id, runner_up, earliest)"),
    )
    return joined.selectExpr(
        *agreements.columns,
        """CASE WHEN successor.agreement_id IS NOT NULL THEN 'renewed'
                WHEN is_quoted THEN 'lost'
                ELSE 'unquoted' END AS outcome""",
        "successor.agreement_id AS successor_id",
        "successor.annualized_usd AS successor_usd",
        "datediff(successor.start_date, end_date) - 1 AS gap_days",
    )


def ended_agreements(tables: Tables, settings: Settings) -> DataFrame:
    """Return valued agreements that ended before the run date, with their renewal outcome."""
    ended = valued_agreements(tables, settings).where(
        f"end_date < DATE '{settings.run_date}'"
    )
    return with_outcome(ended, tables, settings)


def _first_successors(tables: Tables, settings: Settings) -> DataFrame:
    """Return the two earliest agreements created from each quoted origin's renewal quotes.

    Two are needed because a self-referencing quote makes an agreement its own candidate successor.
    Spark pushes the rank limit down into each task before the shuffle.
    """
    quotes = renewal_quotes(tables).select("origin_quote_id", "quote_id")
    agreements = valued_agreements(tables, settings).selectExpr(
        "origin_quote_id AS quote_id", "agreement_id", "start_date", "annualized_usd"
    )
    candidates = quotes.join(agreements, "quote_id").unionByName(
        quotes, allowMissingColumns=True
    )
    ranked = candidates.selectExpr(
        "*",
        """row_number() OVER (PARTITION BY origin_quote_id
                              ORDER BY start_date NULLS LAST, agreement_id DESC) AS place""",
    ).where("place <= 2")
    successor_sql = "struct(agreement_id, start_date, annualized_usd)"
    return ranked.groupBy("origin_quote_id").agg(
        expr(f"max(IF(place = 1, {successor_sql}, NULL)) AS earliest"),
        expr(f"max(IF(place = 2, {successor_sql}, NULL)) AS runner_up"),
        expr("true AS is_quoted"),
    )
