"""Estimated renewal quote values for live agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from termbook.operators.joins import join_group_summary
from termbook.plans.book import valued_agreements
from termbook.plans.renewals import with_latest_quote
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables
from termbook.workspace import materialize

# Grouping keys for comparable agreements, from coarsest to finest.
_GROUPING_LEVELS = (["half_years"], ["half_years", "aar_points"])

# Number of past quotes at which a group's median and its parent's estimate get equal weight.
_CREDIBILITY_SAMPLE_SIZE = 30


def renewal_value_estimate(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Estimate each live agreement's annualized renewal value, whether or not it is quoted yet.

    The estimate applies the median growth in past quotes for agreements with a similar term and
    annual percentage. Medians are robust to outliers, and small groups shrink towards their parent.
    Quotes of live agreements are excluded from training, even if an old revision shares them.
    """
    tables = open_tables(spark, source)
    agreements = with_latest_quote(
        valued_agreements(tables, settings), tables, settings
    ).where("annualized_usd > 0")
    agreements = materialize(
        agreements.selectExpr(
            "agreement_id",
            "origin_quote_id",
            "live",
            "annualized_usd",
            "annualized_renewal_usd",
            "int(round(term_months / 6)) AS half_years",
            "int(round(aar_pct)) AS aar_points",
        )
    )
    live_df = agreements.where("live")
    train_df = agreements.where("NOT live AND annualized_renewal_usd > 0")
    train_df = join_group_summary(
        train_df,
        live_df.select("origin_quote_id").distinct(),
        "origin_quote_id",
        "anti",
    )
    median_growth = expr(
        "percentile_approx(ln(annualized_renewal_usd) - ln(annualized_usd), 0.5)"
    )

    estimates = live_df.withColumn(
        "growth", coalesce(train_df.agg(median_growth).scalar(), lit(0.0))
    )
    for group_keys in _GROUPING_LEVELS:
        group_stats = train_df.groupBy(*group_keys).agg(
            median_growth.alias("median"),
            expr(f"count(*) / (count(*) + {_CREDIBILITY_SAMPLE_SIZE}) AS trust"),
        )
        blended_growth = expr("growth + coalesce(trust * (median - growth), 0)")
        estimates = join_group_summary(estimates, group_stats, group_keys).withColumn(
            "growth", blended_growth
        )
        estimates = estimates.drop("median", "trust")
    return estimates.selectExpr(
        "agreement_id",
        "annualized_usd",
        "annualized_renewal_usd",
        "annualized_usd * exp(growth) AS estimate_usd",
    )
