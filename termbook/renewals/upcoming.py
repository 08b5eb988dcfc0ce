"""Upcoming renewals by month, by account owner, and as a prioritized call list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc_nulls_last, expr, max_by, trunc

from termbook.functions.money import prorate, total_or_zero
from termbook.operators.joins import join_group_summary
from termbook.operators.ordering import in_blocks, with_row_number
from termbook.plans.accounts import account_owners, with_unit_and_sector
from termbook.plans.book import live_valued_agreements
from termbook.plans.renewals import unquoted_renewals, with_latest_quote
from termbook.plans.report_lines import with_owner
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables


def renewal_calendar(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Aggregate due, quoted and unquoted recurring revenue by business unit and renewal month."""
    tables = open_tables(spark, source)
    live_agreements = with_unit_and_sector(
        with_latest_quote(live_valued_agreements(tables, settings), tables, settings),
        tables,
    )
    return live_agreements.groupBy(
        "bu_name", trunc("end_date", "month").alias("due_month")
    ).agg(
        count("*").alias("due_count"),
        total_or_zero("annualized_usd").alias("due_usd"),
        count("quote_id").alias("quoted_count"),
        total_or_zero("annualized_renewal_usd").alias("quoted_usd"),
        total_or_zero("IF(quote_id IS NULL, annualized_usd, NULL)").alias(
            "unquoted_usd"
        ),
    )


def renewal_call_list(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    months_ahead: int = 6,
) -> DataFrame:
    """Rank each owner's expiring, unquoted agreements by earliest end date, then highest value.

    The email and phone number come from the person's latest contact record. Agreements without
    an owner are ranked as a separate group.
    """
    tables = open_tables(spark, source)
    unquoted = unquoted_renewals(tables, settings, months_ahead)
    contacts = tables["contact"].where("person_id IS NOT NULL").groupBy("person_id")
    contacts = contacts.agg(
        max_by("email", "contact_id").alias("contact_email"),
        max_by("phone", "contact_id").alias("contact_phone"),
    )
    calls = join_group_summary(
        unquoted.join(account_owners(tables), "account_id", "left"),
        contacts,
        "person_id",
    )
    detail_cols = (
        "account_id",
        "end_date",
        "annualized_usd",
        "contact_email",
        "contact_phone",
    )
    sort_keys = (
        "owner_id",
        "end_date",
        desc_nulls_last("annualized_usd"),
        "agreement_id",
    )
    sorted_df = in_blocks(
        calls.selectExpr("agreement_id", "owner_id", *detail_cols), *sort_keys
    )
    numbered_df = with_row_number(sorted_df, "call_order", per=["owner_id"])
    return numbered_df.selectExpr(
        "agreement_id", "owner_id", "call_order", *detail_cols
    )


def renewal_alignment(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Compute the adjustments to align each customer's live, paid agreements on one renewal date.

    ``common_end`` is the customer's end date with the highest recurring revenue; ties go to the
    later date. Each agreement with a different end date is returned with the extension in days and
    its prorated price. Both are negative if the term would be shortened.
    """
    live_agreements = live_valued_agreements(open_tables(spark, source), settings)
    paid_agreements = live_agreements.where(
        "account_id IS NOT NULL AND annualized_usd > 0"
    )
    end_date_totals = paid_agreements.groupBy("account_id", "end_date").agg(
        F.sum("annualized_usd").alias("usd")
    )
    common_end_dates = end_date_totals.groupBy("account_id").agg(
        expr("max_by(end_date, struct(usd, end_date)) AS common_end")
    )
    aligned_df = join_group_summary(
        paid_agreements, common_end_dates, "account_id"
    ).withColumn("shift_days", datediff("common_end", "end_date"))
    return aligned_df.where("shift_days != 0").select(
        "agreement_id",
        "account_id",
        "end_date",
        "common_end",
        "shift_days",
        prorate("annualized_usd", "shift_days", "365").alias("shift_usd"),
    )


def owner_portfolio(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Rank account owners by live recurring revenue and include their quoted renewal totals.

    Agreements without a known owner are aggregated into one row with a null rank.
    """
    tables = open_tables(spark, source)
    live_agreements = with_latest_quote(
        live_valued_agreements(tables, settings), tables, settings
    )
    account_totals = live_agreements.groupBy("account_id").agg(
        expr("count(*) AS agreements"),
        expr("count(quote_id) AS quoted"),
        expr("sum(annualized_usd) AS current"),
        expr("sum(annualized_renewal_usd) AS offered"),
    )
    accounts_with_owner = account_totals.join(
        with_owner(account_owners(tables), tables["contact"]), "account_id", "left"
    )
    owner_totals = accounts_with_owner.groupBy(
        "owner_id", "owner_last_name", "owner_first_name"
    ).agg(
        expr("count(account_id) AS account_count"),
        expr("sum(agreements) AS agreement_count"),
        expr("sum(quoted) AS quoted_count"),
        total_or_zero("current").alias("annualized_usd"),
        total_or_zero("offered").alias("annualized_renewal_usd"),
    )
    scored_df = owner_totals.withColumn(
        "score", expr("IF(owner_id IS NULL, NULL, annualized_usd)")
    )
    numbered_df = with_row_number(
        in_blocks(scored_df, desc_nulls_last("score"), "owner_id"), "place"
    )
    return with_row_number(numbered_df, "among_ties", per=["score"]).selectExpr(
        *owner_totals.columns,
        "IF(owner_id IS NULL, NULL, place - among_ties + 1) AS owner_rank",
    )
