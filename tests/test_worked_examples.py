"""Tests for revenue, audit and renewal jobs against hand-calculated results."""

from __future__ import annotations

import pytest

from termbook.audits.agreements import audit_overlapping_cover
from termbook.audits.lookup import audit_lookup_coverage
from termbook.audits.reports import audit_double_counting
from termbook.changes.history import agreement_daily_counts
from termbook.customers.cover import customer_survival
from termbook.renewals.outcomes import price_test_results
from termbook.renewals.upcoming import renewal_alignment
from termbook.reports.corrected import report_counted_once
from termbook.revenue.schedule import revenue_deferred_balance, revenue_schedule
from termbook.revenue.trends import (
    cohort_retention,
    revenue_movements,
    revenue_retention,
)
from tests.ledger import SalesDataBuilder, collect_as_strings


@pytest.fixture(scope="module")
def customers(tmp_path_factory) -> str:
    """Write sales data for three accounts that start in December 2023.

    Account 1 expands, account 2 churns and reactivates a month later, and account 3 contracts.
    """
    builder = SalesDataBuilder()
    for account_id, price in ((1, 100), (2, 200), (3, 300)):
        builder.agree(account_id, "2023-12-01", "2024-11-30", price)
    builder.agree(1, "2024-12-01", "2025-11-30", 150)
    builder.agree(2, "2025-01-01", "2025-12-31", 200)
    builder.agree(3, "2024-12-01", "2026-11-30", 300)
    return builder.written(tmp_path_factory.mktemp("customers"))


def test_revenue_movements_classify_every_balance_change(spark, customers):
    assert collect_as_strings(revenue_movements(spark, customers)) == [
        "1 2023-12-01 0.00 100.00 new",
        "1 2024-12-01 100.00 150.00 expansion",
        "2 2023-12-01 0.00 200.00 new",
        "2 2024-12-01 200.00 0.00 churn",
        "2 2025-01-01 0.00 200.00 returned",
        "3 2023-12-01 0.00 300.00 new",
        "3 2024-12-01 300.00 150.00 contraction",
    ]


def test_expansion_counts_toward_net_but_not_gross_retention(spark, customers):
    assert collect_as_strings(revenue_retention(spark, customers)) == [
        "2024-12-01 None 3 2 600.00 0.5 0.417",
        "2025-01-01 None 3 3 600.00 0.833 0.75",
    ]


def test_cohort_retention_includes_reactivated_customers(spark, customers):
    first_year = [f"2023-12-01 {month} 3 3 600.00" for month in range(12)]
    assert collect_as_strings(cohort_retention(spark, customers)) == sorted(
        [*first_year, "2023-12-01 12 3 2 300.00", "2023-12-01 13 3 3 500.00"]
    )


def test_survival_counts_censored_spans_as_at_risk(spark, customers):
    assert collect_as_strings(customer_survival(spark, customers)) == [
        "None 366 3 1 0.667"
    ]


def test_revenue_is_recognized_daily_and_reconciles_to_the_cent(spark, tmp_path):
    builder = SalesDataBuilder()
    builder.agree(1, "2024-01-03", "2024-03-29", 100)
    source = builder.written(tmp_path)
    assert collect_as_strings(revenue_schedule(spark, source)) == [
        "1 2024-01-01 29 33.33 66.67",
        "1 2024-02-01 29 33.34 33.33",
        "1 2024-03-01 29 33.33 0.00",
    ]
    assert collect_as_strings(
        revenue_deferred_balance(spark, source).drop("bu_name")
    ) == [
        "2024-01-01 0.00 100.00 33.33 66.67",
        "2024-02-01 66.67 0.00 33.34 33.33",
        "2024-03-01 33.33 0.00 33.33 0.00",
    ]


def test_overlaps_are_symmetric_and_count_distinct_days(spark, tmp_path):
    builder = SalesDataBuilder()
    builder.agree(1, "2024-01-01", "2024-01-31", 1, 1)
    builder.agree(1, "2024-01-10", "2024-01-19", 1)
    builder.agree(1, "2024-01-15", "2024-01-24", 1)
    builder.agree(1, "2024-02-01", "2024-02-29", 1, 1)
    builder.agree(2, "2024-01-01", "2024-01-31", 1, 1)
    assert collect_as_strings(
        audit_overlapping_cover(spark, builder.written(tmp_path))
    ) == [
        "1 1 1 2 15",
        "2 1 1 2 10",
        "3 1 1 2 10",
    ]


def test_double_counting_from_multiple_quotes_is_detected_and_corrected(
    spark, tmp_path
):
    builder = SalesDataBuilder()
    builder.agree(1, "2025-01-01", "2025-12-31", 100, 50, origin_quote_id=7)
    builder.agree(2, "2025-01-01", "2025-12-31", 80)
    builder.quote(8, 7, 110)
    builder.quote(9, 7, 120)
    source = builder.written(tmp_path)
    assert collect_as_strings(audit_double_counting(spark, source)) == [
        "1 4 2 300.0000 150.0000 230.0000 230.0000 True",
        "2 1 1 80.0000 80.0000 None None False",
    ]
    deduplicated_df = report_counted_once(spark, source).select(
        "agreement_key", "value_doc", "renewal_doc"
    )
    assert collect_as_strings(deduplicated_df) == [
        "A1: 150.00 120.00",
        "A2: 80.00 None",
    ]


def test_deduplication_keeps_latest_reportable_revision(spark, tmp_path):
    builder = SalesDataBuilder()
    annual_agreement = (1, "2025-01-01", "2025-12-31")
    revision_overrides = {
        "ok": {},
        "old": {"status": "Superseded"},
        "due": {"status": "Pending"},
    }
    revision_overrides["lost"] = {"person_id": 9}
    for agreement_num, overrides in revision_overrides.items():
        builder.agree(*annual_agreement, 100, agreement_num=agreement_num)
        builder.agree(
            *annual_agreement, 200, agreement_num=agreement_num, revision=2, **overrides
        )
    deduplicated_df = report_counted_once(spark, builder.written(tmp_path)).select(
        "agreement_key", "value_doc"
    )
    assert collect_as_strings(deduplicated_df) == [
        "due: 100.00",
        "lost: 100.00",
        "ok:2 200.00",
        "old: 100.00",
    ]


def test_daily_counts_apply_late_changes_by_event_time(spark, tmp_path):
    builder = SalesDataBuilder()
    builder.agree(1, "2024-01-01", "2025-01-02")
    builder.agree(1, "2024-01-01", "2025-12-31")
    late_change = {
        "change_type": "U",
        "changed_at": "2025-01-02 08:00",
        "received_at": "2025-03-01",
    }
    builder.add(
        "agreement_change",
        change_id=1,
        **late_change,
        agreement_id=2,
        status="Cancelled",
    )
    daily_counts_df = agreement_daily_counts(spark, builder.written(tmp_path))
    assert collect_as_strings(
        daily_counts_df.where("as_of_date <= DATE '2025-01-03'")
    ) == [
        "2025-01-01 Active 2 2 1",
        "2025-01-02 Active 2 1 1",
        "2025-01-03 Active 1 0 0",
        "2025-01-03 Cancelled 1 0 0",
    ]


def test_agreements_align_to_end_date_with_highest_revenue(spark, tmp_path):
    builder = SalesDataBuilder()
    builder.agree(1, "2024-07-01", "2025-06-30", 365)
    builder.agree(1, "2025-01-01", "2025-12-31", 1000)
    builder.agree(1, "2025-02-01", "2026-01-31", 730)
    assert collect_as_strings(renewal_alignment(spark, builder.written(tmp_path))) == [
        "1 1 2025-06-30 2025-12-31 184 184.00",
        "3 1 2026-01-31 2025-12-31 -31 -62.00",
    ]


def test_lookup_coverage_reports_gaps_with_affected_value(spark, tmp_path):
    builder = SalesDataBuilder()
    builder.agree(1, "2025-01-01", "2025-12-31", 10, 20, 30)
    for record_id, record in enumerate(["header", "Q1,Tax", "Q1,Law", "Q2,", "Q9,"]):
        builder.add("lookup_csv", record_id=record_id, csv_text=record)
    assert collect_as_strings(
        audit_lookup_coverage(spark, builder.written(tmp_path))
    ) == [
        "Q1 conflicting 1 10.00",
        "Q2 no_family 1 20.00",
        "Q3 unlisted 1 30.00",
    ]


def test_price_increase_that_halves_renewal_rate_reduces_revenue(spark, tmp_path):
    builder = SalesDataBuilder()
    for n, increase_pct in enumerate((0, 0, 20, 20), 1):
        builder.agree(1, "2024-01-01", "2024-12-31", origin_quote_id=n)
        builder.add("price_test", agreement_id=n, rise_pct=increase_pct)
    for n in (1, 2, 3):
        builder.quote(10 + n, n)
        builder.agree(1, "2025-01-01", "2025-12-31", origin_quote_id=10 + n)
    assert collect_as_strings(price_test_results(spark, builder.written(tmp_path))) == [
        "None 0.0000 2 1.0 1.0 0.0 0.0",
        "None 20.0000 2 0.5 0.6 0.832 -0.4",
    ]
