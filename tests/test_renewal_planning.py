"""Tests for renewal quote drafts and renewal revenue quantiles."""

from __future__ import annotations

import numpy as np
import pytest

from termbook.renewals.drafts import renewal_quote_drafts
from termbook.renewals.ranges import renewal_revenue_range
from termbook.sinks.store import TableStore
from termbook.sources.schemas import SCHEMAS
from tests.ledger import SalesDataBuilder, collect_as_strings
from tests.support import collect_rows


@pytest.mark.parametrize("highest_id", [500, 2**63 - 1])
def test_unquoted_agreements_get_exactly_one_draft(spark, tmp_path, highest_id):
    builder = SalesDataBuilder()
    due_agreement = (1, "2024-07-01", "2025-06-30 18:00")
    builder.agree(1, "2023-03-01", "2025-02-28", 1001, None, origin_quote_id=1)
    builder.agree(*due_agreement, 100, origin_quote_id=2, revision=1)
    builder.agree(*due_agreement, 200, origin_quote_id=2)
    builder.agree(*due_agreement, 100, origin_quote_id=3)
    builder.agree(*due_agreement, origin_quote_id=4)
    builder.agree(*due_agreement, 100)
    builder.agree(1, "2024-07-02", "2025-07-01", 100, origin_quote_id=highest_id)
    builder.quote(9, 3, 100)

    source = builder.written(tmp_path / "a")
    drafts_df = renewal_quote_drafts(spark, source, output=f"{tmp_path}/drafts")
    assert collect_as_strings(
        drafts_df.drop("quote_id", "quote_item_id", "quantity")
    ) == [
        "1 11 1 2025-03-01 00:00:00 2026-02-28 00:00:00 1 515.5200",
        "1 12 1 2025-03-01 00:00:00 2026-02-28 00:00:00 2 None",
        "2 21 2 2025-07-01 00:00:00 2026-06-30 00:00:00 1 103.0000",
    ]
    store = TableStore(spark, tmp_path / "drafts")
    assert all(store.read(name).schema == SCHEMAS[name] for name in store.names)
    quotes = collect_rows(store.read("sales_quote"))
    quote_items = collect_rows(store.read("quote_item"))
    assert sorted({row["quote_id"] for row in quote_items}) == sorted(
        row["quote_id"] for row in quotes
    )
    new_ids = {
        item[column] for item in quote_items for column in ("quote_id", "quote_item_id")
    }
    assert len(new_ids) == 5 and not any(
        0 <= new_id <= highest_id for new_id in new_ids
    )

    builder.tables["sales_quote"] += quotes
    assert renewal_quote_drafts(spark, builder.written(tmp_path / "b")).isEmpty()


def test_revenue_quantiles_approximate_exact_distribution(spark, tmp_path):
    builder = SalesDataBuilder()
    for n in range(4):
        builder.agree(1, "2024-01-01", "2024-12-31", origin_quote_id=n)
    for n in range(3):
        builder.quote(10 + n, n)
        builder.agree(1, "2025-01-01", "2026-12-31", 5, origin_quote_id=10 + n)
    values_by_term = {
        ("2024-02-01", "2025-01-31"): [70],
        ("2024-05-01", "2025-04-30"): [1] * 130,
        ("2025-01-01", "2025-12-31"): [5000, *range(1, 40)],
    }
    for term, values in values_by_term.items():
        for value in values:
            builder.agree(2, *term, value, term_type="Fixed" if value % 2 else None)

    rows = collect_rows(
        renewal_revenue_range(spark, builder.written(tmp_path)).orderBy("due_quarter")
    )
    assert [(row["due_count"], row["due_usd"]) for row in rows] == [
        (1, 70),
        (130, 130),
        (40, 5780),
    ]
    for row, values in zip(rows, values_by_term.values()):
        pmf = np.ones(1)
        for value in values:
            pmf = 0.25 * np.pad(pmf, (0, value)) + 0.75 * np.pad(pmf, (value, 0))
        assert row["expected_usd"] == pytest.approx(0.75 * sum(values))
        for column, quantile in (
            ("p05_usd", 0.05),
            ("p50_usd", 0.5),
            ("p95_usd", 0.95),
        ):
            prob_below = pmf[: int(row[column])].sum()
            prob_equal = pmf[int(row[column])]
            assert (
                prob_below <= quantile + 0.02
                and prob_below + prob_equal >= quantile - 0.02
            )
