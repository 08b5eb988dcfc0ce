"""Compare the approximate jobs with exact reference results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from termbook.products.affinity import similar_accounts
from termbook.products.estimates import approx_product_reach, approx_value_quantiles
from termbook.sinks.store import TableStore
from tests.support import run_reference_sql, collect_rows


@pytest.fixture(scope="module")
def lines(data_dir) -> list[dict]:
    columns = [
        "account_id",
        "product_id",
        "product_class",
        "start_date",
        "annualized_usd",
    ]
    return (
        run_reference_sql("book_lines", data_dir / "sf0.1").select(columns).to_pylist()
    )


def test_approx_reach_is_within_tolerance_with_small_sketches(
    spark, data_dir, lines, tmp_path
):
    buyers = defaultdict(list)
    for line in lines:
        if line["account_id"] is not None and line["start_date"] is not None:
            for year in (line["start_date"].year, None):
                buyers[line["product_id"], year].append(line["account_id"])

    rows = collect_rows(
        approx_product_reach(spark, data_dir / "sf0.1", output=str(tmp_path))
    )

    assert len(rows) == len(buyers)
    for row in rows:
        accounts = buyers[row["product_id"], row["start_year"]]
        assert row["line_count"] == len(accounts)
        assert row["account_estimate"] == pytest.approx(
            len(set(accounts)), rel=0.03, abs=1
        )
    assert (
        TableStore(spark, tmp_path)
        .read("reach")
        .where("length(accounts) > 17000")
        .isEmpty()
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, data_dir, lines
):
    values_by_class = defaultdict(list)
    for line in lines:
        if line["annualized_usd"] is not None:
            values_by_class[line["product_class"]].append(line["annualized_usd"])

    rows = collect_rows(approx_value_quantiles(spark, data_dir / "sf0.1"))

    assert len(rows) == len(values_by_class)
    for row in rows:
        values = sorted(values_by_class[row["product_class"]])
        assert row["line_count"] == len(values)
        tolerance = 0.001 * len(values) + 1
        for quantile, column in ((0.5, "p50_usd"), (0.9, "p90_usd"), (0.99, "p99_usd")):
            first = bisect_left(values, row[column]) + 1
            last = bisect_right(values, row[column])
            assert (
                first <= last
                and first - tolerance <= quantile * len(values) <= last + tolerance
            )


def test_similar_accounts_finds_nearest_neighbors_with_high_recall(spark, data_dir):
    baskets = defaultdict(set)
    for row in run_reference_sql("product_holdings", data_dir / "sf0.01").to_pylist():
        baskets[row["account_id"]].add(row["product_id"])
    baskets = {
        account: products for account, products in baskets.items() if len(products) >= 3
    }

    def jaccard(a: int, b: int) -> float:
        return len(baskets[a] & baskets[b]) / len(baskets[a] | baskets[b])

    best = {a: max(jaccard(a, b) for b in baskets if b != a) for a in baskets}
    rows = collect_rows(similar_accounts(spark, data_dir / "sf0.01"))
    for row in rows:
        assert row["similarity"] == pytest.approx(
            jaccard(row["account_id"], row["peer_account_id"])
        )
    matches = [
        row
        for row in rows
        if row["similarity"] == pytest.approx(best[row["account_id"]])
    ]
    assert len(matches) >= 0.95 * sum(value >= 0.5 for value in best.values()) > 0
