"""Test the ML jobs for accuracy on held-out data and for data leakage."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import cache
from statistics import mean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from termbook import OPENING_2025, open_tables
from termbook.functions.dates import month_number_of, months_after
from termbook.models.forecast import forecast_series
from termbook.models.renewal import (
    fit_price_model,
    build_price_examples,
    renewal_likelihood,
    renewal_price_advice,
    with_price_response,
)
from termbook.models.segments import account_segments
from termbook.workspace import materialize, session_settings
from tests.support import run_reference_sql, collect_rows, scratch_in, write_tables


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@cache
def defined(name: str, folder: str) -> list[dict]:
    return run_reference_sql(name, folder).to_pylist()


def read_baskets(folder: str) -> dict[int, set[int]]:
    baskets = defaultdict(set)
    for row in defined("product_holdings", folder):
        baskets[row["account_id"]].add(row["product_id"])
    return baskets


def test_renewal_likelihood_ranks_holdout_outcomes_without_leakage(
    spark, sample, tmp_path
):
    rows = collect_rows(
        renewal_likelihood(spark, sample, model_path=str(tmp_path / "model"))
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages

    outcomes = defined("renewal_outcomes", sample)
    labels = {row["agreement_id"]: row["outcome"] == "renewed" for row in outcomes}
    expected = {
        r["agreement_id"]: labels.get(r["agreement_id"])
        for r in defined("agreement_book", sample)
        if r["end_date"] and r["end_date"] >= date(2024, 1, 1)
    }
    assert {row["agreement_id"]: row["renewed"] for row in rows} == expected
    assert all(0 <= row["probability"] <= 1 for row in rows)

    renewed_scores = np.array(
        [row["probability"] for row in rows if row["renewed"] is True]
    )
    churned_scores = np.array(
        [row["probability"] for row in rows if row["renewed"] is False]
    )
    area_under_curve = (renewed_scores[:, None] > churned_scores).mean()
    assert area_under_curve >= 0.65
    assert mean([*renewed_scores, *churned_scores]) == pytest.approx(
        len(renewed_scores) / (len(renewed_scores) + len(churned_scores)), abs=0.1
    )

    tables = open_tables(spark, sample)
    train_agreements_df = tables["agreement"].where("date(sub_end) < DATE '2024-01-01'")
    train_quotes_df = tables["sales_quote"].join(
        train_agreements_df, "origin_quote_id", "semi"
    )
    all_expired_df = tables["agreement"].replace("Active", "Expired", "status")
    masked_scores_df = renewal_likelihood(
        spark, tables.replacing(sales_quote=train_quotes_df, agreement=all_expired_df)
    )
    scores = {
        row["agreement_id"]: row["probability"]
        for row in collect_rows(masked_scores_df)
    }
    assert scores == pytest.approx(
        {row["agreement_id"]: row["probability"] for row in rows}
    )


def test_segments_are_compact_and_ordered_by_revenue(spark, sample):
    rows = collect_rows(account_segments(spark, sample))
    basket_sizes = {
        account: len(basket) for account, basket in read_baskets(sample).items()
    }
    assert {row["account_id"]: row["product_count"] for row in rows} == basket_sizes

    features = [
        [row["annualized_usd"], row["product_count"], row["quantity"]] for row in rows
    ]
    points = np.log1p(np.array(features, dtype=float).clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == set(range(6))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(rows)), segments].sum() <= 0.25 * (points**2).sum()
    assert (
        centroids[0, 0] == centroids[:, 0].min()
        and centroids[5, 0] == centroids[:, 0].max()
    )


def test_forecast_extrapolates_linear_trend_and_ignores_months_after_origin(spark):
    start = date(2020, 1, 1)
    values = [100, 200, 300, 400, 9999]
    series_df = spark.createDataFrame(
        [
            (None, months_after(start, month), value)
            for month, value in enumerate(values)
        ],
        "bu_name string, month_start date, recurring_usd long",
    )
    origin = month_number_of(start) + 3
    rows = collect_rows(
        forecast_series(series_df, [origin], known_until=origin + 2).orderBy(
            "month_start"
        )
    )
    assert [row["forecast_usd"] for row in rows] == pytest.approx(
        list(range(500, 1700, 100))
    )
    assert [row["actual_usd"] for row in rows[:3]] == [9999, 0, None]


def test_price_advice_finds_optimal_uplift_for_known_demand_curve(spark, tmp_path):
    def renewal_prob(uplift: float) -> float:
        return 1 / (1 + np.exp(-(6 - 40 * uplift)))

    rng = np.random.default_rng(1)
    tables = defaultdict(list, product=[{"product_id": 1, "product_code": "P146"}])
    item_fields = {"product_id": 1, "quantity": 1}
    num_expired = 4000
    for n in range(num_expired):
        uplift = round(rng.uniform(0, 0.2), 3)
        terms = [(n, "Expired", "2024-01-01", "2024-12-31")]
        if rng.random() < renewal_prob(uplift):
            terms.append((num_expired + n, "Active", "2025-01-01", "2025-12-31"))
        for key, status, start, end in terms:
            ids = {"agreement_id": key, "order_id": key, "origin_quote_id": key}
            tables["agreement"].append(
                {**ids, "status": status, "sub_start": start, "sub_end": end}
            )
            tables["order_item"].append(
                {
                    "order_item_id": key,
                    "order_id": key,
                    "unit_price": 1000,
                    **item_fields,
                }
            )
        term_dates = {"renewal_start": "2025-01-01", "renewal_end": "2025-12-31"}
        tables["sales_quote"].append(
            {"quote_id": num_expired + n, "origin_quote_id": n, **term_dates}
        )
        price = round(1000 * (1 + uplift))
        tables["quote_item"].append(
            {
                "quote_item_id": n,
                "quote_id": num_expired + n,
                "unit_price": price,
                **item_fields,
            }
        )

    rows = collect_rows(renewal_price_advice(spark, write_tables(tmp_path, tables)))

    assert len(rows) == len(tables["agreement"]) - num_expired
    max_revenue = max(
        (1 + uplift) * renewal_prob(uplift) for uplift in np.arange(0, 0.2, 0.001)
    )
    for row in rows:
        assert (1 + row["advised_rise"]) * renewal_prob(
            row["advised_rise"]
        ) >= 0.995 * max_revenue
        assert row["expected_usd"] > row["expected_usd_without_rise"]


def test_price_advice_scales_partitions_with_row_count(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr("termbook.workspace.ROWS_PER_TASK", 4_000)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with scratch_in(spark, tmp_path), session_settings(spark, single_partition_conf):
        renewal_price_advice(spark, sample)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("rows/*.parquet")
    ]
    assert (
        sum(rows_per_task)
        == len(defined("agreement_book", sample))
        > 4 * max(rows_per_task)
    )


def test_price_model_predicts_price_sensitivity_on_holdout(spark, data_dir):
    examples_df = materialize(
        build_price_examples(open_tables(spark, data_dir / "sf0.1"), OPENING_2025)
    )
    model, evidence = fit_price_model(examples_df.where("year(end_date) < 2024"))
    test_df = examples_df.where("year(end_date) = 2024 AND tested_rise IN (0, 0.3)")
    rows = (
        with_price_response(test_df, model)
        .select("slope", "tested_rise", "renewed")
        .collect()
    )
    median_slope = median(row.slope for row in rows)

    def revenue(sensitive: bool, uplift: float) -> float:
        arm = (
            row
            for row in rows
            if (row.slope < median_slope) == sensitive and row.tested_rise == uplift
        )
        return (1 + uplift) * mean(row.renewed for row in arm)

    assert evidence == "price_test"
    assert revenue(False, 0.3) > 1.15 * revenue(False, 0) and revenue(
        True, 0.3
    ) < revenue(True, 0)
