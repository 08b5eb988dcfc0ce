"""Tests for Bloom filtering before a join: no false negatives and few false positives."""

from __future__ import annotations

import pytest

from termbook import OPENING_2025, open_tables
from termbook.operators.bloom import apply_bloom_filter
from termbook.plans.report_lines import prune_to_report_scope


@pytest.mark.parametrize(("words", "strangers"), [(1, 20_000), (256, 400)])
def test_matching_rows_pass_once_regardless_of_saturation(
    spark, monkeypatch, words, strangers
):
    monkeypatch.setattr("termbook.operators.bloom.FILTER_WORDS", words)
    df = spark.range(20_000).selectExpr("id", "nullif(string(id), '0') AS code")
    ids = spark.range(2_000).selectExpr("int(id % 1000 * 20)")
    codes = spark.range(1).selectExpr("explode(array('7', '7', NULL))")
    retained_ids = [
        row.id for row in apply_bloom_filter(df, id=ids, code=codes).collect()
    ]
    assert {7, *range(0, 20_000, 20)} <= set(retained_ids)
    assert len(retained_ids) == len(set(retained_ids)) <= 1001 + strangers


def test_prunes_line_items_outside_report_scope(spark, data_dir):
    tables = open_tables(spark, data_dir / "sf0.01")
    pruned_tables = prune_to_report_scope(tables, OPENING_2025)
    for name in ("order_item", "quote_item"):
        assert 0 < pruned_tables[name].count() < tables[name].count() / 3
