"""Tests for applying out-of-order, replayed and interrupted changes to stored tables."""

from __future__ import annotations

import random

import pytest

from termbook import OPENING_2025, open_tables
from termbook.changes import reports
from termbook.sinks.store import TableStore
from tests.ledger import SalesDataBuilder, collect_as_strings
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, collect_rows, write_tables


@pytest.fixture
def batches(spark, tmp_path):
    """Shuffle the messy change feed and split it into three batches."""
    changes = generate_messy_tables()["agreement_change"]
    random.Random(1).shuffle(changes)
    folders = [
        write_tables(tmp_path / f"batch{n}", {"agreement_change": changes[n::3]})
        for n in range(3)
    ]
    return [open_tables(spark, folder)["agreement_change"] for folder in folders]


class FailingStore(TableStore):
    """A store that simulates a crash after writing data files but before committing."""

    def commit(self, **notes: object) -> None:
        raise ConnectionError


def test_batches_reuse_line_aggregates_regardless_of_join_keys(
    spark, tmp_path, monkeypatch
):
    builder = SalesDataBuilder()
    term = ("2025-01-01", "2025-12-31")
    builder.quote(1, 7, 11)
    builder.quote(2, 7, 13)
    builder.agree(1, *term, 100, agreement_num="Shared")
    builder.agree(1, *term, 20, agreement_num="Shared")
    builder.agree(1, *term, 3, origin_quote_id=7)
    builder.agree(1, *term, 40, agreement_id=4, agreement_num=None)
    builder.agree(1, *term, 5, agreement_id=4, agreement_num=None)
    builder.agree(1, *term, 600, status="Pending")
    builder.add("customer_account", account_id=2, bu_id=1, position_id=1)
    first, _, quoted, _, _, pending = builder.tables["agreement"]
    changes = [
        ("2025-01-05", first | {"agreement_num": "Alone"}),
        ("2025-01-06", quoted | {"account_id": 3}),
        ("2025-01-07", pending | {"status": "Active", "order_id": None}),
        ("2025-02-05", quoted | {"account_id": 2}),
        ("2025-02-06", pending | {"status": "Active", "agreement_num": ""}),
        ("2025-02-07", first | {"agreement_id": 8, "account_id": None}),
    ]
    for n, (day, row) in enumerate(changes):
        builder.add(
            "agreement_change", change_id=n, changed_at=day, received_at=day, **row
        )

    input_files = []
    original_replace = TableStore.replace

    def spy_replace(store, name, keys, rows):
        input_files.extend(rows.inputFiles())
        original_replace(store, name, keys, rows)

    monkeypatch.setattr(TableStore, "replace", spy_replace)
    report = reports.report_incremental_refresh(spark, builder.written(tmp_path))
    # Each duplicate account or agreement row joins to the line items of all its duplicates.
    assert collect_as_strings(
        report.select("agreement_key", "value_doc", "renewal_doc")
    ) == [
        ": 690.00 None",
        "A3: 24.00 96.00",
        "Alone: 100.00 None",
        "Shared: 20.00 None",
    ]
    assert input_files and not [
        file for file in input_files if file.endswith(("item.parquet", "quote.parquet"))
    ]


def test_prefilters_line_items_when_batch_is_too_large_to_broadcast(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(reports, "MAX_BROADCAST_LINKS", 0)
    tables = open_tables(spark, messy)
    batch = tables["agreement"].where("agreement_id % 20 = 0")
    expected = collect_rows(
        tables["order_item"].join(batch, "order_id", "semi").select("order_item_id")
    )
    filtered_df = reports._prefilter_tables(tables, batch)["order_item"].select(
        "order_item_id"
    )
    assert_same_rows(collect_rows(filtered_df), expected)
    assert 0 < len(expected) < tables["order_item"].count()


def test_refresh_rewrites_only_affected_shards(spark, messy, tmp_path):
    tables = open_tables(spark, messy)
    store = TableStore(spark, tmp_path / "store")
    reports.initialize_report(store, tables, OPENING_2025)
    old_keys = {
        row["agreement_key"] for row in collect_rows(store.read(reports.REPORT_TABLE))
    }
    agreement = next(
        a
        for a in generate_messy_tables()["agreement"]
        if f"{a['agreement_num']}:{a['revision']}" in old_keys
    )
    change_metadata = {
        "change_id": 1,
        "change_type": "U",
        "changed_at": "2025-01-05",
        "received_at": "2025-01-05",
    }
    feed = write_tables(
        tmp_path / "feed",
        {"agreement_change": [{**agreement, **change_metadata, "revision": 99}]},
    )

    old_paths = set(store.paths(reports.REPORT_TABLE))
    reports.refresh_report(
        store, open_tables(spark, feed)["agreement_change"], tables, OPENING_2025
    )

    new_paths = set(store.paths(reports.REPORT_TABLE))
    assert len(old_paths - new_paths) == 1 and len(new_paths - old_paths) <= 2 < len(
        old_paths
    )
    new_keys = {
        row["agreement_key"] for row in collect_rows(store.read(reports.REPORT_TABLE))
    }
    assert new_keys - old_keys == {f"{agreement['agreement_num']}:99"}
