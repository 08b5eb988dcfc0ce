"""Tests for streaming jobs with out-of-order rows and replayed micro-batches."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termbook import OPENING_2025, open_tables
from termbook.functions.money import to_cents
from termbook.sinks.store import TableStore
from termbook.streaming.conversion import match_quotes, read_conversions
from termbook.streaming.feed import ingest_changes
from termbook.streaming.orders import track_order_values
from termbook.streaming.runner import read_feed
from tests.messy import generate_messy_tables
from tests.support import (
    arrow_table,
    assert_matches_reference,
    assert_same_rows,
    collect_rows,
)


class FaultInjectingFeed:
    """Feeds shuffled rows from the messy dataset to a streaming job in three batches.

    The second batch fails before its commit and the third fails after it. The job is restarted
    after each failure.
    """

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.home = base_dir
        self.folder = str(base_dir / "store")
        self.rows: dict[str, list[dict]] = {}

    def stream(self, table: str):
        self.rows[table] = generate_messy_tables()[table]
        random.Random(1).shuffle(self.rows[table])
        (self.home / table).mkdir()
        return read_feed(self.spark, str(self.home / table), table)

    def run(self, stream_writer) -> TableStore:
        original_commit = TableStore.commit

        def crash_before_commit(store: TableStore, **metadata: object) -> None:
            raise ConnectionError

        def crash_after_commit(store: TableStore, **metadata: object) -> None:
            original_commit(store, **metadata)
            raise ConnectionError

        for batch_index, failing_commit in enumerate(
            (None, crash_before_commit, crash_after_commit)
        ):
            for table, rows in self.rows.items():
                pq.write_table(
                    arrow_table(table, rows[batch_index::3]),
                    self.home / table / f"{batch_index}.parquet",
                )
            if failing_commit:
                with pytest.MonkeyPatch.context() as patch:
                    patch.setattr(TableStore, "commit", failing_commit)
                    with pytest.raises(
                        StreamingQueryException, match="ConnectionError"
                    ):
                        stream_writer.trigger(
                            availableNow=True
                        ).start().awaitTermination()
            stream_writer.trigger(availableNow=True).start().awaitTermination()
        return TableStore(self.spark, self.folder)


@pytest.fixture
def feed(spark, tmp_path) -> FaultInjectingFeed:
    return FaultInjectingFeed(spark, tmp_path)


@pytest.fixture
def tables(spark, messy):
    return open_tables(spark, messy)


def test_full_change_records_are_ingested_exactly_once(feed, tables):
    store = feed.run(ingest_changes(feed.stream("agreement_change"), feed.folder))
    assert_same_rows(
        collect_rows(store.read("changes")),
        collect_rows(tables.raw("agreement_change").distinct()),
    )


def test_order_lines_are_counted_once_when_order_spans_batches(feed, tables, messy):
    store = feed.run(
        track_order_values(feed.stream("order_item"), tables, feed.folder, OPENING_2025)
    )
    totals_df = (
        store.read("totals")
        .withColumn("value_usd", to_cents("exact_usd"))
        .drop("exact_usd")
    )
    assert_matches_reference(totals_df.toArrow(), "stream_order_values", messy)


def test_quotes_join_to_agreements_regardless_of_arrival_order(spark, feed, messy):
    feed.run(
        match_quotes(feed.stream("sales_quote"), feed.stream("agreement"), feed.folder)
    )
    assert_matches_reference(
        read_conversions(spark, feed.folder).toArrow(), "stream_quote_conversion", messy
    )
