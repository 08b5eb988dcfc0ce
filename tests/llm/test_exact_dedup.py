"""Tests for exact deduplication of a streaming file source."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termbook.llm.exact_dedup import StreamingDeduplicator, deduplicate
from termbook.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from termbook.sinks.store import TableStore
from tests.llm.support import (
    assert_no_python_udfs,
    generate_text,
    collect_sorted,
    query_duckdb,
    table,
)


def write_feed_batch(feed_dir: Path, rows: dict[int, str]) -> None:
    feed_dir.mkdir(exist_ok=True)
    path = feed_dir / f"delivery [{min(rows)}] 100%.parquet"
    pq.write_table(pa.table({"doc_id": list(rows), "text": list(rows.values())}), path)


def test_query_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    report = exact_duplicates(spark, str(corpus_dir))
    assert collect_sorted(report) == query_duckdb(EXACT_DUPLICATES_SQL, corpus_dir)
    assert_no_python_udfs(report)


def test_recovers_state_after_failure_without_double_counting(
    spark, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "feed"
    state_dir = tmp_path / "state"
    write_feed_batch(feed_dir, {5: "a  b", 6: "c"})
    StreamingDeduplicator(spark, str(feed_dir), str(state_dir)).catch_up()

    def commit_and_fail(store: TableStore, **metadata: object) -> None:
        monkeypatch.undo()
        store.commit(**metadata)
        raise OSError("stopped after the ledger was written")

    write_feed_batch(feed_dir, {1: "a\nb", 7: "c", 8: "d"})
    monkeypatch.setattr(TableStore, "commit", commit_and_fail)
    resumed = StreamingDeduplicator(spark, str(feed_dir), str(state_dir))
    with pytest.raises(Exception, match="stopped after"):
        resumed.catch_up()
    resumed.catch_up()
    first_ids = dict(resumed.ledger().select("doc_id", "first_id").collect())
    assert first_ids == {1: 5, 5: 5, 6: 6, 7: 6, 8: 8}
    report = collect_sorted(resumed.report().select("doc_id", "keep_id", "group_size"))
    assert report == [(1, 1, 2), (5, 1, 2), (6, 6, 2), (7, 6, 2), (8, 8, 1)]
    assert list(state_dir.rglob("*.changelog"))


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    write_feed_batch(tmp_path / "feed", {n: f"text {n % 400}" for n in range(500)})
    write_feed_batch(tmp_path / "feed", {n: f"text {n % 400}" for n in range(500, 800)})
    deduplicator = StreamingDeduplicator(
        spark, f"{tmp_path}/feed", f"{tmp_path}/state", key_bytes=1
    )
    deduplicator.catch_up(files_per_batch=1)
    report = collect_sorted(
        deduplicator.report().select("doc_id", "keep_id", "group_size", "kept")
    )
    assert report == [(n, n % 400, 2, n < 400) for n in range(800)]


def test_handles_edge_cases(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\r\n"),
        (5, "x"),
        (5, "x"),
        (None, "x"),
    ]
    rows += [
        (6, "X"),
        (7, "x\xa0"),
        (8, long_text),
        (9, long_text.replace(" ", "\n")),
        (10, f"{long_text}!"),
    ]
    docs = table(spark, rows).selectExpr("*", "'clash' AS _metadata")
    deduplicator = deduplicate(docs)
    report = collect_sorted(deduplicator.report().drop("locator"))
    assert [row[1] for row in report] == [5, 1, 1, 3, 3, 5, 5, 6, 7, 8, 8, 10]
    assert report[0] == (None, 5, 3, False, hashlib.sha256(b"x").hexdigest())
    deduplicated_docs = deduplicator.kept_rows()
    assert deduplicated_docs.columns == docs.columns
    assert [row[0] for row in collect_sorted(deduplicated_docs)] == [
        1,
        3,
        5,
        6,
        7,
        8,
        10,
    ]


def test_empty_table(spark):
    assert deduplicate(table(spark, [])).report().isEmpty()
