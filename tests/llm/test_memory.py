"""Tests for peak and retained memory usage of Python workers that process text."""

from __future__ import annotations

import platform
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from termbook.llm.jaccard import jaccard_components
from termbook.llm.queries import packing_manifest
from termbook.llm.retrieval import CorpusStatistics, _index_shard
from termbook.llm.tokens import load_encoder
from termbook.llm.words import in_slices
from tests.llm.support import generate_text, tokenizer_file


def resident_bytes() -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


@pytest.mark.parametrize(
    ("operator", "module"),
    [(packing_manifest, "retrieval"), (jaccard_components, "jaccard")],
)
def test_large_partition_is_split_into_small_arrow_batches(
    spark, monkeypatch, operator, module
):
    rows_seen, oversized_batches = (spark.sparkContext.accumulator(0) for _ in range(2))

    def in_slices_spy(batches, *args):
        for batch in batches:
            rows_seen.add(len(batch))
            oversized_batches.add(int(batch.nbytes > 9 << 20))
            yield from in_slices([batch], *args)

    monkeypatch.setattr(f"termbook.llm.{module}.in_slices", in_slices_spy)
    text_expr = "repeat(sha2(string(id), 512) || ' ', 100) AS text"
    docs = spark.range(1_000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    assert operator(docs).select("doc_id").distinct().count() == 1_000
    assert rows_seen.value >= 1_000 and oversized_batches.value == 0


def test_indexing_peak_memory_is_bounded():
    ids = np.arange(4_000)
    texts = pa.array([generate_text(n, 250) for n in range(100)] * 40)
    docs = pa.record_batch({"doc_id": ids, "text": texts, "digest": ids})
    encode = load_encoder(tokenizer_file())
    corpus_stats = CorpusStatistics(np.ones(1), 250)
    tracemalloc.start()
    try:
        _index_shard(docs, encode, corpus_stats)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * texts.nbytes


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)
def test_freed_memory_is_returned_to_os_after_last_slice():
    for _ in in_slices([pa.record_batch({"text": ["some words"]})]):
        arrays = [np.ones(8_000) for _ in range(1_600)]
        # Retain a few arrays to fragment the heap so that it cannot shrink automatically.
        rss_before = resident_bytes()
        arrays = arrays[::-100]
    assert resident_bytes() < rss_before - (80 << 20)
