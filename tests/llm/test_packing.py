"""Tests for retrieval-based packing: token coverage, full sequences and grouping by similarity."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termbook.llm.corpus import select_texts
from termbook.llm.packing import iter_packing_order, pack_by_retrieval
from termbook.llm.queries import packed_sequences
from termbook.llm.retrieval import CorpusIndex, stored_rows
from termbook.llm.tokens import load_encoder
from termbook.llm.words import hash_words
from tests.llm.support import (
    generate_text,
    collect_sorted,
    query_duckdb,
    table,
    tokenizer_file,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(chunks) -> list[int]:
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def build_corpus_index(spark, texts: list[str]) -> CorpusIndex:
    docs = select_texts(table(spark, enumerate(texts)))
    return CorpusIndex(docs, load_encoder(tokenizer_file()), shard_bytes=5_000)


def neighbours_of_first(index: CorpusIndex, unused: np.ndarray) -> list[int]:
    return index.neighbours(np.array([0]), unused, len(unused))[0].tolist()


def test_query_packs_every_document_into_full_sequences(spark, data_dir, ids_of):
    folder = data_dir / "sf0.001"
    ids = {
        n: ids_of(text)
        for n, text in query_duckdb("SELECT doc_id, text FROM documents", folder)
    }
    chunks = packed_sequences(spark, str(folder)).collect()
    covered = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(ids[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            covered[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start :][: chunk.length].tobytes()
        )
        covered[chunk.doc_id] += chunk.length
    assert covered == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert set(sorted(sequence_lengths(chunks))[1:]) == {2048}


def test_sharded_packing_preserves_edge_case_rows_regardless_of_partitioning(
    spark, ids_of
):
    rows = [(n, generate_text(n, 20)) for n in range(60)] + [
        (n, "same text") for n in range(60, 200)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_text(0, 20_000)),
        (None, "no id"),
        rows[0],
    ]
    docs = table(spark, rows)
    packed, repacked = (
        pack_by_retrieval(input_df, tokenizer_file(), 1, window=64, shard_bytes=20_000)
        for input_df in (docs, docs.repartition(5))
    )
    chunks, tokens = packed.collect(), Counter()
    for chunk in chunks:
        indexed_tokens = enumerate(np.frombuffer(chunk.token_ids, "<u4"), chunk.start)
        tokens.update((chunk.doc_id, *token) for token in indexed_tokens)
    assert tokens == Counter(
        (n, *token) for n, text in rows for token in enumerate(ids_of(text))
    )
    lengths = sequence_lengths(chunks)
    shards = {chunk.sequence_id >> 32 for chunk in chunks}
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= len(shards)
    assert (
        len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_tokens == 3}) > 1
    )
    assert collect_sorted(packed) == collect_sorted(repacked)


def test_documents_on_same_topic_share_windows(spark, ids_of):
    topics = ("cat dog pet", "sun moon star", "red blue green", "one two three")
    rows = [(n, f"the {topics[n % 4]}") for n in range(16)]
    chunks = pack_by_retrieval(
        table(spark, rows), tokenizer_file(), 1, 4 * len(ids_of(rows[0][1]))
    )
    topics_by_sequence = defaultdict(set)
    for chunk in chunks.collect():
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 4)
    assert sorted(map(sorted, topics_by_sequence.values())) == [[0], [1], [2], [3]]


def test_neighbours_are_ranked_by_bm25(spark):
    rng = np.random.default_rng(0)
    docs = [
        [f"w{n}" for n in rng.zipf(1.5, rng.integers(3, 30)) % 40] for _ in range(30)
    ]
    texts = [" ".join(words) for words in docs]
    index = build_corpus_index(spark, texts)

    def bm25_weight(word: str, words: list[str]) -> float:
        doc_freq = sum(word in doc for doc in docs)
        tf = words.count(word)
        length_norm = 1.2 * (0.25 + 0.75 * len(words) / np.mean(list(map(len, docs))))
        return (
            math.log1p((30 - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
        )

    scores = np.array(
        [sum(bm25_weight(word, words) for word in set(docs[0])) for words in docs]
    )
    unused = np.arange(30) % 3 > 0
    expected_scores = -np.sort(-scores[unused & (scores > 0)])
    assert np.allclose(scores[neighbours_of_first(index, unused)], expected_scores)


def test_search_uses_every_term_of_long_seed_document(spark):
    rare_terms = [f"w{n}" for n in range(200)]
    texts = [" ".join([*rare_terms, "the"]), *rare_terms, *["the"] * 50, "unrelated"]
    index = build_corpus_index(spark, texts)
    neighbours = neighbours_of_first(index, np.arange(len(texts)) > 0)
    assert sorted(neighbours[:200]) + neighbours[200:] == list(range(1, 251))


def test_duplicates_share_a_window_across_shards(spark, ids_of):
    animals = "cat dog bird fish horse cow sheep goat".split()
    texts = [
        f"the {first} {second}"
        for first in animals
        for second in animals
        if first < second
    ]
    length, _ = Counter(len(ids_of(text)) for text in texts).most_common(1)[0]
    texts = 2 * [text for text in texts if len(ids_of(text)) == length]
    docs = table(spark, enumerate(texts))
    texts_by_sequence = defaultdict(list)
    for chunk in pack_by_retrieval(
        docs, tokenizer_file(), 1, 2 * length, 1_000
    ).collect():
        texts_by_sequence[chunk.sequence_id].append(texts[chunk.doc_id])
    assert sorted(texts_by_sequence.values()) == [
        [text, text] for text in sorted(set(texts))
    ]


def test_competing_seeds_each_get_top_ranked_unused_document(spark, monkeypatch):
    # A small page size forces seeds to fetch additional pages of neighbours.
    monkeypatch.setattr("termbook.llm.packing._PAGE", 3)
    monkeypatch.setattr("termbook.llm.retrieval._COLLECTED_BYTES", 0)
    texts = [generate_text(n % 30, 25) for n in range(40)] + ["", "alone"]
    index = build_corpus_index(spark, texts)
    doc_ids = np.arange(len(texts))
    ranked = index.neighbours(doc_ids, doc_ids >= 0, len(texts))
    unused = set(range(len(texts)))
    seeds = {}
    offsets = Counter()
    for chain, doc in iter_packing_order(index, 6, 400):
        candidates = (
            [n for n in ranked[seeds[chain]] if n in unused] if chain in seeds else []
        )
        assert doc == (candidates[0] if candidates else min(unused))
        if (
            not candidates
            or not offsets[chain]
            or offsets[chain] + index.doc_tokens[doc] > 400
        ):
            seeds[chain] = doc
        offsets[chain] = (offsets[chain] + index.doc_tokens[doc]) % 400
        unused.remove(doc)
    assert not unused


def test_search_prunes_postings_of_used_documents(spark, monkeypatch):
    texts = [generate_text(n, 40) for n in range(200)]
    index = build_corpus_index(spark, texts)
    doc_ids = np.arange(len(texts))
    postings_read = spark.sparkContext.accumulator(0)

    def spy_stored_rows(batches):
        for row in stored_rows(batches):
            postings_read.add(len(row.get("posted", ())))
            yield row

    def search(unused: np.ndarray) -> tuple[list[int], int]:
        before = postings_read.value
        return neighbours_of_first(index, unused), postings_read.value - before

    monkeypatch.setattr("termbook.llm.retrieval.stored_rows", spy_stored_rows)
    ranked, full_reads = search(doc_ids >= 0)
    assert search(doc_ids % 10 == 1)[0] == [n for n in ranked if n % 10 == 1]
    neighbours, pruned_reads = search(doc_ids % 20 == 1)
    assert (
        neighbours == [n for n in ranked if n % 20 == 1]
        and 0 < pruned_reads < full_reads / 5
    )
    assert search(doc_ids >= 0)[0] == ranked


@pytest.mark.parametrize("count", [1, 7, 300])
def test_top_k_neighbours_in_large_partition_match_brute_force(spark, count):
    # Each text has five distinct words, so a word's weight is its IDF, and there are many ties.
    rng = np.random.default_rng(0)
    zipf_weights = 1 / np.arange(1, 201)
    word_ids = np.argsort(rng.exponential(size=(20_000, 200)) / zipf_weights)[:, :5]
    doc_terms = np.zeros((len(word_ids), 200))
    np.put_along_axis(doc_terms, word_ids, 1, axis=1)
    buckets = hash_words(pa.array([f"w{n}" for n in range(200)])).hashes % 2**18
    doc_freq = (buckets[:, None] == buckets) @ doc_terms.sum(axis=0)
    idf = np.log1p((len(word_ids) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = doc_terms * np.ceil(idf * 2**24).astype(np.float32)

    texts = [" ".join(f"w{n}" for n in words) for words in word_ids]
    docs = select_texts(table(spark, enumerate(texts))).coalesce(1)
    index = CorpusIndex(docs, load_encoder(tokenizer_file()), shard_bytes=1 << 20)
    seeds = np.arange(0, len(texts), 100)
    unused = np.arange(len(texts)) % 10 > 0
    actual = index.neighbours(seeds, unused, count)
    for scores, neighbours in zip(
        doc_terms[seeds] @ weights.T * unused, actual, strict=True
    ):
        top_k = np.argsort(-scores, kind="stable")[:count]
        assert neighbours.tolist() == top_k[scores[top_k] > 0].tolist()


def test_empty_documents_are_ordered_by_id(spark):
    chunks = pack_by_retrieval(
        table(spark, [(2, ""), (None, ""), (1, None)]), tokenizer_file(), 1
    )
    assert collect_sorted(chunks.select("offset", "doc_id")) == [
        (0, 1),
        (1, 2),
        (2, None),
    ]


def test_empty_table(spark):
    assert pack_by_retrieval(table(spark, []), tokenizer_file(), 1).isEmpty()
