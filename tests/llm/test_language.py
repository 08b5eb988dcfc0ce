"""Tests for language identification with a conditional random field (CRF)."""

from __future__ import annotations

import tracemalloc
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from termbook.llm.language import (
    _predict_batch,
    fit_language_model,
    forward_backward,
    identify_languages,
    filter_by_language,
)
from termbook.llm.queries import document_languages
from tests.llm.support import generate_text, collect_sorted, query_duckdb, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 20
    rows = [
        (n, generate_text(n, 50, language), language)
        for n, language in enumerate(languages)
    ]
    edge_cases = [
        (900, None, "aa"),
        (901, "12 !", "zz"),
        (902, "kalo", None),
        (None, "x", "yy"),
        rows[0],
    ]
    return fit_language_model(
        table(spark, rows + edge_cases, LABELLED_SCHEMA), max_documents=50
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 3])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    expected = []
    for chain in np.split(potentials, np.cumsum(lengths)[:-1]):
        totals = np.zeros_like(chain)
        positions = np.arange(len(chain))
        for path in map(list, product(range(3), repeat=len(chain))):
            path_transitions = transitions[path[:-1], path[1:]]
            totals[positions, path] += (
                chain[positions, path].prod() * path_transitions.prod()
            )
        expected.extend(totals / totals.sum(1, keepdims=True))
    joint = np.multiply(*forward_backward(potentials, lengths, transitions))
    assert np.allclose(joint / joint.sum(1, keepdims=True), expected)


def test_accuracy_on_held_out_documents(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    true_labels = dict(query_duckdb("SELECT doc_id, lang FROM documents", corpus_dir))
    rows = document_languages(spark, str(corpus_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_code_switched_text_is_labelled_by_span(spark, model):
    text = " ".join(
        [
            generate_text(1000, 12, "bb"),
            generate_text(1001, 30, "aa"),
            "42",
            generate_text(1002, 8, "cc"),
        ]
    )
    (row,) = identify_languages(table(spark, [(1, text)]), model).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(1) == [0, 1, 2]).all()
    assert list(map(tuple, row.stretches)) == [
        ("bb", 0, 12),
        ("aa", 12, 30),
        ("cc", 42, 8),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.6, abs=0.02))


def test_edge_cases_are_labelled_and_filtered(spark, model):
    mixed_text = " ".join(
        generate_text(5, 10, language) for language in model.languages
    )
    uppercase_text = generate_text(2, 9, "cc").upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "1 + 2 …"),
        (4, generate_text(1, 50_000, "bb")),
        (5, mixed_text),
    ]
    docs = table(
        spark, [*rows, (None, uppercase_text), (6, uppercase_text), (6, uppercase_text)]
    )
    predictions = collect_sorted(identify_languages(docs, model).drop("stretches"))
    assert predictions[1:4] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert [predictions[n][1] for n in (0, 4, 6, 7)] == ["cc", "bb", "cc", "cc"]
    filtered_docs = filter_by_language(docs, model)
    assert filtered_docs.columns == docs.columns
    assert [row[0] for row in collect_sorted(filtered_docs)] == [None, 4, 6, 6]


def test_prediction_peak_memory_is_bounded_for_large_vocabulary(model):
    words = ["".join(letters) for letters in product("aeklos", repeat=7)]
    texts = pa.array([" ".join(words[start::2000]) for start in range(2000)])
    tracemalloc.start()
    try:
        predictions = _predict_batch(texts, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(
        predictions.field("stretches").flatten().field("words").to_pylist()
    ) == len(words)
    assert peak_bytes < 25 * texts.nbytes


def test_empty_tables(spark):
    empty_docs = table(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_docs)
    predictions = identify_languages(table(spark, [(1, "text")]), model)
    assert collect_sorted(predictions) == [(1, "und", 0, [])]
    assert identify_languages(empty_docs, model).isEmpty()
