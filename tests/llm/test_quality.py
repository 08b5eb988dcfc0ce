"""Tests for the additive quality model."""

from __future__ import annotations

import zlib

import numpy as np

from termbook.llm.quality import fit_boosted_model, fit_quality_model, score_quality
from termbook.llm.queries import quality_scores
from tests.llm.support import generate_text, collect_sorted, query_duckdb, table


def test_held_out_documents_are_classified(spark, data_dir):
    folder = data_dir / "sf0.01"
    scored = {row.doc_id: row for row in quality_scores(spark, str(folder)).collect()}
    assert sorted(zip(scored)) == query_duckdb("SELECT doc_id FROM documents", folder)
    for row in scored.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = query_duckdb("SELECT doc_id, quality FROM labels", folder)
    for quality in (0, 1):
        held_out = [
            scored[n] for n, label in labels if label == quality and scored[n].held_out
        ]
        assert np.mean([row.predicted == quality for row in held_out]) > 0.9


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    baseline, pairwise = (
        fit_boosted_model(features[:3000], labels[:3000], 30, pairs) for pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (baseline, pairwise)
    ]
    assert (1, 3) in pairwise.tables
    assert accuracies[0] < 0.6 and accuracies[1] > 0.93


def test_scores_all_edge_case_rows(spark):
    rows = [(n, generate_text(n, 60) if n % 2 else "BUY!!! " * n) for n in range(1, 61)]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, generate_text(0, 200_000)),
        (None, rows[0][1]),
        rows[0],
    ]
    labels = [
        *((n, n % 2) for n in range(1, 61)),
        (None, 1),
        (100, None),
        (1, 1),
        (999, 0),
    ]
    docs = table(spark, rows + edge_cases)
    model = fit_quality_model(
        docs, table(spark, labels, "doc_id long, quality int"), max_rows=40
    )
    scored = collect_sorted(score_quality(docs, model))
    scores = dict(scored)
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert all((scores[n] > 0.5) == n % 2 for n, _ in rows)
    assert scores[100] == scores[101] and scores[None] == scores[1]


def test_empty_tables(spark):
    empty_df = table(spark, [])
    model = fit_quality_model(empty_df, table(spark, [], "doc_id long, quality int"))
    assert collect_sorted(score_quality(table(spark, [(1, "text")]), model)) == [
        (1, 0.5)
    ]
    assert score_quality(empty_df, model).isEmpty()
