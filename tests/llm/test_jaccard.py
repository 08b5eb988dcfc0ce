"""Tests for the pigeonhole similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from termbook.llm.jaccard import (
    _find_candidate_tiles,
    _build_inverted_index,
    jaccard_components,
)
from termbook.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from termbook.llm.segments import SignatureScheme
from termbook.workspace import session_settings
from tests.llm.support import (
    replace_words,
    generate_text,
    collect_sorted,
    query_duckdb,
    table,
)
from tests.llm.test_words import shingle_set


def expected_similar_pairs(
    rows: list[tuple], threshold_pct: int, shingle_size: int
) -> set[tuple]:
    doc_shingles = [
        (doc_id, shingle_set(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return {
        (min(left_id, right_id), max(left_id, right_id))
        for (left_id, left_set), (right_id, right_set) in combinations(doc_shingles, 2)
        if left_set
        and 100 * len(left_set & right_set) >= threshold_pct * len(left_set | right_set)
    }


def brute_force_clusters(
    rows: list[tuple], threshold_pct: int, shingle_size: int
) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for pair in expected_similar_pairs(rows, threshold_pct, shingle_size):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return [
        (doc_id, len(shingle_set(text, shingle_size)), labels[doc_id])
        for doc_id, text in rows
    ]


def borderline_corpus() -> list[tuple]:
    """Generate texts of varying length with similarities below, at and above the threshold."""
    rng, texts = random.Random(0), []
    for size in (1, 4, 5, 9, 12, 20, 36, 37, 44, 68, 84, 132, 300):
        words = generate_text(size, size).split()
        texts += [
            " ".join(words[: size - trim])
            for trim in (0, 1, (size - 4) // 5, size // 5 + 1)
        ]
    for group_id in range(25):
        base = generate_text(1000 + group_id, rng.randint(30, 280))
        texts += [
            replace_words(base, n, 10 * group_id + n)
            for n in (0, len(base.split()) // 44)
        ]
    cluster_base = generate_text(2000, 150)
    boilerplate = generate_text(2001, 80)
    chain_words = generate_text(2002, 400).split()
    texts += [replace_words(cluster_base, seed % 6, 500 + seed) for seed in range(90)]
    texts += [f"{boilerplate} {generate_text(3000 + n, 6 + n)}" for n in range(25)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(5, 12))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("percent", "width", "cell_bytes"), [(80, 5, 6_000), (55, 2, 1_000)]
)
def test_components_match_brute_force_with_edge_cases(
    spark, percent, width, cell_bytes
):
    rows = borderline_corpus()
    long_text = generate_text(9, 40_000)
    rows += [(-1, None), (-2, ""), (-3, " \n"), (None, rows[0][1]), rows[1], rows[1]]
    rows += [
        (-4, long_text),
        (-5, replace_words(long_text, 300, 0)),
        (-6, "É a\tB"),
        (-7, "É A b"),
        (-8, "é a b"),
    ]
    rows += [
        (-9, "one text"),
        (-9, "another text"),
        (-10, "one text"),
        (-11, "another text"),
    ]
    actual = jaccard_components(
        table(spark, rows), percent, width, cell_bytes
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_clusters(rows, percent, width)
    )


def test_candidates_cover_all_similar_pairs_with_few_false_positives(spark):
    rows = [row for row in borderline_corpus() if row[1]]
    members = table(spark, rows).selectExpr(
        "doc_id", "text", "doc_id AS side", "doc_id AS cell"
    )
    tiles = _find_candidate_tiles(members, SignatureScheme()).groupBy("tile")
    candidates = {
        tuple(sorted(row[1])) for row in tiles.agg({"cell": "collect_list"}).collect()
    }
    assert expected_similar_pairs(rows, 80, 5) <= candidates
    assert (
        len(candidates - expected_similar_pairs(rows, 50, 5))
        < 0.01 * len(rows) ** 2 / 2
    )


def test_inverted_index_is_independent_of_bucket_and_batch_size(spark, monkeypatch):
    rows = [row for row in borderline_corpus() if row[1]]
    texts = table(spark, rows).selectExpr("doc_id AS cell", "doc_id AS side", "text")
    expected = collect_sorted(_build_inverted_index(texts, SignatureScheme()))
    monkeypatch.setattr("termbook.llm.jaccard._INDEX_BUCKET_BYTES", 50_000)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            expected
            and collect_sorted(_build_inverted_index(texts, SignatureScheme()))
            == expected
        )


def test_query_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    actual = collect_sorted(near_duplicate_components(spark, str(corpus_dir)))
    assert actual == query_duckdb(NEAR_DUPLICATE_COMPONENTS_SQL, corpus_dir)


def test_empty_table(spark):
    assert jaccard_components(table(spark, [])).isEmpty()
