"""Tests comparing threshold-based top-k search with brute-force scoring."""

from __future__ import annotations

from operator import mul

import numpy as np
import pytest

from termbook.llm.queries import BEST_INNER_PRODUCTS_SQL, best_inner_products
from termbook.llm.top_k import quantize_embeddings, top_k_inner_products
from tests.llm.support import collect_sorted, query_duckdb, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, vector)), n) for n, vector in rows if n != query_id
        )
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def test_query_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.1"
    actual = collect_sorted(best_inner_products(spark, str(folder)))
    assert actual == query_duckdb(BEST_INNER_PRODUCTS_SQL, folder)


@pytest.mark.parametrize(("largest", "slices"), [(1, 3), (1000, 2), (500_000_000, 1)])
def test_many_shards_with_ties_duplicates_and_large_scores(spark, largest, slices):
    vectors = (
        np.random.default_rng(0).integers(-largest, largest + 1, (300, 7)).tolist()
    )
    rows = [
        (n, vectors[0] if n % 3 == 0 else vector) for n, vector in enumerate(vectors)
    ]
    queries = rows[::10]
    result_df = top_k_inner_products(
        table(spark, queries, VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        slices,
        25,
        12,
    )
    assert collect_sorted(result_df) == brute_force_top_k(queries, rows, 5)


def test_edge_case_vectors_and_fewer_than_k_rows(spark):
    rows = [
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, None),
        (None, [1.0]),
    ]
    rows += [
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (8, [1e30]),
        (9, [1e9]),
    ]
    vectors = quantize_embeddings(
        table(spark, rows, "vec_id long, embedding array<float>")
    )
    valid = [(1, [1024, -1]), (2, [512]), (3, [])]
    assert collect_sorted(top_k_inner_products(vectors, vectors)) == brute_force_top_k(
        valid, valid, 10
    )


def test_empty_tables(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    one_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert top_k_inner_products(empty_df, one_row_df).isEmpty()
    assert top_k_inner_products(one_row_df, empty_df).isEmpty()
