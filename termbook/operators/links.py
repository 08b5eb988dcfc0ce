"""Top-scoring linked products for each basket, without materializing every candidate.

Scoring multiplies a basket-by-product matrix by a product-by-product matrix. Both are partitioned
into blocks of bounded size, and every pair of blocks is cogrouped. Each task emits only the top few
products per basket, so shuffle size does not grow with the number of links per basket.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termbook.operators.baskets import build_baskets
from termbook.workspace import materialize_with_metrics

# Approximate number of holdings and links processed by one task.
HOLDINGS_PER_BLOCK = 250_000
LINKS_PER_BLOCK = 1_000_000

# Number of link weights and scores processed per batch, which bounds working memory.
_MAX_BLOCK_CELLS = 1 << 17


def top_linked_products(holdings: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """Return ``(account_id, product_id, points)`` rows that include each account's top products.

    ``links`` are edges from ``product_id`` to ``other_product_id``, with a weight (``pull``) and
    the target's base score (``head_start``), both non-negative integers. A product's ``points`` are
    its base score plus the link weights from all of the account's products. Each block of links
    yields the top ``count`` linked products the account does not hold, breaking ties by lowest id.
    """
    links, metrics = materialize_with_metrics(links, links="count(*)")
    num_link_blocks = max(math.ceil(metrics["links"] / LINKS_PER_BLOCK), 1)
    num_basket_blocks = max(math.ceil(holdings.count() / HOLDINGS_PER_BLOCK), 1)

    def partition_by_block(df: DataFrame, row_sql: str, column_sql: str) -> DataFrame:
        indexed = df.selectExpr(
            "*", f"{row_sql} AS block_row", f"{column_sql} AS block_column"
        )
        block_sql = f"int(block_row * {num_link_blocks} + block_column) AS block"
        return indexed.selectExpr(*df.columns, block_sql).repartitionById(
            num_basket_blocks * num_link_blocks, "block"
        )

    adjacency_lists = (
        links.groupBy(
            "product_id",
            expr(f"pmod(hash(other_product_id), {num_link_blocks}) AS part"),
        )
        .agg(expr("collect_list(struct(other_product_id, pull, head_start)) AS links"))
        .select(
            "product_id",
            "part",
            "links.other_product_id",
            "links.pull",
            "links.head_start",
        )
    )
    basket_blocks = partition_by_block(
        build_baskets(holdings),
        f"pmod(xxhash64(account_id), {num_basket_blocks})",
        f"explode(sequence(0, {num_link_blocks - 1}))",
    )
    link_blocks = partition_by_block(
        adjacency_lists, f"explode(sequence(0, {num_basket_blocks - 1}))", "part"
    )
    schema = holdings.selectExpr(
        "account_id", "product_id", "bigint(NULL) AS points"
    ).schema
    cogrouped = basket_blocks.groupBy("block").cogroup(link_blocks.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda left, right: _top_products_for_block(left, right, count), schema
    )


def _top_products_for_block(baskets: pa.Table, links: pa.Table, count: int) -> pa.Table:
    target_ids = pc.list_flatten(links["other_product_id"])
    products = pc.unique(target_ids).sort()
    target_indices = _lookup_indices(target_ids, products)
    num_columns = len(products) + 1
    weights = pc.list_flatten(links["pull"]).to_numpy().astype(np.float64)
    base_scores = np.zeros(num_columns)
    base_scores[target_indices] = pc.list_flatten(links["head_start"]).to_numpy()
    degrees = np.append(pc.list_value_length(links["pull"]).to_numpy(), 0)
    link_offsets = np.cumsum(degrees) - degrees

    holdings = pc.list_flatten(baskets["products"])
    source_indices = _lookup_indices(holdings, links["product_id"].combine_chunks())
    held_indices = _lookup_indices(holdings, products)
    basket_indices = pc.list_parent_indices(
        baskets["products"].combine_chunks()
    ).to_numpy()
    cumulative_cells = np.cumsum(
        np.bincount(basket_indices, degrees[source_indices], len(baskets)) + num_columns
    )
    batch_starts = np.flatnonzero(
        np.diff(cumulative_cells // _MAX_BLOCK_CELLS, prepend=-1)
    )

    results = [np.zeros((3, 0), np.int64)]
    for start, end in pairwise([*batch_starts, len(baskets)]):
        batch = slice(*np.searchsorted(basket_indices, [start, end]))
        row_offsets = (basket_indices[batch] - start) * num_columns
        link_counts = degrees[source_indices[batch]]
        link_indices = np.repeat(
            link_offsets[source_indices[batch]] - np.cumsum(link_counts) + link_counts,
            link_counts,
        )
        link_indices += np.arange(len(link_indices))
        cell_indices = (
            np.repeat(row_offsets, link_counts) + target_indices[link_indices]
        )
        is_candidate = np.zeros((end - start) * num_columns, bool)
        is_candidate[cell_indices] = True
        is_candidate[row_offsets + held_indices[batch]] = False
        weight_sums = np.bincount(
            cell_indices, weights[link_indices], len(is_candidate)
        ).reshape(-1, num_columns)
        scores = np.where(
            is_candidate.reshape(-1, num_columns), weight_sums + base_scores, -1
        )
        row_indices = np.arange(len(scores))
        for _ in range(min(count, num_columns)):
            top_indices = scores.argmax(1)
            top_entries = np.stack(
                [
                    start + row_indices,
                    top_indices,
                    scores[row_indices, top_indices].astype(np.int64),
                ]
            )
            results.append(top_entries[:, top_entries[2] >= 0])
            scores[row_indices, top_indices] = -1
    account_indices, product_indices, scores = np.hstack(results)
    return pa.table(
        {
            "account_id": baskets["account_id"].take(account_indices),
            "product_id": products.take(product_indices),
            "points": scores,
        }
    )


def _lookup_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is missing."""
    return pc.index_in(values, value_set).fill_null(len(value_set)).to_numpy()
