"""Exact top-k inner-product search using Three-Phase Uniform Threshold (TPUT; Cao and Wang, 2004).

A score is the sum of partial scores over a few slices of the dimensions, and each shard of rows
holds one list of partial scores per slice and query.

1. Collect and score the top entries of every list. The k-th best score is a safe cutoff.
2. Send the cutoff to every shard. A row that reaches it must score at least ``cutoff / slices`` in
   some list, so only entries that meet this uniform threshold are collected.
3. Look up the candidates' missing partial scores and rank the rows that reach the cutoff.

A shard holds all slices of its rows, so the lookups need no shuffle, and the final phase emits
little more than k rows per query. Queries and their cutoffs are sent to the shards in blocks of
bounded size, so neither side has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from termbook.llm.arrays import parent_indices, concat_ranges, find_runs

_SCORE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_RANK_SQL = (
    "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
)
_MIN_SCORE = -(2**63)
_SCORES_PER_BATCH = 1 << 21

Selection = Callable[[np.ndarray, np.ndarray], np.ndarray]


def top_k_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    num_slices: int = 2,
    rows_per_shard: int = 16_384,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` rows of ``corpus`` by inner product for each query.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The result
    has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, and is empty if either input is.
    A query never matches its own id and gets all rows if there are fewer than ``k``. Ties go to the
    smaller id. Shorter vectors, including empty ones, are zero-padded.

    A row is dropped if its id, its vector or a component is null, or if its squared norm exceeds
    2**62, since its scores could overflow a long. Duplicate ids keep the smallest vector.
    """
    num_shards = max(math.ceil(corpus.count() / rows_per_shard), 1)
    num_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    queries, corpus = _clean_vectors(queries), _clean_vectors(corpus)

    def search_shards(query_df: DataFrame, selector: Selection) -> DataFrame:
        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search(block, shard, selector, k, num_slices), _SCORE_SCHEMA
            )

        cogrouped = _partition_and_replicate(
            query_df, "block", num_blocks, "shard", num_shards
        ).cogroup(
            _partition_and_replicate(corpus, "shard", num_shards, "block", num_blocks)
        )
        matches = cogrouped.applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        return matches.selectExpr("query_id", _RANK_SQL, "vec_id", "score")

    # The best rows are spread evenly over the shards, so a few entries per list give a good cutoff.
    select_heads = partial(_select_list_heads, depth=math.ceil(2 * k / num_shards))
    candidates = search_shards(
        queries.withColumn("cutoff", lit(_MIN_SCORE)), select_heads
    )
    cutoffs = candidates.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    with_cutoffs = queries.join(cutoffs, "vec_id", "left")
    with_cutoffs = with_cutoffs.withColumn(
        "cutoff", coalesce("cutoff", lit(_MIN_SCORE))
    )
    return search_shards(with_cutoffs, _select_above_threshold).where(col("rank") <= k)


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)``; non-finite ``x`` becomes null."""
    scaled = f"transform(embedding, x -> {scale} * double(x))"
    vector = f"transform({scaled}, x -> IF(abs(x) < 1e18, floor(x), NULL)) AS vector"
    return embeddings.selectExpr("vec_id", vector)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    valid_df = vectors.where(f"vec_id IS NOT NULL AND {squared_norm} <= pow(2, 62)")
    return valid_df.groupBy(expr("bigint(vec_id) AS vec_id")).agg(
        expr("min(vector) AS vector")
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition the vectors and replicate them once per partition of the other side."""
    return vectors.selectExpr(
        *(f"{name} AS {name}" for name in vectors.columns),
        f"int(pmod(xxhash64(vec_id), {num_partitions})) AS {partition_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    ).groupBy("block", "shard")


def _select_list_heads(
    lists: np.ndarray, cutoffs: np.ndarray, depth: int
) -> np.ndarray:
    depth = min(depth, lists.shape[2])
    mask = np.zeros(lists.shape, bool)
    np.put_along_axis(mask, np.argpartition(lists, -depth)[..., -depth:], True, axis=2)
    return mask.any(0)


def _select_above_threshold(lists: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    return (lists >= cutoffs[:, None] // len(lists)).any(0)


def _search(
    block: pa.Table, shard: pa.Table, selector: Selection, k: int, num_slices: int
) -> Iterator[pa.RecordBatch]:
    """Fully score the candidates chosen by ``selector`` and yield the top ``k`` per query."""
    if not (len(block) and len(shard)):
        return
    num_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    query_slices, row_slices = (
        _slice_vectors(table["vector"], num_dims, num_slices)
        for table in (block, shard)
    )
    # Doubles multiply much faster, and are exact as long as every sum stays below 2**53.
    if (
        int(np.abs(query_slices).max()) * int(np.abs(row_slices).max()) * num_dims
        < 2**53
    ):
        query_slices = query_slices.astype(float)
        row_slices = row_slices.astype(float)
    row_ids = shard["vec_id"].to_numpy()
    batch_size = max(_SCORES_PER_BATCH // (num_slices * len(shard)), 1)
    for start in range(0, len(block), batch_size):
        batch = block.slice(start, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        cutoffs = batch["cutoff"].to_numpy()
        partial_scores = (
            query_slices[:, start : start + batch_size] @ row_slices.swapaxes(1, 2)
        ).astype(np.int64)
        query_pos, row_pos = np.nonzero(selector(partial_scores, cutoffs))
        scores = partial_scores[:, query_pos, row_pos].sum(0)
        hits = np.flatnonzero(
            (scores >= cutoffs[query_pos]) & (query_ids[query_pos] != row_ids[row_pos])
        )
        hits = hits[
            np.lexsort((row_ids[row_pos[hits]], -scores[hits], query_pos[hits]))
        ]
        hits = hits[concat_ranges(0, find_runs(query_pos[hits])[1]) < k]
        yield pa.record_batch(
            [query_ids[query_pos[hits]], row_ids[row_pos[hits]], scores[hits]],
            _SCORE_SCHEMA,
        )


def _slice_vectors(
    vectors: pa.ChunkedArray, num_dims: int, num_slices: int
) -> np.ndarray:
    """Return the vectors as a zero-padded array indexed by slice, row and dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), num_slices * max(math.ceil(num_dims / num_slices), 1)), np.int64
    )
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ascontiguousarray(
        matrix.reshape(len(lengths), num_slices, -1).swapaxes(0, 1)
    )
