"""Approximate nearest-neighbour search over baskets, in time linear in the number of baskets.

As in MinHash, each basket is bucketed by the hashes of its first few products under many shared
random permutations, so similar baskets share a bucket with high probability. The smallest basket in
a bucket is likely to be the most similar to the others. Each basket is therefore compared with the
smallest basket in every size band that could contain a peer, so small baskets cannot displace large
ones as candidates. This takes an aggregation instead of a self-join within each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termbook.operators.joins import join_group_summary
from termbook.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    sized_for,
)

MIN_SIMILARITY = 0.5

# Baskets with a similarity of 0.5 share their first three products in at least one permutation with
# a probability of 99% or more. Longer subsets stay selective when triples are common.
_NUM_PERMUTATIONS = 96
_SUBSET_GROWTH = 1.4

# Scoring a pair joins in both baskets and emits one row for each.
_ROWS_PER_PAIR = 2

_SIZE_BAND_SQL = "int(log(1.5, {size}))"


def find_nearest_baskets(baskets: DataFrame) -> DataFrame:
    """Return the best ``peer_account_id`` found for each ``(account_id, products)`` row.

    ``similarity`` is the exact Jaccard index of the pair, and at least :data:`MIN_SIMILARITY`.
    Accounts with identical baskets are matched to each other and deduplicated before the search.
    """
    spark = baskets.sparkSession
    baskets = materialize(baskets)
    distinct_baskets = baskets.groupBy("products").agg(
        expr("min(account_id) AS lowest"), expr("max(account_id) AS highest")
    )
    exact_matches = join_group_summary(
        baskets, distinct_baskets.where("lowest < highest"), "products", "inner"
    ).selectExpr(
        "account_id",
        "IF(account_id = lowest, highest, lowest) AS peer",
        "1D AS similarity",
    )

    sampling_plan, counts = materialize_with_metrics(
        _with_sampling_plan(distinct_baskets.selectExpr("lowest AS one", "products")),
        draws="coalesce(sum(orders * size(lengths)), 0)",
    )
    with sized_for(spark, counts["draws"]):
        subset_hashes, counts = materialize_with_metrics(
            _generate_subset_hashes(sampling_plan), subsets="count(*)"
        )
    with sized_for(spark, counts["subsets"]):
        candidates, counts = materialize_with_metrics(
            _generate_candidate_pairs(subset_hashes), pairs="count(*)"
        )
    with sized_for(spark, _ROWS_PER_PAIR * counts["pairs"]):
        return materialize(
            _select_best_peers(exact_matches.union(_score_pairs(candidates, baskets)))
        )


def _generate_candidate_pairs(subset_hashes: DataFrame) -> DataFrame:
    """Return distinct ``(one, other)`` pairs of baskets that share a subset hash.

    ``other`` is the smallest basket with that hash in its size band.
    """
    smallest_per_band = subset_hashes.groupBy(
        "subset", expr(f"{_SIZE_BAND_SQL.format(size='size')} AS band")
    ).agg(
        expr("min(struct(size, xxhash64(subset, one), one)) AS leader"),
        expr("count(*) AS n"),
    )
    representatives = smallest_per_band.groupBy("subset").agg(
        expr("collect_list(leader) AS leaders"), expr("sum(n) > 1 AS is_shared")
    )
    min_band_sql = _SIZE_BAND_SQL.format(size=f"size * {MIN_SIMILARITY}D")
    candidates = (
        join_group_summary(
            subset_hashes, representatives.where("is_shared"), "subset", "inner"
        )
        .selectExpr("one", "size", "explode(leaders) AS leader")
        .where(f"{_SIZE_BAND_SQL.format(size='leader.size')} >= {min_band_sql}")
        .where(f"leader.size * {MIN_SIMILARITY}D <= size AND one != leader.one")
        .withColumn("other", col("leader.one"))
    )
    return candidates.select("one", "other").distinct()


def _score_pairs(candidates: DataFrame, baskets: DataFrame) -> DataFrame:
    return (
        candidates.join(baskets.toDF("one", "ours"), "one")
        .join(baskets.toDF("other", "theirs"), "other")
        .selectExpr(
            "stack(2, one, other, other, one) AS (account_id, peer)",
            "size(array_intersect(ours, theirs)) / size(array_union(ours, theirs)) AS similarity",
        )
    )


def _select_best_peers(scored_pairs: DataFrame) -> DataFrame:
    best_peers = scored_pairs.groupBy("account_id").agg(
        expr("max(struct(similarity, peer)) AS best")
    )
    return best_peers.where(f"best.similarity >= {MIN_SIMILARITY}").selectExpr(
        "account_id", "best.peer AS peer_account_id", "best.similarity"
    )


def _with_sampling_plan(distinct_baskets: DataFrame) -> DataFrame:
    """Add each basket's ``size``, permutation count (``orders``) and subset ``lengths``."""
    # Small baskets have so few subsets that more permutations would only produce duplicates.
    num_permutations_sql = f"least({_NUM_PERMUTATIONS}, 3L * size * size)"
    min_length_sql = f"least(ceil(size * {MIN_SIMILARITY}D), 3)"
    exponents_sql = f"sequence(0, ceil(log({_SUBSET_GROWTH}, size / {min_length_sql})))"
    scaled_length_sql = f"round({min_length_sql} * pow({_SUBSET_GROWTH}, n))"
    lengths_sql = (
        f"transform({exponents_sql}, n -> int(least({scaled_length_sql}, size)))"
    )
    with_size = distinct_baskets.selectExpr("*", "size(products) AS size")
    return with_size.selectExpr(
        "*", f"{num_permutations_sql} AS orders", f"{lengths_sql} AS lengths"
    )


def _generate_subset_hashes(sampling_plan: DataFrame) -> DataFrame:
    """Return one row of basket id, basket size and subset hash for each sampled subset.

    Hashes are deduplicated within each row, so a task holds one basket's subsets at a time.
    """
    permuted_products_sql = "sort_array(transform(products, p -> struct(xxhash64(seed, p) AS draw, p AS p))).p"
    permutations_sql = (
        f"transform(sequence(1, orders), seed -> {permuted_products_sql})"
    )
    hashes_sql = (
        "transform(lengths, taken -> xxhash64(sort_array(slice(shuffled, 1, taken))))"
    )
    distinct_hashes_sql = f"array_distinct(flatten(transform({permutations_sql}, shuffled -> {hashes_sql})))"
    repartitioned = sampling_plan.repartition(
        get_shuffle_partitions(sampling_plan), "one"
    )
    return repartitioned.selectExpr(
        "one", "size", f"explode({distinct_hashes_sql}) AS subset"
    )
