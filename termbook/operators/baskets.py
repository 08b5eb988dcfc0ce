"""Market basket analysis: product co-occurrence counts, frequent itemsets and missing products.

``holdings`` always has one row per ``account_id`` and ``product_id``. A basket is an array of an
account's products, so its size is bounded by the catalogue regardless of the number of agreements.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, expr

from termbook.operators.joins import join_group_summary
from termbook.workspace import materialize, get_shuffle_partitions

# Pair generation for a large basket is split across tasks in slices of this many leading products.
_SLICE_SIZE = 32


def build_baskets(holdings: DataFrame) -> DataFrame:
    """Collect each account's ``products`` into an array sorted in ascending order."""
    return holdings.groupBy("account_id").agg(
        expr("sort_array(collect_list(product_id)) AS products")
    )


def count_product_pairs(holdings: DataFrame, min_count: int) -> DataFrame:
    """Compute exact counts of the ordered product pairs held by at least ``min_count`` accounts.

    Returns ``product_id``, ``other_product_id``, ``both_count``, ``holders``, ``other_holders``
    and ``weight``. Each basket contributes one unit of weight per product, split across its pairs.

    Every frequent pair must also occur outside the ``min_count - 1`` largest baskets. Those are by
    far the most expensive, so they are never exploded and only add to pairs found elsewhere. In the
    remaining baskets, infrequent products are pruned and identical baskets are grouped. Pairs are
    aggregated map-side, so only per-pair counts are shuffled.
    """
    basket_shares = holdings.groupBy("account_id").agg(
        expr("1 / greatest(count(*) - 1, 1) AS share")
    )
    largest_baskets = basket_shares.orderBy("share", "account_id").limit(min_count - 1)
    largest_baskets = largest_baskets.selectExpr(
        "account_id", "struct(account_id, share) AS wide"
    )
    flagged = join_group_summary(
        join_group_summary(holdings, basket_shares, "account_id"),
        largest_baskets,
        "account_id",
    )
    products = flagged.groupBy("product_id").agg(
        expr("count(*) AS holders"), expr("collect_list(wide) AS wide_holders")
    )
    products = materialize(products.where(f"holders >= {min_count}"))

    slices = (
        flagged.where("wide IS NULL")
        .join(products, "product_id", "semi")
        .groupBy("account_id", "share")
        .agg(expr("sort_array(collect_list(product_id)) AS products"))
        .groupBy("products")
        .agg(expr("count(*) AS accounts"), expr("sum(share) AS weight"))
        .selectExpr(
            "*", f"explode(sequence(1, size(products), {_SLICE_SIZE})) AS offset"
        )
    )
    pairs = (
        slices.repartition(get_shuffle_partitions(holdings), "products", "offset")
        .selectExpr(
            "*", f"posexplode(slice(products, offset, {_SLICE_SIZE})) AS (place, low)"
        )
        .selectExpr(
            "*", "explode(slice(products, offset + place + 1, size(products))) AS high"
        )
        .groupBy("low", "high")
        .agg(expr("sum(accounts) AS accounts"), expr("sum(weight) AS weight"))
    )
    pair_totals = (
        pairs.join(products.toDF("low", "low_holders", "low_wide"), "low")
        .join(products.toDF("high", "high_holders", "high_wide"), "high")
        .withColumn("wide", array_intersect("low_wide", "high_wide"))
        .withColumn("both_count", expr("accounts + size(wide)"))
        .withColumn(
            "weight", expr("aggregate(wide.share, weight, (sum, share) -> sum + share)")
        )
    )
    return pair_totals.where(f"both_count >= {min_count}").selectExpr(
        "both_count",
        "weight",
        """stack(2, low, high, low_holders, high_holders, high, low, high_holders, low_holders)
           AS (product_id, other_product_id, holders, other_holders)""",
    )


def find_frequent_itemsets(
    holdings: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find sets of two to ``max_size`` ``product_ids`` with ``account_count >= min_count``.

    Itemsets grow by one product per iteration. Each basket extends only frequent itemsets, and only
    with frequent extensions of their prefix, so a large basket never enumerates all its subsets.
    MLlib's FP-growth has no itemset size limit and would not finish if a few large baskets overlap.
    """
    frequent_products = (
        holdings.groupBy("product_id").count().where(f"count >= {min_count}")
    )
    basket_counts = _count_distinct_baskets(
        build_baskets(
            join_group_summary(holdings, frequent_products, "product_id", "semi")
        )
    )
    basket_counts = materialize(
        basket_counts.repartition(get_shuffle_partitions(holdings), "products")
    )
    prefixes = _extend_prefixes(
        basket_counts.selectExpr(
            "slice(products, 1, 0) AS prefix", "products", "accounts"
        )
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = prefixes.selectExpr(
            "prefix", "explode(products) AS product", "accounts"
        )
        counts = candidates.groupBy("prefix", "product").agg(
            expr("sum(accounts) AS account_count")
        )
        levels.append(materialize(counts.where(f"account_count >= {min_count}")))
        extensions = (
            levels[-1].groupBy("prefix").agg(expr("collect_list(product) AS frequent"))
        )
        extendable = join_group_summary(
            prefixes, extensions.where("size(frequent) > 1"), "prefix", "inner"
        )
        prefixes = _extend_prefixes(
            extendable.withColumn("products", array_intersect("products", "frequent"))
        )
    return reduce(DataFrame.union, levels).selectExpr(
        "array_append(prefix, product) AS product_ids", "account_count"
    )


def find_top_missing_products(
    holdings: DataFrame, ranking: DataFrame, top_n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``top_n`` ranked products each account does not hold, with a ``gap_rank``.

    ``ranking`` must give every held product a 1-based ``place`` within its ``per`` group. For an
    account with k products, only the first k + ``top_n`` ranks need checking, which avoids a cross
    join with the full ranking.
    """
    ranked_holdings = join_group_summary(
        holdings, ranking.select(*per, "product_id", "place"), [*per, "product_id"]
    )
    held_ranks = ranked_holdings.groupBy("account_id", *per).agg(
        expr("collect_list(place) AS taken")
    )
    gaps_sql = (
        f"slice(array_except(sequence(1, size(taken) + {top_n}), taken), 1, {top_n})"
    )
    missing_ranks = held_ranks.selectExpr(
        "account_id", *per, f"posexplode({gaps_sql}) AS (gap_rank, place)"
    )
    return join_group_summary(
        missing_ranks, ranking, [*per, "place"], "inner"
    ).withColumn("gap_rank", expr("gap_rank + 1"))


def _count_distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Count the ``accounts`` for each distinct basket with more than one product."""
    multi_product_baskets = baskets.where("size(products) > 1")
    return multi_product_baskets.groupBy("products").agg(expr("count(*) AS accounts"))


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix with each remaining product in turn, keeping the products after it."""
    all_but_last_sql = "slice(products, 1, greatest(size(products) - 1, 0))"
    return prefixes.selectExpr(
        "*", f"posexplode({all_but_last_sql}) AS (place, product)"
    ).selectExpr(
        "array_append(prefix, product) AS prefix",
        "slice(products, place + 2, size(products)) AS products",
        "accounts",
    )
