"""Market basket analysis: product co-occurrence and account similarity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from termbook.operators.baskets import (
    build_baskets,
    find_frequent_itemsets,
    count_product_pairs,
)
from termbook.operators.similarity import find_nearest_baskets
from termbook.plans.book import holdings
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import materialize


def held_products(tables: Tables, settings: Settings) -> tuple[DataFrame, int]:
    """Return account-product pairs, materialized for reuse, and the distinct account count."""
    account_products = materialize(
        holdings(tables, settings).select("account_id", "product_id")
    )
    return account_products, account_products.select("account_id").distinct().count()


def product_pairs(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    min_accounts: int = 3,
) -> DataFrame:
    """Compute co-occurrence metrics for product pairs, in both directions.

    ``attach_rate`` is the share of a product's customers who also hold the other product. ``lift``
    divides that by the share of all customers who hold the other product.
    """
    account_products, account_count = held_products(
        open_tables(spark, source), settings
    )
    return count_product_pairs(account_products, min_accounts).selectExpr(
        "product_id",
        "other_product_id",
        "both_count",
        "both_count / holders AS attach_rate",
        f"both_count / holders / (other_holders / {max(account_count, 1)}) AS lift",
    )


def product_bundles(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    min_accounts: int = 3,
    min_support: Fraction = Fraction("0.002"),
    max_size: int = 5,
) -> DataFrame:
    """Find frequent itemsets in customer holdings as candidates for product bundles."""
    account_products, account_count = held_products(
        open_tables(spark, source), settings
    )
    min_support_count = max(min_accounts, math.ceil(min_support * account_count))
    return find_frequent_itemsets(
        account_products, min_support_count, max_size
    ).selectExpr(
        "product_ids",
        "size(product_ids) AS bundle_size",
        "account_count",
        f"account_count / {max(account_count, 1)} AS support",
    )


def similar_accounts(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    min_products: int = 3,
) -> DataFrame:
    """Find each account's nearest neighbor by products held, with Jaccard similarity at least 0.5.

    The reported similarity is exact, but the search is approximate for large baskets and may
    occasionally miss the best match.
    """
    holdings_df = holdings(open_tables(spark, source), settings)
    peers = find_nearest_baskets(
        build_baskets(holdings_df).where(f"size(products) >= {min_products}")
    )
    return peers.selectExpr(
        "account_id", "peer_account_id", "round(similarity, 9) AS similarity"
    )
