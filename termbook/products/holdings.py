"""Current product holdings and cross-sell opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.functions.money import total
from termbook.operators.baskets import find_top_missing_products
from termbook.operators.joins import join_group_summary
from termbook.plans.accounts import with_sector
from termbook.plans.book import holdings
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables
from termbook.workspace import materialize, get_shuffle_partitions

CATEGORIES = ("product_class", "gtm_type", "item_type", "product_type")


def product_holdings(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Summarize agreements, seats, recurring revenue and next end date per customer and product."""
    return holdings(open_tables(spark, source), settings)


def top_products_by_subclass(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products by recurring revenue in each sector."""
    tables = open_tables(spark, source)
    grouped = with_sector(holdings(tables, settings), tables).groupBy(
        "subclass", "product_id"
    )
    revenue = grouped.agg(
        expr("count(*) AS account_count"),
        total("annualized_usd").alias("annualized_usd"),
    )
    rank_sql = "row_number() OVER (PARTITION BY subclass ORDER BY annualized_usd DESC, product_id)"
    ranked = revenue.withColumn("product_rank", expr(rank_sql)).where(
        f"product_rank <= {top_n}"
    )
    return ranked.join(tables["product"], "product_id").selectExpr(
        "subclass",
        "product_rank",
        "product_id",
        "product_code",
        "product_name",
        "account_count",
        "annualized_usd",
    )


def product_mix_cube(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Build a cube of customer count, product count and live recurring revenue by product category.

    ``rolled_up`` is a bitmask of the categories a row is not grouped by: 8 for class, 4 for
    channel, 2 for item type and 1 for product type. Holdings are pre-aggregated to one row per
    account and one per product in each category combination. These rows are expanded into the 16
    grouping sets only after the shuffle, and both exact distinct counts reduce to plain counts.
    """
    tables = open_tables(spark, source)
    holdings_df = holdings(tables, settings).join(tables["product"], "product_id")
    id_cols = ("account_id", "product_id")
    pre_agg = holdings_df.groupingSets(
        [(*CATEGORIES, id_col) for id_col in id_cols], *CATEGORIES, *id_cols
    )
    pre_agg = pre_agg.agg(expr("sum(annualized_usd) AS usd"))
    exploded = pre_agg.repartition(
        get_shuffle_partitions(pre_agg), *id_cols
    ).selectExpr("*", f"explode(sequence(0, {2 ** len(CATEGORIES) - 1})) AS rolled_up")
    masked = exploded.withColumns(
        {
            category: expr(f"IF(getbit(rolled_up, {bit}) = 0, {category}, NULL)")
            for bit, category in enumerate(reversed(CATEGORIES))
        }
    )
    id_totals = masked.groupBy("rolled_up", *CATEGORIES, *id_cols).agg(
        expr("sum(usd) AS usd")
    )
    return id_totals.groupBy("rolled_up", *CATEGORIES).agg(
        expr("count(account_id) AS account_count"),
        expr("count(product_id) AS product_count"),
        total("IF(product_id IS NULL, NULL, usd)").alias("annualized_usd"),
    )


def cross_sell_gaps(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    top_n: int = 3,
) -> DataFrame:
    """For each customer, return the most popular products in its sector that it does not hold."""
    tables = open_tables(spark, source)
    holdings_df = with_sector(holdings(tables, settings), tables).where(
        "subclass IS NOT NULL"
    )
    holdings_df = materialize(
        holdings_df.select("subclass", "account_id", "product_id")
    )
    peer_counts = holdings_df.groupBy("subclass", "product_id").agg(
        expr("count(*) AS peer_count")
    )
    sector_sizes = holdings_df.groupBy("subclass").agg(
        expr("count(DISTINCT account_id) AS accounts")
    )
    ranking = join_group_summary(peer_counts, sector_sizes, "subclass").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY subclass ORDER BY peer_count DESC, product_id) AS place",
    )
    return find_top_missing_products(
        holdings_df, ranking, top_n, per=["subclass"]
    ).selectExpr(
        "account_id",
        "gap_rank",
        "product_id",
        "peer_count",
        "peer_count / accounts AS peer_share",
    )
