"""Cross-sell product recommendations for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from termbook.operators.baskets import find_top_missing_products, count_product_pairs
from termbook.operators.links import top_linked_products
from termbook.operators.ordering import in_blocks, with_row_number
from termbook.products.affinity import held_products
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables
from termbook.workspace import materialize, sized_for

# Pseudo-count added to each product's holder count to damp estimates from small samples.
_DAMPING = 10

# Two products are linked if they co-occur at least twice as often as expected by chance.
_MIN_LIFT = 2

# Popularity score of a product held by every customer, on the same scale as ``pull``.
_POPULARITY_WEIGHT = 0.2

# Sum scores as fixed-point integers (units of 1e-9) so the result is independent of row order.
_SCORE_POINTS_SQL = "bigint(round(round({score}, 9) * 1e9))"


def product_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    num_offers: int = 10,
) -> DataFrame:
    """Recommend the top products each customer does not yet hold, based on current holdings.

    A product's score is its weighted popularity plus the ``pull`` from each linked product the
    customer holds. ``pull`` is a random-walk transition probability: pick a holder of the linked
    product, then another of that holder's products. An unlinked product cannot outrank the most
    popular products the customer lacks, so scoring only linked and popular candidates gives the
    same result as ranking the whole catalogue.
    """
    holdings, num_accounts = held_products(open_tables(spark, source), settings)
    num_accounts = max(num_accounts, 1)
    links = count_product_pairs(holdings, min_count=3).selectExpr(
        "product_id",
        "other_product_id",
        f"other_holders / {num_accounts} AS share",
        "both_count / holders / share AS lift",
        f"weight / (holders + {_DAMPING}) AS pull",
    )
    popularity_score = _SCORE_POINTS_SQL.format(score=f"{_POPULARITY_WEIGHT} * share")
    links = links.where(f"lift >= {_MIN_LIFT}").selectExpr(
        "product_id",
        "other_product_id",
        f"{_SCORE_POINTS_SQL.format(score='pull')} AS pull",
        f"{popularity_score} AS head_start",
    )
    linked = top_linked_products(holdings, links, num_offers)

    shares = holdings.groupBy("product_id").agg(
        expr(f"count(*) / {num_accounts} AS share")
    )
    ranking = with_row_number(in_blocks(shares, desc("share"), "product_id"), "place")
    ranking = ranking.selectExpr("product_id", "place", f"{popularity_score} AS points")
    popular = find_top_missing_products(holdings, ranking, num_offers).select(
        linked.columns
    )

    candidates = linked.union(popular).groupBy("account_id", "product_id")
    scored = candidates.agg(expr("max(points) / 1e9 AS score"))
    ranked = scored.selectExpr(
        "account_id",
        "row_number() OVER (PARTITION BY account_id ORDER BY score DESC, product_id) AS offer_rank",
        "product_id",
        "score",
    )
    # Size for two candidate sets per account: linked and popular.
    with sized_for(spark, 2 * num_offers * num_accounts):
        return materialize(ranked.where(f"offer_rank <= {num_offers}"))
