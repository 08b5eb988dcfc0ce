"""Sampling of agreements for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termbook.functions.money import MONEY_TYPE
from termbook.operators.ordering import in_blocks, with_running_sum
from termbook.plans.book import live_valued_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables


def audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    points: int = 200,
) -> DataFrame:
    """Return a deterministic monetary-unit sample of live agreements, weighted by value.

    The cumulative value, ordered by agreement id, is split into ``points`` equal sampling
    intervals. The midpoint of each interval selects one agreement, so any agreement worth at least
    one interval is always included.
    """
    population = live_valued_agreements(open_tables(spark, source), settings).where(
        "value_usd > 0"
    )
    blocks = in_blocks(population.select("agreement_id", "value_usd"), "agreement_id")

    def point_count_sql(amount: str) -> str:
        return f"(({amount}) * {2 * points} + whole) DIV (2 * whole)"

    hits_sql = f"int({point_count_sql('so_far')} - {point_count_sql('so_far - value_usd')}) AS hits"
    return (
        with_running_sum(blocks, "so_far", "value_usd", total="whole")
        .selectExpr(
            "agreement_id",
            "value_usd",
            f"CAST(so_far AS {MONEY_TYPE}) AS cumulative_usd",
            hits_sql,
        )
        .where("hits > 0")
    )
