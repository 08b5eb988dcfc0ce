"""Monte Carlo forecast of the renewal revenue range for the next 12 months."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, trunc

from termbook.functions.money import MONEY_TYPE, total
from termbook.operators.joins import join_group_summary
from termbook.plans.accounts import with_sector, with_unit_and_sector
from termbook.plans.book import live_valued_agreements
from termbook.plans.renewals import ended_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables
from termbook.workspace import materialize, get_shuffle_partitions

_PEER_KEYS = ["subclass", "term_type"]
_GROUP_KEYS = ["bu_name", "due_quarter"]
_QUANTILES = {"p05_usd": 0.05, "p50_usd": 0.5, "p95_usd": 0.95}


def renewal_revenue_range(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    num_trials: int = 20_000,
) -> DataFrame:
    """Forecast expected renewal revenue and its quantiles per business unit and quarter.

    Each live agreement with a positive value that is due in the next 12 months renews independently
    at the historical rate for its sector and term type. This falls back to the overall rate, or to
    0.5 if no agreements have ended. Quantiles are estimated from ``num_trials`` Monte Carlo trials
    and are valid for any group size or distribution. With the default trial count, each quantile's
    probability level has a standard error of at most 0.0036.
    """
    tables = open_tables(spark, source)
    by_peer_group = with_sector(ended_agreements(tables, settings), tables).groupBy(
        *_PEER_KEYS
    )
    peer_counts = materialize(
        by_peer_group.agg(
            expr("count(successor_id) AS renewed"), expr("count(*) AS ended")
        )
    )
    overall_rate = peer_counts.selectExpr(
        "coalesce(sum(renewed) / sum(ended), 0.5)"
    ).scalar()
    due_agreements = live_valued_agreements(tables, settings).where(
        f"annualized_usd > 0 AND end_date < add_months(DATE '{settings.run_date}', 12)"
    )
    probability = coalesce(expr("renewed / ended"), overall_rate).alias("chance")
    due_agreements = join_group_summary(
        with_unit_and_sector(due_agreements, tables), peer_counts, _PEER_KEYS
    ).withColumn("due_quarter", trunc("end_date", "quarter"))
    due_agreements = materialize(
        due_agreements.select(
            *_GROUP_KEYS, "agreement_id", "annualized_usd", probability
        )
    )
    totals = due_agreements.groupBy(*_GROUP_KEYS).agg(
        expr("count(*) AS due_count"),
        total("annualized_usd").alias("due_usd"),
        expr("sum(chance * annualized_usd) AS expected_usd"),
    )
    trial_totals = (
        _simulate_renewals(due_agreements, num_trials)
        .groupBy(*_GROUP_KEYS, "trial")
        .agg(F.sum("cents").alias("cents"))
    )
    sorted_totals = trial_totals.groupBy(*_GROUP_KEYS).agg(
        expr("sort_array(collect_list(cents)) AS cents")
    )
    quantile_exprs = (
        f"CAST(cents[{int(quantile * num_trials)}] * 0.01 AS {MONEY_TYPE}) AS {name}"
        for name, quantile in _QUANTILES.items()
    )
    return join_group_summary(
        totals, sorted_totals.selectExpr(*_GROUP_KEYS, *quantile_exprs), _GROUP_KEYS
    )


def _simulate_renewals(due_agreements: DataFrame, num_trials: int) -> DataFrame:
    """Simulate the ``cents`` renewed in each ``trial``, as partial sums per group and partition.

    Each agreement's random draws are seeded by its ID, so results do not depend on partitioning.
    """
    schema = pa.schema(
        {
            "bu_name": pa.string(),
            "due_quarter": pa.date32(),
            "sums": pa.list_(pa.int64()),
        }
    )

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (business_unit, quarter), agreements in groupby(
            rows, itemgetter(*_GROUP_KEYS)
        ):
            trial_sums = np.zeros(num_trials, np.int64)
            for agreement in agreements:
                draws = np.random.default_rng(agreement["seed"] % 2**64).random(
                    num_trials
                )
                trial_sums += agreement["cents"] * (draws < agreement["chance"])
            yield pa.record_batch([[business_unit], [quarter], [trial_sums]], schema)

    seeded = due_agreements.selectExpr(
        *_GROUP_KEYS,
        "chance",
        "xxhash64(agreement_id) AS seed",
        "bigint(annualized_usd * 100) AS cents",
    )
    repartitioned = seeded.repartitionByRange(
        get_shuffle_partitions(due_agreements), *_GROUP_KEYS, "seed"
    )
    partial_sums = repartitioned.sortWithinPartitions(*_GROUP_KEYS).mapInArrow(
        simulate_partition, "bu_name string, due_quarter date, sums array<long>"
    )
    return partial_sums.selectExpr(*_GROUP_KEYS, "posexplode(sums) AS (trial, cents)")
