"""Incrementally maintain each customer's live commitment from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from termbook.changes.upsert import (
    STATE_TABLE,
    apply_changes,
    get_effective_changes,
    drop_deleted,
    build_initial_state,
)
from termbook.functions.dates import term_months
from termbook.functions.money import monthly_commitment, total_or_zero
from termbook.functions.scope import is_live
from termbook.operators.joins import join_group_summary
from termbook.settings import APRIL_2025, Settings
from termbook.sinks.store import TableStore
from termbook.sources.schemas import empty_to_null
from termbook.sources.tables import Source, open_tables
from termbook.streaming.runner import (
    StreamReplay,
    exactly_once_writer,
    initialize_tables,
)
from termbook.workspace import materialize, run_concurrently

_GROUP_KEYS = ["account_id", "currency"]


def track_commitment(
    changes: DataFrame, agreements: DataFrame, folder: str, settings: Settings
) -> DataStreamWriter:
    """Maintain the ``totals`` table in ``folder``, with ``agreements`` as the initial state.

    For each changed agreement, the old contribution is retracted and the new one added. A batch
    therefore rewrites only the affected totals and never re-aggregates a customer's other
    agreements.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        new_state = get_effective_changes(store, empty_to_null(batch))
        old_state = store.read_shards(STATE_TABLE, new_state).join(
            new_state, "agreement_id", "semi"
        )
        retractions = _signed_contributions(drop_deleted(old_state), settings, sign=-1)
        deltas = materialize(
            _signed_contributions(drop_deleted(new_state), settings).union(retractions)
        )
        affected_keys = deltas.select(*_GROUP_KEYS).distinct()
        old_totals = join_group_summary(
            store.read_shards("totals", deltas), affected_keys, _GROUP_KEYS, "semi"
        )
        new_totals = _aggregate_totals(old_totals.union(deltas))
        run_concurrently(
            store.spark,
            lambda: store.replace("totals", affected_keys, new_totals),
            lambda: apply_changes(store, new_state),
        )

    initial_tables = {
        STATE_TABLE: build_initial_state(agreements),
        "totals": _aggregate_totals(_signed_contributions(agreements, settings)),
    }
    shard_keys = {STATE_TABLE: "agreement_id", "totals": "account_id"}
    initialize_tables(changes.sparkSession, folder, shard_keys, **initial_tables)
    return exactly_once_writer(changes, folder, process_batch)


def stream_live_commitment(
    spark: SparkSession,
    source: Source,
    settings: Settings = APRIL_2025,
    output: str | None = None,
) -> DataFrame:
    """Replay the feed through :func:`track_commitment`; return totals per customer and currency."""
    tables = open_tables(spark, source)
    replay = StreamReplay(spark, tables, output)
    changes = replay.stream("agreement_change")
    writer = track_commitment(changes, tables["agreement"], replay.folder, settings)
    return replay.run(writer).read("totals")


def _signed_contributions(
    agreements: DataFrame, settings: Settings, sign: int = 1
) -> DataFrame:
    live_df = agreements.where(is_live(settings)).withColumn(
        "months", term_months("sub_start", "sub_end")
    )
    live_df = live_df.withColumn(
        "monthly", monthly_commitment("total_value", "months", settings.strict)
    )
    return live_df.selectExpr(
        *_GROUP_KEYS,
        f"{sign} AS agreement_count",
        f"{sign} * total_value AS total_value",
        f"{sign} * monthly AS monthly_commitment",
    )


def _aggregate_totals(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy(*_GROUP_KEYS).agg(
        expr("sum(agreement_count) AS agreement_count"),
        expr("CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,4)) AS total_value"),
        total_or_zero("monthly_commitment").alias("monthly_commitment"),
    )
    return totals.where("agreement_count > 0")
