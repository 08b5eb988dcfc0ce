"""Alerts for active agreements that are cancelled, suspended or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from termbook.operators.joins import join_group_summary
from termbook.operators.ordering import in_blocks, with_previous
from termbook.sinks.store import TableStore
from termbook.sources.schemas import empty_to_null
from termbook.sources.tables import Source, open_tables
from termbook.streaming.feed import append_deduplicated, batch_date_filter
from termbook.streaming.runner import (
    StreamReplay,
    exactly_once_writer,
    empty_like,
    initialize_tables,
)

_EXPOSURE_COLUMNS = ("account_id", "currency", "total_value")
_STATE_COLUMNS = ("agreement_id", "status", *_EXPOSURE_COLUMNS)
_IS_ACTIVE = "status = 'Active' AND change_type IS DISTINCT FROM 'D'"
_PREVIOUS_STATE_SQL = (
    f"struct({_IS_ACTIVE} AS is_active, {', '.join(_EXPOSURE_COLUMNS)})"
)


def raise_alerts(
    changes: DataFrame, agreements: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain the ``alerts`` table in ``folder``, with ``agreements`` as the initial state.

    Whether a change triggers an alert depends on the previous state, and changes can arrive out of
    order. The full state history is therefore stored, sharded by agreement. Alerts are recomputed
    for every agreement in a batch, which may insert, update or retract some.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        append_deduplicated(store, "states", batch, batch_date_filter(batch))
        affected_keys = batch.select("agreement_id").distinct()
        states = join_group_summary(
            store.read_shards("states", affected_keys),
            affected_keys,
            "agreement_id",
            "semi",
        )
        blocks = in_blocks(states, "agreement_id", "changed_at", "change_id")
        transitions = with_previous(
            blocks, "before", _PREVIOUS_STATE_SQL, per=["agreement_id"]
        )
        store.replace("alerts", affected_keys, _detect_alerts(transitions))

    changes = empty_to_null(
        changes.select("change_id", "change_type", "changed_at", *_STATE_COLUMNS)
    )
    empty_df = empty_like(changes)
    initialize_tables(
        changes.sparkSession,
        folder,
        keys={"states": "agreement_id", "alerts": "agreement_id"},
        states=empty_df.unionByName(
            agreements.select(*_STATE_COLUMNS), allowMissingColumns=True
        ),
        alerts=_detect_alerts(
            empty_df.selectExpr("*", f"{_PREVIOUS_STATE_SQL} AS before")
        ),
    )
    return exactly_once_writer(changes, folder, process_batch)


def stream_status_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the feed through :func:`raise_alerts` and return the alerts with their exposure."""
    tables = open_tables(spark, source)
    replay = StreamReplay(spark, tables, output)
    writer = raise_alerts(
        replay.stream("agreement_change"), tables["agreement"], replay.folder
    )
    return replay.run(writer).read("alerts")


def _detect_alerts(transitions: DataFrame) -> DataFrame:
    is_deactivated = "change_type = 'D' OR status IN ('Cancelled', 'Suspended')"
    return transitions.where(f"before.is_active AND ({is_deactivated})").selectExpr(
        "change_id",
        "agreement_id",
        "changed_at",
        "IF(change_type = 'D', 'Deleted', status) AS alert",
        *(f"before.{name}" for name in _EXPOSURE_COLUMNS),
    )
