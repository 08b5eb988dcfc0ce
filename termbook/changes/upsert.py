"""Upserts into the stored agreement table from a change feed with late and duplicate events.

For each agreement, the latest change by ``changed_at``, then ``change_id``, is applied. Each stored
row records the change that produced it, and deleted agreements are kept as tombstones. An older
change that arrives late therefore cannot overwrite a newer one or restore a deleted agreement.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.sinks.store import TableStore, hash_shard_expr
from termbook.sources.schemas import SCHEMAS
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import materialize, scratch_folder, scratch_scope

STATE_TABLE = "agreement"

_COLUMNS = SCHEMAS["agreement"].names
_VERSION_COLUMNS = ("last_changed_at", "last_change_id")


def build_initial_state(agreements: DataFrame) -> DataFrame:
    """Convert agreements to state rows with no changes applied."""
    return agreements.selectExpr(
        *_COLUMNS,
        "CAST(NULL AS TIMESTAMP_NTZ) AS last_changed_at",
        "CAST(NULL AS BIGINT) AS last_change_id",
        "false AS deleted",
    )


def initialize_state(store: TableStore, agreements: DataFrame) -> None:
    """Write the initial state table, sharded by agreement id."""
    store.write(
        STATE_TABLE,
        build_initial_state(agreements),
        shard_by=hash_shard_expr(agreements, "agreement_id"),
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each agreement as a state row."""
    value_columns = _COLUMNS[1:]
    latest_sql = f"""max(struct(changed_at AS last_changed_at, change_id AS last_change_id,
                            change_type <=> 'D' AS deleted, {", ".join(value_columns)})) AS winner"""
    latest = changes.groupBy("agreement_id").agg(expr(latest_sql))
    return latest.selectExpr(
        "agreement_id",
        *(f"winner.{name}" for name in (*value_columns, *_VERSION_COLUMNS, "deleted")),
    )


def get_effective_changes(store: TableStore, changes: DataFrame) -> DataFrame:
    """Materialize the rows from :func:`get_latest_changes` that are newer than the stored state."""
    version_sql = f"struct({', '.join(_VERSION_COLUMNS)})"
    stored = store.read_shards(STATE_TABLE, changes).where("last_change_id IS NOT NULL")
    stored = stored.selectExpr(
        "agreement_id AS stored_id", f"{version_sql} AS stored_version"
    )
    is_outdated = expr(f"agreement_id = stored_id AND {version_sql} <= stored_version")
    return materialize(get_latest_changes(changes).join(stored, is_outdated, "anti"))


def apply_changes(store: TableStore, effective_changes: DataFrame) -> None:
    """Upsert the result of :func:`get_effective_changes` into the state table."""
    store.upsert(STATE_TABLE, effective_changes, keys=["agreement_id"])


def merge_batch(store: TableStore, changes: DataFrame) -> None:
    """Merge one batch into the state table. The merge is atomic and idempotent."""
    with scratch_scope(store.spark):
        apply_changes(store, get_effective_changes(store, changes))
    store.commit()


def drop_deleted(state: DataFrame) -> DataFrame:
    """Drop tombstones from ``state`` and return the agreement columns plus ``last_change_id``."""
    return state.where("NOT deleted").selectExpr(*_COLUMNS, "last_change_id")


def build_final_snapshot(tables: Tables) -> DataFrame:
    """Return the agreements with the entire change feed applied, without writing any state."""
    latest = get_latest_changes(tables["agreement_change"])
    unchanged = tables["agreement"].join(latest, "agreement_id", "anti")
    return drop_deleted(build_initial_state(unchanged).union(latest))


def iter_monthly_batches(changes: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of changes per calendar month of ``received_at``, oldest first."""
    months = changes.selectExpr("string(trunc(date(received_at), 'MONTH'))").distinct()
    for (month,) in sorted(months.collect()):
        start = f"TIMESTAMP_NTZ '{month}'"
        yield changes.where(
            f"received_at >= {start} AND received_at < {start} + INTERVAL 1 MONTH"
        )


def agreement_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the agreements to ``output``, merge the feed in monthly batches, and return the table.

    If the table already exists in ``output``, the feed is merged into it without an initial load.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, output or scratch_folder(spark, "agreements"))
    if STATE_TABLE not in store.names:
        initialize_state(store, tables["agreement"])
        store.commit()
    for batch in iter_monthly_batches(tables["agreement_change"]):
        merge_batch(store, batch)
    return drop_deleted(store.read(STATE_TABLE))
