"""Incremental refresh and run-to-run comparison of the agreement-level report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from termbook.changes.upsert import (
    STATE_TABLE,
    build_final_snapshot,
    apply_changes,
    get_effective_changes,
    drop_deleted,
    build_initial_state,
    iter_monthly_batches,
    initialize_state,
)
from termbook.functions.dates import months_after
from termbook.functions.money import total
from termbook.functions.scope import in_business_unit, is_live
from termbook.functions.text import agreement_key
from termbook.operators.bloom import apply_bloom_filter
from termbook.operators.joins import join_group_summary
from termbook.plans.report_lines import (
    line_sums,
    prune_to_agreements,
    totals_from_sums,
    with_business_unit,
    prune_to_report_scope,
)
from termbook.reports.layout import AGREEMENT_COLUMNS
from termbook.reports.levels import (
    agreement_rows,
    sum_by_agreement,
    with_agreement_measures,
)
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.store import TableStore, hash_shard_expr
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_folder,
    scratch_scope,
)

REPORT_TABLE = "report"

# Key columns that pass through unchanged from agreements to their report row.
ROW_KEY = ["agreement_key", "sub_start", "sub_end", "total_value"]

# Broadcast threshold for the ids that a batch references (about 16 MB).
MAX_BROADCAST_LINKS = 2_000_000

_FILTER_KEYS = {
    "customer_account": "account_id",
    "sales_order": "order_id",
    "order_item": "order_id",
    "sales_quote": "quote_id",
    "quote_item": "quote_id",
}


def initialize_report(store: TableStore, tables: Tables, settings: Settings) -> None:
    """Write the initial agreement state and report, which :func:`refresh_report` then updates."""
    report = _build_report(prune_to_report_scope(tables, settings), settings)
    run_concurrently(
        store.spark,
        lambda: initialize_state(store, tables["agreement"]),
        lambda: store.write(
            REPORT_TABLE, report, shard_by=hash_shard_expr(report, "agreement_key")
        ),
    )
    store.commit()


def precompute_line_sums(
    store: TableStore, feed: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Materialize all :func:`line_sums` needed to apply the batches of ``feed`` in any order."""
    changed = _live(build_initial_state(feed), settings)
    ids = feed.select("agreement_id").distinct()
    affected = _get_affected_agreements(
        _live(store.read(STATE_TABLE), settings), ids, changed
    ).union(changed)
    affected = materialize(_filter_by_business_unit(affected, tables, settings))
    return materialize(line_sums(prune_to_agreements(affected, tables), settings))


def refresh_report(
    store: TableStore,
    changes: DataFrame,
    tables: Tables,
    settings: Settings,
    sums: DataFrame | None = None,
) -> None:
    """Apply a batch of changes to the stored agreements and their report in a single commit.

    Only live agreements with the same :data:`ROW_KEY` can share a report row. Rows are therefore
    rebuilt only for the old and new keys of changed agreements, and only their shards are
    rewritten. To avoid reading order lines, quotes and quote lines, pass the ``sums`` returned by
    :func:`precompute_line_sums` for a feed that contains this batch.
    """
    state = store.read(STATE_TABLE)

    def rebuild_rows(effective: DataFrame) -> None:
        stored = _live(state, settings)
        changed = _live(effective, settings)
        affected = materialize(_get_affected_agreements(stored, effective, changed))
        current = affected.join(effective, "agreement_id", "anti").union(changed)
        current = materialize(_filter_by_business_unit(current, tables, settings))
        pruned = _prefilter_tables(tables, current, with_quotes=sums is None)
        rows = (
            _build_report(pruned, settings)
            if sums is None
            else _build_report_from_sums(pruned, sums, settings)
        )
        store.replace(REPORT_TABLE, affected.select(ROW_KEY).distinct(), rows)

    with scratch_scope(store.spark):
        updates = get_effective_changes(store, changes)
        run_concurrently(
            store.spark,
            lambda: rebuild_rows(updates),
            lambda: apply_changes(store, updates),
        )
    store.commit()


def report_incremental_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Store the agreement-level report, apply the change feed in monthly batches, and return it."""
    tables = open_tables(spark, source)
    store = TableStore(spark, output or scratch_folder(spark, "report"))
    if REPORT_TABLE not in store.names:
        initialize_report(store, tables, settings)
    feed = tables["agreement_change"]
    batches = list(iter_monthly_batches(feed))
    with scratch_scope(spark):
        sums = (
            precompute_line_sums(store, feed, tables, settings)
            if len(batches) > 1
            else None
        )
        for batch in batches:
            refresh_report(store, batch, tables, settings, sums)
    return store.read(REPORT_TABLE)


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two reports by customer and agreement on row count, annualized value and end date."""
    columns = ("customer_code", "agreement_key", "annualized_usd", "sub_end")
    combined = old.selectExpr(*columns, "'old' AS run").union(
        new.selectExpr(*columns, "'new'")
    )
    runs = ("old", "new")
    summaries = combined.groupBy("customer_code", "agreement_key").agg(
        *(expr(f"count_if(run = '{run}') AS {run}_rows") for run in runs),
        *(
            total(f"IF(run = '{run}', annualized_usd, NULL)").alias(f"{run}_usd")
            for run in runs
        ),
        *(expr(f"max(IF(run = '{run}', sub_end, NULL)) AS {run}_end") for run in runs),
    )
    is_unchanged = "old_rows = new_rows AND old_usd <=> new_usd AND old_end <=> new_end"
    return summaries.where(f"NOT ({is_unchanged})").selectExpr(
        "customer_code",
        "agreement_key",
        """CASE WHEN old_rows = 0 THEN 'added'
                WHEN new_rows = 0 THEN 'removed'
                ELSE 'changed' END AS difference""",
        *summaries.columns[2:],
    )


def report_run_diff(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    months: int = 3,
) -> DataFrame:
    """Find agreements that were added, removed or changed between two runs of the report.

    The second run has all changes applied and is dated the first day ``months`` months later.
    """
    later_settings = settings.at(months_after(settings.run_date, months))
    tables = open_tables(spark, source)
    updated = tables.replacing(agreement=build_final_snapshot(tables))
    return compare_reports(
        agreement_rows(tables, settings), agreement_rows(updated, later_settings)
    )


def _build_report(tables: Tables, settings: Settings) -> DataFrame:
    return agreement_rows(tables, settings).selectExpr(*AGREEMENT_COLUMNS)


def _build_report_from_sums(
    tables: Tables, sums: DataFrame, settings: Settings
) -> DataFrame:
    pruned_sums = apply_bloom_filter(
        sums, order_id=tables["agreement"].select("order_id")
    )
    rows = sum_by_agreement(totals_from_sums(tables, pruned_sums, settings))
    return with_agreement_measures(rows, settings).selectExpr(*AGREEMENT_COLUMNS)


def _get_affected_agreements(
    stored: DataFrame, ids: DataFrame, changed: DataFrame
) -> DataFrame:
    """Return the ``stored`` agreements that share a row key with one in ``ids`` or ``changed``."""
    old_and_new = stored.join(ids, "agreement_id", "semi").union(changed)
    return join_group_summary(
        stored, old_and_new.select(ROW_KEY).distinct(), ROW_KEY, "semi"
    )


def _live(state: DataFrame, settings: Settings) -> DataFrame:
    return (
        drop_deleted(state)
        .where(is_live(settings))
        .withColumn("agreement_key", agreement_key())
    )


def _filter_by_business_unit(
    agreements: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    units = tables.where("business_unit", in_business_unit(settings.business_unit))
    accounts = with_business_unit(tables["customer_account"], units)
    return agreements.join(accounts, "account_id", "semi")


def _prefilter_tables(
    tables: Tables, agreements: DataFrame, with_quotes: bool = True
) -> Tables:
    """Restrict ``tables`` to ``agreements`` and prune the large tables to the rows they reference.

    This filters the line tables at scan time instead of shuffling them in full. Small batches use a
    broadcast semi join on the exact ids, and large batches use Bloom filters of bounded size. Quote
    ids require an extra scan, so they are only looked up if ``with_quotes`` is true.
    """
    pruned = prune_to_agreements(agreements, tables)
    join_keys = agreements.select("account_id", "order_id")
    if with_quotes:
        quote_ids = agreements.join(pruned["sales_quote"], "origin_quote_id").select(
            "quote_id"
        )
        join_keys = quote_ids.unionByName(join_keys, allowMissingColumns=True)
    join_keys, metrics = materialize_with_metrics(join_keys, links="count(*)")
    if metrics["links"] > MAX_BROADCAST_LINKS:
        return pruned
    filtered_tables = {
        name: tables.raw(name).join(broadcast(join_keys.select(key)), key, "semi")
        for name, key in _FILTER_KEYS.items()
        if key in join_keys.columns
    }
    return pruned.replacing(**filtered_tables)
