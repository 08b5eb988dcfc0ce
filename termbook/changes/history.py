"""Agreement version history (SCD Type 2) and daily point-in-time counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from termbook.functions.dates import months_after
from termbook.operators.ordering import (
    in_blocks,
    with_next,
    with_previous,
    with_running_sum,
)
from termbook.operators.ranges import explode_ranges, sum_overlapping_ranges
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import materialize, scratch_folder

# A change to any of these columns creates a new version.
TRACKED_COLUMNS = ("account_id", "status", "sub_end", "total_value")


def build_agreement_versions(tables: Tables) -> DataFrame:
    """Return one row per agreement version, valid over ``[valid_from, valid_to)``.

    Changes take effect at their event time, even if they arrive late. For equal timestamps, only
    the change with the highest ``change_id`` is kept. Agreements without changes skip the sort. The
    rest are sorted in blocks, so a frequently changed agreement does not skew a single task.
    """
    state_sql = f"struct({', '.join(TRACKED_COLUMNS)})"
    changes = tables["agreement_change"].groupBy("agreement_id", "changed_at")
    changes = changes.agg(
        expr(f"max_by(IF(change_type = 'D', NULL, {state_sql}), change_id) AS state")
    )
    initial = tables["agreement"].selectExpr(
        "agreement_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        f"{state_sql} AS state",
    )
    changed_ids = tables["agreement_change"].select("agreement_id").distinct()
    states = initial.join(changed_ids, "agreement_id", "semi").union(changes)

    # Deleted and unknown agreements both have a null state, so they are versioned the same way.
    keys = ["agreement_id"]
    blocks = in_blocks(states, "agreement_id", "changed_at")
    transitions = with_previous(blocks, "before", "state", keys).where(
        "NOT (state <=> before)"
    )
    transitions = with_next(
        materialize(transitions.drop("before")), "valid_to", "changed_at", keys
    )
    versions = with_running_sum(
        transitions, "version_no", "int(state IS NOT NULL)", keys
    )

    unchanged = initial.join(changed_ids, "agreement_id", "anti").withColumn(
        "version_no", lit(1)
    )
    return (
        versions.where("state IS NOT NULL")
        .unionByName(unchanged, allowMissingColumns=True)
        .selectExpr(
            "agreement_id",
            "int(version_no) AS version_no",
            "changed_at AS valid_from",
            "valid_to",
            "state.*",
        )
    )


def agreement_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the result of :func:`build_agreement_versions` to ``output`` and return the table."""
    store = TableStore(spark, output or scratch_folder(spark, "versions"))
    store.write(
        "agreement_history", build_agreement_versions(open_tables(spark, source))
    )
    store.commit()
    return store.read("agreement_history")


def agreement_daily_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    months: int = 3,
) -> DataFrame:
    """Count agreements, unexpired agreements and their distinct accounts per day and status.

    Counts are as of midnight, from the run date through the first day ``months`` months later. To
    avoid exploding versions into one row per day, each is treated as a range of days. Overlapping
    ranges are summed first per account, which yields the distinct count, and then per status.
    """
    first_day = settings.run_date
    num_days = (months_after(first_day, months) - first_day).days + 1

    def ceil_day_offset(timestamp: str) -> str:
        offset = f"datediff(date({timestamp} - INTERVAL 1 MICROSECOND), DATE '{first_day}') + 1"
        return f"least(greatest({offset}, 0), {num_days})"

    versions = build_agreement_versions(open_tables(spark, source)).selectExpr(
        "status",
        "account_id",
        f"{ceil_day_offset('valid_from')} AS start",
        f"IF(valid_to IS NULL, {num_days}, {ceil_day_offset('valid_to')}) AS replaced",
        f"{ceil_day_offset('sub_end')} AS ended",
    )
    ranges = versions.selectExpr(
        "*", "posexplode(array(replaced, least(replaced, ended))) AS (is_running, stop)"
    )
    by_account = sum_overlapping_ranges(
        ranges.where("start < stop"),
        per=["status", "account_id"],
        agreements="1 - is_running",
        running="is_running",
    )
    by_status = sum_overlapping_ranges(
        by_account.where("agreements > 0"),
        per=["status"],
        agreement_count="agreements",
        running_count="running",
        running_accounts="int(running > 0 AND account_id IS NOT NULL)",
    )
    return explode_ranges(
        by_status.where("agreement_count > 0"), "day", last=num_days - 1
    ).selectExpr(
        f"date_add(DATE '{first_day}', day) AS as_of_date",
        "status",
        "agreement_count",
        "running_count",
        "running_accounts",
    )
