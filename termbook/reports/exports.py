"""Additional report exports: CSV, a single protected report, per-unit output and run history.

Each job writes to ``output`` (a scratch directory by default) and returns the data it reads back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from termbook.functions.dates import months_after
from termbook.functions.money import total
from termbook.reports.layout import (
    AGREEMENT_COLUMNS,
    AGREEMENT_ORDER,
    AGREEMENT_SHEET,
    PRODUCT_SHEET,
    ascending,
    with_labels,
)
from termbook.reports.levels import agreement_rows, both_reports, report_agreement_level
from termbook.reports.publish import resolve_export_destination
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.bundle import Bundle, write_bundle
from termbook.sinks.dated_csv import read_csv, write_csv
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import run_concurrently, scratch_folder

HISTORY_TABLE = "history"
BY_RUN_DATE = "int(date_format(run_date, 'yyyyMMdd'))"

# Filesystem-safe partition directory name for a business unit. The hash distinguishes names that
# differ only in case, spaces or accents, and is used on its own when the name is too long.
_UNIT_FOLDER = """
    concat_ws('-', IF(length(bu_name) <= 100, regexp_replace(bu_name, '[^A-Za-z0-9]+', '_'), NULL),
              IF(bu_name IS NULL, 'unnamed', hex(xxhash64(bu_name))))"""


def sink_dated_csv(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Export both reports as date-stamped CSV with headers and return the product-level report."""
    output = output or scratch_folder(spark, "csv")
    with both_reports(open_tables(spark, source), settings) as reports:
        write_jobs = (
            partial(write_csv, with_labels(report), output, sheet, settings.run_date)
            for sheet, report in reports.items()
        )
        run_concurrently(spark, *write_jobs)
    exported_df = read_csv(spark, output, PRODUCT_SHEET, settings.run_date)
    return exported_df.toDF(*reports[PRODUCT_SHEET].columns)


def sink_protected_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export the agreement-level report so that reading its values requires ``secret``."""
    output, secret = resolve_export_destination(spark, output, secret)
    name = f"{settings.run_stamp}_agreement_level"
    report = report_agreement_level(spark, source, settings)
    write_bundle(spark, {AGREEMENT_SHEET: report}, output, name, secret)
    return Bundle(spark, output, name, secret).read(AGREEMENT_SHEET)


def report_all_units(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Write the agreement-level report for all business units in one pass, partitioned by unit.

    The sort distributes large units across tasks and keeps each unit's files in report order.
    """
    all_units_settings = replace(settings, business_unit=None)
    report_df = agreement_rows(
        open_tables(spark, source), all_units_settings, also_by=["bu_name"]
    )
    sorted_df = report_df.withColumn("unit", expr(_UNIT_FOLDER)).orderBy(
        "unit", *ascending(*AGREEMENT_ORDER)
    )
    store = TableStore(
        spark, f"{output or scratch_folder(spark, 'units')}/{settings.run_stamp}_units"
    )
    store.write(
        AGREEMENT_SHEET,
        sorted_df.selectExpr("bu_name", *AGREEMENT_COLUMNS, "unit"),
        ["unit"],
    )
    store.commit()
    return store.read(AGREEMENT_SHEET).drop("unit")


def write_report_history(
    store: TableStore, tables: Tables, settings: Settings, run_dates: Sequence[date]
) -> None:
    """Write a start-of-day snapshot of the agreement-level report to ``history`` for each run date.

    Existing snapshots for these dates are overwritten; other dates are untouched. Snapshots differ
    only in which terms have expired, so the earliest is built once and filtered for the rest.
    """
    date_literals = ", ".join(
        f"DATE '{run_date}'" for run_date in sorted(set(run_dates))
    )
    run_date_expr = f"explode(array({date_literals})) AS run_date"
    snapshots = agreement_rows(tables, settings.at(min(run_dates))).selectExpr(
        *AGREEMENT_COLUMNS, run_date_expr
    )
    snapshots = snapshots.where("sub_end > CAST(run_date AS TIMESTAMP_NTZ)")
    if HISTORY_TABLE in store.names:
        store.replace(
            HISTORY_TABLE, store.spark.sql(f"SELECT {run_date_expr}"), snapshots
        )
    else:
        store.write(HISTORY_TABLE, snapshots, shard_by=BY_RUN_DATE)
    store.commit()


def report_run_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
    months: int = 12,
    rerun_month: int | None = 2,
) -> DataFrame:
    """Write ``months`` first-of-month snapshots and return the stored history's totals by run date.

    The snapshot ``rerun_month`` months after the first is rewritten before totals are computed.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, output or scratch_folder(spark, "history"))
    write_report_history(
        store,
        tables,
        settings,
        [months_after(settings.run_date, n) for n in range(months)],
    )
    if rerun_month is not None:
        write_report_history(
            store, tables, settings, [months_after(settings.run_date, rerun_month)]
        )
    by_run_date = store.read(HISTORY_TABLE).groupBy("run_date")
    return by_run_date.agg(
        count("*").alias("row_count"),
        total("annualized_usd").alias("annualized_usd"),
        total("annualized_renewal_usd").alias("annualized_renewal_usd"),
    )
