"""End-to-end reporting run: publish both reports and the lookup as one dated, protected bundle."""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id
from pyspark.sql.types import DecimalType

from termbook.functions.dates import months_after
from termbook.functions.text import sql_text
from termbook.operators.ordering import in_blocks, with_global_row_number
from termbook.reports.display import cast_to_strings, format_for_display
from termbook.reports.layout import (
    LABELS,
    LOOKUP_SHEET,
    MONEY_COLUMNS,
    PRODUCT_SHEET,
    with_labels,
)
from termbook.reports.levels import both_reports, cached_lines, reuse_cached_lines
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.bundle import (
    Bundle,
    BundleWriter,
    published_bundles,
    read_csv_bundle,
    write_bundle,
    write_csv_bundle,
)
from termbook.sources.lookup import parse_lookup
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import run_concurrently, scratch_folder

_MONEY_LABELS = {LABELS[name] for name in MONEY_COLUMNS}


def bundle_name(settings: Settings) -> str:
    """The name under which a run is published, such as ``20250101_agreements``."""
    return f"{settings.run_stamp}_agreements"


@contextmanager
def bundle_sheets(
    tables: Tables,
    settings: Settings,
    lookup: DataFrame | None = None,
    display: bool = False,
    lines: DataFrame | None = None,
) -> Iterator[dict[str, DataFrame]]:
    """Yield the run's three sheets in order, with display labels applied to the report columns."""
    if lookup is None:
        lookup = (
            parse_lookup(tables["lookup_csv"]).orderBy("record_id").drop("record_id")
        )
    with both_reports(tables, settings, lines) as reports:
        sheets = {
            sheet: with_labels(format_for_display(report) if display else report)
            for sheet, report in reports.items()
        }
        yield sheets | {LOOKUP_SHEET: lookup}


def publish(
    spark: SparkSession,
    source: Source,
    output: str,
    secret: str | None,
    settings: Settings | None = None,
    lookup: DataFrame | None = None,
    display: bool = False,
    readable: bool = False,
    lines: DataFrame | None = None,
) -> dict[str, str]:
    """Build both reports, publish them with the lookup table, and return the path of each sheet.

    Safe to rerun or restart at any point: readers only ever see complete bundles, and bundles for
    other dates are untouched.

    Args:
        output: Root directory for the bundles of all run dates.
        secret: Secret required to open the bundle. ``None`` publishes it unencrypted.
        settings: Run time, unit, status, excluded codes and rates. Defaults to a run as of now.
        lookup: Table to publish as ``Mapping``. Defaults to the source's lookup records.
        display: Publish dates and amounts as formatted strings instead of typed values.
        readable: Publish formatted CSV that opens without this library. Requires ``secret=None``.
        lines: The run's :func:`cached_lines`, for reuse across multiple calls.
    """
    if readable and secret is not None:
        raise ValueError("a readable bundle cannot be protected by a secret")
    tables = open_tables(spark, source)
    settings = settings or Settings()
    with bundle_sheets(tables, settings, lookup, display or readable, lines) as sheets:
        if readable:
            csv_sheets = {sheet: cast_to_strings(df) for sheet, df in sheets.items()}
            return write_csv_bundle(spark, csv_sheets, output, bundle_name(settings))
        return write_bundle(spark, sheets, output, bundle_name(settings), secret)


def compute_control_totals(bundle: Bundle) -> DataFrame:
    """Read back each sheet and compute row counts, non-null counts and monetary sums per column."""
    sheet_totals = (
        _column_totals(bundle.read(sheet), has_money=sheet != LOOKUP_SHEET).selectExpr(
            f"{sql_text(bundle.name)} AS bundle",
            f"{sql_text(sheet)} AS sheet",
            f"{position} AS sheet_position",
            "*",
        )
        for position, sheet in enumerate(bundle.sheets, 1)
    )
    return reduce(DataFrame.union, sheet_totals)


def report_publish(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
    secret: str | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Publish the run's protected bundle, read it back and return its control totals.

    Without ``output`` and ``secret``, a trial run uses a scratch directory and a random secret.
    """
    output, secret = resolve_export_destination(spark, output, secret)
    publish(spark, source, output, secret, settings, lookup)
    return compute_control_totals(Bundle(spark, output, bundle_name(settings), secret))


def sink_report_bundle(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Publish unencrypted Parquet, meant for access-controlled storage; return control totals."""
    output = output or scratch_folder(spark, "bundles")
    publish(spark, source, output, None, settings)
    return compute_control_totals(Bundle(spark, output, bundle_name(settings)))


def report_publish_readable(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Publish the bundle as formatted CSV for business users, read it back and return its records.

    ``row_no`` is 0 for a sheet's header. Its records are numbered across files in filename order.
    """
    output = output or scratch_folder(spark, "bundles")
    publish(spark, source, output, None, settings, readable=True)
    sheets = read_csv_bundle(spark, output, bundle_name(settings)).items()
    read_jobs = (
        partial(_build_sheet_records, position, sheet, df)
        for position, (sheet, df) in enumerate(sheets, 1)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *read_jobs))


def report_publish_restart(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Simulate recovery from a failed publish and return the published row counts per attempt.

    Last month's bundle is published first. Attempt 1 then stops after one sheet, attempt 2 restarts
    and completes, and attempt 3 repeats the completed run. All output goes to a scratch directory.
    The source is joined once, and each attempt builds and writes its sheets from the cached lines.
    """
    tables = open_tables(spark, source)
    output, secret = resolve_export_destination(spark, None, None)
    previous_settings = settings.at(months_after(settings.run_date, -1))
    with cached_lines(tables, previous_settings) as previous_lines:
        publish(spark, tables, output, secret, previous_settings, lines=previous_lines)
        lines = reuse_cached_lines(
            previous_lines, tables, previous_settings, settings.as_of
        )

        with bundle_sheets(tables, settings, lines=lines) as sheets:
            uncommitted_writer = BundleWriter(
                spark, output, bundle_name(settings), secret
            )
            uncommitted_writer.add({PRODUCT_SHEET: sheets[PRODUCT_SHEET]})
        row_counts = _count_published_rows(spark, output, secret, attempt=1)
        for attempt in (2, 3):
            publish(spark, tables, output, secret, settings, lines=lines)
            row_counts += _count_published_rows(spark, output, secret, attempt)
    return reduce(DataFrame.union, row_counts)


def resolve_export_destination(
    spark: SparkSession, output: str | None, secret: str | None
) -> tuple[str, str]:
    """Resolve a protected export's directory and secret. Setting ``output`` requires a secret."""
    if output is None:
        return scratch_folder(spark, "bundles"), secret or secrets.token_urlsafe()
    if not secret:
        raise ValueError("a protected export needs a secret")
    return output, secret


def _column_totals(sheet: DataFrame, has_money: bool) -> DataFrame:
    agg_exprs = []
    for position, field in enumerate(sheet.schema, 1):
        is_money = field.name in _MONEY_LABELS and isinstance(
            field.dataType, DecimalType
        )
        total_sql = f"sum(c{position})" if has_money and is_money else "NULL"
        agg_exprs.append(
            f"""struct({position} AS column_position, {sql_text(field.name)} AS label,
                       count(*) AS row_count, count(c{position}) AS filled_count,
                       CAST({total_sql} AS DECIMAL(28,4)) AS total)"""
        )
    renamed_df = sheet.toDF(
        *(f"c{position}" for position in range(1, len(agg_exprs) + 1))
    )
    totals = renamed_df.selectExpr(f"array({', '.join(agg_exprs)}) AS totals")
    return totals.selectExpr("inline(totals)")


def _build_sheet_records(position: int, sheet: str, rows: DataFrame) -> DataFrame:
    cells = expr("transform(array(*), cell -> coalesce(cell, '')) AS cells")
    # Multiline CSV files are not splittable: one task reads each file, so IDs follow row order.
    indexed_df = rows.select(
        cells, "_metadata.file_name", monotonically_increasing_id().alias("at")
    )
    numbered_df = with_global_row_number(
        in_blocks(indexed_df, "file_name", "at"), "row_no"
    ).select("row_no", "cells")
    header = rows.sparkSession.range(0, 1, numPartitions=1).select(
        "id", lit(rows.columns)
    )
    return numbered_df.union(header).selectExpr(
        f"{sql_text(sheet)} AS sheet", f"{position} AS sheet_position", "*"
    )


def _count_published_rows(
    spark: SparkSession, output: str, secret: str, attempt: int
) -> list[DataFrame]:
    """Count rows per currently published sheet. Files are immutable, so lazy evaluation is safe."""
    bundles = (
        Bundle(spark, output, name, secret) for name in published_bundles(spark, output)
    )
    return [
        bundle.row_count(sheet).selectExpr(
            f"{attempt} AS attempt",
            f"{sql_text(bundle.name)} AS bundle",
            f"{sql_text(sheet)} AS sheet",
            "row_count",
        )
        for bundle in bundles
        for sheet in bundle.sheets
    ]
