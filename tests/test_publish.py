"""Test bundle publishing, recovery from interrupted runs, and other report exports."""

from __future__ import annotations

import csv
import json
import secrets
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import aes_encrypt, col, struct, to_json

from termbook import OPENING_2025, open_tables
from termbook.customers.profiles import customer_profile_pages, customer_profiles
from termbook.reports import levels
from termbook.reports.exports import (
    write_report_history,
    report_all_units,
    sink_protected_export,
)
from termbook.reports.layout import AGREEMENT_SHEET, LOOKUP_SHEET, PRODUCT_SHEET
from termbook.reports.levels import report_agreement_level
from termbook.reports.publish import publish, report_publish_restart
from termbook.sinks.bundle import (
    Bundle,
    BundleFormatError,
    BundleWriter,
    published_bundles,
    write_bundle,
    write_csv_bundle,
)
from termbook.sinks.protection import EncryptionKey
from termbook.sinks.store import TableStore
from tests.ledger import SalesDataBuilder, collect_as_strings
from tests.support import assert_same_rows, collect_rows

JANUARY_FILE_STEM = "20250101_agreements"
SHEET_TO_TABLE = {
    PRODUCT_SHEET: "report_product_level",
    AGREEMENT_SHEET: "report_agreement_level",
    LOOKUP_SHEET: "source_csv_lookup",
}


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


@pytest.mark.parametrize("protected", [True, False])
def test_sheets_preserve_row_order_across_files(spark, tmp_path, protected):
    secret = secrets.token_hex() if protected else None
    padded_df = spark.range(0, 600, numPartitions=12).selectExpr(
        "-id AS n", "repeat('x', int(id)) AS pad"
    )
    write_bundle(spark, {"Sheet": padded_df}, tmp_path, "b", secret)
    rows = collect_rows(
        Bundle(spark, tmp_path, "b", secret).read("Sheet", in_order=True)
    )
    assert [row["n"] for row in rows] == list(range(0, -600, -1))


def test_encrypted_sheet_is_compressed_and_round_trips(spark, tmp_path):
    secret, count = secrets.token_hex(), 25_000
    df = spark.range(0, count, numPartitions=2).selectExpr(
        "id", "repeat('Rolling ', 20) AS term"
    )
    write_bundle(spark, {"Sheet": df, "Empty": df.limit(0)}, tmp_path, "b", secret)
    assert sum(map(len, snapshot_files(tmp_path).values())) < 20 * count

    bundle = Bundle(spark, tmp_path, "b", secret)
    assert [bundle.row_count(sheet).first().row_count for sheet in bundle.sheets] == [
        count,
        0,
    ]
    assert collect_rows(bundle.read("Sheet", in_order=True)) == collect_rows(df)


def test_bundle_with_per_row_encryption_remains_readable(spark, tmp_path):
    secret = secrets.token_hex()
    df = spark.range(5)
    store = TableStore(spark, tmp_path / "b")
    key = EncryptionKey(secret)
    payload = to_json(struct(col("id").alias("0"))).cast("binary")
    store.write(
        "Sheet", df.select(aes_encrypt(payload, key.column(spark)).alias("sealed"))
    )
    store.commit(schemas={"Sheet": df.schema.jsonValue()}, lock=key.lock)

    bundle = Bundle(spark, tmp_path, "b", secret)
    assert collect_rows(bundle.read("Sheet", in_order=True)) == collect_rows(df)
    assert bundle.row_count("Sheet").first().row_count == 5


def test_failed_run_leaves_published_bundles_unchanged(spark, tmp_path):
    secret, df = secrets.token_hex(), spark.range(5)
    failing_sheets = {
        "One": df.limit(1),
        "Two": df.selectExpr("string(raise_error('lost')) AS id"),
    }
    write_bundle(spark, {"One": df, "Two": df}, tmp_path, "old", secret)
    files_before = snapshot_files(tmp_path)

    for name in ("new", "old"):
        with pytest.raises(Exception, match="lost"):
            write_bundle(spark, failing_sheets, tmp_path, name, secret)
    assert published_bundles(spark, tmp_path) == ["old"]
    assert Bundle(spark, tmp_path, "old", secret).read("One").count() == 5
    with pytest.raises(FileNotFoundError):
        Bundle(spark, tmp_path, "new", secret)

    write_bundle(spark, {"One": df}, tmp_path, "new", secret)
    assert published_bundles(spark, tmp_path) == ["new", "old"]
    assert Bundle(spark, tmp_path, "new", secret).read("One").count() == 5
    assert files_before.items() <= snapshot_files(tmp_path).items()


def test_bundle_rejects_mixing_plaintext_and_encrypted_sheets(spark, tmp_path):
    secret = secrets.token_hex()
    sheets = {"One": spark.range(5)}
    BundleWriter(spark, tmp_path, "stopped", None).add(sheets)
    write_csv_bundle(spark, sheets, tmp_path, "csv")
    write_bundle(spark, sheets, tmp_path, "protected", secret)
    files_before = snapshot_files(tmp_path)
    for name, write_secret in (
        ("stopped", secret),
        ("csv", secret),
        ("protected", None),
    ):
        with pytest.raises(BundleFormatError):
            write_bundle(spark, sheets, tmp_path, name, write_secret)
    with pytest.raises(BundleFormatError):
        write_csv_bundle(spark, sheets, tmp_path, "protected")
    assert snapshot_files(tmp_path) == files_before
    assert published_bundles(spark, tmp_path) == ["csv", "protected"]


@pytest.mark.parametrize(("ended_id", "joins", "december"), [(2, 1, 4), (1, 4, 7)])
def test_publish_restart_joins_once_unless_agreement_id_is_partially_expired(
    spark, tmp_path, monkeypatch, ended_id, joins, december
):
    builder = SalesDataBuilder()
    builder.agree(1, "2024-06-01", "2025-05-31", 10, 20, agreement_num=None)
    builder.agree(1, "2024-01-01", "2025-01-01", 30, agreement_id=ended_id)
    builder.agree(1, "2024-01-01", "2024-12-15", 40, agreement_num="")
    builder.agree(1, "2024-01-01", None, 50)
    builder.agree(None, "2024-01-01", "2025-05-31", 60)
    agreement_lines_spy = Mock(wraps=levels.agreement_lines)
    monkeypatch.setattr(levels, "agreement_lines", agreement_lines_spy)
    spark.catalog.clearCache()

    result_df = report_publish_restart(spark, builder.written(tmp_path))
    assert collect_as_strings(
        result_df.where(f"attempt = 3 AND sheet != '{LOOKUP_SHEET}'").drop("attempt")
    ) == [
        f"20241201_agreements {AGREEMENT_SHEET} 3",
        f"20241201_agreements {PRODUCT_SHEET} {december}",
        f"{JANUARY_FILE_STEM} {AGREEMENT_SHEET} 1",
        f"{JANUARY_FILE_STEM} {PRODUCT_SHEET} 2",
    ]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert agreement_lines_spy.call_count == joins


def test_persistent_encrypted_export_requires_secret(spark, messy, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        sink_protected_export(spark, messy, output=str(tmp_path))


def test_report_is_partitioned_by_business_unit(spark, messy, tmp_path):
    units = {
        row["bu_name"]
        for row in collect_rows(report_all_units(spark, messy, output=str(tmp_path)))
    }
    partition_dirs = list((tmp_path / "20250101_units").rglob("unit=*"))
    partition_units = [
        set(pq.read_table(path)["bu_name"].to_pylist()) for path in partition_dirs
    ]
    assert sorted(partition_units, key=repr) == sorted(
        ({unit} for unit in units), key=repr
    )
    assert {None, "United Kingdom", "UNITED KINGDOM"} < units
    assert len({path.name.lower() for path in partition_dirs}) == len(units)


def test_rerun_overwrites_only_its_run_date(spark, messy, tmp_path):
    tables = open_tables(spark, messy)
    store = TableStore(spark, tmp_path)
    unchanged_day = date(2025, 1, 1)
    updated_day = date(2025, 2, 1)
    emptied_day = date(2025, 3, 1)
    gbp_tables = tables.replacing(
        agreement=tables["agreement"].where("currency = 'GBP'")
    )
    write_report_history(
        store, tables, OPENING_2025, [unchanged_day, updated_day, emptied_day]
    )
    write_report_history(store, gbp_tables, OPENING_2025, [updated_day])
    write_report_history(
        store,
        tables.replacing(agreement=tables["agreement"].limit(0)),
        OPENING_2025,
        [emptied_day],
    )

    expected = [
        {**row, "run_date": day}
        for day, source in ((unchanged_day, tables), (updated_day, gbp_tables))
        for row in collect_rows(
            report_agreement_level(spark, source, OPENING_2025.at(day))
        )
    ]
    assert_same_rows(
        collect_rows(TableStore(spark, tmp_path).read("history")), expected
    )


def test_paginated_profile_agreements_match_json_profiles(spark, messy, tmp_path):
    customer_profiles(spark, messy, output=str(tmp_path))
    (folder,) = TableStore(spark, tmp_path).paths("profiles")
    lines = (
        line
        for file in Path(folder).glob("*.json")
        for line in file.read_bytes().splitlines()
    )
    expected = {
        d["account_id"]: [a["agreement_id"] for a in d["agreements"]]
        for d in map(json.loads, lines)
    }

    actual = {account: [] for account in expected}
    for page in collect_rows(
        customer_profile_pages(spark, messy, page_size=4).orderBy("page_no")
    ):
        assert len(page["agreements"]) == 4 or page["page_no"] == page["page_count"]
        actual[page["account_id"]] += [
            agreement["agreement_id"] for agreement in page["agreements"]
        ]
    assert actual == expected and max(map(len, expected.values())) > 20
