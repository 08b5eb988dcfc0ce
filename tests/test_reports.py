"""Tests for the values, filters and sort order of the agreement- and product-level reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from termbook import OPENING_2025, Extracts, Rates, Settings, open_tables
from termbook.audits.agreements import validate_agreements
from termbook.reports.display import column_widths
from termbook.reports.layout import AGREEMENT_COLUMNS, AGREEMENT_SHEET, MONEY_COLUMNS
from termbook.reports.levels import (
    both_reports,
    report_agreement_level,
    report_product_level,
)
from termbook.sinks.store import TableStore
from tests.support import assert_same_rows, collect_rows, write_tables

SETTINGS = Settings(as_of=datetime(2024, 1, 1), excluded_products=("P3",))

# The base case is a GBP agreement for 2024 with a total of 1200 and one order line of 1000.
BASE_AGREEMENT = {
    "account_id": 1,
    "person_id": 1,
    "revision": 2,
    "sub_start": "2024-01-01",
    "sub_end": "2024-12-31",
    "currency": "GBP",
    "total_value": 1200,
    "status": "Active",
}
BASE_LINE_ITEM = {"product_id": 1, "extended_price": 1000}
PER_SEAT_LINE_ITEM = {"product_id": 1, "quantity": 3, "unit_price": 50}
TWO_YEAR_RENEWAL = {"renewal_end": "2026-12-31", "product_id": 1}

# Maps each case name to (input overrides, expected rows). Each row lists the monthly commitment,
# then value, annualized value, renewal and annualized renewal in the billing currency, then the
# same four amounts in USD. A dash represents null.
CASES = {
    "base": ({}, ["100 1000 1000 - - 1280 1280 - -"]),
    "priced by seat": (
        {"lines": [PER_SEAT_LINE_ITEM]},
        ["100 150 150 - - 192 192 - -"],
    ),
    "free line": (
        {"lines": [{**PER_SEAT_LINE_ITEM, "extended_price": 0}]},
        ["100 0 0 - - 0 0 - -"],
    ),
    "unpriced line": ({"lines": [{"product_id": 1}]}, ["100 - - - - - - - -"]),
    "three years": (
        {
            "sub_end": "2026-12-31",
            "lines": [{**BASE_LINE_ITEM, "extended_price": 1000000}],
        },
        ["33.33 1000000 333333.33 - - 1280000 426666.67 - -"],
    ),
    "part months": (
        {"currency": "EUR", "sub_start": "2024-01-15", "sub_end": "2024-07-31"},
        ["184.62 1000 1846.15 - - 1122.81 2072.88 - -"],
    ),
    "one day": (
        {"sub_start": "2024-03-10", "sub_end": "2024-03-10"},
        ["- 1000 - - - 1280 - - -"],
    ),
    "reversed": (
        {"sub_start": "2025-02-01"},
        ["-1200 1000 -12000 - - 1280 -15360 - -"],
    ),
    "unknown currency": ({"currency": "CHF"}, ["100 1000 1000 - - 1000 1000 - -"]),
    "half cent": (
        {"lines": [{**BASE_LINE_ITEM, "extended_price": "-2.345"}]},
        ["100 -2.35 -2.35 - - -3 -3 - -"],
    ),
    "quoted": (
        {"quotes": [TWO_YEAR_RENEWAL]},
        ["100 1000 1000 2400 1200 1280 1280 3072 1536"],
    ),
    "two equal quotes": (
        {"quotes": [TWO_YEAR_RENEWAL] * 2},
        ["100 2000 2000 4800 2400 2560 2560 6144 3072"],
    ),
    "two renewal periods": (
        {
            "quotes": [
                TWO_YEAR_RENEWAL,
                {**TWO_YEAR_RENEWAL, "renewal_end": "2025-12-31"},
            ]
        },
        [
            "100 1000 1000 2400 1200 1280 1280 3072 1536",
            "100 1000 1000 2400 2400 1280 1280 3072 3072",
        ],
    ),
    "product twice": (
        {
            "lines": [BASE_LINE_ITEM, {**BASE_LINE_ITEM, "extended_price": 500}],
            "quotes": [TWO_YEAR_RENEWAL],
        },
        ["100 1500 1500 4800 2400 1920 1920 6144 3072"],
    ),
    "other product quoted": (
        {"quotes": [{**TWO_YEAR_RENEWAL, "product_id": 2}]},
        ["100 1000 1000 - - 1280 1280 - -"],
    ),
    "two products": (
        {"lines": [BASE_LINE_ITEM, {**BASE_LINE_ITEM, "product_id": 2}]},
        ["100 2000 2000 - - 2560 2560 - -"],
    ),
    "uncounted lines": (
        {
            "lines": [
                BASE_LINE_ITEM,
                {**BASE_LINE_ITEM, "product_id": 3},
                {**BASE_LINE_ITEM, "product_id": 4},
            ]
        },
        ["100 1000 1000 - - 1280 1280 - -"],
    ),
    "empty trial flag": ({"trial_flag": ""}, ["100 1000 1000 - - 1280 1280 - -"]),
    "trial": ({"trial_flag": "Y"}, []),
    "lower-case trial flag": ({"trial_flag": "n"}, []),
    "lower-case status": ({"status": "active"}, []),
    "ends at the run time": ({"sub_end": "2024-01-01"}, []),
    "no end": ({"sub_end": None}, []),
    "other unit": ({"account_id": 2}, []),
    "no contact": ({"person_id": None}, []),
    "no lines": ({"lines": []}, []),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory) -> str:
    """Write tables with one agreement per case, using the case name as the agreement number."""
    tables = {
        "business_unit": [
            {"bu_id": 1, "bu_name": "United Kingdom"},
            {"bu_id": 2, "bu_name": "Alpine"},
        ],
        "customer_account": [
            {"account_id": n, "bu_id": n, "position_id": 1} for n in (1, 2)
        ],
        "sales_position": [{"position_id": 1, "employee_id": 1}],
        "contact": [{"contact_id": 1, "person_id": 1}],
        "product": [
            {"product_id": n, "product_code": f"P{n}" if n < 4 else None}
            for n in range(1, 5)
        ],
        **{
            name: []
            for name in (
                "agreement",
                "sales_order",
                "order_item",
                "sales_quote",
                "quote_item",
            )
        },
    }

    def add_row(table: str, id_column: str, **values: object) -> int:
        tables[table].append({id_column: len(tables[table]), **values})
        return tables[table][-1][id_column]

    def add_case(
        name: str, lines=(BASE_LINE_ITEM,), quotes=(), **overrides: object
    ) -> None:
        order_id = add_row("sales_order", "order_id")
        foreign_keys = {"order_id": order_id, "origin_quote_id": 1000 + order_id}
        add_row(
            "agreement",
            "agreement_id",
            agreement_num=name,
            **foreign_keys,
            **(BASE_AGREEMENT | overrides),
        )
        for line_item in lines:
            add_row("order_item", "order_item_id", order_id=order_id, **line_item)
        for quote in quotes:
            period = {
                "renewal_start": "2025-01-01",
                "renewal_end": quote["renewal_end"],
            }
            quote_id = add_row(
                "sales_quote", "quote_id", origin_quote_id=1000 + order_id, **period
            )
            line_item = {"product_id": quote["product_id"], "extended_price": 2400}
            add_row("quote_item", "quote_item_id", quote_id=quote_id, **line_item)

    for name, (case, _) in CASES.items():
        add_case(name, **case)
    return write_tables(tmp_path_factory.mktemp("cases"), tables)


@pytest.fixture(scope="module")
def case_report(spark, cases) -> list[dict]:
    return collect_rows(report_agreement_level(spark, cases, SETTINGS))


def filter_rows_by_case(rows: list[dict], case_name: str) -> list[dict]:
    return [row for row in rows if row["agreement_key"] == f"{case_name}:2"]


@pytest.mark.parametrize("name", CASES)
def test_agreement_level_values(case_report, name):
    actual = [
        [row[column] for column in MONEY_COLUMNS[1:]]
        for row in filter_rows_by_case(case_report, name)
    ]
    expected = [
        [None if v == "-" else Decimal(v) for v in row.split()]
        for row in CASES[name][1]
    ]
    assert sorted(actual) == sorted(expected)


def test_product_level_preserves_precision_and_flags_all_agreement_rows(spark, cases):
    report_df = report_product_level(spark, cases, replace(SETTINGS, flag_product="P2"))
    assert (
        report_df.columns.index("has_product")
        == report_df.columns.index("order_type") + 1
    )
    assert "has_product" not in report_product_level(spark, cases, SETTINGS).columns

    rows = collect_rows(report_df)
    assert [row["value_doc"] for row in filter_rows_by_case(rows, "half cent")] == [
        Decimal("-2.345")
    ]
    assert [row for row in rows if row["has_product"] != "N"] == filter_rows_by_case(
        rows, "two products"
    )


def test_excluded_product_does_not_set_flag(spark, cases):
    rows = collect_rows(
        report_product_level(spark, cases, replace(SETTINGS, flag_product="P3"))
    )
    assert {row["has_product"] for row in rows} == {"N"}


def test_business_unit_status_exclusions_and_rates_are_configurable(spark, cases):
    def get_usd_values(**overrides: object) -> dict[str, Decimal]:
        rows = collect_rows(
            report_agreement_level(spark, cases, replace(SETTINGS, **overrides))
        )
        return {
            row["agreement_key"].removesuffix(":2"): row["value_usd"] for row in rows
        }

    assert get_usd_values(business_unit="Alpine", rates=Rates({"GBP": Decimal(2)})) == {
        "other unit": 2000
    }
    assert get_usd_values(status="active") == {"lower-case status": 1280}
    assert get_usd_values(excluded_products=())["uncounted lines"] == 3 * 1280


def test_strict_mode_fails_on_zero_month_term(spark, cases, tmp_path):
    strict_settings = replace(SETTINGS, strict=True)
    with pytest.raises(SparkRuntimeException, match="zero months"):
        report_agreement_level(spark, cases, strict_settings).collect()
    with pytest.raises(Exception, match="zero months"):
        validate_agreements(spark, cases, strict_settings, output=str(tmp_path))
    assert TableStore(spark, tmp_path).names == []


def test_validation_writes_each_agreement_once_with_all_columns(spark, messy, tmp_path):
    validate_agreements(spark, messy, output=str(tmp_path))
    stored_df = TableStore(spark, tmp_path).read("agreement")
    agreements_df = open_tables(spark, messy)["agreement"]
    assert_same_rows(
        collect_rows(stored_df.select(agreements_df.columns)),
        collect_rows(agreements_df),
    )
    verdicts = {
        (row["verdict"], bool(row["failed_rules"])) for row in collect_rows(stored_df)
    }
    assert verdicts == {("passed", False), ("quarantined", True)}


@pytest.mark.parametrize("report", [report_agreement_level, report_product_level])
def test_report_rows_are_sorted(spark, messy, report):
    def sort_key(row: dict) -> list[tuple]:
        agreement_num, _, revision = row["agreement_key"].rpartition(":")
        values = [
            row["customer_code"],
            row["sub_end"],
            row["sub_start"],
            agreement_num or None,
        ]
        values += [int(revision) if revision else None, row.get("product_code")]
        return [(value is None, value) for value in values]

    keys = [sort_key(row) for row in collect_rows(report(spark, messy))]
    assert len(keys) > 50 and keys == sorted(keys)


def test_both_reports_with_string_ids_matches_standalone_report(spark, messy):
    tables = open_tables(spark, Extracts(messy, text_ids=True))
    assert dict(tables["agreement"].dtypes)["account_id"] == "string"
    with both_reports(tables, OPENING_2025) as reports:
        agreement_rows = collect_rows(reports[AGREEMENT_SHEET])
    assert tuple(agreement_rows[0]) == AGREEMENT_COLUMNS
    assert_same_rows(agreement_rows, collect_rows(report_agreement_level(spark, messy)))


def test_column_widths_skip_nulls_and_zeros(spark):
    df = spark.sql(
        """SELECT * FROM VALUES ('GBP', string(NULL), 0.0000, -0.50), (NULL, NULL, 0.0000, 9.00)
           AS t(currency, a, b, c)"""
    )
    widths = {
        row["column_name"]: row["width"] for row in collect_rows(column_widths(df))
    }
    assert widths == {"currency": 8, "a": 6, "b": 6, "c": 10}
