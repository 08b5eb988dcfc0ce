"""Test column expressions against worked examples and exact rational arithmetic."""

from __future__ import annotations

import calendar
import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import Column
from pyspark.sql import functions as F

from termbook import STANDARD_RATES, Rates, Settings
from termbook.functions import dates, money, text
from tests.support import arrow_to_dataframe

TIME = pa.timestamp("us")
MONEY = pa.decimal128(18, 4)


def evaluate_expression(
    spark, expr: Column, rows: list[tuple], **types: pa.DataType
) -> list:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return arrow_to_dataframe(spark, table).select(expr).toArrow()[0].to_pylist()


def round_half_up(value: Fraction, places: int) -> Decimal:
    """Round ``value`` to ``places`` decimal places, with ties away from zero."""
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-places)


def expected_term_months(start: datetime, end: datetime) -> Decimal:
    end += timedelta(days=1)
    months = Fraction(12 * (end.year - start.year) + end.month - start.month)
    both_month_ends = all(
        t.day == calendar.monthrange(t.year, t.month)[1] for t in (start, end)
    )
    if start.day != end.day and not both_month_ends:
        remainder = end.replace(2000, 1) - start.replace(2000, 1)
        months += Fraction(remainder // timedelta(microseconds=1), 31 * 86400 * 10**6)
    return round_half_up(months, 1)


def decimals(limit: int, places: int) -> st.SearchStrategy[Decimal]:
    return st.integers(-limit * 10**places, limit * 10**places).map(
        lambda n: Decimal(n).scaleb(-places)
    )


def row_batches(*columns: st.SearchStrategy) -> st.SearchStrategy[list[tuple]]:
    return st.lists(st.tuples(*columns), min_size=30, max_size=60)


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        ("2024-01-01", "2024-12-31", "12.0"),
        ("2024-01-01", "2026-12-31", "36.0"),
        ("2024-01-15", "2024-07-31", "6.5"),
        ("2024-01-31", "2024-02-28", "1.0"),
        ("2024-03-10", "2024-03-10", "0.0"),
        ("2024-04-30", "2024-04-30", "0.1"),
        ("2024-03-01", "2024-01-31", "-1.0"),
        ("2024-01-01", "2024-02-01 18:00:00", "1.1"),
        ("2024-01-01", "2024-01-01 13:12:00", "0.1"),
        ("2024-01-01", "2024-01-01 13:11:59.999999", "0.0"),
        ("2024-01-03 13:12:00", "2024-01-01", "-0.1"),
        ("2024-09-08 00:00:00", "2024-09-08 13:12:00", "0.1"),
        ("2024-01-01", "9999-12-31", None),
        ("2024-01-01", None, None),
    ],
)
def test_term_months_examples(spark, start, end, months):
    row = (datetime.fromisoformat(start), end and datetime.fromisoformat(end))
    assert evaluate_expression(
        spark, dates.term_months("s", "e"), [row], s=TIME, e=TIME
    ) == [months and Decimal(months)]


@given(row_batches(*[st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))] * 2))
def test_term_months_is_exact(spark, rows):
    actual = evaluate_expression(
        spark, dates.term_months("s", "e"), rows, s=TIME, e=TIME
    )
    assert actual == [expected_term_months(*row) for row in rows]


@given(row_batches(decimals(10**10, 4), decimals(9999, 1), decimals(99, 6)))
def test_annualize_is_rounded_once(spark, rows):
    types = {"v": MONEY, "m": pa.decimal128(5, 1), "fx": pa.decimal128(9, 6)}
    assert evaluate_expression(
        spark, money.annualize("v", "m", "fx"), rows, **types
    ) == [
        round_half_up(Fraction(v) * Fraction(fx) * 12 / Fraction(m), 2) if m else None
        for v, m, fx in rows
    ]


@given(row_batches(decimals(10**7, 4), decimals(10**4, 4), decimals(10**13, 4)))
def test_prorate_is_rounded_once(spark, rows):
    just_under_half_a_cent = (Decimal("49999999999.9999"), Decimal(1), Decimal(10**13))
    rows = [*rows, just_under_half_a_cent]
    assert evaluate_expression(
        spark, money.prorate("v", "p", "w"), rows, v=MONEY, p=MONEY, w=MONEY
    ) == [
        round_half_up(Fraction(v) * Fraction(p) / Fraction(w), 2) if w else None
        for v, p, w in rows
    ]


def test_decimal_overflow_raises_instead_of_returning_null(spark):
    with pytest.raises(ArithmeticException):
        spark.range(1).select(
            money.line_value("NULL", "9999999999.00", "99999999.0000")
        ).collect()


def test_rates_match_exactly_and_fall_back_to_the_default(spark):
    codes = [("GBP",), ("EUR",), ("gbp",), (None,)]

    def evaluate_fx_rates(rates: Rates) -> list:
        return evaluate_expression(
            spark, money.fx_rate("c", rates), codes, c=pa.string()
        )

    assert evaluate_fx_rates(STANDARD_RATES) == [
        Decimal("1.28"),
        Decimal("1.12281"),
        1,
        1,
    ]
    assert evaluate_fx_rates(Rates({"EUR": Decimal(2)}, default=None)) == [
        None,
        2,
        None,
        None,
    ]
    assert evaluate_fx_rates(Rates({})) == [1, 1, 1, 1]


@pytest.mark.parametrize("rate", ["0", "-1", "1000", "1.0000001"])
def test_rejects_rate_outside_supported_range_or_scale(rate):
    with pytest.raises(ValueError, match="rate"):
        Rates({"GBP": Decimal(rate)})


def test_rejects_timezone_aware_as_of():
    with pytest.raises(ValueError, match="zone"):
        Settings(as_of=datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_agreement_key_keeps_separator_when_parts_are_null(spark):
    rows = [("A1", 2), ("A1", None), (None, None)]
    keys = evaluate_expression(
        spark, text.agreement_key("n", "r"), rows, n=pa.string(), r=pa.int32()
    )
    assert keys == ["A1:2", "A1:", ":"]


def test_formats_amounts_and_dates_for_display(spark):
    amounts = [
        (Decimal(v),) for v in ("2.5", "-1234.5", "0", "-0.4", "99999999999999.4999")
    ] + [(None,)]
    formatted = evaluate_expression(spark, text.format_amount("v"), amounts, v=MONEY)
    assert formatted == ["3", "-1,235", "-", "0", "99,999,999,999,999", None]
    timestamps = [(datetime(2024, 3, 5, 23, 59),), (datetime(2100, 9, 30),), (None,)]
    assert evaluate_expression(spark, text.format_date("t"), timestamps, t=TIME) == [
        "05-Mar-24",
        "30-Sep-00",
        None,
    ]


@given(row_batches(st.text("aé@. \n", max_size=7)))
def test_usable_email(spark, rows):
    def is_usable(email: str) -> bool:
        local_part, _, domain = email.strip(" ").partition("@")
        has_valid_chars = " " not in local_part + domain and "@" not in domain
        return bool(local_part) and has_valid_chars and "." in domain[1:-1]

    rows = [*rows, (" a@b.c ",), ("a@...",)]
    assert evaluate_expression(
        spark, text.is_usable_email("e"), rows, e=pa.string()
    ) == [is_usable(*r) for r in rows]


def test_sql_literal_round_trips_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "\\u0041 \\% \\n",
        "${spark.app.name}",
        "two\nlines",
        "'; --",
        "",
    ]
    assert (
        list(spark.range(1).select(*(F.expr(text.sql_text(v)) for v in values)).first())
        == values
    )
