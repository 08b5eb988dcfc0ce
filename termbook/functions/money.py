"""Monetary measures using exact decimal arithmetic.

Each measure multiplies before dividing and is rounded once, half away from zero, as in Spark's
decimal casts. No measure is derived from another rounded measure. Decimal overflow fails the job
instead of silently dropping the amount from a total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from termbook.functions.text import sql_text
from termbook.settings import Rates

MONEY_TYPE = "DECIMAL(18,2)"

# Wide enough for any sum that fits MONEY_TYPE, and narrow enough that dividing by a term keeps the
# 14 decimal places needed to distinguish an exact half cent from a value close to it.
_OPERAND_TYPE = "DECIMAL(20,4)"


def line_value(
    extended_price: str = "extended_price",
    quantity: str = "quantity",
    unit_price: str = "unit_price",
) -> Column:
    """Return the extended price if not null (even if zero), otherwise quantity times unit price."""
    return expr(
        f"coalesce({extended_price}, CAST({quantity} * {unit_price} AS DECIMAL(18,4)))"
    )


def fx_rate(currency: str, rates: Rates) -> Column:
    """Return the exchange rate in US dollars per unit of ``currency``."""
    rate_sql = "NULL" if rates.default is None else f"{rates.default:f}"
    if rates.per_currency:
        when_clauses = (
            f"WHEN {sql_text(code)} THEN {usd:f}"
            for code, usd in rates.per_currency.items()
        )
        rate_sql = f"CASE {currency} {' '.join(when_clauses)} ELSE {rate_sql} END"
    return expr(f"CAST({rate_sql} AS DECIMAL(9,6))")


def to_cents(amount: str) -> Column:
    """Round ``amount`` to 2 decimal places."""
    return expr(f"CAST({amount} AS {MONEY_TYPE})")


def to_usd(amount: str, rate: str) -> Column:
    """Convert ``amount`` to US dollars at ``rate``."""
    return to_cents(f"CAST({amount} AS {_OPERAND_TYPE}) * {rate}")


def annualize(amount: str, months: str, rate: str = "1") -> Column:
    """Scale ``amount`` from a term of ``months`` to twelve months and convert it at ``rate``.

    A zero-length term returns null and a negative term flips the sign.
    """
    return to_cents(
        f"CAST({amount} AS {_OPERAND_TYPE}) * {rate} * 12 / nullif({months}, 0)"
    )


def monthly_commitment(total: str, months: str, strict: bool = False) -> Column:
    """Divide ``total`` by ``months``. A zero-length term returns null, or fails if ``strict``."""
    on_zero = (
        "raise_error('an agreement has a term of zero months')" if strict else "NULL"
    )
    return to_cents(f"IF({months} = 0, {on_zero}, {total} / {months})")


def prorate(amount: str, numerator: str, denominator: str) -> Column:
    """Return ``amount * numerator / denominator`` to the cent, or null if ``denominator`` is zero.

    Integer division truncates the quotient to 3 decimal places, so it rounds to the correct cent
    for any divisor. Decimal division by a high-precision divisor would cause double rounding.
    """
    return to_cents(
        f"(({amount}) * ({numerator}) * 1000 DIV nullif({denominator}, 0)) * 0.001"
    )


def total(amount: str) -> Column:
    """Sum ``amount`` to 2 decimal places, returning null if there are no non-null values."""
    return to_cents(f"sum({amount})")


def total_or_zero(amount: str) -> Column:
    """Sum ``amount`` to 2 decimal places, returning zero if there are no non-null values."""
    return to_cents(f"coalesce(sum({amount}), 0)")
