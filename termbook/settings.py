"""Run parameters: as-of time, reporting scope and exchange rates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from decimal import Decimal


@dataclass(frozen=True)
class Rates:
    """Exchange rates in US dollars per unit of each billing currency.

    Currency codes must match exactly. ``default`` applies to all other currencies, including null.
    If it is ``None``, their USD amounts are null.
    """

    per_currency: Mapping[str, Decimal]
    default: Decimal | None = Decimal(1)

    def __post_init__(self) -> None:
        for rate in (*self.per_currency.values(), self.default):
            if rate is not None and not (0 < rate < 1000 and round(rate, 6) == rate):
                raise ValueError(
                    f"rate {rate} must lie between 0 and 1000, with up to 6 decimals"
                )


# Fixed planning rates used by the standard reports.
STANDARD_RATES = Rates({"GBP": Decimal("1.28"), "EUR": Decimal("1.12281")})


@dataclass(frozen=True)
class Settings:
    """Configuration for a reporting run.

    Attributes:
        as_of: Timezone-naive run timestamp. Captured once, so all outputs of a run are consistent.
        business_unit: Exact name of the unit to report on; ``None`` reports on all units.
        status: Status value that identifies an active agreement.
        excluded_products: Product codes whose line items are excluded.
        rates: Exchange rates to USD.
        flag_product: If set, the product-level report flags agreements containing this code.
        strict: Fail on a term of zero months instead of leaving the commitment null.
    """

    as_of: datetime = field(default_factory=datetime.now)
    business_unit: str | None = "United Kingdom"
    status: str = "Active"
    excluded_products: tuple[str, ...] = ()
    rates: Rates = STANDARD_RATES
    flag_product: str | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must have no time zone, like the times in the source tables"
            )

    @property
    def run_date(self) -> date:
        """The calendar date of the run."""
        return self.as_of.date()

    @property
    def run_stamp(self) -> str:
        """The run date formatted for output names, such as ``20250101``."""
        return f"{self.as_of:%Y%m%d}"

    def at(self, day: date) -> Settings:
        """Return a copy with ``as_of`` set to the start of ``day``."""
        return replace(self, as_of=datetime(day.year, day.month, day.day))


# Default job settings: the opening position of 2025.
OPENING_2025 = Settings(
    as_of=datetime(2025, 1, 1),
    excluded_products=tuple(f"P{number}" for number in range(1, 17)),
)

# The position one quarter later, after applying three months of the change feed.
APRIL_2025 = OPENING_2025.at(date(2025, 4, 1))
