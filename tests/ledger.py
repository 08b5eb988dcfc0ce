"""Builder for small synthetic sales datasets used in tests."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

from pyspark.sql import DataFrame

from tests.support import collect_rows, write_tables


class SalesDataBuilder:
    """Build sales tables for a test.

    Seeded with accounts 1-3, their owner, person 1 and products 1-3, which all pass report filters.
    """

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self.add("business_unit", bu_id=1, bu_name="United Kingdom")
        self.add("sales_position", position_id=1, employee_id=1)
        self.add("contact", contact_id=1, person_id=1, last_name="Owner")
        for n in (1, 2, 3):
            self.add("customer_account", account_id=n, bu_id=1, position_id=1)
            self.add("product", product_id=n, product_code=f"Q{n}")

    def add(self, table: str, **row: object) -> None:
        """Append a row to ``table``."""
        self.tables[table].append(row)

    def agree(
        self, account: int, start: str, end: str, *prices: object, **overrides: object
    ) -> None:
        """Add an active agreement in USD, with lines for products 1, 2, ... at ``prices``."""
        n = len(self.tables["agreement"]) + 1
        ids = {"agreement_id": n, "order_id": n, "account_id": account, "person_id": 1}
        terms = {
            "agreement_num": f"A{n}",
            "sub_start": start,
            "sub_end": end,
            "status": "Active",
        }
        self.add("agreement", **(ids | terms | overrides))
        self.add("sales_order", order_id=n)
        self._add_lines("order", n, prices)

    def quote(
        self, quote_id: int, origin_quote_id: int | None, *prices: object
    ) -> None:
        """Add a quote for 2026, with lines for products 1, 2, ... at ``prices``."""
        term = {"renewal_start": "2026-01-01", "renewal_end": "2026-12-31"}
        self.add(
            "sales_quote", quote_id=quote_id, origin_quote_id=origin_quote_id, **term
        )
        self._add_lines("quote", quote_id, prices)

    def written(self, output_dir: Path) -> str:
        """Write all tables and return the output directory."""
        return write_tables(output_dir, self.tables)

    def _add_lines(self, parent_type: str, parent_id: int, prices: tuple) -> None:
        for product_id, price in enumerate(prices, 1):
            ids = {
                f"{parent_type}_item_id": 10 * parent_id + product_id,
                f"{parent_type}_id": parent_id,
            }
            self.add(
                f"{parent_type}_item",
                **ids,
                product_id=product_id,
                extended_price=price,
            )


def collect_as_strings(df: DataFrame) -> list[str]:
    """Collect a small DataFrame as sorted row strings, rounding floats to three decimals."""
    return sorted(
        " ".join(
            str(round(value, 3) if isinstance(value, float) else value)
            for value in row.values()
        )
        for row in collect_rows(df)
    )
