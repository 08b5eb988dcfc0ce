"""Account attribute lookups by ``account_id``. Attributes are null when a key has no match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termbook.sources.tables import Tables


def with_sector(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the account's sector (``subclass``) and size (``secondary_subclass``)."""
    accounts = tables["customer_account"].selectExpr(
        "account_id", "subclass", "secondary_subclass"
    )
    return df.join(accounts, "account_id", "left")


def with_unit_and_sector(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the account's business unit (``bu_name``), sector and size."""
    accounts = tables["customer_account"].join(tables["business_unit"], "bu_id", "left")
    accounts = accounts.selectExpr(
        "account_id", "bu_name", "subclass", "secondary_subclass"
    )
    return df.join(accounts, "account_id", "left")


def account_owners(tables: Tables) -> DataFrame:
    """Map each ``account_id`` with a sales position to that position's employee, ``owner_id``."""
    accounts = tables["customer_account"].join(tables["sales_position"], "position_id")
    return accounts.selectExpr("account_id", "employee_id AS owner_id")
