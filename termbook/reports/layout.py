"""Columns, headers and sort order of the two reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

PRODUCT_SHEET = "Product Level"
AGREEMENT_SHEET = "Agreement Level"
LOOKUP_SHEET = "Mapping"

# Maps each report column to its display label, in output order.
LABELS = {
    "customer_code": "Customer",
    "customer_name": "Customer Name",
    "subclass": "Subclass",
    "secondary_subclass": "Secondary Subclass",
    "owner_last_name": "Last Name",
    "owner_first_name": "First Name",
    "owner_job_title": "Position",
    "agreement_key": "Agreement",
    "multi_term_flag": "MYD",
    "multi_term_end": "MYD End",
    "sub_start": "Sub Start",
    "sub_end": "Sub End",
    "contact_last_name": "Contact Last Name",
    "contact_first_name": "Contact First Name",
    "contact_email": "Contact Email",
    "contact_phone": "Contact Phone",
    "term_months": "Length",
    "term_type": "Term",
    "aar_pct": "AAR%",
    "order_type": "Order Type",
    "has_product": "Has Product",
    "product_code": "Product PGUID",
    "product_name": "Product Name",
    "product_class": "Product Class",
    "gtm_type": "GTM Type",
    "item_type": "Item Type",
    "package_level": "Package Level",
    "product_type": "Product Type",
    "currency": "FX",
    "total_value": "Total Agreement Value",
    "monthly_commitment": "Monthly Commitment",
    "value_doc": "Value (Doc)",
    "annualized_doc": "Annualized (Doc)",
    "renewal_doc": "Renewal (Doc)",
    "annualized_renewal_doc": "Annualized Renewal (Doc)",
    "value_usd": "Value (USD)",
    "annualized_usd": "Annualized (USD)",
    "renewal_usd": "Renewal (USD)",
    "annualized_renewal_usd": "Annualized Renewal (USD)",
}

_PRODUCT_LEVEL_ONLY = (
    "owner_job_title",
    "has_product",
    "product_code",
    "product_name",
    "product_class",
    "gtm_type",
    "item_type",
    "package_level",
    "product_type",
)

AGREEMENT_COLUMNS = tuple(name for name in LABELS if name not in _PRODUCT_LEVEL_ONLY)
DATE_COLUMNS = ("multi_term_end", "sub_start", "sub_end")
MONEY_COLUMNS = AGREEMENT_COLUMNS[AGREEMENT_COLUMNS.index("total_value") :]

# Composite key of the joined lines that both reports are built from.
LINE_IDS = ("agreement_id", "contact_id", "order_item_id", "quote_id", "quote_item_id")

AGREEMENT_ORDER = ("customer_code", "sub_end", "sub_start", "agreement_num", "revision")
PRODUCT_ORDER = (*AGREEMENT_ORDER, "product_code")


def ascending(*columns: str) -> list[Column]:
    """Build report sort keys: ascending, nulls last, with strings compared by code point."""
    return [asc_nulls_last(name) for name in columns]


def with_labels(report: DataFrame, labels: Mapping[str, str] = LABELS) -> DataFrame:
    """Rename columns to their display labels. Columns without a label keep their name."""
    return report.toDF(*(labels.get(name, name) for name in report.columns))
