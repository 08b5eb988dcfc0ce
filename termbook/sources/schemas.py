"""Source table schemas and schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from termbook.functions.text import sql_text

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(18, 4)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_AGREEMENT_FIELDS = {
    "agreement_id": _ID,
    "account_id": _ID,
    "order_id": _ID,
    "person_id": _ID,
    "origin_quote_id": _ID,
    "agreement_num": _TEXT,
    "revision": IntegerType(),
    "multi_term_flag": _TEXT,
    "multi_term_end": _TIME,
    "sub_start": _TIME,
    "sub_end": _TIME,
    "term_type": _TEXT,
    "aar_pct": DecimalType(9, 4),
    "currency": _TEXT,
    "total_value": _MONEY,
    "trial_flag": _TEXT,
    "status": _TEXT,
}

_PRICED_LINE_FIELDS = {
    "product_id": _ID,
    "extended_price": _MONEY,
    "quantity": DecimalType(12, 2),
    "unit_price": _MONEY,
}

SALES_TABLES = {
    "agreement": _table(**_AGREEMENT_FIELDS),
    "customer_account": _table(
        account_id=_ID,
        bu_id=_ID,
        position_id=_ID,
        customer_code=_TEXT,
        customer_name=_TEXT,
        subclass=_TEXT,
        secondary_subclass=_TEXT,
    ),
    "business_unit": _table(bu_id=_ID, bu_name=_TEXT),
    "sales_position": _table(position_id=_ID, employee_id=_ID),
    "contact": _table(
        contact_id=_ID,
        person_id=_ID,
        last_name=_TEXT,
        first_name=_TEXT,
        job_title=_TEXT,
        email=_TEXT,
        phone=_TEXT,
    ),
    "sales_order": _table(order_id=_ID, order_type=_TEXT),
    "order_item": _table(order_item_id=_ID, order_id=_ID, **_PRICED_LINE_FIELDS),
    "product": _table(
        product_id=_ID,
        product_code=_TEXT,
        product_name=_TEXT,
        product_class=_TEXT,
        gtm_type=_TEXT,
        item_type=_TEXT,
        package_level=_TEXT,
        product_type=_TEXT,
    ),
    "sales_quote": _table(
        quote_id=_ID,
        origin_quote_id=_ID,
        renewal_start=_TIME,
        renewal_end=_TIME,
        created_at=_TIME,
    ),
    "quote_item": _table(quote_item_id=_ID, quote_id=_ID, **_PRICED_LINE_FIELDS),
}

SCHEMAS = SALES_TABLES | {
    "agreement_change": _table(
        change_id=_ID,
        change_type=_TEXT,
        changed_at=_TIME,
        received_at=_TIME,
        **_AGREEMENT_FIELDS,
    ),
    "lookup_csv": _table(record_id=_ID, csv_text=_TEXT),
    "price_test": _table(
        agreement_id=_ID, rise_pct=DecimalType(9, 4), assigned_at=_TIME
    ),
}


class SchemaError(ValueError):
    """Raised when a source table does not match its declared schema."""


def enforce_schema(df: DataFrame, table: str, text_ids: bool = False) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types.

    A missing column raises immediately. A malformed, out-of-range or overly precise value fails
    the job that reads it. Both errors name the table and column. Column matching is
    case-insensitive, since many databases return uppercase names. With ``text_ids``, ID columns
    are read as strings.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    select_exprs = []
    for field in SCHEMAS[table]:
        if field.name not in source_fields:
            raise SchemaError(f"{table}.{field.name} is missing from the source")
        target_type = _TEXT if text_ids and field.dataType == _ID else field.dataType
        select_exprs.append(
            f"{_checked_cast(source_fields[field.name], target_type, table)} AS {field.name}"
        )
    return df.selectExpr(*select_exprs)


def _checked_cast(field: StructField, target_type: DataType, table: str) -> str:
    column = f"`{field.name}`"
    if field.dataType == target_type:
        return column
    message = f"{table}.{field.name.lower()} has a value that {target_type.simpleString()} cannot hold"
    string_expr = f"nullif(CAST({column} AS STRING), '')"
    cast_expr = f"TRY_CAST({string_expr} AS {target_type.simpleString()})"
    is_valid = f"{cast_expr} IS NOT NULL"
    if isinstance(target_type, NumericType):
        is_exact = isinstance(field.dataType, (IntegralType, DecimalType))
        numeric_expr = (
            column if is_exact else f"TRY_CAST({string_expr} AS DECIMAL(38,18))"
        )
        cast_expr = f"TRY_CAST({numeric_expr} AS {target_type.simpleString()})"
        is_valid = f"{cast_expr} = {numeric_expr}"
    return f"IF({is_valid} OR {string_expr} IS NULL, {cast_expr}, raise_error({sql_text(message)}))"


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in ``df``."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def empty_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, since the sales database equates them. Whitespace is kept."""
    string_columns = text_columns(df)
    if not string_columns:
        return df
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if name in string_columns else name
            for name in df.columns
        )
    )
