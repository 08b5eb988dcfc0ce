"""Read and parse the manually maintained CSV lookup published alongside the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, open_tables
from termbook.workspace import scratch_folder

LOOKUP_COLUMNS = ("product_code", "product_family", "sort_order", "weight", "note")

# Spark's CSV reader silently repairs misplaced quotes, so records are validated with a regex
# instead. Possessive quantifiers keep matching time linear in the length of the record.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}"
    + f"(?:,{_FIELD_PATTERN})?+" * (len(LOOKUP_COLUMNS) - 1)
    + r"\z"
)


def read_lookup(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read a CSV file with a header row, inferring the schema unless ``schema`` is given.

    Only empty fields are null, so ``NA`` remains a string. ``options`` are passed to Spark's CSV
    reader.
    """
    default_options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "inferSchema": schema is None,
    }
    return spark.read.options(**(default_options | options)).csv(path, schema=schema)


def parse_lookup(records_df: DataFrame) -> DataFrame:
    """Parse well-formed ``(record_id, csv_text)`` records into typed columns.

    String values are preserved. Empty and missing fields become null, as do numbers that are
    malformed or out of range for their type.
    """
    valid_df = _filter_data_records(records_df).where(
        col("csv_text").rlike(_RECORD_PATTERN)
    )
    valid_df = valid_df.withColumns(
        {
            name: regexp_extract("csv_text", _RECORD_PATTERN, i)
            for i, name in enumerate(LOOKUP_COLUMNS, 1)
        }
    )
    return valid_df.selectExpr(
        "record_id", *map(_unquote_sql, LOOKUP_COLUMNS)
    ).selectExpr(
        "record_id",
        "product_code",
        "product_family",
        r"IF(sort_order RLIKE r'\A-?[0-9]+\z', TRY_CAST(sort_order AS INT), NULL) AS sort_order",
        r"""IF(weight RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z'
                   AND abs(TRY_CAST(weight AS DOUBLE)) < double('Infinity'),
               TRY_CAST(weight AS DOUBLE), NULL) AS weight""",
        "note",
    )


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return records with too many fields or a misplaced double quote."""
    return _filter_data_records(records_df).where(
        ~col("csv_text").rlike(_RECORD_PATTERN)
    )


def source_csv_lookup(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the parsed lookup table and write rejected records to ``output`` for correction."""
    records_df = open_tables(spark, source)["lookup_csv"]
    store = TableStore(spark, output or scratch_folder(spark, "lookup"))
    store.write("rejected", rejected_records(records_df))
    store.commit()
    return parse_lookup(records_df)


def _filter_data_records(records_df: DataFrame) -> DataFrame:
    return records_df.where(f"csv_text NOT IN ('', '{','.join(LOOKUP_COLUMNS)}')")


def _unquote_sql(name: str) -> str:
    unquoted_expr = f"""replace(substring({name}, 2, length({name}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({name}, '"'), {unquoted_expr}, {name}), '') AS {name}"""
