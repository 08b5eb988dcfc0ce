"""Tests for file extracts, JDBC sources, SQL queries, the CSV lookup and snapshot loading."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, rtrim

from termbook import Database, Extracts, open_tables
from termbook.functions.scope import has_status
from termbook.sinks.store import TableStore
from termbook.sources.lookup import read_lookup, source_csv_lookup
from termbook.sources.query import source_sql_query
from termbook.sources.schemas import (
    SALES_TABLES,
    SchemaError,
    enforce_schema,
    text_columns,
)
from termbook.sources.snapshot import load_snapshot, open_snapshot
from tests.support import (
    arrow_table,
    assert_same_rows,
    executed_plan,
    arrow_to_dataframe,
    collect_rows,
)


def create_agreement_df(spark, **overrides: object):
    df = arrow_to_dataframe(spark, arrow_table("agreement", [{"agreement_id": 1}]))
    return df.withColumns({name: lit(value) for name, value in overrides.items()})


def test_schema_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match=r"agreement\.currency"):
        enforce_schema(create_agreement_df(spark).drop("currency"), "agreement")


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("revision", 2**31),
        ("revision", 1.5),
        ("revision", "two"),
        ("total_value", Decimal("0.00001")),
        ("total_value", 1e15),
        ("total_value", float("nan")),
        ("sub_end", "2025-02-30"),
    ],
)
def test_invalid_or_lossy_cast_error_names_column(spark, column, value):
    with pytest.raises(SparkRuntimeException, match=rf"agreement\.{column}"):
        enforce_schema(
            create_agreement_df(spark, **{column: value}), "agreement"
        ).collect()


def test_enforce_schema_casts_compatible_values(spark):
    input_df = create_agreement_df(
        spark,
        revision=Decimal("2.0000000000"),
        total_value=12.1,
        sub_end=date(2024, 9, 8),
        aar_pct="",
    )
    conformed_df = enforce_schema(
        input_df.toDF(*map(str.upper, input_df.columns)), "agreement"
    )
    assert conformed_df.dtypes == create_agreement_df(spark).dtypes
    (row,) = collect_rows(
        conformed_df.select("revision", "total_value", "sub_end", "aar_pct")
    )
    assert list(row.values()) == [2, Decimal("12.1"), datetime(2024, 9, 8), None]


@pytest.mark.parametrize(
    ("format", "options"), [("orc", {}), ("csv", {"header": "true"})]
)
def test_reads_orc_and_csv_extracts(spark, messy, tmp_path, format, options):
    agreements_df = open_tables(spark, messy)["agreement"]
    lossless_options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreTrailingWhiteSpace": False,
    }
    agreements_df.write.save(
        f"{tmp_path}/agreement.{format}", format, **options, **lossless_options
    )
    extracted_df = open_tables(spark, Extracts(str(tmp_path), format, options))[
        "agreement"
    ]
    assert_same_rows(collect_rows(extracted_df), collect_rows(agreements_df))


def test_snapshot_is_replaced_atomically(spark, messy, data_dir, tmp_path):
    load_snapshot(spark, data_dir / "sf0.001", tmp_path)
    load_snapshot(spark, messy, tmp_path)
    tables = open_tables(spark, messy)
    single_row_tables = {name: tables[name].limit(1) for name in SALES_TABLES}
    with pytest.raises(Exception, match=r"agreement\.revision"):
        load_snapshot(
            spark,
            single_row_tables
            | {"agreement": create_agreement_df(spark, revision="two")},
            tmp_path,
        )

    snapshot = open_snapshot(spark, tmp_path)
    for name in SALES_TABLES:
        assert_same_rows(collect_rows(snapshot.raw(name)), collect_rows(tables[name]))


@pytest.fixture(scope="module")
def unpadded(spark, data_dir) -> dict:
    """Return sample tables without trailing spaces, which Derby ignores in string comparisons."""
    tables = open_tables(spark, data_dir / "sf0.001")
    return {
        name: tables[name].withColumns(
            {column: rtrim(column) for column in text_columns(tables[name])}
        )
        for name in ("agreement", "customer_account", "business_unit")
    }


@pytest.fixture(scope="module")
def database(unpadded) -> Database:
    """Load the sample tables into embedded Derby, which ships with Spark and needs no server."""
    url = "jdbc:derby:memory:sales"
    for name, df in unpadded.items():
        df = df.fillna("").toDF(*map(str.upper, df.columns))
        varchar_column_types = ", ".join(
            f"{column} VARCHAR(4000)" for column in text_columns(df)
        )
        df.write.option("createTableColumnTypes", varchar_column_types).jdbc(
            f"{url};create=true", name
        )
    return Database(url, connections=4)


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, database, unpadded):
    active_df = open_tables(spark, database).where("agreement", has_status("Active"))
    assert "numPartitions=4" in executed_plan(active_df)
    assert "EqualTo(STATUS,Active)" in executed_plan(active_df)
    expected_df = unpadded["agreement"].where("status = 'Active'")
    assert_same_rows(collect_rows(active_df), collect_rows(expected_df))


def test_jdbc_table_can_map_to_custom_relation(spark, database):
    subquery = (
        "(SELECT account_id AS bu_id, subclass AS bu_name FROM customer_account) units"
    )
    tables = open_tables(
        spark, Database(database.url, relations={"business_unit": subquery})
    )
    assert tables["business_unit"].count() == tables["customer_account"].count()


def test_sql_query_is_pushed_down_to_database(spark, database, unpadded):
    jdbc_df = source_sql_query(spark, database, split_column="agreement_count")
    assert "Join" not in executed_plan(jdbc_df) and "numPartitions=4" in executed_plan(
        jdbc_df
    )
    normalized_df = jdbc_df.toDF(*map(str.lower, jdbc_df.columns)).replace("", None)
    assert_same_rows(
        collect_rows(normalized_df), collect_rows(source_sql_query(spark, unpadded))
    )


def test_database_repr_hides_credentials():
    # These are dummy credentials used only in this test.
    assert "made-up" not in repr(
        Database("jdbc:x://host?password=made-up", {"password": "made-up"})
    )


def test_sql_query_supports_ctes_braces_and_order_by(spark, messy):
    sql = """WITH named AS (SELECT * FROM Business_Unit WHERE bu_name RLIKE '^U.{13}$')
             SELECT bu_id FROM named ORDER BY bu_id DESC -- largest first"""
    assert collect_rows(source_sql_query(spark, messy, sql)) == [
        {"bu_id": n} for n in (2, 1, 0)
    ]
    assert not spark.catalog.tableExists("business_unit")


def test_lookup_parses_strictly_and_stores_rejected_records(spark, messy, tmp_path):
    parsed = collect_rows(source_csv_lookup(spark, messy, output=str(tmp_path)))
    by_code = {row["product_code"]: tuple(row.values())[2:] for row in parsed}
    assert by_code["P17"] == ('Tax, "Plus"', -3, -1.25, "two\nlines")
    assert by_code["P18"] == (" NA ", None, None, "back\\slash")
    assert by_code["P19"] == by_code["P21"] == ("NA", None, None, None)
    assert by_code["P20"] == (None, 7, None, '"')
    assert by_code["P22"] == by_code[None] == (None, None, None, None)
    assert by_code["P27"][3] == 'long ", ' * 5000

    rejected = collect_rows(TableStore(spark, tmp_path).read("rejected"))
    assert sorted(row["csv_text"][:3] for row in rejected) == [
        ",,,",
        "P23",
        "P24",
        "P25",
        "P26",
    ]


def test_read_lookup_accepts_any_csv_with_header(spark, tmp_path):
    csv_path = tmp_path / "lookup.csv"
    csv_path.write_text('code,rank,note\nNA,1,"a, ""b""\nc"\nP2,,back\\slash\n')
    assert collect_rows(read_lookup(spark, str(csv_path))) == [
        {"code": "NA", "rank": 1, "note": 'a, "b"\nc'},
        {"code": "P2", "rank": None, "note": "back\\slash"},
    ]
    assert (
        read_lookup(
            spark, str(csv_path), "code string, rank string, note string"
        ).first()["rank"]
        == "1"
    )
