"""Test query plan properties that determine how the jobs scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import count, desc

from termbook import open_tables
from termbook.jobs import all_jobs
from termbook.operators.joins import join_group_summary
from termbook.operators.ordering import in_blocks, with_global_row_number
from termbook.reports.levels import report_agreement_level
from termbook.revenue.position import agreement_book
from termbook.workspace import session_settings
from tests.support import assert_matches_reference, executed_plan, scratch_in

# Simulate large tables: disable auto-broadcast and partition coalescing, and lower skew thresholds.
LARGE_DATASET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_table_scans(spark, df, table: str) -> list[str]:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        lines = executed_plan(df).splitlines()
    return [line for line in lines if f"/{table}.parquet" in line]


def test_report_filters_are_pushed_down_to_scans(spark, messy):
    report_df = report_agreement_level(spark, messy)
    expected_filters = {
        "agreement": [
            "EqualTo(status,Active)",
            "GreaterThan(sub_end,2025-01-01",
            "IsNull(trial_flag)",
        ],
        "business_unit": ["EqualTo(bu_name,United Kingdom)"],
        "product": ["Not(In(product_code"],
    }
    for table, filters in expected_filters.items():
        scans = get_table_scans(spark, report_df, table)
        assert scans and all(
            predicate in scan.split("PushedFilters")[1]
            for scan in scans
            for predicate in filters
        )


@pytest.mark.parametrize("job", ["report_agreement_level", "report_product_level"])
def test_quote_join_inputs_are_filtered_and_exclude_name_columns(
    spark, messy, tmp_path, job
):
    with scratch_in(spark, tmp_path):
        plan = all_jobs()[job](spark, messy)._jdf.queryExecution().optimizedPlan()
    assert not list(tmp_path.iterdir())
    lines = plan.numberedTreeString().splitlines()
    (join_index,) = (
        n
        for n, line in enumerate(lines)
        if re.search("Join .*product_id.*_slice", line)
    )
    for side in (plan.p(join_index).left(), plan.p(join_index).right()):
        assert (
            "product_code" in side.toString()
            and "_name" not in side.output().toString()
        )


def test_global_row_number_avoids_extra_shuffle(spark):
    with session_settings(spark, LARGE_DATASET_CONF):
        numbered_df = with_global_row_number(
            in_blocks(spark.range(1, 1000), desc("id")), "place"
        )
        assert all(row.id + row.place == 1000 for row in numbered_df.collect())
    assert not re.search(r"Sort .*_position", executed_plan(numbered_df))


def test_agreement_book_scans_only_required_tables_and_columns(spark, messy):
    book_df = agreement_book(spark, messy)
    (product_scan,) = get_table_scans(spark, book_df, "product")
    assert product_scan.endswith(
        "ReadSchema: struct<product_id:bigint,product_code:string>"
    )
    assert len(get_table_scans(spark, book_df, "order_item")) == 1
    assert not get_table_scans(spark, book_df, "customer_account")


def test_bucketed_order_lines_are_aggregated_without_shuffle(spark, messy):
    tables = open_tables(spark, messy)
    tables["order_item"].write.bucketBy(4, "order_id").saveAsTable("bucketed_lines")
    other_tables = {name: tables[name] for name in ("agreement", "product")}
    book_df = agreement_book(
        spark, other_tables | {"order_item": spark.table("bucketed_lines")}
    )

    shuffle = "Exchange hashpartitioning(order_id"
    assert shuffle in executed_plan(agreement_book(spark, tables))
    assert shuffle not in executed_plan(book_df)
    assert_matches_reference(book_df.toArrow(), "agreement_book", messy)


def test_join_group_summary_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 90000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    summary_df = df.groupBy("key").agg(count("*").alias("size"))
    with session_settings(spark, LARGE_DATASET_CONF):
        result_df = join_group_summary(df, summary_df, "key").selectExpr(
            "sum(size)", "max(id)"
        )
        assert tuple(result_df.collect()[0]) == (30000**2 + 60000, 89999)
    assert re.search(r"Join\(skew=true\)", executed_plan(result_df))
