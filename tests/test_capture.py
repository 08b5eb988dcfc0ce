"""Tests for change data capture by diffing two snapshots."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from termbook.changes.capture import diff_snapshots
from termbook.cli import main
from termbook.sources.schemas import SchemaError
from tests.support import write_tables


def extract(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "id long, name string, seats int")


def test_emits_only_changed_rows(spark):
    old = extract(
        spark, (1, "a", 1), (2, "", None), (3, "c", 3), (4, "d", 4), (6, None, None)
    )
    new = extract(spark, (5, "", 5), (4, "d ", None), (2, None, None), (1, "a", 1))
    assert sorted(diff_snapshots(old, new, ["id"]).collect()) == [
        ("D", [], 3, None, None),
        ("D", [], 6, None, None),
        ("I", [], 5, None, 5),
        ("U", ["name", "seats"], 4, "d ", None),
    ]


@pytest.mark.parametrize("flawed", [[(None, "a", 1)], [(1, "a", 1)] * 2])
def test_rejects_null_or_duplicate_keys(spark, flawed):
    with pytest.raises(Exception, match="new extract has a null or repeated id"):
        diff_snapshots(
            extract(spark, (1, "a", 1)), extract(spark, *flawed), ["id"]
        ).collect()


def test_rejects_schema_mismatch(spark):
    with pytest.raises(SchemaError, match="seats"):
        diff_snapshots(extract(spark), extract(spark).drop("seats"), ["id"])


def test_diff_command_writes_changes_for_given_table(spark, tmp_path):
    old, new = (
        write_tables(
            tmp_path / name, {"business_unit": [{"bu_id": 1, "bu_name": name}]}
        )
        for name in ("North", "South")
    )
    main(
        [
            "diff",
            "business_unit",
            old,
            new,
            "--text-ids",
            "--output",
            f"{tmp_path}/changes",
        ]
    )
    assert pq.read_table(tmp_path / "changes").to_pylist() == [
        {
            "change_type": "U",
            "changed_columns": ["bu_name"],
            "bu_id": "1",
            "bu_name": "South",
        }
    ]
