"""Tests for the table store, row encryption, CSV output and scratch storage."""

from __future__ import annotations

import csv
import re
import secrets
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termbook.sinks.dated_csv import read_csv, write_csv
from termbook.sinks.protection import (
    EncryptionKey,
    WrongSecretError,
    encrypt_rows,
    unprotect,
)
from termbook.sinks.store import TableStore
from termbook.workspace import materialize, run_concurrently, scratch_scope
from tests.support import (
    assert_same_rows,
    executed_plan,
    arrow_to_dataframe,
    collect_rows,
    scratch_in,
)

EDGE_CASE_SCHEMA = pa.schema(
    {
        "Name (Doc)": pa.string(),
        "AAR%": pa.decimal128(18, 4),
        "a.b": pa.timestamp("us"),
        "note": pa.string(),
    }
)
texts = st.none() | st.text(" \t\r\n\",\\#'aé\U0001f333\u2028", min_size=1, max_size=6)
amounts = st.none() | st.integers(1 - 10**18, 10**18 - 1).map(
    lambda n: Decimal(n).scaleb(-4)
)
edge_case_rows = st.lists(
    st.tuples(texts, amounts, st.none() | st.datetimes(), texts),
    min_size=30,
    max_size=60,
)
EDGE_CASE_STRINGS = [
    "\r",
    "a\r",
    "\r\n",
    "\n",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "#",
    "NA",
    "null",
    "\0",
    "\ufeff",
]


def create_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(EDGE_CASE_SCHEMA.names, row)) for row in rows], EDGE_CASE_SCHEMA
    )
    return arrow_to_dataframe(spark, table)


def pairs(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "key int, value string")


def content(store: TableStore, table_name: str = "t") -> list[tuple]:
    return sorted(map(tuple, store.read(table_name).collect()), key=repr)


@given(edge_case_rows)
@example([(text, None, None, text) for text in (None, *EDGE_CASE_STRINGS)])
def test_csv_round_trips_with_spark_and_python_readers(spark, tmp_path_factory, rows):
    input_df = create_df(spark, rows)
    dataset_args = (tmp_path_factory.mktemp("csv"), "Report", datetime(2025, 1, 1))
    path = write_csv(input_df, *dataset_args)
    assert_same_rows(
        collect_rows(read_csv(spark, *dataset_args)), collect_rows(input_df)
    )

    records = []
    for part_path in Path(path).glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    assert sorted((r[0], r[-1]) for r in records) == sorted(
        (r[0] or "", r[-1] or "") for r in rows
    )


def test_csv_has_header_and_rerun_overwrites_only_same_date(spark, tmp_path):
    write_csv(pairs(spark, (1, "old")), str(tmp_path), "Report", datetime(2025, 1, 1))
    write_csv(
        pairs(spark, (2, "other day")), str(tmp_path), "Report", datetime(2025, 1, 2)
    )
    path = write_csv(
        pairs(spark, (None, 'a "b"')), str(tmp_path), "Report", datetime(2025, 1, 1)
    )

    assert sorted(tmp_path.glob("[!_]*")) == [Path(path), tmp_path / "Report 20250102"]
    for recursive in (False, True):
        assert (
            spark.read.csv(path, header=True, recursiveFileLookup=recursive).count()
            == 1
        )
    assert read_csv(spark, tmp_path, "Report", datetime(2025, 1, 2)).collect() == [
        (2, "other day")
    ]
    lines_per_file = [
        part_path.read_text().splitlines() for part_path in Path(path).rglob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {"key,value"}
    assert [line for lines in lines_per_file for line in lines[1:]] == [',"a ""b"""']
    assert read_csv(spark, tmp_path, "Report", datetime(2025, 1, 1)).collect() == [
        (None, 'a "b"')
    ]


@pytest.mark.parametrize("name", ["", "..", "../up", "a/b", "_hidden", "*"])
def test_write_csv_rejects_unsafe_output_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="name"):
        write_csv(pairs(spark), str(tmp_path), name, datetime(2025, 1, 1))


@given(edge_case_rows)
@example([(text, None, None, text) for text in (None, "", *EDGE_CASE_STRINGS)])
def test_encrypted_rows_round_trip(spark, rows):
    plaintext_df = create_df(spark, rows)
    secret = secrets.token_hex()
    key = EncryptionKey(secret)
    encrypted_df = materialize(encrypt_rows(plaintext_df, key))
    assert_same_rows(
        collect_rows(
            unprotect(
                encrypted_df,
                EncryptionKey.unlock(key.lock, secret),
                plaintext_df.schema,
            )
        ),
        collect_rows(plaintext_df),
    )


def test_encryption_is_nondeterministic_and_detects_tampering(spark):
    plaintext_df = pairs(spark, (1, "same"), (1, "same"))
    key = EncryptionKey(secrets.token_hex())
    encrypted_df = materialize(encrypt_rows(plaintext_df, key))
    assert encrypted_df.distinct().count() == 2

    with pytest.raises(WrongSecretError):
        EncryptionKey.unlock(key.lock, secrets.token_hex())
    tampered_df = encrypted_df.selectExpr("concat(sealed, X'00') AS sealed")
    for df, decryption_key in (
        (tampered_df, key),
        (encrypted_df, EncryptionKey(secrets.token_hex())),
    ):
        with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
            unprotect(df, decryption_key, plaintext_df.schema).collect()


def test_encryption_key_is_not_exposed_in_query_plans(spark, capsys):
    secret = secrets.token_hex()
    key = EncryptionKey(secret)
    (key_hex,) = spark.range(1).select(F.hex(key.column(spark))).first()
    encrypted_df = encrypt_rows(spark.range(3), key)
    encrypted_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        encrypted_df.explain(mode)
    output = f"{capsys.readouterr().out} {key!r} {key.lock}".upper()
    assert (
        "AESENCRYPT" in output
        and key_hex not in output
        and secret.upper() not in output
    )


def test_multi_table_writes_become_visible_atomically_on_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write("t", pairs(spark, (1, "a")))
    store.commit(step=1)
    store.append("t", pairs(spark, (2, "b")))
    store.write("u", pairs(spark, (3, "c")))

    before = TableStore(spark, tmp_path)
    assert (before.names, content(before), before.notes) == (
        ["t"],
        [(1, "a")],
        {"step": 1},
    )
    assert before.unused_folders() == [store.paths("t")[1]]
    store.commit()
    after = TableStore(spark, tmp_path)
    assert (content(after), content(after, "u")) == ([(1, "a"), (2, "b")], [(3, "c")])
    assert after.unused_folders() == []


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    for version in range(2, 20):
        first_writer.commit()
        assert TableStore(spark, tmp_path).version == version
    assert TableStore(spark, tmp_path).notes == {"by": "first"}


@pytest.mark.parametrize("shard_by", [None, "pmod(hash(key), 3)"])
def test_store_inserts_updates_and_deletes_rows_by_key(spark, tmp_path, shard_by):
    store = TableStore(spark, tmp_path)
    expected = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")]
    store.write("t", pairs(spark, *expected), shard_by=shard_by)
    for keys, rows in [
        ([1, 4], [(1, "e"), (4, "f"), (4, "f")]),
        ([2, None], [(None, "g")]),
        ([1], []),
        ([2], [(2, "h")]),
    ]:
        keys_df = pairs(spark, *((key, None) for key in keys)).selectExpr(
            "bigint(key) AS key"
        )
        store.replace("t", keys_df, pairs(spark, *rows))
        store.commit()
        expected = sorted(
            [row for row in expected if row[0] not in keys] + rows, key=repr
        )
        assert content(TableStore(spark, tmp_path)) == expected

    store.upsert("t", pairs(spark, (4, "i"), (None, "j")), keys=["key"])
    assert content(store) == [(2, "h"), (3, "c"), (4, "i"), (None, "j")]
    assert not re.search("Join|Exchange", executed_plan(store.read("t")))


def test_upsert_reads_and_rewrites_only_affected_shards(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    updates_df = pairs(spark, (5, "new"))
    store.write(
        "t", pairs(spark, *((key, "old") for key in range(8))), shard_by="key % 4"
    )
    original_paths = store.paths("t")
    assert sorted(row.key for row in store.read_shards("t", updates_df).collect()) == [
        1,
        5,
    ]
    store.upsert("t", updates_df, keys=["key"])
    assert (
        store.unused_folders()
        == [original_paths[1]]
        == sorted(set(original_paths) - set(store.paths("t")))
    )


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("termbook.sinks.store.APPENDS_PER_MERGE", 2)
    store = TableStore(spark, tmp_path)
    store.write("t", pairs(spark), shard_by="key % 2")
    for key in range(5):
        store.append("t", pairs(spark, (key, "a")))
    assert (
        content(store) == [(key, "a") for key in range(5)]
        and len(store.paths("t")) == 3
    )


def test_materialize_writes_to_session_scratch_directory(spark, tmp_path):
    with scratch_in(spark, tmp_path):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    with scratch_in(spark, tmp_path):
        outer_df = materialize(spark.range(3))
        with scratch_scope(spark):
            assert run_concurrently(spark, lambda: materialize(outer_df).count()) == [3]
    assert len(list(tmp_path.iterdir())) == 1 and outer_df.count() == 3
