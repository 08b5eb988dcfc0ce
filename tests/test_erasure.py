"""Tests for erasing the personal data of lapsed contacts. All contacts are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq

from termbook import OPENING_2025, open_tables
from termbook.cli import main
from termbook.reports.exports import HISTORY_TABLE, write_report_history
from termbook.sinks.store import TableStore
from tests.ledger import SalesDataBuilder, collect_as_strings
from tests.support import assert_same_rows, collect_rows


def test_erases_lapsed_contacts_from_all_current_files(spark, tmp_path, capsys):
    builder = SalesDataBuilder()
    history = tmp_path / "history"
    for person_id, name in enumerate(
        ["Lapsed", "Renewed", "Open-ended", "Namesake", "Namesake"], 2
    ):
        builder.add(
            "contact",
            contact_id=person_id,
            person_id=person_id,
            last_name=name,
            phone="",
        )
    for person_id in (1, 2, 3, 4, 5):
        builder.agree(1, "2024-04-01", "2025-03-31", 100, person_id=person_id)
    builder.agree(1, "2025-04-01", "2025-07-01", person_id=3, status="Pending")
    builder.agree(1, "2025-04-01", None, person_id=4)
    source = builder.written(tmp_path / "source")
    store = TableStore(spark, history)
    report_dates = [date(2025, 1, 1), date(2025, 2, 1)]
    write_report_history(store, open_tables(spark, source), OPENING_2025, report_dates)
    expected = collect_rows(store.read(HISTORY_TABLE).replace("Lapsed", None))

    for _ in range(2):
        main(["erase", str(history), "--extracts", source, "--cutoff", "2025-07-01"])
        store = TableStore(spark, history)
        output = json.loads(capsys.readouterr().out)
        assert_same_rows(collect_rows(store.read(HISTORY_TABLE)), expected)
        erased_df = (
            store.read("contact").where("last_name IS NULL").select("contact_id")
        )
        assert (
            collect_as_strings(erased_df)
            == collect_as_strings(store.read("erased_contacts"))
            == ["2", "5"]
        )

    rows_by_file = {
        str(file): pq.read_table(file).to_pylist()
        for file in history.rglob("*.parquet")
    }
    files_with_pii = [
        file for file, rows in rows_by_file.items() if "Lapsed" in str(rows)
    ]
    superseded_folders = tuple(output["superseded_folders"])
    assert files_with_pii and all(
        file.startswith(superseded_folders) for file in files_with_pii
    )
