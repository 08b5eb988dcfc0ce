"""End-to-end CLI tests, from publishing a bundle to reading it back."""

from __future__ import annotations

import json
import secrets

import pyarrow.parquet as pq
import pytest

from termbook.cli import main
from termbook.jobs import all_jobs
from tests.support import assert_matches_reference

OPENING_ARGS = ["--as-of", "2025-01-01", "--exclude", *(f"P{n}" for n in range(1, 17))]

pytestmark = pytest.mark.usefixtures("spark")


def test_runs_job_on_snapshot(messy, tmp_path):
    snapshot = str(tmp_path / "snapshot")
    result = str(tmp_path / "result")
    main(["run", "source_table_scan", "--extracts", messy, "--output", snapshot])
    main(
        [
            "run",
            "agreement_book",
            "--snapshot",
            snapshot,
            "--save",
            result,
            *OPENING_ARGS,
        ]
    )
    assert_matches_reference(pq.read_table(result), "agreement_book", messy)


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys() == all_jobs().keys() > {"report_publish", "renewal_chains"}
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "no job"),
        (["agreement_book", "--output", "somewhere"], "takes no output"),
        (["audit_order_lines", "--unit", "Alpine"], "takes no settings"),
        (["agreement_book", "--format", "orc"], "Path does not exist"),
        (["agreement_book", "--rates", "GBP=0"], "rate 0"),
        (["agreement_book", "--rates", "GBP"], "not like"),
    ],
)
def test_invalid_arguments_exit_with_error_message(messy, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--extracts", messy])
    assert complaint in capsys.readouterr().err
