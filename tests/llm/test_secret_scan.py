"""Tests for secret detection and classification by owner count. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from termbook.llm.queries import secret_findings
from termbook.llm.secret_scan import scan_secrets
from tests.llm.support import table

FILES_SCHEMA = "doc_id long, text string, repository string, owner string"

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?i)(?:passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def made_up(seed: int, length: int = 30) -> str:
    return "".join(random.Random(seed).choices("GHJKLMNPQRSTUVWZ23456789", k=length))


def test_base_spans_match_reference_patterns(spark, tmp_path):
    parts = ["Token", "api_key", "paſſword", "=", ": ", "'", " ", "😀"]
    parts += ["AKIA", "0a1b2c3d" * 2, "Q7" * 6]
    texts = ["".join(random.Random(n).choices(parts, k=40)) for n in range(300)] + [
        "",
        None,
    ]
    rows = [(n, text, None) for n, text in enumerate(texts)]
    table(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert len(actual) == len(texts) and all(
        map(any, zip(*(row[1:4] for row in actual)))
    )
    for row, text in zip(actual, texts):
        spans = sorted(
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, (pattern, min_length)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[1]) >= min_length
        )
        expected = ",".join(span for *_, span in spans)
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert list(row[1:4]) == [expected.count(kind) for kind in REFERENCE_PATTERNS]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    tutorial = f"password = {made_up(1)} and ghp_{made_up(2)}"
    rows = [(n, tutorial, "docs", f"owner{n}") for n in range(6)]
    rows += [(10 + n, f"ghp_{made_up(3)}", f"repo{n % 8}", "acme") for n in range(20)]
    rows += [
        (40, f"token: {made_up(4)}", "app", "a"),
        (41, f"Bearer {made_up(4)}", "fork", "b"),
    ]
    rows += [(50, "secret=your_key_here db://me:changeme1@host", "app", "a")]
    findings = {
        doc_id: [(f.kind, f.repositories, f.owners, f.verdict) for f in doc_findings]
        for doc_id, doc_findings in scan_secrets(
            table(spark, rows, FILES_SCHEMA)
        ).collect()
    }
    assert findings[0] == [("assign", 6, 6, "example")]
    assert findings[10] == [("prefixed", 8, 1, "live")]
    assert findings[41] == [("bearer", 2, 2, "shared")]
    assert findings[50] == [("assign", 1, 1, "placeholder")]


def test_handles_nulls_duplicates_and_long_text(spark):
    key = f"AKIA{made_up(5, 16)}"
    rows = [(1, None, None, None), (None, key, None, None), *[(2, key, None, None)] * 2]
    rows += [(3, "é " * 500_000 + key, None, None)]
    actual = scan_secrets(table(spark, rows, FILES_SCHEMA)).collect()
    spans = [
        (n, [(f.start, f.repositories, f.verdict) for f in findings])
        for n, findings in actual
    ]
    live = [(0, 1, "live")]
    expected = [(1, []), (2, live), (2, live), (3, [(10**6, 1, "live")]), (None, live)]
    assert sorted(spans, key=repr) == expected


def test_empty_table(spark):
    assert scan_secrets(table(spark, [], FILES_SCHEMA)).isEmpty()
