"""Detect credentials and classify them as live or example by their prevalence in the corpus.

A regex alone cannot distinguish a leaked key from a tutorial's made-up one. However, examples are
copied by many unrelated owners, while a real credential belongs to a single owner, even if it
appears in many of their repositories. Texts are scanned once. The scan emits hashes instead of raw
secrets, and distinct repositories and owners are counted per hash across the whole corpus.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from termbook.operators.joins import join_group_summary
from termbook.workspace import materialize


class Detector(NamedTuple):
    """A regex rule that detects secrets of at least ``min_length`` characters.

    The secret is the last capture group, or the whole match if there are no groups. Matches from a
    ``certain`` detector are always reported; others only if classified as ``live`` or ``shared``.
    """

    kind: str
    pattern: str
    min_length: int
    certain: bool


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_length=16, certain=True),
    Detector("hex", r"[0-9a-f]{32,}", min_length=32, certain=True),
    Detector(
        "prefixed",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[A-Za-z0-9_-]+",
        min_length=24,
        certain=False,
    ),
    Detector("bearer", r"\bBearer +([A-Za-z0-9+/_.=-]+)", min_length=20, certain=False),
    Detector("url_login", r"://[^\s/:@]+:([^\s/@]+)@", min_length=8, certain=False),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{6}|123456"
)

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "detector": pa.int32(),
            "end": pa.int64(),
            "kind": pa.string(),
            "certain": pa.bool_(),
            "looks_random": pa.bool_(),
            "fingerprint": pa.binary(),
        }
    )
)


def scan_secrets(
    docs_df: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    min_entropy: float = 2.5,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, with findings sorted by start and detector.

    Each finding has the ``kind``, ``start`` and ``end`` of the full match (in code points, end
    exclusive), the secret's ``fingerprint``, the number of ``repositories`` and ``owners`` it
    appears in, and the first ``verdict`` that applies:

    - ``example``: reaches both ``min_example_owners`` and ``min_example_repositories``;
    - ``placeholder``: contains a placeholder keyword, or has under ``min_entropy`` bits per
      character;
    - ``live``: has a single owner;
    - ``shared``: has multiple owners.

    Each detector's matches are leftmost and non-overlapping, but matches from different detectors
    may overlap. Null or empty texts have no findings. All null owners count as one owner, and an
    owner's null repositories count as one repository. Rows with null or duplicate ids each get
    their own result and do not inflate the counts. Extra columns are ignored.
    """

    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return _find_candidates(texts, min_entropy)

    scanned_df = materialize(
        docs_df.select(
            "doc_id",
            xxhash64(owner).alias("owner"),
            xxhash64(repository).alias("repository"),
            scan(col("text").cast("string")).alias("candidates"),
        ).withColumn("row", monotonically_increasing_id())
    )
    candidates_df = scanned_df.selectExpr(
        "row", "owner", "repository", "inline(candidates)"
    )
    locations_df = candidates_df.select("fingerprint", "owner", "repository").distinct()
    prevalence = (
        locations_df.groupBy("fingerprint", "owner").count().groupBy("fingerprint")
    )
    prevalence = prevalence.agg(
        expr("sum(count) AS repositories"), expr("count(*) AS owners")
    )
    verdict = expr(f"""CASE
        WHEN owners >= {min_example_owners} AND repositories >= {min_example_repositories} THEN 'example'
        WHEN NOT looks_random THEN 'placeholder'
        WHEN owners = 1 THEN 'live'
        ELSE 'shared' END""")
    classified_df = join_group_summary(
        candidates_df, prevalence, "fingerprint"
    ).withColumn("verdict", verdict)
    finding_fields = "start, detector, end, kind, certain, fingerprint, repositories, owners, verdict"
    findings = classified_df.where("certain OR verdict IN ('live', 'shared')").groupBy(
        "row"
    )
    findings = findings.agg(
        expr(f"sort_array(collect_list(struct({finding_fields}))) AS findings")
    )
    return scanned_df.join(findings, "row", "left").selectExpr(
        "doc_id", "coalesce(findings, array()) AS findings"
    )


def _find_candidates(texts: pa.Array, min_entropy: float) -> pa.Array:
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for detector_index, (kind, pattern, min_length, certain) in enumerate(DETECTORS):
        # Prefilter with Arrow's linear-time regex engine so Python scans only the few that match.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                secret = match[match.re.groups]
                if len(secret) >= min_length:
                    looks_random = _entropy(secret) >= min_entropy and not re.search(
                        _PLACEHOLDER_PATTERN, secret
                    )
                    fingerprint = hashlib.sha256(secret.encode()).digest()
                    start, end = match.span()
                    candidates[row].append(
                        (
                            start,
                            detector_index,
                            end,
                            kind,
                            certain,
                            looks_random,
                            fingerprint,
                        )
                    )
    return pa.array(candidates, _CANDIDATES_TYPE)


def _entropy(secret: str) -> float:
    probabilities = (count / len(secret) for count in Counter(secret).values())
    return -sum(p * math.log2(p) for p in probabilities)
