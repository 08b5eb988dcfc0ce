"""Synthetic text and DataFrame helpers for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import executed_plan

_SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ten", "sor", "ul", "va", "ne"],
    "bb": ["sch", "ür", "gen", "pf", "ach", "zei", "ß", "ber"],
    "cc": ["да", "ко", "ри", "ст", "ве", "ну", "жи", "ло"],
}

# Column names that the operators use internally.
_CONFLICTING_NAMES = "row label score group hub bytes key first locator path draw shard uses part".split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate deterministic text in the synthetic language ``aa``, ``bb`` or ``cc``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns that clash with internal ones."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit("clash") for name in _CONFLICTING_NAMES})


def tokenizer_file() -> str:
    """Return the path to the byte-level BPE tokenizer used by the packing queries."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def query_duckdb(sql: str, corpus_dir: Path) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``corpus_dir`` and return the sorted rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in ("documents", "labels", "embeddings", "pages", "conversations"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return sorted(conn.sql(sql).fetchall())


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan of ``df`` runs no Python code on the executors."""
    assert not re.search("Python|Pandas|Arrow", executed_plan(df))
