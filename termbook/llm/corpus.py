"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, xxhash64


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column conflicts. Null text becomes empty."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def bounded_sample(
    docs: DataFrame, max_rows: int, population: Column, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``doc_id``, balanced across strata.

    ``population`` is the size of a row's stratum. Multiplying it by a uniform draw estimates the
    row's rank within the stratum, which filters out most rows before the sort.
    """
    rank = population * (xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5)
    return docs.where(rank <= 2 * max_rows).orderBy(rank, "doc_id").limit(max_rows)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is null or not in ``excluded``."""
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(excluded.select("doc_id"), "doc_id", "anti").select("row.*")
