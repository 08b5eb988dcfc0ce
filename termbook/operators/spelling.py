"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termbook.workspace import get_shuffle_partitions


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find ``(text_id, other_id)`` pairs in the same ``block`` whose ``text`` differs by one edit.

    An edit inserts, deletes or replaces one code point. Texts must be distinct within their block.
    Each pair is returned once, lower id first.

    A text's fingerprint is the XOR of the hashes of its characters, each hashed with its position.
    The fingerprint with any one character masked or deleted can be derived from it in constant
    time, so the cost is linear in text length. Matching fingerprints identify candidate pairs, and
    a final Levenshtein check removes false positives caused by hash collisions.
    """
    characters = texts.repartition(get_shuffle_partitions(texts), "text_id").selectExpr(
        "text_id", "block", "posexplode(split(text, '')) AS (position, character)"
    )
    character_hashes = characters.selectExpr(
        "text_id",
        "position",
        "xxhash64(block, position, character) AS here",
        "xxhash64(block, position - 1, character) AS moved_left",
    )
    descending_window = "PARTITION BY text_id ORDER BY position DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    fingerprints = character_hashes.selectExpr(
        "*",
        f"bit_xor(here) OVER ({descending_window} UNBOUNDED FOLLOWING) AS whole",
        f"bit_xor(here ^ moved_left) OVER ({descending_window} CURRENT ROW) AS tail_shift",
    )
    variants = fingerprints.selectExpr(
        "text_id",
        """inline(array(
               struct(whole ^ here AS fingerprint, 0 AS length_change),
               struct(~(whole ^ tail_shift ^ moved_left) AS fingerprint, -1 AS length_change),
               struct(IF(position = 0, ~whole, NULL) AS fingerprint, 1 AS length_change)))""",
    ).where("fingerprint IS NOT NULL")
    other_variants = variants.toDF("other_id", "fingerprint", "other_change")
    candidates = (
        variants.join(other_variants, "fingerprint")
        .where("length_change + other_change = 0 AND text_id < other_id")
        .select("text_id", "other_id")
        .distinct()
    )
    other_texts = texts.selectExpr(
        "text_id AS other_id", "struct(block, text) AS other"
    )
    text_pairs = candidates.join(texts, "text_id").join(other_texts, "other_id")
    is_single_edit = expr(
        "block = other.block AND levenshtein(text, other.text, 1) = 1"
    )
    return text_pairs.where(is_single_edit).select("text_id", "other_id")
