"""Bloom filter that drops non-matching rows in the scan stage, before a join shuffles them.

Spark only injects a runtime Bloom filter when the build side is a small table. This filter has a
bounded size for any number of keys: as it saturates, only the false positive rate increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of 64-bit words in a filter table. Each key sets three bits in one word.
FILTER_WORDS = 1 << 19


def apply_bloom_filter(df: DataFrame, /, **values_by_column: DataFrame) -> DataFrame:
    """Keep rows where any named column matches its lookup values, plus some false positives.

    Each DataFrame in ``values_by_column`` has a single column. Null lookup values are ignored.
    """
    joined, conditions = df, []
    for name, values in values_by_column.items():
        # Equal values of different types hash differently.
        keys = values.select(
            values[0].try_cast(df.schema[name].dataType).alias(name)
        ).dropna()
        words = keys.groupBy(expr(f"{_word_index_sql(name)} AS _word_{name}"))
        words = words.agg(expr(f"bit_or({_bit_mask_sql(name)}) AS _bits_{name}"))
        joined = joined.join(
            broadcast(words), expr(f"{_word_index_sql(name)} = _word_{name}"), "left"
        )
        conditions.append(f"({_bit_mask_sql(name)} & ~_bits_{name}) = 0")
    return joined.where(" OR ".join(conditions)).select(df.columns)


def _word_index_sql(key: str) -> str:
    return f"pmod(shiftright(xxhash64({key}), 18), {FILTER_WORDS})"


def _bit_mask_sql(key: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    return f"({' | '.join(bits)})"
