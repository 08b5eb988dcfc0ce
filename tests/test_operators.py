"""Compare the generic operators with brute-force results on skewed and edge-case inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from termbook.operators import joins, ordering
from termbook.operators.baskets import (
    build_baskets,
    find_frequent_itemsets,
    count_product_pairs,
)
from termbook.operators.graph import (
    connected_components,
    find_roots,
    link_by_shared_key,
)
from termbook.operators.ranges import explode_ranges, sum_overlapping_ranges
from termbook.operators.similarity import find_nearest_baskets
from termbook.operators.spelling import find_single_edit_pairs
from termbook.workspace import session_settings
from tests.support import assert_same_rows, collect_rows, scratch_in


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("per", [[], ["key"]])
def test_block_functions_match_window_functions(spark, per):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id < 1500 THEN 'hot' WHEN id < 2400 THEN string(pmod(hash(id), 50)) END AS key",
        "pmod(hash(id, 1), 7) - 3 AS amount",
        "nullif(pmod(hash(id, 2), 3), 0) AS label",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks_df = ordering.in_blocks(df, *per, desc_nulls_last("label"), "id")
    assert blocks_df.groupBy("_block").count().agg(F.max("count")).first()[0] < 600

    actual_df = ordering.with_row_number(blocks_df.where("amount != 2"), "number", per)
    actual_df = ordering.with_running_sum(
        actual_df, "so_far", "amount", per, total="whole"
    )
    actual_df = ordering.with_next(
        ordering.with_previous(actual_df, "before", "label", per), "after", "label", per
    )
    partition_clause = "PARTITION BY key" if per else ""
    window = f"OVER ({partition_clause} ORDER BY label DESC NULLS LAST, id)"
    expected_df = df.where("amount != 2").selectExpr(
        "*",
        f"row_number() {window} AS number",
        f"sum(amount) {window} AS so_far",
        f"sum(amount) OVER ({partition_clause}) AS whole",
        f"lag(label) {window} AS before",
        f"lead(label) {window} AS after",
    )
    assert_same_rows(
        collect_rows(actual_df.select(expected_df.columns)), collect_rows(expected_df)
    )


def test_salted_left_join_spreads_hot_keys_and_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 200)
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 0 WHEN id < 6000 THEN id % 40 END AS key"
    )
    left_df = spark.range(100).selectExpr("id AS number", "nullif(id % 50, 7) AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = joins.salted_left_join(left_df, skewed_df, ["key"], "id")
        actual = collect_rows(joined_df.withColumn("task", spark_partition_id()))

    hot_rows_per_task = Counter(row["task"] for row in actual if row["key"] == 0)
    assert max(hot_rows_per_task.values()) < hot_rows_per_task.total() / 3
    actual = [{name: row[name] for name in joined_df.columns} for row in actual]
    assert_same_rows(actual, collect_rows(left_df.join(skewed_df, "key", "left")))


def test_overlapping_range_sums_match_pointwise_sums(spark):
    rng = random.Random(1)
    ranges = [
        (rng.choice(["a", None]), *sorted(rng.sample(range(30), 2)), rng.randint(-5, 5))
        for _ in range(40)
    ]
    totals_df = sum_overlapping_ranges(
        spark.createDataFrame(ranges, "key string, start int, stop int, v int"),
        ["key"],
        total="v",
    )
    actual = {
        (row.key, row.point): row.total
        for row in explode_ranges(totals_df, "point", last=35).collect()
    }
    assert actual == {
        (key, point): sum(
            v for k, start, stop, v in ranges if k == key and start <= point < stop
        )
        for key in ("a", None)
        for point in range(min(start for k, start, *_ in ranges if k == key), 36)
    }


@pytest.mark.parametrize(
    "parents",
    [
        {1: 1},
        {n: n - 1 for n in range(17)},
        {0: None}
        | {n: n - 1 for n in range(1, 700)}
        | {n: 5 for n in range(700, 1200)}
        | {2000 + n: 2000 + (n + 1) % 64 for n in range(64)}
        | {3000: 2000, 3001: 3000, 4000: 9999, 4001: 4000},
    ],
    ids=[
        "own parent",
        "chain from a missing root",
        "long chain, hot parent, cycle and tail",
    ],
)
def test_find_roots_matches_parent_traversal(spark, parents):
    def traverse_to_root(node: int) -> tuple:
        current, visited = node, {node}
        while parents[current] in parents:
            current = parents[current]
            if current in visited:
                return node, None, None
            visited.add(current)
        return node, current, len(visited) - 1

    edges_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert collect_sorted_tuples(find_roots(edges_df)) == sorted(
        map(traverse_to_root, parents)
    )


def test_connected_components_handles_long_chain_and_hot_key(spark):
    chain = random.Random(1).sample(range(300), 300)
    node_keys = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_keys += [(node, "hot") for node in range(1000, 1500)] * 2
    node_keys += [(2000, None), (2001, None), (2002, "alone"), (2002, "alone")]
    edges_df = link_by_shared_key(
        spark.createDataFrame(node_keys, "node long, key string")
    )
    assert edges_df.count() < len(node_keys)
    expected = [(node, 0) for node in range(300)] + [
        (node, 1000) for node in range(1000, 1500)
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == expected


def test_single_edit_pairs_match_brute_force(spark):
    def deletions(text: str) -> list[str]:
        return [text[:n] + text[n + 1 :] for n in range(len(text))]

    def is_single_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return abs(len(a) - len(b)) == 1 and (a in deletions(b) or b in deletions(a))

    short = [
        "".join(word)
        for size in range(1, 5)
        for word in product("ab\U00020000", repeat=size)
    ]
    long = "".join(random.Random(1).choices("abc", k=5000))
    texts = [
        (0, text)
        for text in (
            *short,
            long,
            long[:-1] + "z",
            long[:2500] + long[2501:],
            "zz" + long,
        )
    ]
    texts += [(1, "ab"), (1, "ba")]
    df = spark.createDataFrame(
        [(n, *t) for n, t in enumerate(texts)], "text_id long, block int, text string"
    )
    assert collect_sorted_tuples(find_single_edit_pairs(df)) == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if a[0] == b[0] and is_single_edit(a[1], b[1])
    ]


def generate_random_baskets() -> list[list[int]]:
    """Generate small baskets, a third of them identical, plus three large overlapping baskets."""
    rng = random.Random(1)
    small = [sorted(rng.sample(range(15), rng.randint(1, 6))) for _ in range(60)]
    return (
        small
        + [[0, 1, 2]] * 30
        + [list(range(70)), list(range(5, 80)), list(range(30, 75))]
    )


def create_holdings_df(spark, baskets: list[list[int]]):
    rows = [
        (account, item) for account, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "account_id long, product_id long")


@pytest.mark.parametrize("min_count", [1, 3])
def test_pair_counts_match_brute_force(spark, min_count):
    baskets = generate_random_baskets()
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    pairs_df = count_product_pairs(create_holdings_df(spark, baskets), min_count)
    assert collect_sorted_tuples(
        pairs_df.select(
            "product_id", "other_product_id", "both_count", "holders", "other_holders"
        )
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_count
    )
    for a, b, weight in collect_sorted_tuples(
        pairs_df.select("product_id", "other_product_id", "weight")
    ):
        contributions = (
            1 / (len(basket) - 1) for basket in baskets if a in basket and b in basket
        )
        assert weight == pytest.approx(sum(contributions))


def test_frequent_itemsets_match_brute_force(spark):
    baskets = generate_random_baskets()
    support = Counter(
        s for basket in baskets for size in (2, 3) for s in combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in support.items() if count >= 3
    )
    assert (
        collect_sorted_tuples(
            find_frequent_itemsets(
                create_holdings_df(spark, baskets), min_count=3, max_size=3
            )
        )
        == expected
    )


def test_nearest_baskets_have_exact_similarity_and_high_recall(spark):
    rng = random.Random(1)
    baskets = [set(rng.sample(range(14), rng.randint(3, 8))) for _ in range(150)] + [
        {0, 1, 2}
    ] * 100
    for size in (9, 12, 30, 150) * 15:
        pool = rng.sample(range(100, 2000), 2 * size)
        offset = rng.randint(1, size // 3)
        baskets += [set(pool[:size]), set(pool[offset : offset + size])]
    baskets.append({3000, 3001, 3002})

    def jaccard(a: int, b: int) -> float:
        return len(baskets[a] & baskets[b]) / len(baskets[a] | baskets[b])

    accounts = range(len(baskets))
    best = {a: max(jaccard(a, b) for b in accounts if b != a) for a in accounts}
    actual = {}
    for account, peer, score in collect_sorted_tuples(
        find_nearest_baskets(build_baskets(create_holdings_df(spark, baskets)))
    ):
        assert (
            account != peer
            and account not in actual
            and score == jaccard(account, peer) >= 0.5
        )
        actual[account] = score

    with_peer = [account for account in accounts if best[account] >= 0.5]
    missed = [account for account in with_peer if actual.get(account) != best[account]]
    assert all(len(baskets[account]) > 8 for account in missed) and len(missed) <= 6


def test_large_basket_recall_stays_high_with_many_small_baskets(spark):
    rng = random.Random(1)
    pools = [rng.sample(range(40), 16) for _ in range(50)]
    baskets = [pool[start:][:12] for pool in pools for start in (0, 4)]
    baskets += [rng.sample(range(40), 4) for _ in range(30_000)]
    matched_df = find_nearest_baskets(
        build_baskets(create_holdings_df(spark, baskets))
    ).where("account_id < 100")
    assert matched_df.count() >= 95


def test_basket_search_scales_partitions_with_basket_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("termbook.workspace.ROWS_PER_TASK", 10_000)
    baskets = [
        range(10 * n + offset, 10 * n + offset + 8)
        for n in range(150)
        for offset in (0, 1)
    ]
    with (
        scratch_in(spark, tmp_path),
        session_settings(spark, {"spark.sql.shuffle.partitions": "1"}),
    ):
        actual = collect_sorted_tuples(
            find_nearest_baskets(build_baskets(create_holdings_df(spark, baskets)))
        )
    assert actual == [(n, n ^ 1, 7 / 9) for n in range(300)]
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert max(rows_per_task) <= 10_000 < sum(rows_per_task)
