"""Compare blockwise scoring of linked products with a brute-force scan of all links."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from termbook.operators.links import top_linked_products

HOLDINGS_SCHEMA = "account_id {0}, product_id {0}"
LINKS_SCHEMA = "product_id {0}, other_product_id {0}, pull long, head_start long"


@pytest.mark.parametrize(("kind", "as_id"), [("long", int), ("string", str)])
def test_emits_only_top_k_products_per_account_and_block(
    spark, monkeypatch, kind, as_id
):
    monkeypatch.setattr("termbook.operators.links.HOLDINGS_PER_BLOCK", 100)
    monkeypatch.setattr("termbook.operators.links.LINKS_PER_BLOCK", 5000)
    rng = random.Random(1)
    products = list(map(as_id, range(2000)))
    baskets = {
        as_id(n): rng.sample(products[:120], rng.randint(1, 9)) for n in range(60)
    }
    base_scores = {product: rng.randrange(3) for product in products}
    links = [
        (src, dst, rng.randrange(4), base_scores[dst])
        for src in products[:100]
        for dst in rng.sample(products, 100)
    ]
    holdings = [
        (account, product) for account, basket in baskets.items() for product in basket
    ]
    scored_df = top_linked_products(
        spark.createDataFrame(holdings, HOLDINGS_SCHEMA.format(kind)),
        spark.createDataFrame(links, LINKS_SCHEMA.format(kind)),
        count=3,
    )

    actual = defaultdict(list)
    for account, product, score in scored_df.collect():
        actual[account].append((-score, product))
    for account, basket in baskets.items():
        weights = Counter()
        for src, dst, weight, _ in links:
            if src in basket and dst not in basket:
                weights[dst] += weight
        expected = sorted(
            (-weight - base_scores[dst], dst) for dst, weight in weights.items()
        )
        assert sorted(actual[account])[:3] == expected[:3]
        assert set(actual[account]) <= set(expected) and len(actual[account]) <= 2 * 3


@pytest.mark.parametrize(("held", "links"), [([(1, 1)], []), ([], [(1, 2, 3, 4)])])
def test_returns_no_rows_when_links_or_holdings_are_empty(spark, held, links):
    held = spark.createDataFrame(held, HOLDINGS_SCHEMA.format("long"))
    links = spark.createDataFrame(links, LINKS_SCHEMA.format("long"))
    assert top_linked_products(held, links, 3).collect() == []
