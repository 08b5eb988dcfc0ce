"""Tests for hierarchical token budget allocation and document sampling."""

from __future__ import annotations

from collections import Counter

import pytest

from termbook.llm.mixing import MixtureConfig, compute_leaf_quotas, mix_sources
from termbook.llm.queries import source_mixture
from tests.llm.support import collect_sorted, table

DOCS_SCHEMA = "doc_id long, domain string, lang string, source string, n_tokens long"

# Number of documents per leaf. Each document has ten tokens.
LEAF_DOC_COUNTS = {
    ("web", "en", "big"): 300,
    ("web", "en", "small"): 5,
    ("web", "de", "only"): 10,
    ("code", "en", "only"): 60,
    ("spam", "en", "only"): 50,
}
RECIPE = MixtureConfig(
    weights={("web",): 3, ("spam",): 0, ("*", "en"): 2}, budget=3000, max_epochs=2
)

# Web is allocated 2,250 tokens. German is capped at 200 of its 750, and the small source at 100 of
# its 1,025. Both shortfalls are redistributed to sibling nodes, so code's quota stays at 750.
QUOTAS = dict(zip(LEAF_DOC_COUNTS, (1950, 100, 200, 750, 0)))


def corpus(spark):
    leaves = (leaf for leaf, count in LEAF_DOC_COUNTS.items() for _ in range(count))
    return table(spark, [(n, *leaf, 10) for n, leaf in enumerate(leaves)], DOCS_SCHEMA)


def test_fills_leaf_quotas_in_epoch_and_seeded_hash_order(spark):
    docs = corpus(spark)
    candidates = docs.selectExpr("*", "explode(array(0L, 1L)) AS epoch").selectExpr(
        "epoch", "xxhash64(0, epoch, doc_id)", "doc_id", "domain", "lang", "source"
    )
    sorted_rows = collect_sorted(candidates)
    expected = []
    for leaf, quota in QUOTAS.items():
        expected += [(row[2], row[0]) for row in sorted_rows if row[3:] == leaf][
            : quota // 10
        ]
    mixed = mix_sources(docs, RECIPE)
    assert mixed.columns == [*docs.columns, "epoch"]
    assert collect_sorted(mixed.select("doc_id", "epoch")) == sorted(expected)


def test_budget_exceeding_sibling_capacity_is_redistributed_by_ancestors(spark):
    config = MixtureConfig(weights={("code",): 9, ("spam",): 0}, budget=1000)
    quotas = {
        tuple(row.path): row.quota
        for row in compute_leaf_quotas(corpus(spark), config).collect()
    }
    assert quotas == dict(zip(LEAF_DOC_COUNTS, (250, 50, 100, 600, 0)))


def test_handles_edge_cases(spark):
    rows = [
        (1, None, None, None, 10**7),
        (2, None, None, None, None),
        (None, "a", None, "s", 4),
    ]
    rows += [
        (3, "b", "x", "s", 0),
        (4, "b", "x", "s", -5),
        *[(5, "c", "x", "s", 7)] * 2,
    ]
    docs = table(spark, rows, DOCS_SCHEMA).selectExpr("*", "'clash' AS epoch")
    mixed = mix_sources(docs, MixtureConfig(share=5)).select("doc_id", "epoch")
    assert collect_sorted(mixed) == [(None, 0), (1, 0), (2, 0), (5, 0), (5, 0)]


def test_query_token_shares_match_target_weights(spark, data_dir):
    token_counts = Counter()
    for row in source_mixture(spark, str(data_dir / "sf0.1")).collect():
        token_counts.update(dict.fromkeys(("all", row.domain, row.lang), row.n_tokens))
    expected = {"article": 0.6, "long_form": 0.33, "en": 0.5, "es": 1 / 6}
    shares = {name: token_counts[name] / token_counts["all"] for name in expected}
    assert shares == pytest.approx(expected, abs=0.03)


def test_empty_table_and_invalid_config(spark):
    assert mix_sources(table(spark, [], DOCS_SCHEMA), RECIPE).isEmpty()
    with pytest.raises(ValueError):
        MixtureConfig(weights={("web",): -1})
