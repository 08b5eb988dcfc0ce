"""Mix sources to target weights using hierarchical token budget allocation.

Each node splits its budget among its children by weight. If a child cannot fill its quota, the
shortfall is redistributed to its siblings, and only the amount exceeding their combined capacity
moves up the tree. A source's shortfall is therefore covered within its language, and a language's
within its domain.

Each leaf then samples its documents in epochs, with a separate seeded shuffle per epoch, until it
reaches its quota. Only ids and token counts are sorted; texts are joined to one cutoff row per leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from termbook.operators.joins import join_group_summary
from termbook.operators.ordering import in_blocks, with_running_sum
from termbook.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a weighted data mixture.

    Attributes:
        levels: Columns or SQL expressions that define the hierarchy, from the top level down.
            Values are compared as strings, and null is treated as a regular value.
        tokens: Column or SQL expression giving a document's token count.
        weights: Node weights relative to siblings, keyed by path, e.g. ``("web", "en")``.
            ``"*"`` is a wildcard, and the first match takes precedence. Unlisted nodes default
            to 1, and nodes with weight 0 are excluded.
        budget: Target token count. If ``None``, uses ``share`` times the corpus token count.
        max_epochs: Maximum number of times a document can be sampled.
        seed: Random seed for the document order in each epoch.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    tokens: str = "n_tokens"
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    budget: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                [
                    self.budget or 0,
                    self.share,
                    self.max_epochs - 1,
                    *self.weights.values(),
                ]
            )
            < 0
        ):
            raise ValueError(
                "weights and budget must not be negative, nor max_epochs below 1"
            )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the sampled rows of ``docs``, once per zero-based ``epoch`` that includes them.

    A leaf can exceed its quota by less than the token count of its last document. The budget is
    capped at ``max_epochs`` passes over the corpus. Null or negative token counts are treated as 0;
    such rows are sampled by their position in the shuffled order, and a leaf with only such rows is
    excluded. Rows in a leaf that share a ``doc_id``, including null, are kept or dropped together.
    All columns are preserved, except that an existing ``epoch`` column is replaced. Empty input
    returns an empty DataFrame.
    """
    sampled_df = _sample_documents(docs, config).selectExpr(
        "row", "explode(sequence(0, uses - 1)) AS epoch"
    )
    doc_cols = (
        sampled_df["row"][name].alias(name) for name in docs.drop("epoch").columns
    )
    return sampled_df.select(*doc_cols, "epoch")


def select_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the rows that :func:`mix_sources` samples, unchanged and not repeated per epoch."""
    return _sample_documents(docs, config).select("row.*")


def compute_leaf_quotas(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``path``, available ``tokens`` and ``quota`` to preview a mixture."""
    return _allocate_quotas(_count_tokens(docs, config), config)


def _sample_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    token_counts_df = _count_tokens(docs, config)
    plan_df = materialize(
        _allocate_quotas(token_counts_df, config)
        .where("quota > 0")
        .selectExpr("path", "quota DIV tokens AS epochs", "quota % tokens AS rest")
    )
    sort_key = f"struct(xxhash64({config.seed}, epochs, doc_id) AS lot, doc_id)"
    partial_epoch_df = join_group_summary(
        token_counts_df, plan_df.where("rest > 0"), "path", "inner"
    )
    keyed_df = partial_epoch_df.selectExpr(
        "path", "tokens", "rest", f"{sort_key} AS draw"
    )
    cumulative_df = with_running_sum(
        in_blocks(keyed_df, "path", "draw"), "so_far", "tokens", per=["path"]
    )
    cutoffs_df = cumulative_df.where(
        "so_far >= rest AND so_far - tokens < rest"
    ).select("path", "draw")
    plan_df = materialize(join_group_summary(plan_df, cutoffs_df, "path"))

    rows_df = docs.select("doc_id", _leaf_path(config), struct("*").alias("row"))
    sample_counts_df = join_group_summary(rows_df, plan_df, "path", "inner").selectExpr(
        "row", f"int(epochs) + IF({sort_key} <= draw, 1, 0) AS uses"
    )
    return sample_counts_df.where("uses > 0")


def _leaf_path(config: MixtureConfig) -> Column:
    return array(*(expr(level).cast("string") for level in config.levels)).alias("path")


def _count_tokens(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    token_count = greatest(expr(config.tokens).cast("long"), lit(0))
    return materialize(
        docs.select("doc_id", _leaf_path(config), token_count.alias("tokens"))
    )


def _allocate_quotas(token_counts_df: DataFrame, config: MixtureConfig) -> DataFrame:
    depths = range(1, len(config.levels) + 1)
    has_positive_weight = (
        least(lit(1), *(_node_weight(config, depth) for depth in depths)) > 0
    )
    leaves_df = token_counts_df.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    capacity = when(has_positive_weight, col("tokens") * config.max_epochs).otherwise(0)
    leaves_df = materialize(leaves_df.withColumn("capacity", capacity))

    def aggregate_to_depth(depth: int) -> DataFrame:
        return leaves_df.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        )

    budget = (
        col("tokens") * config.share if config.budget is None else lit(config.budget)
    )
    quotas_df = aggregate_to_depth(0).withColumn("quota", budget)
    for depth in depths:
        children_df = aggregate_to_depth(depth).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": _node_weight(config, depth),
            }
        )
        parents_df = quotas_df.selectExpr("path AS parent", "quota AS budget")
        quotas_df = children_df.join(parents_df, "parent").withColumn(
            "quota", _water_filling_share()
        )
    return quotas_df.selectExpr("path", "tokens", "bigint(round(quota)) AS quota")


def _node_weight(config: MixtureConfig, depth: int) -> Column:
    """Return the weight of the node at ``depth`` along ``path``."""
    weight = lit(1.0)
    for pattern, value in reversed(list(config.weights.items())):
        if len(pattern) == depth:
            matches = lit(True)
            for level, name in enumerate(pattern):
                if name != "*":
                    matches &= col("path")[level].eqNullSafe(name)
            weight = when(matches, float(value)).otherwise(weight)
    return weight


def _water_filling_share() -> Column:
    """Compute each child's share of its parent's ``budget`` by water-filling (one row per child).

    Children saturate in order of capacity per unit weight. For each child, assuming that all
    preceding siblings are saturated gives a lower bound on the water level of the rest. The bound
    is exact for one child, so the maximum is the true level.
    """
    sibling_window = Window.partitionBy("parent")
    fill_window = sibling_window.orderBy(try_divide("capacity", "weight"), "path")
    preceding_capacity = F.sum("capacity").over(fill_window) - col("capacity")
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(fill_window)
        + col("weight")
    )
    water_level = try_divide(col("budget") - preceding_capacity, remaining_weight)
    return least("capacity", col("weight") * F.max(water_level).over(sibling_window))
