"""Sample a weighted training mixture from a corpus using only built-in Spark functions.

Documents are grouped into the leaves of a hierarchy, such as domain, language and source. The token budget is
allocated top-down by weight, and each leaf fills its quota from seeded epochs over its documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure
from termlake.llm.documents import whole_row
from termlake.operators.joins import join_lookup
from termlake.scratch import ScratchDirectory


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: a column or SQL expression that maps documents to nodes, and the node weights.

    Weights are relative among siblings. Nodes missing from ``weights``, including null, use ``default_weight``.
    A weight of 0 excludes the node.
    """

    node: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, node: Column) -> Column:
        weight_map = F.create_map(
            *(
                F.lit(x)
                for name, weight in self.weights.items()
                for x in (name, float(weight))
            )
        )
        return F.coalesce(
            weight_map.cast("map<string, double>")[node],
            F.lit(float(self.default_weight)),
        )


@dataclass(frozen=True)
class MixtureConfig:
    """The hierarchy levels, ordered root to leaf, and the sampling budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. Each document is
    sampled at most ``max_epochs`` times, so a budget that needs more epochs is only partially filled.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.total_tokens or 0, self.corpus_share) < 0
        ):
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, as an estimate when tokenizer counts are unavailable."""
    return F.regexp_count(text, F.lit(r"\S+"))


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Return one row per sample: the full input row as ``document``, its leaf ``path``, ``n_tokens`` and ``epoch``.

    Each leaf takes as many full epochs as fit its budget, then the shortest prefix of the next epoch that meets
    it, so it overshoots by less than one document. The order within an epoch depends only on the seed, epoch number
    and ``doc_id``. Rows in a leaf with the same id, including null, share a sort key and are sampled together.
    A null or negative ``token_count`` is treated as 0. An empty corpus returns an empty mixture.

    Only aggregates are shuffled. A sort key cutoff is computed per leaf, and documents are filtered against it in
    their existing partitions.
    """
    assigned_df = docs.select(
        whole_row(),
        "doc_id",
        F.array(*(F.expr(level.node).cast("string") for level in config.levels)).alias(
            "path"
        ),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_sizes = measure(
            assigned_df.drop("document"), scratch.table, tokens=F.sum("n_tokens")
        )
        budget = config.total_tokens
        if budget is None:
            budget = round(config.corpus_share * (doc_sizes.figures["tokens"] or 0))
        leaves_df = doc_sizes.rows.groupBy("path").agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("n")
        )
        leaves_df = scratch.table(leaves_df)
        quotas_df = leaves_df.join(
            allocate_budget(leaves_df, config, budget), "path"
        ).filter("budget > 0")
        quotas_df = quotas_df.selectExpr(
            "path", "n", "budget DIV supply AS whole_epochs", "budget % supply AS rest"
        )
        plan = measure(
            _with_cutoffs(
                doc_sizes.rows, measure(quotas_df, scratch.table), config.seed
            ),
            scratch.result,
        )

    in_partial_epoch = F.coalesce(
        _sampling_sort_key(config.seed) <= F.col("cutoff"), F.lit(False)
    )
    return (
        join_lookup(assigned_df, plan, ["path"])
        .withColumn(
            "draws", (F.col("whole_epochs") + in_partial_epoch.cast("int")).cast("int")
        )
        .filter("draws > 0")
        .select(
            "document",
            "path",
            "n_tokens",
            F.expr("explode(sequence(0, draws - 1)) AS epoch"),
        )
    )


def allocate_budget(
    leaves_df: DataFrame, config: MixtureConfig, budget: int
) -> DataFrame:
    """Compute each leaf's ``budget`` from its ``path`` and available tokens (``supply``).

    A node's allocation is capped at the total capacity of its leaves. Any shortfall is redistributed among its
    siblings, and propagates to the parent level only when they are also at capacity.
    """
    weights = [
        level.weight_of(F.col("path")[depth])
        for depth, level in enumerate(config.levels)
    ]
    eligible_df = leaves_df.filter(F.array_min(F.array(*weights)) > 0)
    budgets_df = None
    for depth, weight in enumerate(weights):
        nodes_df = (
            eligible_df.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if budgets_df is None:
            budgets_df = _allocate_among_siblings(
                nodes_df.withColumn("offered", F.lit(budget))
            )
        else:
            budgets_df = _allocate_among_siblings(
                nodes_df.join(budgets_df.toDF("parent", "offered"), "parent")
            )
    return budgets_df


def _allocate_among_siblings(nodes_df: DataFrame) -> DataFrame:
    """Split each parent's budget (``offered``) by weight, in whole tokens, capped at each child's capacity.

    Sorting by capacity per unit weight puts saturated nodes first, so a single running sum identifies them all.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.expr("capacity / weight"), "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    following_weight = F.sum("weight").over(full_window) - F.sum("weight").over(
        running_window
    )
    saturation_budget = (
        F.sum("capacity").over(running_window)
        + F.expr("capacity / weight") * following_weight
    )
    remaining = F.col("offered") - F.sum(F.expr("if(is_dry, capacity, 0)")).over(
        full_window
    )
    active_weight = F.sum(F.expr("if(is_dry, 0, weight)"))
    node_share = F.col("dealt") - F.lag("dealt", 1, 0).over(ordered_window)
    return (
        nodes_df.withColumn("is_dry", saturation_budget <= F.col("offered"))
        .withColumn(
            "dealt",
            F.round(
                remaining
                * F.try_divide(
                    active_weight.over(running_window), active_weight.over(full_window)
                )
            ),
        )
        .select(
            "path",
            F.least(
                "capacity", F.when(~F.col("is_dry"), node_share.cast("long"))
            ).alias("budget"),
        )
    )


def _sampling_sort_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's partial epoch."""
    return F.xxhash64(F.lit(seed), "whole_epochs", "doc_id")


def _with_cutoffs(
    sizes_df: DataFrame, quotas: MaterializedFrame, seed: int
) -> DataFrame:
    """Return each leaf's ``whole_epochs`` and the sort key ``cutoff`` where its partial epoch reaches ``rest`` tokens.

    A leaf may hold much of the corpus, so a full sort is avoided. For ``n`` documents, the sort key range is split
    into about ``sqrt(n)`` buckets, and only the bucket that exhausts the budget is sorted by key.
    """
    bucket = F.expr("shiftright(place, 63 - int(log2(n) / 2))")
    bucketed_df = (
        join_lookup(sizes_df, quotas, ["path"])
        .withColumn("place", _sampling_sort_key(seed))
        .withColumn("stretch", bucket)
    )
    cutoff_buckets_df = _find_budget_cutoff(bucketed_df, "stretch")
    candidates_df = join_lookup(
        bucketed_df.drop("rest"), cutoff_buckets_df, ["path", "stretch"]
    )
    cutoffs_df = _find_budget_cutoff(candidates_df, "place").select(
        "path", F.col("place").alias("cutoff")
    )
    return quotas.rows.join(cutoffs_df, "path", "left").select(
        "path", "whole_epochs", "cutoff"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's ``order_col`` value where cumulative tokens reach ``rest``, and the budget left before it."""
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("n_tokens")
    return (
        df.groupBy("path", "rest", order_col)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("rest", F.col("rest") - preceding_tokens)
        .filter("rest BETWEEN 1 AND n_tokens")
        .select("path", order_col, "rest")
    )
