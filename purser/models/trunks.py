"""Distributed phase of tree training: split the nodes that are too large for one task (the top tree).

All trees share one copy of the patterns. Each task derives a pattern's bootstrap count per tree from random keys,
routes it through the top tree and pre-aggregates label counts before the shuffle. Sampling and split rules match
:mod:`purser.models.branches`, so the result does not depend on where the top tree ends. A tree is identified by its
group ID, ``grove``, and a ``node`` is the path from the root as a string of L and R.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.arrays import as_matrix, coalesce_batches, pack_array
from purser.functions.columns import array_literal
from purser.models import keyed
from purser.models.base import sum_label_counts
from purser.models.branches import (
    SplitParams,
    FeatureLayout,
    PruningParams,
    random_feature_ranks,
    goes_right,
    node_keys,
    bootstrap_counts,
    draw_threshold_fractions,
)
from purser.operators.joins import attach_group_stat, lookup_join
from purser.operators.ordering import add_running_totals
from purser.operators.relational import union_all
from purser.runtime import (
    SizedTable,
    checkpoint,
    materialize,
    materialize_summary,
    ship_package,
)

NODE_KEY = ["grove", "node"]
TOP_TREE_SCHEMA = (
    "grove int, node string, weight bigint, share double, column int, threshold double"
)
# Approximate number of patterns per bundle for routing and shuffling.
PATTERNS_PER_BUNDLE = 50_000
BUNDLE_SCHEMA = "x binary, n binary, positives binary"
_SPLIT_RULE_TYPE = (
    "struct<criterion: string, splitter: string, min_leaf: bigint, n_tried: int>"
)
_HISTOGRAM_SCHEMA = "column bigint, value double, turn bigint, draw double, size bigint, n bigint, positives bigint"


@dataclass
class TopTree:
    """The large nodes of one tree, as :data:`TOP_TREE_SCHEMA` records, and its frontier of unprocessed nodes."""

    grove: int
    tree_no: int
    held_out: int
    growth: SplitParams
    nodes: dict[str, dict] = field(default_factory=dict)
    frontier: set[str] = field(default_factory=lambda: {""})

    def key(self, node: str) -> np.ndarray:
        return node_keys(self.growth.seed, [self.tree_no], node)


def route_to_frontier(
    nodes: dict[str, dict], x: np.ndarray, row_indices: np.ndarray, n_numeric: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each node directly below a top tree's ``nodes`` with the indices of the rows routed to it."""
    stack = [("", row_indices)]
    while stack:
        node, row_indices = stack.pop()
        if len(row_indices) and node not in nodes:
            yield node, row_indices
        elif len(row_indices) and "column" in (split := nodes[node]):
            right_mask = goes_right(
                x, row_indices, split["column"], split["threshold"], n_numeric
            )
            stack += [
                (f"{node}L", row_indices[~right_mask]),
                (f"{node}R", row_indices[right_mask]),
            ]


def _map_frontier_nodes(
    df: DataFrame,
    top_trees: Sequence[TopTree],
    layout: FeatureLayout,
    build_columns: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``build_columns`` to each batch's sampled patterns, per tree and frontier node."""
    ship_package(df.sparkSession)
    top_trees_bc = df.sparkSession.sparkContext.broadcast(top_trees)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, PATTERNS_PER_BUNDLE):
            x = as_matrix(batch["x"])
            raw_counts = np.array(
                [batch["n"].to_numpy(), batch["positives"].to_numpy()]
            )
            keys = keyed.row_keys(x)
            held_out = batch["held_out"].to_numpy()
            for tree in top_trees_bc.value:
                counts = (
                    bootstrap_counts(tree.key(""), keys, *raw_counts)[:, 0]
                    if tree.growth.bootstrap
                    else raw_counts
                )
                sampled_indices = np.flatnonzero(
                    (held_out == tree.held_out) & (counts[0] > 0)
                )
                for node, row_indices in route_to_frontier(
                    tree.nodes, x, sampled_indices, layout.n_numbers
                ):
                    if columns := build_columns(
                        tree, node, x[row_indices], counts[:, row_indices], layout
                    ):
                        node_key = {
                            "grove": pa.scalar(tree.grove, pa.int32()),
                            "node": node,
                        }
                        yield pa.record_batch(
                            {
                                k: pa.repeat(v, len(columns["n"]))
                                for k, v in node_key.items()
                            }
                            | columns
                        )

    return df.mapInArrow(route_batches, f"grove int, node string, {schema}")


def _build_bundle(
    trunk: TopTree, node: str, x: np.ndarray, counts: np.ndarray, layout: FeatureLayout
) -> dict:
    return {
        "x": pack_array(x),
        "n": pack_array(counts[0]),
        "positives": pack_array(counts[1]),
    }


def _build_histogram(
    trunk: TopTree, node: str, x: np.ndarray, counts: np.ndarray, layout: FeatureLayout
) -> dict | None:
    """Count patterns, rows and positives per column and value of a frontier node, and attach its random draws."""
    if node not in trunk.frontier:
        return None
    values, bin_indices = zip(
        *(np.unique(column, return_inverse=True) for column in x.T)
    )
    column = np.repeat(np.arange(len(values)), list(map(len, values)))
    value = np.concatenate(values)
    category_code = np.where(column < layout.n_numbers, 0, value).astype(int)
    feature = (np.array(layout.first_features)[column] + category_code).clip(
        0, layout.n_features - 1
    )
    feature_rank = random_feature_ranks(
        trunk.key(node), np.zeros_like(column), feature, layout.n_features
    )
    sums = {
        name: np.concatenate(
            [np.bincount(indices, weights) for indices in bin_indices]
        ).astype(np.int64)
        for name, weights in zip(("size", "n", "positives"), (None, *counts))
    }
    return {
        "column": column,
        "value": value,
        "turn": feature_rank,
        "draw": draw_threshold_fractions(trunk.key(node), column),
    } | sums


def _child_path(n_numeric: int) -> Column:
    value = F.get("x", "column")
    threshold = F.col("threshold")
    goes_left = F.when(F.col("column") < n_numeric, value <= threshold).otherwise(
        value == threshold
    )
    return F.concat("node", F.when(goes_left, "L").otherwise("R"))


def _impurity(rule: Column, n: Column, positives: Column) -> Column:
    entropy = -sum(
        count * F.log(F.greatest(count, F.lit(1)) / n)
        for count in (positives, n - positives)
    )
    return F.when(
        rule["criterion"] == "gini", positives.cast("double") * (n - positives) / n
    ).otherwise(entropy)


def _merge_random_split_bins(
    histogram_df: DataFrame, is_random_split: Column
) -> SizedTable:
    """Merge the histogram bins of each randomly split column into two, one per side of the sampled threshold."""
    group_keys = [*NODE_KEY, "column"]
    fraction = F.col("draw")
    value = F.col("value")
    histogram_df = attach_group_stat(
        histogram_df,
        group_keys,
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    threshold = (1 - fraction) * F.col("low") + fraction * F.col("high")
    bin_value = (
        F.when(~is_random_split, value)
        .when(value <= threshold, threshold)
        .otherwise(F.col("high"))
    )
    return materialize(
        histogram_df.groupBy(*group_keys, "turn", bin_value.alias("value")).agg(
            *sum_label_counts()
        )
    )


def _best_splits(
    histogram: SizedTable,
    nodes: SizedTable,
    top_trees: Sequence[TopTree],
    n_numeric: int,
) -> DataFrame:
    """Return the best ``column`` and ``threshold`` for each node that has a valid split."""
    rules = array_literal(
        [tree.growth._asdict() for tree in top_trees], _SPLIT_RULE_TYPE
    )
    rule = F.get(rules, F.col("grove") - top_trees[0].grove)
    is_numeric = F.col("column") < n_numeric
    weight = F.col("weight")
    is_random_split = is_numeric & (rule["splitter"] == "random")
    if any(tree.growth.splitter == "random" for tree in top_trees):
        histogram = _merge_random_split_bins(histogram.frame, is_random_split)
    totals = {"n_upto": "n", "positives_upto": "positives"}
    candidates_df = lookup_join(
        add_running_totals(
            histogram.frame, ["value"], totals, [*NODE_KEY, "column"], histogram.n_rows
        ),
        nodes,
        NODE_KEY,
    )

    n_left, positives_left = (
        F.when(is_numeric, F.col(running_col)).otherwise(F.col(count_col))
        for running_col, count_col in totals.items()
    )
    # If all of a node's sampled features are constant, fall back to the next feature in its random order.
    sort_key = F.struct(
        F.greatest("turn", rule["n_tried"] - 1).alias("turn"),
        (F.least(n_left, weight - n_left) < rule["min_leaf"]).alias("too_small"),
        (
            _impurity(rule, n_left, positives_left)
            + _impurity(rule, weight - n_left, F.col("ones") - positives_left)
        ).alias("impurity"),
        "column",
        "value",
    )
    splits_df = candidates_df.filter(
        (is_numeric | (F.col("value") >= 0)) & (n_left < weight)
    )
    best_splits = materialize_summary(
        splits_df.groupBy(*NODE_KEY)
        .agg(F.min(sort_key).alias("best"))
        .filter("NOT best.too_small")
    )

    value = F.col("last_left")
    next_value = F.min(F.when(F.col("value") > F.col("best.value"), F.col("value")))
    midpoint = value / 2 + F.col("following") / 2
    threshold = F.when(
        is_numeric & ~is_random_split & (midpoint < F.col("following")), midpoint
    ).otherwise(value)
    return (
        lookup_join(histogram.frame, best_splits, NODE_KEY)
        .filter("column = best.column")
        .groupBy(*NODE_KEY, "column")
        .agg(F.max("best.value").alias("last_left"), next_value.alias("following"))
        .select(*NODE_KEY, "column", threshold.alias("threshold"))
    )


def _grow_level(
    df: DataFrame,
    top_trees: Sequence[TopTree],
    layout: FeatureLayout,
    pruning: PruningParams,
    max_patterns: int,
) -> None:
    """Add the large frontier nodes to each top tree and make their children the new frontier."""
    partial_df = _map_frontier_nodes(
        df,
        [tree for tree in top_trees if tree.frontier],
        layout,
        _build_histogram,
        _HISTOGRAM_SCHEMA,
    )
    merged_df = partial_df.groupBy(*NODE_KEY, "column", "value", "turn", "draw").agg(
        F.sum("size").alias("size"), *sum_label_counts()
    )
    histogram = materialize(merged_df)
    trees_by_group = {tree.grove: tree for tree in top_trees}
    node_stats_df = (
        histogram.frame.filter("column = 0")
        .groupBy(*NODE_KEY)
        .sum("size", "n", "positives")
    )
    node_stats_df = materialize_summary(
        node_stats_df.toDF(*NODE_KEY, "n_patterns", "weight", "ones")
    ).frame
    node_stats = node_stats_df.collect()

    nonempty_groups = {row.grove for row in node_stats}
    for tree in top_trees:
        # If a tree's bootstrap sample is empty, retry without resampling.
        if (
            tree.frontier
            and tree.growth.bootstrap
            and tree.grove not in nonempty_groups
        ):
            tree.growth = tree.growth._replace(bootstrap=False)
        else:
            tree.frontier = set()
    large_nodes = [row for row in node_stats if row.n_patterns > max_patterns]
    for group_id, node, _, weight, positives in large_nodes:
        trees_by_group[group_id].nodes[node] = {
            "grove": group_id,
            "node": node,
            "weight": weight,
            "share": positives / weight,
        }
    if not large_nodes:
        return
    split_condition = f"n_patterns > {max_patterns} AND weight >= {pruning.min_split} AND length(node) < {pruning.max_depth}"
    splittable_nodes = materialize_summary(
        node_stats_df.filter(f"ones > 0 AND ones < weight AND {split_condition}")
    )
    for group_id, node, column, threshold in _best_splits(
        histogram, splittable_nodes, top_trees, layout.n_numbers
    ).collect():
        trees_by_group[group_id].nodes[node] |= {
            "column": column,
            "threshold": threshold,
        }
        trees_by_group[group_id].frontier |= {f"{node}L", f"{node}R"}


def grow_top_trees(
    df: DataFrame,
    top_trees: Sequence[TopTree],
    layout: FeatureLayout,
    pruning: PruningParams,
    max_patterns: int,
) -> DataFrame:
    """Grow top trees with consecutive group IDs until no node below them exceeds ``max_patterns``.

    ``df`` holds the patterns for every ``held_out`` fold. Returns each tree's sampled patterns, bundled by subtree root.
    """
    while any(tree.frontier for tree in top_trees):
        _grow_level(df, top_trees, layout, pruning, max_patterns)
    return _map_frontier_nodes(df, top_trees, layout, _build_bundle, BUNDLE_SCHEMA)


def traverse_top_trees(
    df: DataFrame,
    top_trees: SizedTable,
    n_numeric: int,
    pruning_configs: Sequence[PruningParams],
) -> tuple[list[DataFrame], DataFrame]:
    """Route rows through their top trees, returning the scores per level and the rows that reach a subtree.

    ``above`` is the weight of the parent node. A top-tree node contributes its positive rate for pruning
    configs that make it a leaf and 0 otherwise, so a row's ``shares`` can be summed across nodes.
    """
    if top_trees.n_rows == 0:
        return [], df

    def probability_if_leaf(pruning: Column) -> Column:
        depth = F.length("node")
        is_reached = (depth <= pruning["max_depth"]) & (
            F.col("above") >= pruning["min_split"]
        )
        is_leaf = (
            F.isnull("column")
            | (depth == pruning["max_depth"])
            | (F.col("weight") < pruning["min_split"])
        )
        return F.when(is_reached & is_leaf, F.col("share")).otherwise(0.0)

    pruning_array = array_literal(
        [pruning._asdict() for pruning in pruning_configs],
        "struct<max_depth: int, min_split: bigint>",
    )
    score_dfs, subtree_input_dfs = [], []
    for _ in range(top_trees.frame.agg(F.max(F.length("node"))).first()[0] + 1):
        joined_df = lookup_join(df, top_trees, NODE_KEY)
        subtree_input_dfs.append(
            joined_df.filter(F.isnull("weight")).select(*df.columns)
        )
        matched_df = joined_df.filter(F.isnotnull("weight")).withColumn(
            "shares", F.transform(pruning_array, probability_if_leaf)
        )
        score_dfs.append(
            matched_df.filter(F.isnull("column") | (F.array_max("shares") > 0))
        )
        child_columns = {
            "node": _child_path(n_numeric),
            "above": F.col("weight").cast("double"),
        }
        df = checkpoint(
            joined_df.filter(F.isnotnull("column"))
            .withColumns(child_columns)
            .select(*df.columns)
        )
    return score_dfs, union_all([*subtree_input_dfs, df])
