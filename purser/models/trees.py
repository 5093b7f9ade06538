"""Decision trees, bagging and random forests of any depth, with exact thresholds.

Nodes with many patterns form the top tree and are split by distributed aggregations (:mod:`trunks`). Once a node's
patterns fit in a single task, they are shuffled to one, which builds the subtree locally (:mod:`branches`); this
follows Panda, Herbach, Basu and Bayardo (2009). Both phases use the same random keys and split rule, so the
switchover point does not affect the trees. A tree of unlimited depth grows with the data, so the fitted model
is stored as two DataFrames, and scoring uses a join unless the model is small enough to broadcast.
MLlib's trees are limited to depth 30, lack a minimum split size and cannot resample pre-aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from purser.functions.arrays import (
    as_list_array,
    as_matrix,
    coalesce_batches,
    pack_array,
    unpack_array,
)
from purser.functions.columns import array_literal
from purser.models.base import (
    NO_FOLD,
    PATTERNS_PER_SEARCH_TASK,
    Candidates,
    Classifier,
    ClassifierModel,
    Patterns,
    CategoricalFeaturesMixin,
    score_in_batches,
    batch_candidates,
    sum_label_counts,
    with_probability,
)
from purser.models.branches import (
    UNLIMITED,
    TreeArrays,
    TreeBuilder,
    SplitParams,
    FeatureLayout,
    PruningParams,
    node_keys,
    sum_tree_probabilities,
)
from purser.models.leaves import sum_leaf_probabilities
from purser.models.shards import MAX_TASK_PATTERNS, select_block_columns
from purser.models.trunks import (
    PATTERNS_PER_BUNDLE,
    BUNDLE_SCHEMA,
    NODE_KEY,
    TOP_TREE_SCHEMA,
    TopTree,
    traverse_top_trees,
    grow_top_trees,
)
from purser.operators import joins
from purser.operators.joins import cogroup_in_tiles, lookup_join
from purser.operators.relational import drop_missing, union_all
from purser.operators.splits import FOLD_COLUMN
from purser.runtime import (
    SizedTable,
    checkpoint,
    materialize,
    ship_package,
    get_shuffle_partitions,
    estimate_task_count,
)
from purser.sources.tables import from_records
from purser.stages import Setting

# Trees with few patterns share a task, but group size is capped to keep at least this many tasks busy.
MIN_GROVES = 16
MAX_GROWING_TASKS = 100_000
SCORING_TILE_ROWS = 100_000
# When there are too few trees to saturate the cluster, subtrees start from nodes with as few patterns as this.
MIN_BRANCH_PATTERNS = 25_000
# Top trees are broadcast, so they are grown in batches that produce at most about this many subtrees.
MAX_WAVE_BRANCHES = 100_000
_NODE_BYTES = 40
_UNPRUNED = PruningParams(UNLIMITED, 0)

_BRANCH_SCHEMA = (
    "grove int, node string, root array<bigint>, column array<bigint>, threshold array<double>, "
    "child array<bigint>, weight array<double>, share array<double>"
)


class _TreeGroup(NamedTuple):
    """Trees of one forest that are grown together; ``last_tree`` is the group's exclusive end index in the forest."""

    growth: SplitParams
    held_out: int
    n_trees: int
    last_tree: int


def _plan_tree_groups(
    split_configs: Sequence[SplitParams],
    folds: Sequence[int],
    sizes: set[int],
    max_trees: int,
) -> list[_TreeGroup]:
    """Plan groups of at most ``max_trees`` trees so that every forest size falls on a group boundary."""
    target_size = math.ceil(len(split_configs) * len(folds) * max(sizes) / MIN_GROVES)
    step = max(min(max_trees, target_size), 1)
    bounds = [
        *(
            end
            for low, high in pairwise([0, *sorted(sizes)])
            for end in range(low, high, step)
        ),
        max(sizes),
    ]
    return [
        _TreeGroup(params, fold, end - start, end)
        for params in split_configs
        for fold in folds
        for start, end in pairwise(bounds)
    ]


def _explode_held_out_groups(groves: Sequence[_TreeGroup], fold: Column) -> Column:
    """Explode to one row per tree group that holds out ``fold``, returning the group ID."""
    folds = range(NO_FOLD, max(group.held_out for group in groves) + 1)
    ids_by_fold = [
        [group_id for group_id, group in enumerate(groves) if group.held_out == fold_id]
        for fold_id in folds
    ]
    return F.explode(F.get(array_literal(ids_by_fold, "array<int>"), fold - NO_FOLD))


def _bundle_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, PATTERNS_PER_BUNDLE):
        folds = batch["held_out"].to_numpy()
        for fold_rows in (batch.filter(folds == fold) for fold in np.unique(folds)):
            counts = {
                name: pack_array(fold_rows[name].to_numpy())
                for name in ("n", "positives")
            }
            bundle = {
                "held_out": fold_rows["held_out"][:1],
                "x": pack_array(as_matrix(fold_rows["x"])),
            } | counts
            yield from pa.table(bundle).to_batches()


def _grow_branches(
    rows: DataFrame,
    n_tasks: int,
    groves: Sequence[_TreeGroup],
    layout: FeatureLayout,
    pruning: PruningParams,
    at_roots: bool,
) -> DataFrame:
    """Shuffle each node's bundles to one task and build its subtrees. ``at_roots`` means rows are not yet resampled."""
    ship_package(rows.sparkSession)

    def build_subtrees(node_rows: pa.Table) -> pa.Table:
        group_id, node = (node_rows[name][0].as_py() for name in NODE_KEY)
        split_params, _, n_trees, last_tree = groves[group_id]
        keys = node_keys(split_params.seed, range(last_tree - n_trees, last_tree), node)
        n, positives = (
            unpack_array(node_rows[name], np.int64) for name in ("n", "positives")
        )
        subtree_pruning = pruning._replace(max_depth=pruning.max_depth - len(node))
        builder = TreeBuilder(
            unpack_array(node_rows["x"]).reshape(len(n), -1),
            layout,
            split_params,
            subtree_pruning,
        )
        subtrees = builder.grow(
            n, positives, keys, resample=at_roots and split_params.bootstrap
        )
        arrays = {
            name: as_list_array(values, [len(values)])
            for name, values in subtrees._asdict().items()
        }
        return pa.table({name: node_rows[name][:1] for name in NODE_KEY} | arrays)

    assigned_df = rows.withColumn(
        "task", F.pmod(F.col("grove") + F.crc32("node"), n_tasks).cast("int")
    )
    return (
        assigned_df.repartitionById(n_tasks, "task")
        .groupBy("task", *NODE_KEY)
        .applyInArrow(build_subtrees, _BRANCH_SCHEMA)
    )


def _compute_leaf_probabilities(
    rows: DataFrame,
    trunks: SizedTable,
    branches: DataFrame,
    n_numeric: int,
    pruning_configs: Sequence[PruningParams],
) -> DataFrame:
    """Score rows of ``x`` and ``grove``. Their ``shares``, one per pruning config, sum to the group's leaf probabilities."""
    input_columns = rows.columns

    def score_subtrees(node_rows: pa.Table, subtrees: pa.Table) -> pa.Table:
        trees = TreeArrays(
            *(subtrees[name][0].values.to_numpy() for name in TreeArrays._fields)
        )
        depth = len(subtrees["node"][0].as_py())
        parent_weight = node_rows["above"][0].as_py()
        subtree_configs = [
            PruningParams(
                p.max_depth - depth if parent_weight >= p.min_split else -1, p.min_split
            )
            for p in pruning_configs
        ]
        sums = sum_tree_probabilities(
            trees, as_matrix(node_rows["x"]), n_numeric, subtree_configs
        )
        return node_rows.select(input_columns).append_column(
            "shares", as_list_array(sums, np.full(len(sums), len(pruning_configs)))
        )

    root_df = rows.withColumns({"node": F.lit(""), "above": F.lit(math.inf)})
    top_score_dfs, subtree_input_df = traverse_top_trees(
        root_df, trunks, n_numeric, pruning_configs
    )
    schema = StructType(list(rows.schema)).add("shares", ArrayType(DoubleType()))
    subtree_scores_df = cogroup_in_tiles(
        subtree_input_df, branches, NODE_KEY, score_subtrees, schema, SCORING_TILE_ROWS
    )
    return union_all(
        df.select(*input_columns, "shares")
        for df in [*top_score_dfs, subtree_scores_df]
    )


class ForestModel(CategoricalFeaturesMixin, ClassifierModel):
    """Fitted forest that appends ``probability``: the positive rate of the row's leaf, averaged over all trees."""

    n_trees = Setting("the number of trees")
    n_groves = Setting("the number of groups that the trees were grown in")
    trunks = Setting("the nodes that were too large for one task")
    branches = Setting("the subtrees below them, as arrays of nodes")

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        n_nodes = settings.branches.agg(F.sum(F.size("column"))).first()[0]
        if settings.trunks.n_rows or n_nodes * _NODE_BYTES > joins.MAX_BROADCAST_BYTES:
            return self._join_leaves(df)
        table = settings.branches.toArrow().sort_by("grove")
        n_numeric = len(settings.features)
        n_trees = settings.n_trees
        columns = (
            [cell.values.to_numpy() for cell in table[name]]
            for name in TreeArrays._fields
        )
        groups_bc = df.sparkSession.sparkContext.broadcast(
            [TreeArrays(*arrays) for arrays in zip(*columns)]
        )

        def predict_proba(x: np.ndarray) -> np.ndarray:
            return (
                sum(
                    sum_tree_probabilities(trees, x, n_numeric, [_UNPRUNED])[:, 0]
                    for trees in groups_bc.value
                )
                / n_trees
            )

        return with_probability(
            df, score_in_batches(df, self.input_array(), predict_proba)
        )

    def _join_leaves(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        distinct_df = (
            drop_missing(df, settings.features)
            .select(self.input_array().alias("x"))
            .distinct()
        )
        if settings.trunks.n_bytes <= joins.MAX_BROADCAST_BYTES:
            totals_df = sum_leaf_probabilities(
                distinct_df,
                settings.trunks.frame,
                settings.branches,
                settings.n_groves,
                len(settings.features),
            )
        else:
            exploded_df = checkpoint(distinct_df).withColumn(
                "grove", F.explode(F.sequence(F.lit(0), F.lit(settings.n_groves - 1)))
            )
            probabilities_df = _compute_leaf_probabilities(
                exploded_df,
                settings.trunks,
                settings.branches,
                len(settings.features),
                [_UNPRUNED],
            )
            totals_df = probabilities_df.groupBy("x").agg(
                F.sum(F.get("shares", 0)).alias("total")
            )
        means_df = totals_df.select("x", F.col("total") / settings.n_trees).toDF(
            "_x", "_share"
        )
        scored_df = lookup_join(
            df.withColumn("_x", self.input_array()), materialize(means_df), ["_x"]
        )
        return with_probability(scored_df, F.col("_share")).drop("_x", "_share")


class RandomForest(CategoricalFeaturesMixin, Classifier):
    """Trees trained on bootstrap samples, considering a random subset of the features at each split."""

    n_trees = Setting("the number of trees", 100)
    bootstrap = Setting("grow each tree on rows drawn with replacement", True)
    max_features = Setting(
        "how many features a split tries: a number, 'sqrt' or 'all'", "sqrt"
    )
    criterion = Setting("the impurity to lower: 'gini' or 'entropy'", "gini")
    splitter = Setting(
        "'best' tries every threshold of a feature, 'random' one", "best"
    )
    max_depth = Setting("the most splits from root to leaf, or None", None)
    min_leaf = Setting("the fewest rows in a leaf", 1)
    min_split = Setting("the fewest rows in a node that is split", 2)
    seed = Setting("decides the samples, features and random thresholds", 0)
    task_patterns = Setting(
        "the most patterns of a node that one task finishes",
        MAX_TASK_PATTERNS,
        fixed=True,
    )

    @staticmethod
    def _growth(settings: SimpleNamespace, n_features: int) -> SplitParams:
        if settings.criterion not in ("gini", "entropy") or settings.splitter not in (
            "best",
            "random",
        ):
            raise ValueError(
                f"unknown criterion {settings.criterion!r} or splitter {settings.splitter!r}"
            )
        max_features = {"sqrt": math.isqrt(n_features), "all": n_features}.get(
            settings.max_features, settings.max_features
        )
        return SplitParams(
            settings.criterion,
            settings.splitter,
            settings.min_leaf,
            max_features,
            settings.bootstrap,
            settings.seed,
        )

    @staticmethod
    def _pruning(settings: SimpleNamespace) -> PruningParams:
        return PruningParams(
            UNLIMITED if settings.max_depth is None else settings.max_depth,
            settings.min_split,
        )

    def _layout(self, patterns: Patterns) -> FeatureLayout:
        return FeatureLayout(
            len(self.settings.features), patterns.code_counts(self.settings.categories)
        )

    def _grow(
        self,
        patterns: Patterns,
        layout: FeatureLayout,
        forest_settings: Sequence[SimpleNamespace],
        folds: Sequence[int],
    ) -> tuple[list[_TreeGroup], SizedTable, DataFrame]:
        """For each held-out fold, grow trees that can be pruned to any forest in ``forest_settings``."""
        spark = patterns.frame.sparkSession
        sizes = {s.n_trees for s in forest_settings}
        split_configs = list(
            dict.fromkeys(self._growth(s, layout.n_features) for s in forest_settings)
        )
        max_depths, min_splits = zip(*map(self._pruning, forest_settings))
        loosest_pruning = PruningParams(max(max_depths), min(min_splits))
        total_patterns = (
            patterns.n_patterns * len(split_configs) * len(folds) * max(sizes)
        )
        # Each top-tree level scans all patterns, so switch to local training as soon as every core has a subtree.
        n_cores = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        max_patterns = min(
            self.settings.task_patterns,
            max(total_patterns // n_cores, MIN_BRANCH_PATTERNS),
        )
        groups = _plan_tree_groups(
            split_configs,
            folds,
            sizes,
            self.settings.task_patterns // patterns.n_patterns,
        )
        n_tasks = max(
            min(len(groups), MIN_GROVES),
            min(
                total_patterns // max(max_patterns, MIN_BRANCH_PATTERNS),
                MAX_GROWING_TASKS,
            ),
        )

        train_df = (
            select_block_columns(patterns.frame, self.input_array())
            .withColumn("held_out", F.explode(array_literal(folds, "int")))
            .filter(F.col(FOLD_COLUMN) != F.col("held_out"))
            .repartition(
                estimate_task_count(
                    spark, patterns.n_patterns, PATTERNS_PER_SEARCH_TASK
                ),
                "x",
            )
            .groupBy("held_out", "x")
            .agg(*sum_label_counts())
        )
        if patterns.n_patterns <= max_patterns or any(
            group.n_trees > 1 for group in groups
        ):
            ship_package(spark)
            train_df = train_df.mapInArrow(
                _bundle_by_fold, f"held_out int, {BUNDLE_SCHEMA}"
            )
            train_df = train_df.withColumns(
                {
                    "grove": _explode_held_out_groups(groups, F.col("held_out")),
                    "node": F.lit(""),
                }
            )
            subtrees = checkpoint(
                _grow_branches(
                    train_df, n_tasks, groups, layout, loosest_pruning, at_roots=True
                )
            )
            return (
                groups,
                SizedTable(from_records(spark, [], TOP_TREE_SCHEMA), 0, 0),
                subtrees,
            )

        train_df = checkpoint(train_df)
        node_dfs = []
        subtrees = []
        for batch in batched(
            enumerate(groups),
            max(MAX_WAVE_BRANCHES * max_patterns // patterns.n_patterns, 1),
        ):
            top_trees = [
                TopTree(group_id, group.last_tree - 1, group.held_out, group.growth)
                for group_id, group in batch
            ]
            bundles_df = grow_top_trees(
                train_df, top_trees, layout, loosest_pruning, max_patterns
            )
            subtrees.append(
                checkpoint(
                    _grow_branches(
                        bundles_df,
                        n_tasks,
                        groups,
                        layout,
                        loosest_pruning,
                        at_roots=False,
                    )
                )
            )
            records = (node for tree in top_trees for node in tree.nodes.values())
            node_dfs.append(checkpoint(from_records(spark, records, TOP_TREE_SCHEMA)))
        return groups, materialize(union_all(node_dfs)), union_all(subtrees)

    def fit_patterns(self, patterns: Patterns) -> ForestModel:
        settings = self.settings
        groups, top_trees, subtrees = self._grow(
            patterns, self._layout(patterns), [settings], [NO_FOLD]
        )
        inputs = {"features": settings.features, "categories": settings.categories}
        return ForestModel(
            **inputs,
            n_trees=settings.n_trees,
            n_groves=len(groups),
            trunks=top_trees,
            branches=subtrees,
        )

    def search_batches(self, candidates: Candidates) -> list[Candidates]:
        settings = self.resolved(candidates)
        configs_per_batch = max(2500 // max(s.n_trees for s in settings.values()), 1)
        return batch_candidates(
            candidates,
            lambda candidate_no: self._growth(settings[candidate_no], len(self.inputs)),
            configs_per_batch,
        )

    def held_out_scores(
        self, patterns: Patterns, candidates: Candidates, folds: Sequence[int]
    ) -> DataFrame:
        """Score the held-out folds, reusing trees across candidates that differ only in depth, split size or tree count."""
        settings = self.resolved(candidates)
        layout = self._layout(patterns)
        groups, top_trees, subtrees = self._grow(
            patterns, layout, list(settings.values()), folds
        )
        split_configs = list(dict.fromkeys(group.growth for group in groups))
        pruning_configs = list(dict.fromkeys(map(self._pruning, settings.values())))

        # Index the (candidate, pruning config) pairs by split config, then by forest size.
        candidate_index = [{} for _ in split_configs]
        for candidate_no, s in settings.items():
            entry = {
                "candidate_no": candidate_no,
                "pruning_no": pruning_configs.index(self._pruning(s)),
            }
            candidate_index[
                split_configs.index(self._growth(s, layout.n_features))
            ].setdefault(s.n_trees, []).append(entry)
        forests = array_literal(
            [
                [
                    {"n_trees": size, "readings": entries}
                    for size, entries in by_size.items()
                ]
                for by_size in candidate_index
            ],
            "array<struct<n_trees: int, readings: array<struct<candidate_no: int, pruning_no: int>>>>",
        )

        def add_group_scores(acc: Column, group_scores: Column) -> Column:
            in_forest = group_scores["last_tree"] <= F.col("n_trees")
            return F.when(
                in_forest, F.zip_with(acc, group_scores["shares"], lambda a, b: a + b)
            ).otherwise(acc)

        validation_df = select_block_columns(patterns.frame, self.input_array())
        validation_df = validation_df.withColumn(
            "grove", _explode_held_out_groups(groups, F.col(FOLD_COLUMN))
        )
        split_config_no = F.get(
            array_literal(
                [split_configs.index(group.growth) for group in groups], "int"
            ),
            "grove",
        )
        last_tree = F.get(
            array_literal([group.last_tree for group in groups], "int"), "grove"
        )
        scored_df = (
            _compute_leaf_probabilities(
                validation_df, top_trees, subtrees, layout.n_numbers, pruning_configs
            )
            .repartition(
                get_shuffle_partitions(validation_df.sparkSession), "x", FOLD_COLUMN
            )
            .groupBy(
                "x", FOLD_COLUMN, "n", "positives", split_config_no.alias("growth_no")
            )
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(last_tree.alias("last_tree"), "shares"))
                ).alias("parts")
            )
            .select("*", F.inline(F.get(forests, "growth_no")))
            .withColumn(
                "totals",
                F.aggregate(
                    "parts",
                    F.array_repeat(F.lit(0.0), len(pruning_configs)),
                    add_group_scores,
                ),
            )
            .select(
                FOLD_COLUMN, "n", "positives", "n_trees", "totals", F.inline("readings")
            )
        )
        return with_probability(
            scored_df, F.get("totals", "pruning_no") / F.col("n_trees")
        )


class Bagging(RandomForest):
    """Trees trained on bootstrap samples, considering all features at each split."""

    n_trees = Setting("the number of trees", 10)
    max_features = Setting(
        "how many features a split tries: a number, 'sqrt' or 'all'", "all"
    )


class DecisionTree(Bagging):
    """A single tree trained on all rows, grown until its leaves are pure or a limit is reached."""

    n_trees = Setting("the number of trees", 1)
    bootstrap = Setting("grow each tree on rows drawn with replacement", False)
