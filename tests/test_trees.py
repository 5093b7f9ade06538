import numpy as np
import pytest

from purser.models import branches, leaves, trees
from purser.models.branches import (
    UNLIMITED,
    TreeBuilder,
    SplitParams,
    FeatureLayout,
    PruningParams,
    node_keys,
    sum_tree_probabilities,
)
from purser.models.trees import Bagging, DecisionTree, RandomForest
from purser.operators import joins
from purser.operators.splits import assign_folds
from purser.stages import fit_transform
from tests.helpers import (
    FEATURES,
    INPUTS,
    make_xor_data,
    frame,
    make_noisy_data,
    to_pandas,
    to_spark,
    values,
)

ROWS = make_noisy_data(900, levels=7)


def impurity(labels, criterion):
    probs = np.bincount(labels) / len(labels)
    probs = probs[probs > 0]
    return len(labels) * (
        1 - probs @ probs if criterion == "gini" else -probs @ np.log(probs)
    )


def compute_reference_leaf_probabilities(
    x, y, criterion, max_depth, min_leaf, min_split
):
    """Return each row's positive-class probability from a reference tree built recursively on unaggregated rows."""
    probs = np.full(len(y), y.mean())
    splits = [column <= threshold for column in x.T for threshold in np.unique(column)]
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf]
    if max_depth and splits and len(y) >= min_split:
        best_split = min(
            splits,
            key=lambda left: impurity(y[left], criterion)
            + impurity(y[~left], criterion),
        )
        for mask in (best_split, ~best_split):
            probs[mask] = compute_reference_leaf_probabilities(
                x[mask], y[mask], criterion, max_depth - 1, min_leaf, min_split
            )
    return probs


@pytest.mark.parametrize(
    ("criterion", "task_patterns"),
    [("gini", 1000), ("entropy", 1000), ("entropy", 110)],
)
def test_tree_matches_reference_implementation(spark, criterion, task_patterns):
    params = {"criterion": criterion, "max_depth": 4, "min_leaf": 12, "min_split": 90}
    encoded_pdf = ROWS.assign(code=ROWS.b.where(ROWS.b < 6).astype("Int64"))
    tree = DecisionTree(
        features=["a", "c"],
        categories=["code"],
        label="y",
        task_patterns=task_patterns,
        **params,
    )
    model = tree.fit(to_spark(spark, encoded_pdf))
    expected = compute_reference_leaf_probabilities(
        np.c_[ROWS.a, ROWS.c, np.eye(7)[ROWS.b][:, :6]], ROWS.y.to_numpy(), **params
    )
    assert (model.settings.trunks.n_rows > 1) == (task_patterns == 110)
    assert values(
        model.transform(to_spark(spark, encoded_pdf)), "probability"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "settings",
    [
        {"n_trees": 1, "bootstrap": False, "max_features": "all"},
        {"n_trees": 4},
        {"n_trees": 3, "splitter": "random"},
    ],
    ids=["tree", "forest", "random thresholds"],
)
def test_single_task_and_distributed_trees_agree_on_unseen_values(spark, settings):
    forest = RandomForest(
        **{"features": ["a", "b"], "categories": ["c"], "label": "y", "max_features": 6}
        | settings
    )
    patterns = forest.condense(
        to_spark(spark, ROWS.assign(a=10 * ROWS.a, b=10 * ROWS.b))
    )
    test_data = make_noisy_data(300, seed=1, levels=70)
    test_data = to_spark(spark, test_data.assign(c=test_data.c % 8))
    single_task, distributed = (
        forest.changed(task_patterns=limit).fit_patterns(patterns)
        for limit in (1000, 150)
    )
    assert single_task.settings.trunks.n_rows == 0 < distributed.settings.trunks.n_rows
    expected = values(single_task.transform(test_data), "probability")
    assert values(distributed.transform(test_data), "probability") == pytest.approx(
        expected, abs=1e-12
    )


def test_scoring_job_count_does_not_grow_with_distributed_split_depth(spark):
    df = spark.range(12).selectExpr("id", "id AS a", "int(id IN (1, 3)) AS y")
    sc, job_counts = spark.sparkContext, []
    for limit in (11, 4):
        model = DecisionTree(features=["a"], label="y", task_patterns=limit).fit(df)
        job_group = f"scoring-{limit}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        probs = values(model.transform(df), "probability")
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert probs == values(df, "y")
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert 0 < job_counts[1] <= job_counts[0]


def test_unlimited_depth_allows_deep_trees_and_zero_gain_splits(spark):
    alternating_df = spark.range(80).selectExpr("id", "id AS a", "id % 2 AS y")
    xor_df = spark.range(4).selectExpr(
        "id", "id % 2 AS a", "id DIV 2 AS b", "int(id IN (1, 2)) AS y"
    )
    for df, features in [(alternating_df, ["a"]), (xor_df, ["a", "b"])]:
        scored_df = fit_transform(DecisionTree(features=features, label="y"), df)
        assert values(scored_df, "probability") == values(df, "y")


@pytest.mark.parametrize(
    "forest",
    [
        RandomForest(**INPUTS, n_trees=20),
        Bagging(**INPUTS, splitter="random"),
        RandomForest(**INPUTS, n_trees=15, splitter="random", task_patterns=200),
    ],
    ids=["forest", "random thresholds", "distributed trunks"],
)
def test_forests_classify_xor_data(spark, forest):
    scored_pdf = to_pandas(
        forest.fit(to_spark(spark, make_xor_data())).transform(
            to_spark(spark, make_xor_data(seed=1))
        )
    )
    assert (scored_pdf.prediction == scored_pdf.y).mean() > 0.95
    assert (
        scored_pdf.probability.between(0, 1).all()
        and scored_pdf.probability.nunique() > 2
    )


def test_bootstrap_samples_individual_rows_regardless_of_partitioning(spark):
    df = to_spark(spark, make_noisy_data(3000, levels=3))
    forest = RandomForest(**INPUTS, n_trees=30)
    scored_pdf = to_pandas(fit_transform(forest, df.repartition(1)))
    abs_error = (
        scored_pdf.probability - scored_pdf.groupby(FEATURES).y.transform("mean")
    ).abs()
    assert 0 < abs_error.mean() < 0.02
    assert values(
        fit_transform(forest, df.repartition(7)), "probability"
    ) == pytest.approx(scored_pdf.probability)


def test_non_broadcast_path_batches_rows_and_matches_broadcast_scores(
    spark, monkeypatch
):
    df = to_spark(spark, ROWS)
    forest = RandomForest(**INPUTS, n_trees=4)
    batch_counts = []
    patterns = forest.condense(df)
    original_grow_branches = trees._grow_branches
    expected = values(forest.fit_patterns(patterns).transform(df), "probability")

    def grow_branches_spy(batches_df, *args, **kwargs):
        batch_counts.append(batches_df.count())
        return original_grow_branches(batches_df, *args, **kwargs)

    monkeypatch.setattr(trees, "_grow_branches", grow_branches_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(leaves, "TILE_ROWS", 30)
    assert values(
        forest.fit_patterns(patterns).transform(df), "probability"
    ) == pytest.approx(expected, abs=1e-12)
    assert batch_counts == [4]


@pytest.mark.parametrize("tabled_cells", [0, 1 << 20], ids=["searched", "tabled"])
def test_unbalanced_tree_avoids_recounting_all_patterns_at_each_level(
    monkeypatch, tabled_cells
):
    x = np.array(
        [(value, category) for value in range(20) for category in range(300)], float
    )
    y = x[:, 1].astype(int) % 2
    input_sizes = []
    original_bincount = np.bincount

    def bincount_spy(values, *args):
        input_sizes.append(len(values))
        return original_bincount(values, *args)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    monkeypatch.setattr(branches, "_MAX_TABLED_CELLS", tabled_cells, raising=False)
    builder = TreeBuilder(
        x,
        FeatureLayout(1, [300]),
        SplitParams("gini", "best", 1, 301, False, 0),
        PruningParams(UNLIMITED, 2),
    )
    tree = builder.grow(np.ones_like(y), y, node_keys(0, [0]), resample=False)
    assert len(tree.column) == 301
    for depth in (UNLIMITED, 150):
        assert (
            sum_tree_probabilities(tree, x, 1, [PruningParams(depth, 0)])[:, 0].tolist()
            == y.tolist()
        )
    assert sum(input_sizes) <= 4 * x.size
