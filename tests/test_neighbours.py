import numpy as np
import pandas as pd
import pytest
from purser.operators.neighbours import Search, knn_join
from tests.helpers import FEATURES, stratified_folds, to_pandas, to_spark


def generate_points(n_rows, seed):
    """Generate random points with ties: a third are identical, one is an outlier and one has a missing feature."""
    x = np.random.default_rng(seed).normal(size=(n_rows, 3)).round(1)
    x[::3], x[1], x[2, 0] = 0.5, 1e6 * seed, np.nan
    return pd.DataFrame({"id": np.arange(n_rows), **dict(zip(FEATURES, x.T))})


def pairwise_distances(queries, points, p):
    abs_diffs = np.abs(
        queries[FEATURES].to_numpy()[:, None] - points[FEATURES].to_numpy()
    )
    return abs_diffs.sum(axis=2) if p == 1 else np.sqrt((abs_diffs**2).sum(axis=2))


def search(spark, queries, points, search_config):
    pairs_df = knn_join(
        to_spark(spark, queries), to_spark(spark, points), FEATURES, search_config, "id"
    )
    return to_pandas(
        pairs_df.selectExpr("id", "neighbour_no", "distance", "neighbour.id AS other"),
        "id",
        "neighbour_no",
    )


@pytest.mark.parametrize("p", [1, 2])
def test_knn_join_matches_brute_force(spark, large_table_methods, p):
    queries = generate_points(200, 1)
    points = generate_points(900, 2)
    actual = search(spark, queries, points, Search(k=4, p=p))
    distances = pairwise_distances(queries.dropna(), points.dropna(), p)
    nearest_indices = np.argsort(distances, axis=1, kind="stable")[:, :4]
    assert (
        actual.other.tolist()
        == points.dropna().id.to_numpy()[nearest_indices].ravel().tolist()
    )
    assert (
        actual.distance.tolist()
        == np.take_along_axis(distances, nearest_indices, axis=1).ravel().tolist()
    )


def test_approximate_search_stays_within_error_bound(spark, large_table_methods):
    queries = generate_points(200, 1).dropna()
    points = generate_points(900, 2).dropna()
    approx_distances = (
        search(spark, queries, points, Search(k=5, slack=0.5))
        .distance.to_numpy()
        .reshape(-1, 5)
    )
    exact_distances = np.sort(pairwise_distances(queries, points, 2), axis=1)[:, :5]
    assert (approx_distances <= 1.5 * exact_distances + 1e-9).all()
    assert (approx_distances <= exact_distances[:, -1:] + 1e-9).mean() >= 0.9


@pytest.mark.parametrize("n_points", [0, 2])
def test_knn_join_with_fewer_than_k_points(spark, n_points):
    assert (
        len(
            search(
                spark,
                generate_points(6, 1),
                generate_points(6, 2)[:n_points],
                Search(k=5),
            )
        )
        == 5 * n_points
    )


def predict_knn_label(distances, labels, k, weighting):
    nearest_indices = np.argsort(distances, kind="stable")[:k]
    if weighting == "uniform":
        weights = np.ones(k)
    else:
        weights = (
            distances[nearest_indices] == 0
            if distances.min() == 0
            else 1 / distances[nearest_indices]
        )
    return int(weights @ (2 * labels[nearest_indices] - 1) > 1e-9)
