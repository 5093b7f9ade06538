"""Check randomised and approximate jobs against their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from purser.operators.distributions import mean_with_ci
from purser.plans import (
    cleaning,
    exploration,
    features,
    neighbours,
    profiling,
    sampling,
)
from purser.plans.inputs_sql import TITLED_PASSENGERS
from purser.sources.schemas import NUMERIC_ATTRIBUTES
from purser.sources.stored import write_table
from purser.sources.tables import ROW_KEY
from tests.helpers import read_csv_folder, run_sql, to_pandas


@pytest.fixture(scope="module")
def passengers(odd_tables):
    return (
        run_sql(odd_tables, TITLED_PASSENGERS)
        .to_pandas()
        .sort_values(ROW_KEY, ignore_index=True)
    )


@pytest.fixture(scope="module")
def train(passengers):
    return passengers[passengers.dataset == "train"]


def is_near_quantile(value, column, quantile):
    non_null = column.dropna()
    too_high = (non_null < value).sum() > (quantile + 0.001) * len(non_null) + 1
    too_low = (non_null <= value).sum() < (quantile - 0.001) * len(non_null) - 1
    return (non_null == value).any() and not too_high and not too_low


def test_approximate_profile(spark, odd_tables, passengers):
    profile_rows = profiling.approx_column_profile(spark, odd_tables).collect()
    assert len(profile_rows) == 20
    for row in profile_rows:
        column = passengers[passengers.dataset == row.dataset][row.column_name]
        assert row.n_known == column.count()
        assert row.n_distinct == pytest.approx(column.nunique(), rel=0.05, abs=1)
        for value, quantile in [(row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)]:
            assert (
                is_near_quantile(value, column, quantile)
                if row.column_name in NUMERIC_ATTRIBUTES
                else value is None
            )


def test_approximate_fare_bins_match_reported_edges(
    spark, odd_tables, passengers, tmp_path
):
    binned = to_pandas(
        cleaning.approx_fare_bins(spark, odd_tables, str(tmp_path)), *ROW_KEY
    )
    assert binned.fare.equals(passengers.fare) and binned.fare_bin.isna().equals(
        binned.fare.isna()
    )
    for dataset, bins in read_csv_folder(tmp_path / "fare_bin_edges").groupby(
        "dataset"
    ):
        subset, edges = (
            binned[binned.dataset == dataset].dropna(),
            np.sort(bins.upper_edge)[:4],
        )
        assert all(
            is_near_quantile(edge, subset.fare, bin_no / 5)
            for bin_no, edge in enumerate(edges, start=1)
        )
        assert (subset.fare_bin == 1 + np.searchsorted(edges, subset.fare)).all()


def test_bootstrap_intervals_approximate_binomial_intervals(spark, odd_tables, train):
    groups = train.groupby(["embarked", "pclass", "sex"]).survived
    intervals = exploration.survival_rate_intervals(spark, odd_tables).collect()
    assert len(intervals) == groups.ngroups
    for *key, n, rate, ci_low, ci_high in intervals:
        assert (n, rate) == (
            len(groups.get_group(tuple(key))),
            groups.get_group(tuple(key)).mean(),
        )
        binomial_cdf = np.cumsum(
            [math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n + 1)]
        )
        tolerance = math.sqrt(rate * (1 - rate) / n) / 2 + 1 / n if 0 < rate < 1 else 0
        assert [ci_low, ci_high] == pytest.approx(
            np.searchsorted(binomial_cdf, [0.025, 0.975]) / n, abs=tolerance
        )


def test_holdout_split_shuffles_rows_and_holds_out_last_20_percent(
    spark, odd_tables, train
):
    split = to_pandas(sampling.random_holdout_split(spark, odd_tables), "shuffle_no")
    assert split.shuffle_no.tolist() == list(range(len(train)))
    assert split.held_out.is_monotonic_increasing and split.held_out.sum() == math.ceil(
        len(train) / 5
    )
    assert split.rank().corr().shuffle_no[
        ["passenger_id", "survived"]
    ].abs().max() < 5 / math.sqrt(len(train))


def test_dummy_columns_match_training_categories(
    spark, odd_tables, passengers, train, tmp_path
):
    dummies = to_pandas(
        write_table(cleaning.class_and_port_dummies(spark, odd_tables), str(tmp_path)),
        *ROW_KEY
    )
    assert dummies.shape[1] == 2 + train.pclass.nunique() + train.embarked.nunique()
    assert (dummies.embarked_Q == (passengers.embarked == "Q")).all()
    assert (
        dummies.filter(like="pclass_").sum(axis=1)
        == passengers.pclass.isin(train.pclass.dropna())
    ).all()


@pytest.fixture(scope="module")
def banded(spark, odd_tables):
    return to_pandas(features.banded_features(spark, odd_tables), *ROW_KEY)


def test_approximate_neighbours_have_exact_distances_and_high_recall(
    spark, odd_tables, passengers
):
    complete_rows = passengers.set_index(ROW_KEY)[NUMERIC_ATTRIBUTES].dropna()
    scaled = complete_rows / complete_rows.loc["train"].std(ddof=0)
    score = scaled.loc["score"]
    train = scaled.loc["train"]
    pairs = to_pandas(
        neighbours.approx_nearest_passengers(spark, odd_tables),
        "passenger_id",
        "neighbour_no",
    )
    exact_distances = np.linalg.norm(
        score.loc[pairs.passenger_id].to_numpy()
        - train.loc[pairs.neighbour_id].to_numpy(),
        axis=1,
    )
    kth_distances = np.sort(
        np.linalg.norm(score.to_numpy()[:, None] - train.to_numpy(), axis=2), axis=1
    )[:, 4]
    assert pairs.neighbour_no.tolist() == [1, 2, 3, 4, 5] * len(score)
    assert pairs.distance.tolist() == pytest.approx(exact_distances, abs=1e-9)
    assert (exact_distances <= np.repeat(kth_distances, 5) + 1e-9).mean() > 0.95


def test_bootstrap_intervals_reject_non_binary_column(spark):
    with pytest.raises(Exception, match="chance must be 0 or 1"):
        mean_with_ci(
            spark.range(4).selectExpr("id % 2 AS side", "id / 4 AS chance"),
            "chance",
            ["side"],
        ).collect()
