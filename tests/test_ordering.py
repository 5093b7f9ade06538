import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from purser.operators import ordering, quantiles, splits
from tests.helpers import (
    frame,
    get_executed_plan,
    stratified_folds,
    to_pandas,
    to_spark,
    values,
)


@pytest.fixture(scope="module")
def table():
    """Return skewed data with a hot key covering about half the rows, a null key and many single-row groups."""
    rng = np.random.default_rng(3)
    group_keys = rng.choice(
        ["hot"] * 300 + [None] * 50 + [f"g{i}" for i in range(250)], 900
    )
    numeric_columns = {"x": rng.integers(0, 60, 900) / 4, "n": rng.integers(1, 9, 900)}
    return pd.DataFrame(
        {"id": np.arange(900) * 7, "group": group_keys, **numeric_columns}
    )


def test_row_index_and_running_total_per_group(spark, table, either_method):
    df = to_spark(spark, table)
    order_by = [-F.col("x"), "id"]
    expected = table.sort_values(["x", "id"], ascending=[False, True]).groupby(
        "group", dropna=False
    )
    assert (
        values(ordering.add_row_index(df, order_by, ["group"]), "row_no")
        == expected.cumcount().sort_index().tolist()
    )
    totals_df = ordering.add_running_totals(df, order_by, {"upto": "n"}, ["group"])
    assert values(totals_df, "upto") == expected.n.cumsum().sort_index().tolist()


def test_global_row_index_avoids_single_partition(spark):
    indexed_df = ordering.add_row_index(spark.range(30_000), [-F.col("id")])
    assert "SinglePartition" not in get_executed_plan(indexed_df)
    assert indexed_df.where("row_no + id = 29999").count() == 30_000


def test_tied_rates_get_same_rank(spark):
    rates_df = frame(
        spark, "id int, rate double", enumerate([0.5, 1.0, 0.5, 0.5001, 0.0])
    )
    assert values(ordering.rank_by_rate(rates_df, "rate"), "place") == [3, 1, 3, 2, 5]


def test_quantiles_per_group(spark, table, either_method):
    probabilities = [0.0, 0.2, 0.5, 1.0]
    non_null_rows = table.dropna()
    actual = dict(
        quantiles.quantiles(
            to_spark(spark, non_null_rows), "x", probabilities, ["group"]
        ).collect()
    )
    for group_key, group_rows in non_null_rows.groupby("group"):
        assert actual[group_key] == pytest.approx(
            np.quantile(group_rows.x, probabilities)
        )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.none()
        | st.just(np.nan)
        | st.floats(-1e6, 1e6)
        | st.sampled_from([1.0, 2.0]),
        min_size=5,
    )
)
def test_median_and_mode_match_pandas(spark, either_method, numbers):
    df = frame(spark, "x double", zip([*numbers, 1.0]))
    series = pd.Series([*numbers, 1.0], dtype=float)
    assert quantiles.median(df, "x").first()[0] == pytest.approx(series.median())
    assert quantiles.mode(df, "x").first()[0] == series.mode()[0]


@pytest.mark.parametrize("n_positives", [2, 311])
def test_stratified_folds_are_contiguous_within_each_label(
    spark, table, large_table_methods, n_positives
):
    labelled = table.assign(y=np.random.default_rng(0).permutation(900) < n_positives)
    folds_df = splits.assign_folds(to_spark(spark, labelled), "y", "id", 5)
    assert (
        values(folds_df, "fold_no")
        == stratified_folds(labelled.y.to_numpy(), 5).tolist()
    )


def test_random_split_has_exact_size_and_is_partition_invariant(spark, either_method):
    def get_holdout_flags(n_partitions):
        return values(
            splits.split_random(spark.range(891, numPartitions=n_partitions), ["id"]),
            "held_out",
        )

    holdout_flags = get_holdout_flags(1)
    assert sum(holdout_flags) == 179
    assert holdout_flags == get_holdout_flags(7)
    assert holdout_flags == [
        i >= 712
        for i in values(splits.shuffle_rows(spark.range(891), ["id"]), "shuffle_no")
    ]


def test_ordered_split_counts_only_eligible_rows(spark):
    df = spark.range(10)
    is_even = F.col("id") % 2 == 0
    assert values(
        splits.split_ordered(df, ["id"], n_last=2, among=is_even).where("held_out"),
        "id",
    ) == [6, 8]
    assert splits.split_ordered(df, ["id"], n_last=99).where("held_out").count() == 10
    assert splits.split_ordered(df, ["id"], fraction=0).where("held_out").count() == 0
    assert splits.holdout_size(30, 0.1) == 3
    with pytest.raises(ValueError, match="either"):
        splits.split_ordered(df, ["id"])


def test_assign_batches_drops_incomplete_batch(spark):
    batches = to_pandas(splits.assign_batches(spark.range(891), ["id"], 16))
    assert len(batches) == 880
    assert (batches.batch_no * 16 + batches.slot_no == batches.id).all()
