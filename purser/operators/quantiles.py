"""Exact quantiles, medians and modes, computed from value counts rather than raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import as_column
from purser.operators.joins import attach_group_stat
from purser.operators.ordering import add_running_totals
from purser.operators.relational import drop_missing, known
from purser.runtime import SizedTable, materialize

# Spark's exact percentile buffers all distinct values of a group in a single task's memory.
MAX_BUFFERED_VALUES = 500_000
SKETCH_ACCURACY = 4000
# A single task merges the sketches from all partitions, so cap the number of input partitions.
MAX_SKETCHES = 8192


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (``n``) of each non-missing value per group."""
    return (
        drop_missing(df, [column])
        .groupBy(*by, as_column(column))
        .agg(F.count("*").alias("n"))
    )


def quantiles(
    df: DataFrame, column: str, shares: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute an array of exact ``quantiles`` per group, using linear interpolation."""
    values_df = df.select(*by, as_column(column).cast("double").alias("_value"))
    counts = materialize(value_counts(values_df, "_value", by))
    if (
        counts.n_rows > MAX_BUFFERED_VALUES
        and _max_group_size(counts.frame, by) > MAX_BUFFERED_VALUES
    ):
        return _quantiles_by_position(counts, shares, by)
    return counts.frame.groupBy(*by).agg(
        F.percentile("_value", list(shares), F.col("n")).alias("quantiles")
    )


def _max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    return df.groupBy(*by).count().agg(F.max("count")).first()[0]


def _quantiles_by_position(
    counts: SizedTable, shares: Sequence[float], by: Sequence[str]
) -> DataFrame:
    with_totals_df = attach_group_stat(counts.frame, by, F.sum("n").alias("_size"))
    cumulative_df = add_running_totals(
        with_totals_df, ["_value"], {"_upto": "n"}, by, counts.n_rows
    )

    def get_value_at(position: Column) -> Column:
        contains_position = (F.col("_upto") - F.col("n") <= position) & (
            position < F.col("_upto")
        )
        return F.max(F.when(contains_position, F.col("_value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * float(probability)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        weight = F.max(position % 1)
        return F.when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    return cumulative_df.groupBy(*by).agg(
        F.array(*map(interpolate_quantile, shares)).alias("quantiles")
    )


def approximate_quantiles(
    df: DataFrame, column: str, shares: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`quantiles` in a single pass, returning observed values with at most 0.025% rank error."""
    estimate = F.percentile_approx(
        known(df, column).cast("double"), list(shares), SKETCH_ACCURACY
    )
    return df.coalesce(MAX_SKETCHES).groupBy(*by).agg(estimate.alias("quantiles"))


def median(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values when the count is even."""
    return quantiles(df, column, [0.5], by).select(
        *by, F.get("quantiles", 0).alias("median")
    )


def mode_from_counts(value: str, count: str = "n") -> Column:
    """Build an aggregate expression for the mode of value counts, breaking ties by the smallest value."""
    rank = F.when(F.isnotnull(count), F.struct(-F.col(count), as_column(value)))
    return F.min_by(as_column(value), rank)


def mode(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``mode`` of the non-missing values per group, breaking ties by the smallest value."""
    return (
        value_counts(df, column, by)
        .groupBy(*by)
        .agg(mode_from_counts(column).alias("mode"))
    )
