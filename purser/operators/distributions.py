"""Aggregations for histograms, confidence interval plots, density curves and scatter plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import as_column
from purser.functions.draws import random_sort_key
from purser.functions.numeric import bin_in_range, zero_if_negligible
from purser.operators.joins import lookup_join
from purser.operators.profile import target_rate
from purser.operators.quantiles import quantiles, value_counts
from purser.operators.relational import drop_missing, known, known
from purser.runtime import materialize_summary, get_shuffle_partitions

# Beyond 12 bandwidths, a Gaussian kernel is below 1e-31 of its peak and cannot affect the reported density.
_KERNEL_CUTOFF = 12


def _select_valid_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return drop_missing(df, [*by, column]).select(
        *by, as_column(column).cast("double").alias("_value")
    )


def histogram(
    df: DataFrame, column: str, bins: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` in equal-width bins over each group's range, including empty bins.

    Bins are left-closed; the last also includes its upper edge. A zero-width range is padded by 0.5 on each side.
    """
    values_df = _select_valid_values(df, column, by)
    min_value = F.min("_value")
    max_value = F.max("_value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    bounds = (min_value - padding).alias("_low"), (max_value + padding).alias("_high")
    ranges = materialize_summary(values_df.groupBy(*by).agg(*bounds))

    low = F.col("_low")
    high = F.col("_high")
    bin_no = F.col("bin_no")
    binned_df = lookup_join(values_df, ranges, by).withColumn(
        "bin_no", bin_in_range("_value", low, high, bins)
    )
    all_bins_df = ranges.frame.where(F.isnotnull(low)).withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins_df.join(
        binned_df.groupBy(*by, "bin_no").count(), [*by, "bin_no"], "left"
    ).select(
        *by,
        bin_no,
        (low + bin_no * (high - low) / bins).alias("lower_edge"),
        (low + (bin_no + 1) * (high - low) / bins).alias("upper_edge"),
        F.coalesce("count", F.lit(0)).alias("n"),
    )


def facet_mean(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's row count ``n``, plus the count ``n_known`` and ``mean`` of its non-missing values."""
    value = known(df, column)
    aggregations = (
        F.count("*").alias("n"),
        F.count(value).alias("n_known"),
        F.avg(value).alias("mean"),
    )
    return drop_missing(df, by).groupBy(*by).agg(*aggregations)


def mean_with_ci(
    df: DataFrame,
    target: str,
    by: Sequence[str],
    n_boot: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the ``rate`` of a 0/1 column per group, with a percentile bootstrap interval ``ci_low`` to ``ci_high``.

    The number of positives in a resample is binomial, so it is sampled from the group's counts and the
    data is scanned only once. A value other than 0 or 1 fails the job.
    """
    value = known(df, target)
    df = df.withColumn(
        target,
        F.when(~value.isin(0, 1), F.raise_error(f"{target} must be 0 or 1")).otherwise(
            value
        ),
    )
    ci_quantiles = [(1 - level) / 2, (1 + level) / 2]

    @F.pandas_udf("array<double>")
    def bootstrap_ci(sizes: pd.Series, rates: pd.Series, seeds: pd.Series) -> pd.Series:
        bootstrap_means = (
            np.random.default_rng(group_seed).binomial(size, rate, n_boot) / size
            for size, rate, group_seed in zip(sizes, rates, seeds)
        )
        return pd.Series(
            [np.quantile(means, ci_quantiles) for means in bootstrap_means],
            dtype=object,
        )

    bounds = bootstrap_ci(
        "n", "rate", F.shiftrightunsigned(random_sort_key(by, seed), 1)
    )
    rates_df = target_rate(df, by, target).withColumn("_bounds", bounds)
    return rates_df.select(
        *by,
        "n",
        "rate",
        F.get("_bounds", 0).alias("ci_low"),
        F.get("_bounds", 1).alias("ci_high"),
    )


def _compute_spread_stats(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, standard deviation, min and max of each group with more than one distinct value."""
    return (
        values_df.groupBy(*by)
        .agg(
            F.count("*").alias("_size"),
            F.stddev_samp("_value").alias("_deviation"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .where("_low < _high AND _deviation > 0")
    )


def group_density(
    df: DataFrame, column: str, by: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """Compute a Gaussian KDE per group with Scott's bandwidth, extending half the range beyond the min and max."""
    values_df = _select_valid_values(df, column, by)
    stats_df = _compute_spread_stats(values_df, by).withColumn(
        "bandwidth", F.col("_deviation") * F.pow("_size", -0.2)
    )
    return _kernel_density(
        values_df, stats_df, (F.col("_high") - F.col("_low")) / 2, by, points
    )


def score_density(
    df: DataFrame, column: str, by: Sequence[str] = (), points: int = 512
) -> DataFrame:
    """Compute a Gaussian KDE per group, extending three bandwidths beyond the min and max.

    The bandwidth follows the normal reference rule, using the interquartile range for robustness to outliers.
    """
    values_df = _select_valid_values(df, column, by)
    iqr = F.get("quantiles", 1) - F.get("quantiles", 0)
    scale = F.least("_deviation", F.when(iqr > 0, iqr / 1.349))
    stats_df = lookup_join(
        _compute_spread_stats(values_df, by),
        materialize_summary(quantiles(values_df, "_value", [0.25, 0.75], by)),
        by,
    )
    stats_df = stats_df.withColumn("bandwidth", 1.059 * scale * F.pow("_size", -0.2))
    return _kernel_density(values_df, stats_df, 3 * F.col("bandwidth"), by, points)


def _kernel_density(
    values_df: DataFrame,
    stats_df: DataFrame,
    padding: Column,
    by: Sequence[str],
    points: int,
) -> DataFrame:
    """Evaluate the KDE by summing each distinct value's kernel over the grid points within the cutoff."""
    start = F.col("_low") - padding
    end = F.col("_high") + padding
    grids = materialize_summary(
        stats_df.select(
            *by,
            "_size",
            "bandwidth",
            start.alias("_first"),
            ((end - start) / (points - 1)).alias("_step"),
        )
    )
    value = F.col("_value")
    bandwidth = F.col("bandwidth")
    x = F.col("_first") + F.col("point_no") * F.col("_step")

    def nearest_grid_index(offset: Column) -> Column:
        position = F.round(F.try_divide(value + offset - F.col("_first"), "_step"))
        return F.least(F.greatest(position, F.lit(0.0)), F.lit(points - 1)).cast("int")

    counts_df = value_counts(values_df, "_value", by).repartition(
        get_shuffle_partitions(values_df.sparkSession), "_value"
    )
    grid_indices = F.sequence(
        nearest_grid_index(-_KERNEL_CUTOFF * bandwidth),
        nearest_grid_index(_KERNEL_CUTOFF * bandwidth),
    )
    z = (x - value) / bandwidth
    kernel_sums_df = (
        lookup_join(counts_df, grids, by)
        .where(F.isnotnull(bandwidth))
        .withColumn("point_no", F.explode(grid_indices))
        .groupBy(*by, "point_no")
        .agg(F.sum(F.col("n") * F.exp(-0.5 * z * z)).alias("_mass"))
    )
    density = F.coalesce("_mass", F.lit(0.0)) / (
        F.col("_size") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        grids.frame.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .join(kernel_sums_df, [*by, "point_no"], "left")
        .select(
            *by,
            "point_no",
            x.alias("x"),
            bandwidth,
            zero_if_negligible(density).alias("density"),
        )
    )


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return the min and max of each column, ignoring missing values."""
    numeric_cols = [known(df, name).cast("double") for name in columns]
    ranges = df.agg(*(F.array(F.min(col), F.max(col)) for col in numeric_cols)).first()
    return {name: tuple(bounds) for name, bounds in zip(columns, ranges)}


def binned_scatter(
    df: DataFrame,
    ranges: dict[str, tuple[float, float]],
    target: str,
    bins: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`target_rate` per non-empty grid cell, for a scatter plot that scales to any row count.

    Each column in ``ranges`` is split into equal-width bins over its range and output as ``<column>_bin``.
    """
    bin_cols = {
        f"{name}_bin": bin_in_range(known(df, name), low, high, bins)
        for name, (low, high) in ranges.items()
    }
    return target_rate(df.withColumns(bin_cols), [*by, *bin_cols], target)


def build_mesh_grid(df: DataFrame, x: str, y: str, steps: int = 200) -> DataFrame:
    """Build a regular grid over the ranges of two columns, indexed by ``x_no`` and ``y_no``, for model scoring."""
    ranges = value_ranges(df, [x, y])
    indices_df = df.sparkSession.range(steps * steps).select(
        F.expr(f"id DIV {steps}").cast("int").alias("x_no"),
        (F.col("id") % steps).cast("int").alias("y_no"),
    )

    def interpolate_axis(name: str, index_col: str) -> Column:
        (low, high), fraction = ranges[name], F.col(index_col) / (steps - 1)
        return (1 - fraction) * low + fraction * high

    return indices_df.withColumns(
        {x: interpolate_axis(x, "x_no"), y: interpolate_axis(y, "y_no")}
    )
