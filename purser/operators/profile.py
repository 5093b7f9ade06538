"""Column profiling and group-level summary statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from purser.functions.columns import as_column
from purser.operators.joins import attach_group_stat
from purser.operators.ordering import add_row_index
from purser.operators.quantiles import (
    MAX_SKETCHES,
    SKETCH_ACCURACY,
    mode_from_counts,
    median,
    value_counts,
)
from purser.operators.relational import (
    all_not_missing,
    columns_of_type,
    drop_missing,
    known,
    melt,
)
from purser.runtime import checkpoint, materialize

# An HLL sketch with 2**14 registers estimates a distinct count with a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14
_CROSSTAB_CHUNKS = 16


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str, Column], dict[str, Column]],
) -> DataFrame:
    """Aggregate the given columns in a single pass and return one row per column."""

    def build_stats_struct(name: str) -> Column:
        fields = {"column_name": F.lit(name), **build_aggs(name, known(df, name))}
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    return df.agg(F.array(*map(build_stats_struct, columns)).alias("rows")).select(
        F.inline("rows")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-missing and missing counts, plus the table shape."""
    names = df.columns
    dtypes = dict(df.dtypes)
    n_rows = F.count("*")

    def build_aggs(name: str, value: Column) -> dict[str, Column]:
        return {
            "column_no": F.lit(names.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "n_rows": n_rows,
            "n_columns": F.lit(len(names)),
            "n_known": F.count(value),
            "n_missing": n_rows - F.count(value),
        }

    return _aggregate_per_column(df, names, build_aggs)


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, sum, mean, sample standard deviation, min, max and exact median of numeric columns."""

    def build_aggs(_: str, value: Column) -> dict[str, Column]:
        numeric_value = value.cast("double")
        return {
            "n_known": F.count(numeric_value),
            "total": F.sum(numeric_value),
            "mean": F.avg(numeric_value),
            "deviation": F.stddev_samp(numeric_value),
            "lowest": F.min(numeric_value),
            "highest": F.max(numeric_value),
        }

    medians_df = median(melt(df, columns, "double"), "value", ["column_name"])
    stats_df = _aggregate_per_column(df, columns, build_aggs).join(
        medians_df, "column_name", "left"
    )
    return stats_df.select(
        "column_name",
        "n_known",
        "total",
        "mean",
        "deviation",
        "lowest",
        "median",
        "highest",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, exact distinct count, mode and mode frequency of string columns."""
    counts_df = value_counts(melt(df, columns, "string"), "value", ["column_name"])
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_known"),
            F.count("value").alias("n_distinct"),
            mode_from_counts("value").alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts and quartiles with sketches, in a single pass without shuffling raw values."""
    numeric_columns = columns_of_type(df, NumericType)

    def build_aggs(name: str, value: Column) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(value), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        if name in numeric_columns:
            quartiles = F.percentile_approx(
                value.cast("double"), [0.25, 0.5, 0.75], SKETCH_ACCURACY
            )
        else:
            quartiles = F.lit(None).cast("array<double>")
        return {
            "n_known": F.count(value),
            "n_distinct": F.hll_sketch_estimate(sketch),
            "quartiles": quartiles,
        }

    return _aggregate_per_column(df.coalesce(MAX_SKETCHES), columns, build_aggs).select(
        "column_name",
        "n_known",
        F.least("n_distinct", "n_known").alias("n_distinct"),
        *(
            F.get("quartiles", index).alias(name)
            for index, name in enumerate(["p25", "p50", "p75"])
        ),
    )


def ranked_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return value counts (``n``) per column, ranked (``place``) by descending count, then by value."""
    group_keys = [*by, "column_name"]
    counts = materialize(
        value_counts(melt(df, columns, "string", keep=by), "value", group_keys)
    )
    ranked_df = add_row_index(
        counts.frame, [-F.col("n"), "value"], group_keys, "place", counts.n_rows
    )
    return ranked_df.withColumn("place", F.col("place") + 1)


def target_rate(df: DataFrame, by: Sequence[str], target: str) -> DataFrame:
    """Compute the count ``n``, ``positives`` and positive ``rate`` per group, excluding missing group keys."""
    # Filter after aggregating so that a derived grouping column is not recomputed for the filter.
    return (
        df.groupBy(*by)
        .agg(
            F.count_if(all_not_missing(df, [*by, target])).alias("n"),
            F.sum(target).alias("positives"),
        )
        .filter("n > 0")
        .withColumn("rate", F.col("positives") / F.col("n"))
    )


def target_rate_per_column(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute :func:`target_rate` for each column in a single scan, keyed by ``column_name`` and ``value``."""
    counts_df = df.groupBy(*columns).agg(
        F.count(target).alias("n"), F.sum(target).alias("positives")
    )
    return (
        melt(counts_df, columns, "string", keep=["n", "positives"])
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
        .withColumn("rate", F.try_divide("positives", "n"))
    )


def group_means(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute group sizes ``n`` and means of ``columns`` (default: all numeric), ignoring missing values."""
    if columns is None:
        columns = [name for name in columns_of_type(df, NumericType) if name not in by]
    means = (F.avg(known(df, name)).alias(f"mean_{name}") for name in columns)
    return drop_missing(df, by).groupBy(*by).agg(F.count("*").alias("n"), *means)


def group_share(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute each value's count ``n`` and relative frequency ``share`` within its group."""
    counts_df = checkpoint(value_counts(drop_missing(df, by), column, by))
    with_totals_df = attach_group_stat(counts_df, by, F.sum("n").alias("_size"))
    return with_totals_df.withColumn("share", F.col("n") / F.col("_size")).drop("_size")


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Build a two-way contingency table of counts ``n`` in long format, including zero-count cells.

    The grid is built by joining the two sets of distinct levels, with the column levels hashed into
    buckets. The input rows are only counted.
    """
    counts_df = checkpoint(value_counts(drop_missing(df, [row]), column, [row]))
    bucket_id = F.pmod(F.hash(as_column(column)), _CROSSTAB_CHUNKS)
    all_bucket_ids = F.explode(F.sequence(F.lit(0), F.lit(_CROSSTAB_CHUNKS - 1)))
    row_levels_df = (
        counts_df.select(row).distinct().withColumn("_chunk", all_bucket_ids)
    )
    column_levels_df = (
        counts_df.select(column).distinct().withColumn("_chunk", bucket_id)
    )
    cells_df = row_levels_df.join(column_levels_df, "_chunk").join(
        counts_df, [row, column], "left"
    )
    return cells_df.select(row, column, F.coalesce("n", F.lit(0)).alias("n"))
