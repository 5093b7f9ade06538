"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purser.functions.columns import as_column, quoted
from purser.runtime import (
    SizedTable,
    materialize,
    materialize_summary,
    ship_package,
    get_shuffle_partitions,
    estimate_task_count,
)

MAX_BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 2000


def lookup_join(rows: DataFrame, table: SizedTable, key: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` that has at most one row per join key.

    Rows with a null or unmatched key get nulls. The table is broadcast if its measured size is small enough;
    otherwise a salted shuffle join spreads hot keys across all tasks. If ``key`` is empty, the table's single
    row is appended as literal columns.
    """
    value_fields = [field for field in table.frame.schema if field.name not in key]
    if not key:
        lookup_row = table.frame.first()
        literals = {
            field.name: F.lit(lookup_row and lookup_row[field.name]).cast(
                field.dataType
            )
            for field in value_fields
        }
        return rows.withColumns(literals)
    if table.n_bytes <= MAX_BROADCAST_BYTES:
        joined = rows.join(F.broadcast(table.frame), list(key), "left")
    else:
        joined = _salted_join(rows, table.frame, key)
    return joined.selectExpr(
        *map(quoted, [*rows.columns, *(field.name for field in value_fields)])
    )


def _salted_join(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    n_salts = get_shuffle_partitions(rows.sparkSession)
    # Using the hash as the first join column also lets the sort skip most comparisons of long keys.
    rows, table = (
        side.withColumn("_hash", F.xxhash64(*map(as_column, key)))
        for side in (rows, table)
    )
    is_hot = F.col("_hash").isin(
        rows.freqItems(["_hash"], 1 / min(2 * n_salts, MAX_HOT_KEYS)).first()[0]
    )
    # Salt by input partition ID so that exact duplicate rows are spread out too.
    salted = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    salts = F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0)))
    return salted.join(
        table.withColumn("_salt", salts).hint("merge"), ["_hash", *key, "_salt"], "left"
    )


def attach_group_stat(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Append group aggregates to each row, or global aggregates if ``by`` is empty.

    Unlike a window function, this never shuffles all rows of a group to a single task.
    """
    return lookup_join(df, materialize(df.groupBy(*by).agg(*aggregates)), by)


def pivot_by_source(
    df: DataFrame, key: Sequence[str], source: str, value: str, names: dict[str, str]
) -> DataFrame:
    """Pivot ``value`` into one column per source, like a full outer join on ``key`` but with a single shuffle.

    ``names`` maps each ``source`` value to include to its output column name.
    """
    columns = [
        F.max(F.when(F.col(source) == source_id, F.col(value))).alias(name)
        for source_id, name in names.items()
    ]
    return df.filter(F.col(source).isin(*names)).groupBy(*key).agg(*columns)


def count_rows_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row count per key as ``_size``."""
    return df.groupBy(*key).agg(F.count("*").alias("_size"))


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    tile_rows: int,
    right_sizes: DataFrame | None = None,
    left_sizes: DataFrame | None = None,
) -> DataFrame:
    """Cogroup the rows of each key present on both sides and apply ``work`` to one tile at a time.

    A side with more than ``tile_rows`` rows for a key is split into buckets by row hash, so its rows should be
    distinct. Each pair of left and right buckets forms a tile. Each side is scanned twice unless its
    :func:`count_rows_by_key` result is supplied: pass ``right_sizes`` to reuse counts across calls, or
    ``left_sizes`` when each left row represents many rows.
    """
    spark = left.sparkSession
    ship_package(spark)

    def count_buckets(sizes: DataFrame, side: str) -> DataFrame:
        return sizes.select(
            *key, F.ceil(F.col("_size") / tile_rows).alias(f"_n_{side}")
        )

    right_buckets = count_buckets(
        count_rows_by_key(right, key) if right_sizes is None else right_sizes, "right"
    )
    left_buckets = count_buckets(
        count_rows_by_key(left, key) if left_sizes is None else left_sizes, "left"
    )
    bucket_counts = materialize_summary(left_buckets.join(right_buckets, list(key)))
    n_tiles = bucket_counts.frame.selectExpr("sum(_n_left * _n_right)").first()[0] or 0

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        columns = [as_column(name) for name in df.columns]
        bucket = F.pmod(F.xxhash64(*columns), f"_n_{side}").alias(f"_{side}")
        other_buckets = F.explode(
            F.sequence(F.lit(0), F.col(f"_n_{other_side}") - 1)
        ).alias(f"_{other_side}")
        tiled = lookup_join(df, bucket_counts, key).select(
            *columns, bucket, other_buckets
        )
        # Re-aliasing with toDF avoids ambiguous columns when both sides come from one DataFrame. An explicit
        # partition count stops Spark from coalescing tiles that are small in bytes but expensive to process.
        tile_key = [*key, "_left", "_right"]
        return (
            tiled.toDF(*tiled.columns)
            .repartition(estimate_task_count(spark, n_tiles), *tile_key)
            .groupBy(*tile_key)
        )

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return work(
            *(
                rows.drop_columns(["_left", "_right"])
                for rows in (left_rows, right_rows)
            )
        )

    return (
        group_by_tile(left, "left", "right")
        .cogroup(group_by_tile(right, "right", "left"))
        .applyInArrow(process_tile, schema)
    )
