"""Scalable row numbers, running totals and ranks.

A plain window function shuffles a whole group, or the whole table, to a single task. This module instead
range-partitions on the sort key into roughly equal ranges, applies the window within each range, and adds the
total of the preceding ranges as an offset. Range boundaries are literals, so retried tasks see the same ranges.

Sort keys are ascending with nulls first and must be unique within a group; negate a numeric column for
descending order. The input is scanned several times, so checkpoint it if it is expensive to compute.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from purser.functions.columns import ColumnOrName, array_literal, as_column
from purser.runtime import get_shuffle_partitions

MIN_RANGE_ROWS = 2048
MAX_RANGE_ROWS = 4_000_000
MAX_RANGES = 10_000
SAMPLES_PER_RANGE = 32
RATE_BANDS = 1024


def sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    """Combine sort columns into a single struct with the same ordering."""
    return F.struct(
        *(as_column(column).alias(f"k{i}") for i, column in enumerate(order_by))
    )


class _RangePartitioning:
    """Assigns each row of a DataFrame to a range partition on ``(by, order_by)``."""

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        by: Sequence[str],
        n_rows: int | None,
    ):
        keyed = df.withColumn(
            "_key", sort_key([sort_key(by or [F.lit(0)]), sort_key(order_by)])
        )
        # Cast the key to the same nullable type as the boundaries to avoid a conversion on every comparison.
        key_type = keyed.schema["_key"].dataType.simpleString()
        keyed = keyed.withColumn("_key", F.col("_key").cast(key_type))
        boundaries_json = self._sample_cuts(
            keyed, df.count() if n_rows is None else n_rows
        )
        self.cut_groups = [boundary["k0"] for boundary in json.loads(boundaries_json)]
        self.cuts = F.from_json(F.lit(boundaries_json), f"array<{key_type}>")
        self.window: WindowSpec = Window.partitionBy("_range", *by).orderBy(
            *map(as_column, order_by)
        )

        # Unroll the binary search into one projection per step, since a lambda would fall out of codegen.
        self.rows = keyed.withColumn("_range", F.lit(0))
        range_id = F.col("_range")
        for bit in reversed(range(len(self.cut_groups).bit_length())):
            candidate = range_id + (1 << bit)
            exceeds_boundary = F.try_element_at(self.cuts, candidate) < F.col("_key")
            self.rows = self.rows.withColumn(
                "_range", F.when(exceeds_boundary, candidate).otherwise(range_id)
            )
        # The generator blocks predicate pushdown, which would otherwise inline each search step into the next.
        self.rows = self.rows.withColumn("_range", F.explode(F.array(range_id)))

    @staticmethod
    def _sample_cuts(keyed: DataFrame, n_rows: int) -> str:
        """Return the upper range boundaries as JSON, estimated from a sample of bounded size."""
        target_ranges = max(
            get_shuffle_partitions(keyed.sparkSession), n_rows // MAX_RANGE_ROWS
        )
        n_ranges = min(target_ranges, n_rows // MIN_RANGE_ROWS, MAX_RANGES)
        if n_ranges < 2:
            return "[]"
        stride = max(n_rows // (n_ranges * SAMPLES_PER_RANGE), 1)
        spacing = n_rows // (n_ranges * stride)
        sample = keyed.filter(F.pmod(F.xxhash64("_key"), stride) == 0)
        boundaries = F.filter(
            F.sort_array(F.collect_set("_key")), lambda _, i: (i + 1) % spacing == 0
        )
        return sample.agg(F.to_json(boundaries)).first()[0]

    def carried(self, weights: Sequence[Column]) -> list[list[int]]:
        """Return an offset per weight and range: the sum over preceding ranges for the range's first group."""
        if not self.cut_groups:
            return [[0] for _ in weights]
        in_boundary_group = F.col("_key.k0") == F.get(self.cuts, "_range")["k0"]
        sums = F.array(
            *(F.sum(F.when(in_boundary_group, weight)) for weight in weights)
        )
        subtotals = dict(self.rows.groupBy("_range").agg(sums).collect())
        offsets = [[0] for _ in weights]
        for range_id, group in enumerate(self.cut_groups):
            spans_range = range_id > 0 and self.cut_groups[range_id - 1] == group
            for range_offsets, subtotal in zip(
                offsets, subtotals.get(range_id, [0] * len(weights))
            ):
                range_offsets.append(
                    (range_offsets[-1] if spans_range else 0) + (subtotal or 0)
                )
        return offsets

    def shuffled(self, offsets: Mapping[str, list[int]]) -> DataFrame:
        """Repartition by range and append the offset columns, which are 0 for groups that start within a range."""
        continues_group = (
            F.col("_key.k0") == F.get(self.cuts, F.col("_range") - 1)["k0"]
        )
        offset_cols = {
            name: F.when(
                continues_group, F.get(array_literal(range_offsets, "bigint"), "_range")
            ).otherwise(0)
            for name, range_offsets in offsets.items()
        }
        return (
            self.rows.withColumns(offset_cols)
            .drop("_key")
            .repartitionById(len(self.cut_groups) + 1, "_range")
        )


def add_row_index(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    output: str = "row_no",
    n_rows: int | None = None,
) -> DataFrame:
    """Append each row's zero-based index within its group. Pass ``n_rows`` to avoid a count.

    The output partitions are in sort order.
    """
    ranges = _RangePartitioning(df, order_by, by, n_rows)
    (offsets,) = ranges.carried([F.lit(1)])
    partitioned = ranges.shuffled({output: offsets})
    return partitioned.withColumn(
        output, F.col(output) + F.row_number().over(ranges.window) - 1
    ).drop("_range")


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, str],
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Append cumulative sums that include the current row. ``totals`` maps output names to count columns."""
    ranges = _RangePartitioning(df, order_by, by, n_rows)
    offsets = ranges.carried([F.col(count_col) for count_col in totals.values()])
    partitioned = ranges.shuffled(dict(zip(totals, offsets)))
    cumulative_window = ranges.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        name: F.col(name) + F.sum(count_col).over(cumulative_window)
        for name, count_col in totals.items()
    }
    return partitioned.withColumns(sums).drop("_range")


def get_keys_at_positions(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    positions: Sequence[int],
    n_rows: int,
) -> list[Column]:
    """Return the :func:`sort_key` values at a small number of zero-based positions, as literals.

    Only the ranges that contain a requested position are shuffled.
    """
    ranges = _RangePartitioning(df, order_by, (), n_rows)
    (offsets,) = ranges.carried([F.lit(1)])
    in_target_range = F.col("_range").isin(
        {bisect_right(offsets, position) - 1 for position in positions}
    )
    position = F.col("_before") + F.row_number().over(ranges.window) - 1
    indexed = (
        ranges.shuffled({"_before": offsets})
        .filter(in_target_range)
        .select(position, sort_key(order_by))
    )
    indexed = indexed.toDF("position", "key")
    keys_by_position = dict(
        indexed.filter(F.col("position").isin(list(positions))).collect()
    )
    fields = indexed.schema["key"].dataType.fields
    return [
        sort_key(
            [
                F.lit(value).cast(field.dataType)
                for value, field in zip(keys_by_position[position], fields)
            ]
        )
        for position in positions
    ]


def rank_by_rate(df: DataFrame, rate: str, by: Sequence[str] = ()) -> DataFrame:
    """Append ``place``, each row's rank within its group by descending ``rate``, with ties handled as in SQL RANK.

    Rates lie in [0, 1], so fixed-width bands replace sampled ranges and the plan stays lazy.
    """
    rate_counts = df.groupBy(*by, rate).agg(F.count("*").alias("_n"))
    rate_counts = rate_counts.withColumn("_band", F.floor(F.col(rate) * RATE_BANDS))

    def count_higher(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("_n").over(
            Window.partitionBy(*partition_by).orderBy(F.desc(order_by))
        ) - F.col("_n")

    bands = rate_counts.groupBy(*by, "_band").agg(F.sum("_n").alias("_n"))
    bands = bands.select(*by, "_band", count_higher(by, "_band").alias("_above"))
    rank = (
        (1 + F.col("_above") + count_higher([*by, "_band"], rate))
        .cast("int")
        .alias("place")
    )
    ranks = rate_counts.join(bands, [*by, "_band"]).select(*by, rate, rank)
    return df.join(ranks, [*by, rate], "left").select(*df.columns, "place")
