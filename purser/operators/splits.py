"""Exact-size holdout splits, folds and batches that are independent of physical row order.

Splits and folds look up a small set of boundary keys and compare each row against them,
which avoids shuffling the full table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import ColumnOrName, as_column
from purser.functions.draws import random_sort_key
from purser.operators.ordering import get_keys_at_positions, add_row_index, sort_key

FOLD_COLUMN = "fold_no"
MAX_LABELS = 100


def random_order(key: Sequence[str], seed: int) -> list[Column]:
    """Return sort columns for a reproducible random ordering. ``key`` must be unique."""
    return [random_sort_key(key, seed), *map(as_column, key)]


def holdout_size(n_rows: int, fraction: float) -> int:
    """Return ``n_rows * fraction`` rounded up, using exact arithmetic so that 0.1 is exactly 1/10."""
    return math.ceil(n_rows * Fraction(str(fraction)))


def shuffle_rows(
    df: DataFrame, key: Sequence[str], seed: int = 0, n_rows: int | None = None
) -> DataFrame:
    """Add ``shuffle_no``, the zero-based row index in a reproducible random ordering."""
    return add_row_index(
        df, random_order(key, seed), output="shuffle_no", n_rows=n_rows
    )


def split_ordered(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    *,
    n_last: int | None = None,
    fraction: float | None = None,
    among: Column | None = None,
) -> DataFrame:
    """Add a ``held_out`` flag marking the last ``n_last`` rows, or the last ``fraction`` of rows rounded up.

    If ``among`` is given, only rows matching that predicate are counted and eligible for the holdout set.
    """
    if (n_last is None) == (fraction is None):
        raise ValueError("give either n_last or fraction")
    is_eligible = F.lit(True) if among is None else among
    eligible_df = df.filter(is_eligible)
    n_rows = eligible_df.count()
    n_held_out = min(
        n_rows, holdout_size(n_rows, fraction) if n_last is None else n_last
    )
    if n_held_out == 0:
        return df.withColumn("held_out", F.lit(False))
    (boundary_key,) = get_keys_at_positions(
        eligible_df, order, [n_rows - n_held_out], n_rows
    )
    return df.withColumn(
        "held_out",
        F.coalesce(is_eligible & (sort_key(order) >= boundary_key), F.lit(False)),
    )


def split_random(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = 0.2,
    seed: int = 0,
    among: Column | None = None,
) -> DataFrame:
    """Add a ``held_out`` flag marking a reproducible random ``fraction`` of the rows, rounded up."""
    return split_ordered(df, random_order(key, seed), fraction=fraction, among=among)


def assign_folds(
    df: DataFrame, label: str, key: str, n_folds: int | dict[str, int]
) -> DataFrame:
    """Assign stratified folds (``fold_no``) by splitting each label's rows into contiguous key ranges.

    Within a label, fold sizes differ by at most one row, with larger folds first. Pass a dict of column
    names to fold counts to compute several assignments without extra scans.
    """
    fold_counts = n_folds if isinstance(n_folds, dict) else {FOLD_COLUMN: n_folds}
    label_sizes = [
        row[1] for row in df.groupBy(label).count().orderBy(label).take(MAX_LABELS + 1)
    ]
    if len(label_sizes) > MAX_LABELS:
        raise ValueError(
            f"{label} has more than {MAX_LABELS} values and cannot be a class label"
        )

    starts_by_column = {
        name: _fold_starts(label_sizes, count) for name, count in fold_counts.items()
    }
    positions = sorted(
        {
            position
            for fold_starts in starts_by_column.values()
            for position in fold_starts
        }
    )
    boundary_keys = dict(
        zip(
            positions,
            get_keys_at_positions(df, [label, key], positions, sum(label_sizes)),
        )
    )
    row_key = sort_key([label, key])

    def build_fold_column(fold_starts: dict[int, int]) -> Column:
        candidate_folds = [
            F.when(row_key >= boundary_keys[position], fold)
            for position, fold in fold_starts.items()
        ]
        return F.coalesce(*reversed(candidate_folds), F.lit(0))

    return df.withColumns(
        {
            name: build_fold_column(fold_starts)
            for name, fold_starts in starts_by_column.items()
        }
    )


def _fold_starts(label_sizes: Sequence[int], n_folds: int) -> dict[int, int]:
    """Map the start position of each label's folds, in (label, key) order, to the fold number."""
    starts, offset = {}, 0
    for size in label_sizes:
        fold_size, remainder = divmod(size, n_folds)
        starts |= {
            offset + fold * fold_size + min(fold, remainder): fold
            for fold in range(min(n_folds, size))
        }
        offset += size
    return starts


def assign_batches(
    df: DataFrame, order: Sequence[ColumnOrName], size: int
) -> DataFrame:
    """Add ``batch_no`` and ``slot_no`` for consecutive fixed-size batches, dropping an incomplete final batch."""
    n_rows = df.count()
    indexed_df = add_row_index(df, order, output="_row_no", n_rows=n_rows)
    batch_columns = {
        "batch_no": F.expr(f"_row_no DIV {size}"),
        "slot_no": (F.col("_row_no") % size).cast("int"),
    }
    return (
        indexed_df.filter(F.col("_row_no") < n_rows - n_rows % size)
        .withColumns(batch_columns)
        .drop("_row_no")
    )
