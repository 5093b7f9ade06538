"""Numeric expressions that return null instead of raising on overflow or undefined results."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from purser.functions.columns import ColumnOrName, as_column

ZERO_TOLERANCE = 1e-12


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return F.when(F.abs(value) < float("inf"), value)


def truncate(column: ColumnOrName) -> Column:
    """Truncate toward zero, keeping the value as a double."""
    value = as_column(column)
    return value - value % 1


def whole_number(column: ColumnOrName) -> Column:
    """Truncate to a bigint, returning null on overflow."""
    return as_column(column).try_cast("bigint")


def round_to_step(column: ColumnOrName, step: float = 0.5) -> Column:
    """Round to the nearest multiple of ``step``, with ties rounded up."""
    return truncate(as_column(column) / step + 0.5) * step


def as_percent(count: ColumnOrName, total: ColumnOrName, digits: int = 2) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even using exact decimal arithmetic."""
    scaled_count = (as_column(count).cast("bigint") * 100).cast("decimal(19,0)")
    return F.bround(
        F.try_divide(scaled_count, as_column(total).cast("decimal(19,0)")), digits
    ).cast("double")


def zero_if_negligible(column: ColumnOrName) -> Column:
    """Replace probabilities or densities below ``ZERO_TOLERANCE`` with 0."""
    value = as_column(column)
    return F.when(value < ZERO_TOLERANCE, 0.0).otherwise(value)


def sum_columns(columns: Sequence[ColumnOrName], offset: int = 0) -> Column:
    """Sum the columns and ``offset``, returning null if any input is null. Integers are added as bigints."""
    return reduce(F.try_add, map(as_column, columns), F.lit(offset).cast("bigint"))


def interaction(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the product of two features."""
    return F.try_multiply(as_column(left), as_column(right))


def per_unit(value: ColumnOrName, units: ColumnOrName) -> Column:
    """Return ``value / units``, truncated to a bigint."""
    return whole_number(F.try_divide(as_column(value), as_column(units)))


def binarize(column: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return 1 for values above the threshold and 0 for values at or below it."""
    return (as_column(column) > threshold).cast("int")


def sigmoid(column: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-as_column(column)))


def bin_edges(
    column: ColumnOrName,
    edges: Sequence[float | Column],
    labels: Sequence | None = None,
) -> Column:
    """Return the index of the value's right-closed bin: the number of ascending ``edges`` strictly below it.

    If ``labels`` is given, return the bin label instead. There must be exactly ``len(edges) + 1`` labels.
    """
    value = as_column(column)
    bin_index = reduce(operator.add, ((value > edge).cast("int") for edge in edges))
    if labels is None:
        return bin_index
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    return F.get(F.lit(list(labels)), bin_index)


def bin_in_range(
    column: ColumnOrName, low: float | Column, high: float | Column, n_bins: int
) -> Column:
    """Return the value's index among equal-width bins from ``low`` to ``high``; only the last is right-closed."""
    value = as_column(column)
    position = F.coalesce(
        F.try_divide(n_bins * (value - low), F.lit(high) - low), F.lit(0.0)
    )
    return F.when(
        value.isNotNull(), F.least(F.floor(position), F.lit(n_bins - 1)).cast("int")
    )
