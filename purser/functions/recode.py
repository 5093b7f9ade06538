"""Recode column values using static mappings and conditions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from purser.functions.columns import ColumnOrName, as_column


def map_values(column: ColumnOrName, mapping: Mapping, default: Any = None) -> Column:
    """Look up each value in ``mapping``, returning ``default`` for null or unmapped values."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    mapped = F.try_element_at(lookup_map, as_column(column))
    return mapped if default is None else F.coalesce(mapped, F.lit(default))


def replace_values(column: ColumnOrName, mapping: Mapping) -> Column:
    """Replace values using ``mapping``, leaving unmapped values unchanged."""
    return map_values(column, mapping, default=as_column(column))


def label_codes(column: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map numeric codes to labels, casting unmapped codes to strings."""
    return map_values(column, labels, default=as_column(column).cast("string"))


def keep_or_other(
    column: ColumnOrName, allowed_values: Collection, other: Any
) -> Column:
    """Replace nulls and values outside ``allowed_values`` with ``other``."""
    return map_values(column, {value: value for value in allowed_values}, default=other)


def flag(condition: Column, true_value: Any = 1, false_value: Any = 0) -> Column:
    """Return ``true_value`` where the condition is true and ``false_value`` where it is false or null."""
    return F.when(condition, true_value).otherwise(false_value)


def indicators(column: ColumnOrName, levels: Mapping[str, Any]) -> dict[str, Column]:
    """One-hot encode a column as one named 0/1 column per level. Null or unlisted values produce all zeros."""
    value = as_column(column)
    return {name: value.eqNullSafe(level).cast("int") for name, level in levels.items()}


def differs(column: ColumnOrName, value: Any) -> Column:
    """Test for null-safe inequality. Unlike ``!=``, comparing null with a non-null ``value`` returns true."""
    return ~as_column(column).eqNullSafe(value)
