"""Select, filter, update, reshape and union helpers that extend the built-in DataFrame API."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from purser.functions.columns import ColumnOrName, as_column
from purser.functions.numeric import finite
from purser.functions.recode import map_values, replace_values

_FLOAT_TYPES = (FloatType, DoubleType)


def columns_of_type(df: DataFrame, *dtypes: type[DataType]) -> list[str]:
    """Return the names of columns with the given data types, such as ``StringType`` or ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, dtypes)]


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select columns by zero-based position, raising ``IndexError`` if any position is out of range."""
    if out_of_range := [
        position for position in positions if not 0 <= position < len(df.columns)
    ]:
        raise IndexError(
            f"the positions {out_of_range} lie outside the {len(df.columns)} columns"
        )
    return df.select(*(as_column(df.columns[position]) for position in positions))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``KeyError`` if a column does not exist."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise KeyError(f"no such columns: {missing_columns}")
    return df.drop(*columns)


def known(df: DataFrame, column: str) -> Column:
    """Return the column with NaN and infinite values normalised to null; non-float columns are unchanged."""
    return (
        finite(column)
        if isinstance(df.schema[column].dataType, _FLOAT_TYPES)
        else as_column(column)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {name: finite(name) for name in columns_of_type(df, *_FLOAT_TYPES)}
    )


def all_not_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that is true when none of the columns has a missing value."""
    return reduce(
        operator.and_, (F.isnotnull(known(df, name)) for name in columns), F.lit(True)
    )


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with a missing value in ``column``."""
    return df.filter(F.isnull(known(df, column)))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any ``subset`` column (default: all columns)."""
    return df.filter(all_not_missing(df, df.columns if subset is None else subset))


def update_where(
    df: DataFrame, condition: Column, column: str, value: Any
) -> DataFrame:
    """Set ``column`` where ``condition`` is true. Other rows keep their value, or get null if the column is new."""
    current_value = as_column(column) if column in df.columns else None
    return df.withColumn(column, F.when(condition, value).otherwise(current_value))


def replace_string_values(
    df: DataFrame, mapping: Mapping[str, Any], cast: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace exact matches in all string columns. Cast the ``cast`` columns, setting unmapped values to null."""
    string_mapping = {old: str(new) for old, new in mapping.items()}
    replaced_columns = {
        name: replace_values(name, string_mapping)
        for name in columns_of_type(df, StringType)
    }
    cast_columns = {
        name: map_values(name, string_mapping).try_cast(dtype)
        for name, dtype in (cast or {}).items()
    }
    return df.withColumns(replaced_columns | cast_columns)


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``column_name`` and ``value``, with ``keep`` as ID columns. Drop missing values."""
    wide_df = df.select(
        *map(as_column, keep),
        *(known(df, name).cast(value_type).alias(name) for name in columns),
    )
    long_df = wide_df.unpivot(
        [*map(as_column, keep)], [*map(as_column, columns)], "column_name", "value"
    )
    return long_df.filter(F.isnotnull("value"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_datasets(**datasets: DataFrame) -> DataFrame:
    """Union DataFrames, tagging each row with its source ``dataset``. Shared columns must have the same type."""
    dtypes: dict[str, str] = {}
    for dataset, df in datasets.items():
        for name, dtype in df.dtypes:
            if dtypes.setdefault(name, dtype) != dtype:
                raise TypeError(
                    f"column {name} is {dtype} in {dataset} but {dtypes[name]} elsewhere"
                )
    return union_all(
        df.select(F.lit(dataset).alias("dataset"), "*")
        for dataset, df in datasets.items()
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``version_columns``. Nulls sort lowest.

    Uses an aggregation so that skewed keys are partially aggregated before the shuffle.
    """
    value_columns = [as_column(name) for name in df.columns if name not in key]
    latest_df = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias("_winner")
    )
    return latest_df.select(*key, "_winner.*").select(*map(as_column, df.columns))


def head(df: DataFrame, order: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, without a full sort."""
    return df.orderBy(*(as_column(column).asc_nulls_last() for column in order)).limit(
        n
    )


def tail(df: DataFrame, order: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows, using the same ordering as :func:`head`."""
    return head(
        df.orderBy(*(as_column(column).desc_nulls_first() for column in order)).limit(
            n
        ),
        order,
        n,
    )
