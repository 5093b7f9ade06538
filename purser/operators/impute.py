"""Missing value imputation. A value stays missing if its group was unseen during fitting or had no usable data."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import as_column
from purser.functions.draws import uniform
from purser.functions.numeric import round_to_step, truncate, whole_number
from purser.operators.fitted import StatisticsEstimator, StatisticsModel
from purser.operators.quantiles import median, mode
from purser.operators.relational import known
from purser.stages import ParallelEstimators, Setting

_FILL_PREFIX = "_fill_"


def fill_constant(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Replace missing values in a column with a constant."""
    return df.withColumn(column, F.coalesce(known(df, column), F.lit(value)))


class FillModel(StatisticsModel):
    """Imputes each column that has a fill value in the fitted table."""

    def _derive(self, df: DataFrame) -> dict[str, Column]:
        columns = [
            name.removeprefix(_FILL_PREFIX)
            for name in df.columns
            if name.startswith(_FILL_PREFIX)
        ]
        return {
            name: F.coalesce(known(df, name), as_column(_FILL_PREFIX + name))
            for name in columns
        }


class FillMean(StatisticsEstimator):
    """Imputes numeric columns with their means, converting the columns to double."""

    columns = Setting("the columns to fill")
    model_class = FillModel

    def _statistics(self, df: DataFrame) -> DataFrame:
        def clamped_mean(name: str) -> Column:
            # Clamp to [min, max], since floating-point error can shift the mean of a constant column.
            value = known(df, name).cast("double")
            return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value)).alias(
                _FILL_PREFIX + name
            )

        return df.groupBy(*self.settings.by).agg(
            *map(clamped_mean, self.settings.columns)
        )


class FillMedian(StatisticsEstimator):
    """Imputes a column with its exact median, computed globally, per group, or over rows matching ``fit_where``."""

    column = Setting("the column to fill")
    step = Setting("if given, medians are rounded to a multiple of this", None)
    model_class = FillModel

    def _statistics(self, df: DataFrame) -> DataFrame:
        s = self.settings
        fill_value = (
            F.col("median") if s.step is None else round_to_step("median", s.step)
        )
        return median(df, s.column, s.by).select(
            *s.by, fill_value.alias(_FILL_PREFIX + s.column)
        )


class FillMode(StatisticsEstimator):
    """Imputes a column of any type with its mode, choosing the smallest value on ties."""

    column = Setting("the column to fill")
    model_class = FillModel

    def _statistics(self, df: DataFrame) -> DataFrame:
        s = self.settings
        return mode(df, s.column, s.by).withColumnRenamed(
            "mode", _FILL_PREFIX + s.column
        )


def fill_with_fallback(column: str, by: list[str], fallback_by: list[str]) -> Estimator:
    """Build a group median imputer that falls back to a coarser grouping. Both medians exclude imputed values."""
    return ParallelEstimators(
        estimators=[
            FillMedian(column=column, by=by),
            FillMedian(column=column, by=fallback_by),
        ]
    )


class _RandomFillSettings:
    column = Setting("the column to fill")
    key = Setting("the columns that identify a row and so decide its draw")
    seed = Setting("selects one of many repeatable sets of draws", 0)


class RandomFillModel(_RandomFillSettings, StatisticsModel):
    """Imputes a column with random integers from the fitted interval ``[fill_low, fill_high)``."""

    def _derive(self, df: DataFrame) -> dict[str, Column]:
        s = self.settings
        low = F.col("fill_low").cast("double")
        high = F.col("fill_high").cast("double")
        fill_value = low + truncate(uniform(s.key, s.seed) * (high - low))
        return {s.column: F.coalesce(known(df, s.column), fill_value)}


class FillRandom(_RandomFillSettings, StatisticsEstimator):
    """Imputes a column with reproducible random integers within one standard deviation of its mean."""

    model_class = RandomFillModel

    def _statistics(self, df: DataFrame) -> DataFrame:
        value = known(df, self.settings.column)
        mean, stddev = F.avg(value), F.stddev_samp(value)
        return df.groupBy(*self.settings.by).agg(
            whole_number(mean - stddev).alias("fill_low"),
            whole_number(mean + stddev).alias("fill_high"),
        )
