"""Numeric feature scaling. Constant columns scale to 0, nulls are preserved, and values are not clipped."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import as_column
from purser.operators.fitted import StatisticsEstimator, StatisticsModel
from purser.operators.relational import known
from purser.stages import Setting


class _ScaleSettings:
    columns = Setting("maps each column to scale to the name of its scaled version")


class ScaleModel(_ScaleSettings, StatisticsModel):
    """Subtracts a fitted offset and divides by a fitted scale."""

    def _derive(self, df: DataFrame) -> dict[str, Column]:
        def scale_column(name: str) -> Column:
            shifted = known(df, name) - as_column(f"_origin_{name}")
            scale = as_column(f"_unit_{name}")
            return F.when(scale != 0, shifted / scale).when(F.isnotnull(shifted), 0.0)

        return {
            output: scale_column(name) for name, output in self.settings.columns.items()
        }


class _Scaler(_ScaleSettings, StatisticsEstimator):
    model_class = ScaleModel

    @abstractmethod
    def _origin_and_unit(self, value: Column) -> tuple[Column, Column]:
        """Return the aggregate expressions for the offset and scale."""

    def _statistics(self, df: DataFrame) -> DataFrame:
        aggregates = []
        for name in self.settings.columns:
            offset, scale = self._origin_and_unit(known(df, name).cast("double"))
            aggregates += [
                offset.alias(f"_origin_{name}"),
                scale.alias(f"_unit_{name}"),
            ]
        return df.groupBy(*self.settings.by).agg(*aggregates)


class MinMaxScaler(_Scaler):
    """Maps the fitted minimum to 0 and the fitted maximum to 1."""

    def _origin_and_unit(self, value: Column) -> tuple[Column, Column]:
        return F.min(value), F.max(value) - F.min(value)


class StandardScaler(_Scaler):
    """Centres on the mean and divides by the population standard deviation."""

    def _origin_and_unit(self, value: Column) -> tuple[Column, Column]:
        return F.avg(value), F.when(F.min(value) == F.max(value), 0.0).otherwise(
            F.stddev_pop(value)
        )
