"""Base classes for stages that fit a statistics table and apply it to each row."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame

from purser.operators.joins import lookup_join
from purser.runtime import materialize_summary
from purser.stages import Setting, Stage


class StatisticsModel(Stage, Model):
    """Joins fitted per-group statistics to the input and derives columns from them."""

    table = Setting("the fitted statistics, one row per group")
    by = Setting("the columns that identify a group", ())

    @abstractmethod
    def _derive(self, df: DataFrame) -> dict[str, Column]:
        """Return the columns to add or replace, given the input joined with its statistics."""

    def _transform(self, df: DataFrame) -> DataFrame:
        table, by = self.settings.table, self.settings.by
        joined = lookup_join(df, table, by)
        return joined.withColumns(self._derive(joined)).drop(
            *(name for name in table.frame.columns if name not in by)
        )


class StatisticsEstimator(Stage, Estimator):
    """Computes the statistics table and builds a :class:`StatisticsModel` with the settings they share."""

    by = Setting("columns whose groups each get their own statistics", ())
    fit_where = Setting("a SQL condition that picks the rows to learn from", "true")

    model_class: type[StatisticsModel]

    @abstractmethod
    def _statistics(self, df: DataFrame) -> DataFrame:
        """Compute the statistics, returning one row per group."""

    def _fit(self, df: DataFrame) -> StatisticsModel:
        table = materialize_summary(
            self._statistics(df.filter(self.settings.fit_where))
        )
        shared_settings = {
            name: value
            for name, value in vars(self.settings).items()
            if hasattr(self.model_class, name)
        }
        return self.model_class(table=table, **shared_settings)
