"""Base classes for implementing standard, persistable ``pyspark.ml`` pipeline stages."""

from __future__ import annotations

from types import SimpleNamespace
from typing import Any, Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from purser.runtime import SizedTable, run_concurrently, measure_size
from purser.sources import files

_NO_DEFAULT = object()


class Setting(Param):
    """A ``Param`` that is named after the attribute it is assigned to and stores its own default.

    A ``fixed`` setting affects computation shared by all candidates in a hyperparameter search, so it cannot be tuned.
    """

    def __init__(self, doc: str, default: Any = _NO_DEFAULT, *, fixed: bool = False):
        super().__init__(Params._dummy(), "", doc)
        self.default, self.fixed = default, fixed

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """A pipeline stage configured by keyword arguments, one per :class:`Setting`.

    Settings are saved as JSON, except fitted tables, which may be large and are saved as Parquet.
    """

    def __init__(self, **settings: Any):
        super().__init__()
        defaults = {
            param.name: param.default
            for param in self.params
            if param.default is not _NO_DEFAULT
        }
        if missing_or_unknown := {param.name for param in self.params} ^ {
            *defaults,
            *settings,
        }:
            raise TypeError(
                f"{type(self).__name__} has missing or unknown settings: {sorted(missing_or_unknown)}"
            )
        self._setDefault(**defaults)
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every setting, by name."""
        return SimpleNamespace(
            **{param.name: value for param, value in self.extractParamMap().items()}
        )

    def changed(self, **settings: Any) -> Self:
        """Return a copy with the given settings overridden."""
        return self.copy(
            {self.getParam(name): value for name, value in settings.items()}
        )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        param_map = vars(self.stage.settings)
        sized_table_names = [
            name for name, value in param_map.items() if isinstance(value, SizedTable)
        ]
        param_map |= {name: param_map[name].frame for name in sized_table_names}
        table_names = [
            name for name, value in param_map.items() if isinstance(value, DataFrame)
        ]
        for name in table_names:
            param_map.pop(name).write.parquet(files.join(path, name))
        extra_metadata = {"tables": table_names, "measured": sized_table_names}
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, extra_metadata, param_map
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[Stage]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        tables = {
            name: spark.read.parquet(files.join(path, name))
            for name in metadata["tables"]
        }
        tables |= {name: measure_size(tables[name]) for name in metadata["measured"]}
        return self.stage_class(**metadata["paramMap"], **tables)._resetUid(
            metadata["uid"]
        )


class ParallelEstimators(Stage, Estimator):
    """Fits independent estimators concurrently into a model that applies them in order."""

    estimators = Setting("the estimators to fit")

    def _fit(self, df: DataFrame) -> PipelineModel:
        estimators = self.settings.estimators
        return PipelineModel(
            run_concurrently(
                df.sparkSession, lambda estimator: estimator.fit(df), estimators
            )
        )


def fit_transform(estimator: Estimator, df: DataFrame) -> DataFrame:
    """Fit ``estimator`` on ``df`` and transform ``df`` with the fitted model."""
    return estimator.fit(df).transform(df)
