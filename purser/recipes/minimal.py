"""Pipeline for the seven input features of the small batch-normalised network."""

from __future__ import annotations

from pyspark.ml import Pipeline, Transformer
from pyspark.sql import DataFrame

from purser.functions.recode import indicators, map_values
from purser.operators.impute import FillMean
from purser.operators.scale import MinMaxScaler
from purser.recipes.codes import dataset_group_columns
from purser.stages import ParallelEstimators, Stage

# This recipe encodes sex in alphabetical order, the reverse of the other recipes.
SEX_CODES = {"female": 0, "male": 1}
CLASS_DUMMIES = {"pclass_1": 1, "pclass_2": 2, "pclass_3": 3}

MINIMAL_FEATURES = ["sex_code", "age_scaled", "sibsp", "parch", *CLASS_DUMMIES]


class MinimalFeatureEncoder(Stage, Transformer):
    """Encode sex as an integer and one-hot encode passenger class."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "sex_code": map_values("sex", SEX_CODES),
                **indicators("pclass", CLASS_DUMMIES),
            }
        )


def build_minimal_pipeline(per_dataset: bool = False) -> Pipeline:
    """Build a pipeline that mean-imputes the numeric inputs and appends :data:`MINIMAL_FEATURES`."""
    by = dataset_group_columns(per_dataset)
    # Mean imputation does not change the min or max, so the scaler can be fitted in parallel with the imputer.
    estimators = [
        FillMean(columns=["age", "sibsp", "parch"], by=by),
        MinMaxScaler(columns={"age": "age_scaled"}, by=by),
    ]
    return Pipeline(
        stages=[ParallelEstimators(estimators=estimators), MinimalFeatureEncoder()]
    )
