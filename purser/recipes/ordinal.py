"""Pipeline for the eight ordinal features used in the classifier comparison."""

from __future__ import annotations

from pyspark.ml import Pipeline, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.functions.numeric import bin_edges, interaction, truncate
from purser.functions.recode import map_values
from purser.operators.impute import FillMedian
from purser.recipes.codes import (
    PORT_CODES,
    SEX_CODES,
    is_alone,
    dataset_group_columns,
    build_port_imputer,
)
from purser.recipes.titles import with_word_title
from purser.stages import ParallelEstimators, Setting, Stage

ORDINAL_FEATURES = [
    "pclass",
    "sex_code",
    "age_band",
    "fare_band",
    "port_code",
    "title_code",
    "is_alone",
    "age_class",
]

# Upper bin edges for age and fare, and integer encodings for the title groups.
AGE_EDGES = [16, 32, 48, 64]
FARE_EDGES = [7.91, 14.454, 31]
TITLE_CODES = {"Mr": 1, "Miss": 2, "Mrs": 3, "Master": 4, "Rare": 5}


def build_age_imputer(per_dataset: bool = False) -> FillMedian:
    """Build an imputer that fills missing ages with the median by sex and class, rounded to the nearest half year."""
    return FillMedian(
        column="age",
        by=[*dataset_group_columns(per_dataset), "sex", "pclass"],
        step=0.5,
    )


class OrdinalFeatureEncoder(Stage, Transformer):
    """Bin and ordinal-encode the imputed attributes."""

    keep_top_raw = Setting(
        "give ages beyond the last edge in years and not as one band", False
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        age_years = truncate("age")
        age_band = bin_edges(age_years, AGE_EDGES)
        if self.settings.keep_top_raw:
            age_band = F.when(
                age_years > AGE_EDGES[-1], age_years.try_cast("int")
            ).otherwise(age_band)
        encoded_columns = {
            "sex_code": map_values("sex", SEX_CODES),
            "age_band": age_band,
            "fare_band": bin_edges("fare", FARE_EDGES),
            "port_code": map_values("embarked", PORT_CODES),
            "title_code": map_values("title_group", TITLE_CODES, default=0),
            "is_alone": is_alone(),
        }
        return (
            with_word_title(df)
            .withColumns(encoded_columns)
            .withColumn("age_class", interaction("age_band", "pclass"))
        )


def build_ordinal_pipeline(
    per_dataset: bool = False, keep_top_raw: bool = False
) -> Pipeline:
    """Build a pipeline that imputes age, fare and port and appends :data:`ORDINAL_FEATURES`."""
    imputers = [
        build_age_imputer(per_dataset),
        FillMedian(column="fare", by=dataset_group_columns(per_dataset)),
        build_port_imputer(per_dataset),
    ]
    return Pipeline(
        stages=[
            ParallelEstimators(estimators=imputers),
            OrdinalFeatureEncoder(keep_top_raw=keep_top_raw),
        ]
    )
