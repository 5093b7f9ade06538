"""Jobs that build the five feature sets for the training and scoring datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.recipes.banded import (
    BANDED_NUMBERS,
    ONE_HOT,
    fitted_encoder,
    recipe_banded,
    recipe_banded_matrix,
)
from purser.recipes.codes import LABEL
from purser.recipes.formula import build_design_matrix
from purser.recipes.minimal import MINIMAL_FEATURES, build_minimal_pipeline
from purser.recipes.ordinal import ORDINAL_FEATURES, build_ordinal_pipeline
from purser.recipes.wide import WIDE_FEATURES, recipe_wide
from purser.runtime import resolve_output_dir
from purser.sources import files
from purser.sources.stored import write_table
from purser.sources.tables import ROW_KEY, read_manifests
from purser.stages import fit_transform

BANDED_COLUMNS = [
    "class_label",
    "sex_code",
    "age_years",
    "age_group",
    "sibsp",
    "parch",
    "fare_group",
    "cabin",
    "embarked",
    "relatives",
    "travelled_alone",
    "title",
    "age_class",
    "fare_per_person",
]


def ordinal_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the eight ordinal-encoded features used in the classifier comparison."""
    passengers = fit_transform(
        build_ordinal_pipeline(per_dataset=True), read_manifests(spark, input_dir)
    )
    return passengers.select(*ROW_KEY, *ORDINAL_FEATURES)


def banded_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build labelled age, fare and class bins, along with family, title and per-person fare features."""
    passengers = fit_transform(
        recipe_banded(per_dataset=True), read_manifests(spark, input_dir)
    )
    return passengers.select(*ROW_KEY, *BANDED_COLUMNS)


def banded_feature_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ensemble feature matrix: standardised numeric columns and each row's active one-hot feature names.

    Writes the sparse ``feature_vectors`` for both datasets and the ``feature_names`` describing the vector layout.
    """
    output_path = resolve_output_dir(spark, output_dir, "banded_feature_matrix")
    passengers = read_manifests(spark, input_dir)
    pipeline_model = recipe_banded_matrix(per_dataset=True).fit(passengers)
    matrix = pipeline_model.transform(passengers)
    encoder = fitted_encoder(pipeline_model)

    vectors = encoder.feature_vectors(matrix, BANDED_NUMBERS).select(
        *ROW_KEY, LABEL, "features"
    )
    write_table(vectors, files.join(output_path, "feature_vectors"))
    write_table(
        encoder.feature_names(BANDED_NUMBERS), files.join(output_path, "feature_names")
    )

    def one_hot_name(column: str) -> Column:
        return F.when(
            F.isnotnull(ONE_HOT[column]), F.concat(F.lit(f"{column}="), column)
        )

    return matrix.select(
        *ROW_KEY,
        *BANDED_NUMBERS,
        F.concat_ws(
            "|", *(one_hot_name(column) for column in ONE_HOT if column != "age_group")
        ).alias("indicators"),
        one_hot_name("age_group").alias("age_indicator"),
    )


def minimal_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the seven input features for the small neural network."""
    passengers = fit_transform(
        build_minimal_pipeline(per_dataset=True), read_manifests(spark, input_dir)
    )
    return passengers.select(*ROW_KEY, *MINIMAL_FEATURES)


def wide_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the eighteen input features for the deep neural network."""
    passengers = fit_transform(
        recipe_wide(per_dataset=True), read_manifests(spark, input_dir)
    )
    return passengers.select(*ROW_KEY, *WIDE_FEATURES)


def formula_design_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the regression design matrix for the complete cases, adding an intercept and dropping reference levels."""
    return build_design_matrix(read_manifests(spark, input_dir), keep=[*ROW_KEY, LABEL])
