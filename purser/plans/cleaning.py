"""Jobs that apply individual preprocessing steps to both manifests and return per-passenger results."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators.binning import BinQuantile
from purser.operators.encode import LabelBinarizer, LabelEncoder, OneHot
from purser.operators.impute import FillMean, FillMedian
from purser.operators.joins import lookup_join
from purser.operators.relational import replace_string_values, update_where
from purser.operators.scale import MinMaxScaler, StandardScaler
from purser.recipes.banded import random_age_fill
from purser.recipes.codes import PORT_CODES, SEX_CODES, build_port_imputer
from purser.recipes.ordinal import build_age_imputer
from purser.recipes.titles import with_field_title, with_word_title
from purser.recipes.wide import age_fill_by_family_and_class, segment_fare_fill
from purser.runtime import resolve_output_dir
from purser.sources import files
from purser.sources.csv import write_csv
from purser.sources.tables import IS_TRAIN, ROW_KEY, read_manifests
from purser.stages import ParallelEstimators, fit_transform

ENCODED_COLUMNS = {
    name: f"{name}_code" for name in ["sex", "embarked", "cabin", "ticket"]
}


def name_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each name's title with both parsing rules, along with the title groups used by the models."""
    titles_df = with_field_title(with_word_title(read_manifests(spark, input_dir)))
    return titles_df.select(
        *ROW_KEY, "word_title", "title_group", "field_title", "field_group"
    )


def _impute_and_flag(
    passengers_df: DataFrame, imputer: Estimator, column: str
) -> DataFrame:
    imputed_df = fit_transform(
        imputer, passengers_df.withColumn("was_missing", F.isnull(column))
    )
    return imputed_df.select(
        *ROW_KEY,
        column,
        (F.col("was_missing") & F.isnotnull(column)).alias("was_filled"),
    )


def age_fill_group_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing ages with the median by manifest, sex and class, rounded to the nearest half year."""
    return _impute_and_flag(
        read_manifests(spark, input_dir), build_age_imputer(per_dataset=True), "age"
    )


def fare_fill_from_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing fares with the median fare of one segment of the manifest."""
    return _impute_and_flag(
        read_manifests(spark, input_dir), segment_fare_fill(per_dataset=True), "fare"
    )


def age_fill_with_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing ages from passengers with the same family counts and class, falling back to all passengers.

    ``age_source`` records the source of each age: 'known', 'group', 'overall' or 'none'.
    """
    passengers_df = read_manifests(spark, input_dir)
    group_imputer, fallback_imputer = (
        age_fill_by_family_and_class(per_dataset=True).fit(passengers_df).stages
    )
    is_age_missing = F.isnull("age")
    passengers_df = passengers_df.withColumn("age_source", F.lit("known"))
    passengers_df = group_imputer.transform(
        update_where(passengers_df, is_age_missing, "age_source", "group")
    )
    passengers_df = fallback_imputer.transform(
        update_where(passengers_df, is_age_missing, "age_source", "overall")
    )
    return update_where(passengers_df, is_age_missing, "age_source", "none").select(
        *ROW_KEY, "age", "age_source"
    )


def age_fill_random(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing ages with reproducible random values within one standard deviation of the training mean."""
    passengers_df = read_manifests(spark, input_dir).withColumn(
        "was_missing", F.isnull("age")
    )
    imputer = random_age_fill(per_dataset=True).fit(passengers_df)
    return lookup_join(
        imputer.transform(passengers_df).select(*ROW_KEY, "age", "was_missing"),
        imputer.settings.table,
        [],
    )


def fitted_fill_and_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute and scale both manifests, fitting only on the training manifest to avoid data leakage."""
    passengers_df = read_manifests(spark, input_dir)
    age_pipeline = Pipeline(
        stages=[FillMean(columns=["age"]), MinMaxScaler(columns={"age": "age_unit"})]
    )
    fare_pipeline = Pipeline(
        stages=[FillMedian(column="fare"), StandardScaler(columns={"fare": "fare_z"})]
    )
    preprocessor = ParallelEstimators(
        estimators=[age_pipeline, fare_pipeline, build_port_imputer()]
    ).fit(passengers_df.filter(IS_TRAIN))
    return preprocessor.transform(passengers_df).select(
        *ROW_KEY, "age", "fare", "embarked", "age_unit", "fare_z"
    )


def label_encoded_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode sex, port, cabin and ticket as indices into the sorted training values."""
    encoder = LabelEncoder(columns=ENCODED_COLUMNS, fit_where=IS_TRAIN)
    return fit_transform(encoder, read_manifests(spark, input_dir)).select(
        *ROW_KEY, *ENCODED_COLUMNS.values()
    )


def coded_sex_and_port(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode sex and port with a single fixed mapping. Unmapped values become null."""
    passengers_df = read_manifests(spark, input_dir).select(*ROW_KEY, "sex", "embarked")
    return replace_string_values(
        passengers_df, SEX_CODES | PORT_CODES, cast={"sex": "int", "embarked": "int"}
    )


def class_and_port_dummies(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode class and port using the training categories, giving both manifests the same schema."""
    passengers_df = read_manifests(spark, input_dir).select(
        *ROW_KEY, "pclass", "embarked"
    )
    return fit_transform(
        OneHot(columns=["pclass", "embarked"], fit_where=IS_TRAIN), passengers_df
    )


def binarized_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``survived`` and ``travelled_alone``, each with a 0/1 flag fitted on its two training classes."""
    n_relatives = F.col("sibsp").cast("bigint") + F.col("parch")
    travelled_alone = F.when(n_relatives == 0, "Yes").when(n_relatives > 0, "No")
    flag_columns = {name: f"{name}_flag" for name in ("survived", "travelled_alone")}
    passengers_df = read_manifests(spark, input_dir).withColumn(
        "travelled_alone", travelled_alone
    )
    binarized_df = fit_transform(
        LabelBinarizer(columns=flag_columns, fit_where=IS_TRAIN), passengers_df
    )
    return binarized_df.select(
        *ROW_KEY, *(name for pair in flag_columns.items() for name in pair)
    )


def approx_fare_bins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin fares into approximate quintiles per manifest and write ``fare_bin_edges``."""
    folder = resolve_output_dir(spark, output_dir, "approx_fare_bins")
    passengers_df = read_manifests(spark, input_dir)
    discretizer = BinQuantile(
        column="fare",
        n_bins=5,
        first=1,
        output="fare_bin",
        by=["dataset"],
        approximate=True,
    )
    quintile_model = discretizer.fit(passengers_df)
    write_csv(quintile_model.bins(), files.join(folder, "fare_bin_edges"))
    return quintile_model.transform(passengers_df).select(*ROW_KEY, "fare", "fare_bin")
