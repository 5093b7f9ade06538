"""Manifest profiling jobs: shape, missing values, summary statistics and row previews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from purser.operators import profile
from purser.operators.relational import (
    columns_of_type,
    head,
    union_datasets,
    tail,
    union_all,
)
from purser.runtime import run_concurrently
from purser.sources.schemas import ATTRIBUTES, NUMERIC_ATTRIBUTES
from purser.sources.tables import read_manifest, read_manifests

DATASETS = ["train", "score"]
CATEGORICAL_COLUMNS = ["pclass", "sex", "embarked", "cabin", "ticket"]
PREVIEW_ROWS = 5


def _for_each_manifest(
    spark: SparkSession, input_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = run_concurrently(
        spark,
        lambda dataset: report_fn(read_manifest(spark, input_dir, dataset)),
        DATASETS,
    )
    return union_datasets(**dict(zip(DATASETS, reports)))


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each manifest's shape and each column's type, non-missing count and missing count."""
    return _for_each_manifest(spark, input_dir, profile.column_info)


def text_column_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the non-null count, exact distinct count and mode of each string column."""
    return _for_each_manifest(
        spark,
        input_dir,
        lambda df: profile.describe_categorical(df, columns_of_type(df, StringType)),
    )


def numeric_column_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the sum, mean, standard deviation, min, max and exact median of each numeric attribute."""
    return _for_each_manifest(
        spark, input_dir, lambda df: profile.column_stats(df, NUMERIC_ATTRIBUTES)
    )


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of all attributes, for manifests too large to profile exactly."""
    return _for_each_manifest(
        spark, input_dir, lambda df: profile.approximate_profile(df, list(ATTRIBUTES))
    )


def category_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and rank all values of each categorical column, regardless of cardinality."""
    ranked = profile.ranked_frequencies(
        read_manifests(spark, input_dir), CATEGORICAL_COLUMNS, ["dataset"]
    )
    return ranked.withColumnRenamed("value", "category")


def manifest_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first five and last five passengers of each manifest, ordered by ID."""

    def number_rows(side: str, preview: DataFrame) -> DataFrame:
        sorted_rows = preview.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
        )
        exploded = sorted_rows.select(F.posexplode("rows").alias("position", "row"))
        return exploded.select(
            F.lit(side).alias("side"), (F.col("position") + 1).alias("slot_no"), "row.*"
        )

    def get_head_and_tail(df: DataFrame) -> DataFrame:
        selectors = {"head": head, "tail": tail}
        return union_all(
            number_rows(side, take(df, ["passenger_id"], PREVIEW_ROWS))
            for side, take in selectors.items()
        )

    return _for_each_manifest(spark, input_dir, get_head_and_tail)
