"""Jobs that split the labelled manifest into cross-validation folds, a holdout set and training batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators.splits import (
    assign_batches,
    assign_folds,
    holdout_size,
    shuffle_rows,
)
from purser.recipes.codes import LABEL
from purser.sources.tables import read_table

HOLDOUT_FRACTION = 0.2
BATCH_SIZE = 16


def _read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "train_passengers").select(
        "passenger_id", LABEL
    )


def stratified_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign passengers to 5-fold and 3-fold splits in ID order, stratified by the survival label."""
    return assign_folds(
        _read_labels(spark, input_dir),
        LABEL,
        "passenger_id",
        {"fold_of_5": 5, "fold_of_3": 3},
    )


def random_holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shuffle the passengers deterministically and flag the last 20% as the holdout set."""
    labels = _read_labels(spark, input_dir)
    n_rows = labels.count()
    n_train = n_rows - holdout_size(n_rows, HOLDOUT_FRACTION)
    shuffled = shuffle_rows(labels, ["passenger_id"], n_rows=n_rows)
    return shuffled.withColumn("held_out", F.col("shuffle_no") >= n_train)


def training_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign passengers to consecutive batches of 16 in ID order, dropping an incomplete final batch."""
    return assign_batches(
        _read_labels(spark, input_dir).drop(LABEL), ["passenger_id"], BATCH_SIZE
    )
