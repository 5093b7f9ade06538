"""Jobs that evaluate and compare the saved scores of model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purser.functions.numeric import binarize
from purser.operators import distributions, metrics
from purser.operators.joins import pivot_by_source
from purser.operators.ordering import rank_by_rate
from purser.recipes.codes import LABEL
from purser.sources.tables import (
    read_manifest,
    read_run_scores,
    read_table,
    filter_valid_scores,
)

COMPARED_RUNS = {"logit_a": "logit_probability", "forest_a": "forest_probability"}


def _read_labelled_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_run_scores(spark, input_dir).join(
        read_manifest(spark, input_dir, "train"), "passenger_id"
    )


def run_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy, log loss and mean squared error for each run, and rank the runs by accuracy."""
    scored = _read_labelled_scores(spark, input_dir).withColumn(
        "prediction", binarize("probability")
    )
    metric_fns = {
        "accuracy": metrics.accuracy,
        "log_loss": metrics.log_loss,
        "squared_error": metrics.mean_squared_error,
    }
    results = metrics.evaluate(
        metrics.to_outcome_table(scored, LABEL), metric_fns, ["run_name"]
    )
    return rank_by_rate(results.drop("positives"), "accuracy")


def run_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    outcomes = metrics.to_outcome_table(_read_labelled_scores(spark, input_dir), LABEL)
    return metrics.evaluate(
        outcomes, {"auc": metrics.roc_auc}, ["run_name"]
    ).selectExpr(
        "run_name", "positives AS n_positive", "n - positives AS n_negative", "auc"
    )


def run_threshold_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per run and distinct probability, for threshold tuning."""
    return metrics.threshold_curves(
        metrics.to_outcome_table(_read_labelled_scores(spark, input_dir), LABEL),
        ["run_name"],
    )


def aligned_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot the logit and forest scores by passenger, flagging whether the predictions agree where both exist."""
    scores = filter_valid_scores(read_table(spark, input_dir, "run_scores"))
    pivoted = pivot_by_source(
        scores, ["passenger_id"], "run_name", "probability", COMPARED_RUNS
    )
    return pivoted.withColumn(
        "agree", binarize("logit_probability") == binarize("forest_probability")
    )


def score_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each run's probabilities at 512 points."""
    return distributions.score_density(
        read_run_scores(spark, input_dir), "probability", ["run_name"]
    )


def score_age_scatter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 20x20 histogram of predicted probability against passenger age for each run."""
    age_range = distributions.value_ranges(
        read_manifest(spark, input_dir, "train"), ["age"]
    )
    ranges = {"probability": (0.0, 1.0), **age_range}
    bin_counts = distributions.binned_scatter(
        _read_labelled_scores(spark, input_dir), ranges, LABEL, by=["run_name"]
    )
    return bin_counts.drop("rate").withColumnRenamed("positives", "survivors")
