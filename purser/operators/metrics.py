"""Per-group evaluation metrics for binary classifiers.

Metrics operate on outcome tables, where each row represents ``n`` samples with the same scores, of which
``positives`` have label 1. This allows a model to be evaluated on pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions import losses
from purser.operators.joins import lookup_join
from purser.operators.ordering import add_running_totals
from purser.runtime import materialize, materialize_summary

Metric = Callable[[], Column]


def to_outcome_table(df: DataFrame, label: str) -> DataFrame:
    """Convert labelled rows to an outcome table with one sample per row."""
    return df.withColumns(
        {"n": F.lit(1).cast("bigint"), "positives": F.col(label).cast("bigint")}
    )


def _sum_loss(loss_fn: Callable[[Column], Column]) -> Column:
    positives = F.col("positives")
    return F.sum(
        positives * loss_fn(F.lit(1)) + (F.col("n") - positives) * loss_fn(F.lit(0))
    )


def n_correct() -> Column:
    """Return the number of samples whose ``prediction`` matches the label."""
    return _sum_loss(lambda label: (F.col("prediction") == label).cast("int"))


def accuracy() -> Column:
    """Return the fraction of samples whose ``prediction`` matches the label."""
    return n_correct() / F.sum("n")


def log_loss() -> Column:
    """Return the mean log loss of ``probability``."""
    return _sum_loss(lambda label: losses.log_loss(label, "probability")) / F.sum("n")


def mean_squared_error() -> Column:
    """Return the mean squared error between ``probability`` and the label."""
    return _sum_loss(lambda label: losses.squared_error(label, "probability")) / F.sum(
        "n"
    )


def hinge_loss() -> Column:
    """Return the mean hinge loss of ``margin``."""
    return _sum_loss(
        lambda label: F.greatest(1 - (2 * label - 1) * F.col("margin"), F.lit(0.0))
    ) / F.sum("n")


def roc_auc() -> Column:
    """Return the exact ROC AUC, with tied scores counting half, or null if either class is absent."""
    positives = F.col("positives").cast("double")
    negatives = F.col("_negatives").cast("double")
    concordant_pairs = F.sum(positives * (F.col("_negatives_upto") - negatives / 2))
    return F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives))


def evaluate(
    scored: DataFrame, metrics: Mapping[str, Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate an outcome table to one row per group with the sample count ``n``, ``positives`` and each metric."""
    if roc_auc in metrics.values():
        scored = _with_cumulative_negatives(scored, by)
    counts = F.sum("n").alias("n"), F.sum("positives").alias("positives")
    return scored.groupBy(*by).agg(
        *counts, *(metric().alias(name) for name, metric in metrics.items())
    )


def confusion_counts() -> list[Column]:
    """Return the four confusion matrix aggregates, with label 1 as positive. Null predictions are not counted."""
    positives = F.col("positives")
    negatives = F.col("n") - F.col("positives")
    outcomes = {
        "true_positives": (1, positives),
        "false_positives": (1, negatives),
        "true_negatives": (0, negatives),
        "false_negatives": (0, positives),
    }
    return [
        F.sum(F.when(F.col("prediction") == pred, n).otherwise(0)).alias(name)
        for name, (pred, n) in outcomes.items()
    ]


def threshold_curves(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curves per group, with one point per distinct ``probability``, highest first.

    Scores at or above a point's ``threshold`` are predicted positive. Ratios with a zero denominator are null.
    """
    counts = F.sum("positives").alias("ones"), F.sum(
        F.col("n") - F.col("positives")
    ).alias("zeros")
    score_counts = materialize(
        scored.groupBy(*by, "probability").agg(*counts).withColumn("point", F.lit(1))
    )
    class_totals = materialize_summary(
        score_counts.frame.groupBy(*by)
        .sum("ones", "zeros")
        .toDF(*by, "all_ones", "all_zeros")
    )
    totals = {"point_no": "point", "true_positives": "ones", "false_positives": "zeros"}
    points = lookup_join(
        add_running_totals(
            score_counts.frame, [-F.col("probability")], totals, by, score_counts.n_rows
        ),
        class_totals,
        by,
    )
    tp, fp, positives, negatives = map(
        F.col, ["true_positives", "false_positives", "all_ones", "all_zeros"]
    )
    return points.select(
        *by,
        "point_no",
        F.col("probability").alias("threshold"),
        tp,
        fp,
        (negatives - fp).alias("true_negatives"),
        (positives - tp).alias("false_negatives"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, positives).alias("recall"),
        F.try_divide(fp, negatives).alias("false_positive_rate"),
        F.try_divide(2 * tp, tp + fp + positives).alias("f1"),
    )


def _with_cumulative_negatives(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate rows by score and append the cumulative count of negatives up to and including each score."""
    score_col = "probability" if "probability" in scored.columns else "margin"
    prediction_aggs = (
        [F.max("prediction").alias("prediction")]
        if "prediction" in scored.columns
        else []
    )
    aggregated = scored.groupBy(*by, score_col).agg(
        F.sum("n").alias("n"), F.sum("positives").alias("positives"), *prediction_aggs
    )
    score_counts = materialize(
        aggregated.withColumn("_negatives", F.col("n") - F.col("positives"))
    )
    return add_running_totals(
        score_counts.frame,
        [score_col],
        {"_negatives_upto": "_negatives"},
        by,
        score_counts.n_rows,
    )
