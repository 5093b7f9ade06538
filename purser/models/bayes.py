"""Gaussian naive Bayes, fitted with two aggregations and scored with native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import quoted
from purser.functions.numeric import sigmoid, zero_if_negligible
from purser.models.base import Classifier, ClassifierModel, Patterns, with_probability
from purser.stages import Setting


class NaiveBayesModel(ClassifierModel):
    """A fitted Gaussian naive Bayes model that appends the posterior ``probability`` of label 1."""

    prior = Setting("the share of label 1")
    means = Setting("the features' means under label 0 and under label 1")
    variances = Setting("the features' variances under label 0 and under label 1")

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        intercept = (
            math.log(settings.prior / (1 - settings.prior))
            if 0 < settings.prior < 1
            else math.copysign(math.inf, settings.prior - 0.5)
        )
        terms = []
        for sign, means, variances in zip(
            (0.5, -0.5), settings.means, settings.variances
        ):
            for name, mean, variance in zip(settings.features, means, variances):
                # A smoothed variance is 0 only if all features are constant, in which case they are uninformative.
                weight, log_variance = (
                    (sign / variance, math.log(variance)) if variance else (0.0, 0.0)
                )
                terms.append(f"({weight!r}D) * pow({quoted(name)} - ({mean!r}D), 2)")
                intercept += sign * log_variance
        scored = df.withColumn(
            "probability",
            sigmoid(F.expr(f"nanvl({' + '.join(terms)}, NULL)") + intercept),
        )
        return with_probability(scored, zero_if_negligible("probability"))


class NaiveBayes(Classifier):
    """An estimator that assumes features are conditionally independent and Gaussian given the label."""

    smoothing = Setting(
        "this share of the largest feature variance is added to every variance", 1e-9
    )

    def fit_patterns(self, patterns: Patterns) -> NaiveBayesModel:
        settings = self.settings
        weights_by_label = (
            ["n - positives", "positives"]
            if 0 < patterns.n_positives < patterns.n_rows
            else ["n", "n"]
        )
        means, variances = patterns.moments(settings.features, [*weights_by_label, "n"])
        return NaiveBayesModel(
            features=settings.features,
            prior=patterns.n_positives / patterns.n_rows,
            means=means[:2].tolist(),
            variances=(
                variances[:2] + settings.smoothing * variances[2].max()
            ).tolist(),
        )
