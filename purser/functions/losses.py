"""Loss functions and residuals for binary classification with 0/1 labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from purser.functions.columns import ColumnOrName, as_column

MIN_LIKELIHOOD = 1e-15


def log_loss(label: ColumnOrName, probability: ColumnOrName) -> Column:
    """Compute the negative log-likelihood, clipped to stay finite when the true label is given probability 0."""
    y_true = as_column(label)
    y_prob = as_column(probability)
    likelihood = F.when(y_true == 1, y_prob).when(y_true == 0, 1 - y_prob)
    return -F.log(
        F.when(likelihood < MIN_LIKELIHOOD, MIN_LIKELIHOOD).otherwise(likelihood)
    )


def logit_loss(label: ColumnOrName, logit: ColumnOrName) -> Column:
    """Compute log loss from logits in a form that is numerically stable for extreme values."""
    negative_margin = (1 - 2 * as_column(label)) * as_column(logit)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )


def squared_error(label: ColumnOrName, probability: ColumnOrName) -> Column:
    """Compute the squared difference between the label and the predicted probability."""
    return F.pow(as_column(label) - as_column(probability), 2)


def deviance_residual(label: ColumnOrName, logit: ColumnOrName) -> Column:
    """Compute the signed square root of a row's deviance: positive for label 1, negative for label 0."""
    return (2 * as_column(label) - 1) * F.sqrt(2 * logit_loss(label, logit))
