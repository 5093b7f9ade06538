"""Complete-case design matrix for the statistical models. It needs no fitting, so it is a plain function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.operators.encode import design_matrix
from purser.operators.relational import all_not_missing
from purser.recipes.codes import LABEL

# Each factor's reference level and the dummy columns for its other levels.
FACTORS = {
    "pclass": (1, {"class_2": 2, "class_3": 3}),
    "sex": ("female", {"male": "male"}),
    "embarked": ("C", {"port_q": "Q", "port_s": "S"}),
}
DUMMIES = [name for _, levels in FACTORS.values() for name in levels]
NUMERIC_COLUMNS = ["age", "sibsp", "parch"]

DESIGN_COLUMNS = ["intercept", *DUMMIES, *NUMERIC_COLUMNS]
LOGIT_TERMS = [*DUMMIES, "age", "sibsp"]


def build_design_matrix(passengers: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and :data:`DESIGN_COLUMNS` for complete cases.

    Unlabelled rows require only the model inputs; labelled rows also require a name and a fare.
    """
    filtered = passengers.filter(
        F.isnull(LABEL) | all_not_missing(passengers, ["full_name", "fare"])
    )
    return design_matrix(filtered, FACTORS, NUMERIC_COLUMNS, keep)


def filter_complete_cases(passengers: DataFrame) -> DataFrame:
    """Return the rows retained by :func:`build_design_matrix`, with their original columns."""
    passthrough_columns = [
        name for name in passengers.columns if name not in NUMERIC_COLUMNS
    ]
    return build_design_matrix(passengers, passthrough_columns).select(
        *passengers.columns
    )
