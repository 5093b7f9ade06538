"""Category encodings and feature helpers shared across recipes."""

from __future__ import annotations

from pyspark.sql import Column

from purser.functions.numeric import sum_columns
from purser.functions.recode import flag
from purser.operators.impute import FillMode
from purser.sources.tables import IS_TRAIN

LABEL = "survived"

# Integer encodings for sex and port of embarkation.
SEX_CODES = {"male": 0, "female": 1}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
DEFAULT_PORT = "S"


def dataset_group_columns(per_dataset: bool) -> list[str]:
    """Return the grouping columns for per-dataset statistics, or an empty list for global statistics."""
    return ["dataset"] if per_dataset else []


def training_filter(per_dataset: bool) -> str:
    """Return the SQL predicate for statistics that are always fitted on the training manifest."""
    return IS_TRAIN if per_dataset else "true"


def build_port_imputer(per_dataset: bool = False) -> FillMode:
    """Build an imputer that fills missing ports with the mode of the training manifest."""
    return FillMode(column="embarked", fit_where=training_filter(per_dataset))


def relatives() -> Column:
    """Return the number of siblings, spouses, parents and children aboard."""
    return sum_columns(["sibsp", "parch"])


def family_size() -> Column:
    """Return the number of family members aboard, including the passenger."""
    return sum_columns(["sibsp", "parch"], offset=1)


def is_alone() -> Column:
    """Return 1 if the passenger is known to have no relatives aboard, otherwise 0."""
    return flag(relatives() == 0)
