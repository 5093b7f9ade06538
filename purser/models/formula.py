"""Logistic regression specified by an R-style formula, such as ``survived ~ C(pclass) + age``."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from purser.functions.columns import as_column
from purser.functions.recode import map_values
from purser.models.linear import Logit, LogitModel
from purser.operators.encode import sorted_levels
from purser.operators.relational import columns_of_type, drop_missing
from purser.stages import Setting, Stage

_TERM = re.compile(r"C\s*\(\s*(?P<factor>\w+)\s*\)|(?P<column>\w+)")


def parse_formula(formula: str, df: DataFrame) -> tuple[str, list[str], list[str]]:
    """Parse a formula into its label, categorical columns and numeric columns. Strings are always categorical."""
    label, tilde, rhs = (part.strip() for part in formula.partition("~"))
    terms = [_TERM.fullmatch(term.strip()) for term in rhs.split("+")]
    if not tilde or not all(terms):
        raise ValueError(
            f"{formula!r} is not of the form 'label ~ column + C(column) + ...'"
        )
    if unknown := {label, *(term[term.lastgroup] for term in terms)} - set(df.columns):
        raise KeyError(f"{formula!r} names unknown columns: {sorted(unknown)}")
    numeric_cols = columns_of_type(df, NumericType)
    numeric_terms = {term["column"] for term in terms if term["column"] in numeric_cols}
    categorical_terms = {
        term[term.lastgroup] for term in terms if term["column"] not in numeric_cols
    }
    return label, sorted(categorical_terms), sorted(numeric_terms)


def _build_terms(
    levels: Mapping[str, list], numeric_cols: list[str]
) -> dict[str, Column]:
    """Map term names to column expressions. An unseen level makes that column's dummy variables null."""
    dummies = {
        f"C({name})[T.{level}]": F.when(
            as_column(name).isin(known_levels), (as_column(name) == level).cast("int")
        )
        for name, known_levels in sorted(levels.items())
        for level in known_levels[1:]
    }
    return dummies | {name: as_column(name) for name in numeric_cols}


class FormulaLogit(Stage, Estimator):
    """Unpenalised logistic regression with an intercept. ``C(column)`` dummy-encodes all but the smallest level.

    Rows with a missing value in the label or any formula column are dropped.
    """

    formula = Setting("the label and the terms, as 'label ~ column + C(column) + ...'")

    def _fit(self, df: DataFrame) -> FormulaLogitModel:
        label, categorical_cols, numeric_cols = parse_formula(self.settings.formula, df)
        complete_df = drop_missing(df, [label, *categorical_cols, *numeric_cols])
        levels = {name: sorted_levels(complete_df, name) for name in categorical_cols}
        inputs = {
            f"_term_{index}": term
            for index, term in enumerate(_build_terms(levels, numeric_cols).values())
        }
        logit = (
            Logit(features=list(inputs), label=label)
            .fit(complete_df.withColumns(inputs))
            .settings
        )
        return FormulaLogitModel(
            formula=self.settings.formula,
            levels=levels,
            numbers=numeric_cols,
            logit=vars(logit),
        )


class FormulaLogitModel(Stage, Model):
    """Scores raw rows without requiring a label. Missing values and unseen levels produce null scores."""

    formula = Setting("the formula that was fitted")
    levels = Setting("the training levels of each categorical column")
    numbers = Setting("the numeric columns")
    logit = Setting("the settings of the fitted logit")

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.settings
        inputs = dict(
            zip(s.logit["features"], _build_terms(s.levels, s.numbers).values())
        )
        return LogitModel(**s.logit).transform(df.withColumns(inputs)).drop(*inputs)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the model summary, labelled with the formula's term names."""
        s = self.settings
        names = {
            "intercept": "Intercept",
            **dict(zip(s.logit["features"], _build_terms(s.levels, s.numbers))),
        }
        return (
            LogitModel(**s.logit)
            .summary(spark)
            .withColumn("term", map_values("term", names))
        )
