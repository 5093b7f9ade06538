"""Logistic regression, its statistical summary, and the linear support vector classifier."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.columns import quoted
from purser.functions.numeric import finite, zero_if_negligible
from purser.models import newton
from purser.models.base import (
    NO_FOLD,
    Candidates,
    Classifier,
    ClassifierModel,
    Patterns,
    CategoricalFeaturesMixin,
    batch_candidates,
    with_log_odds,
    with_margin,
)
from purser.operators.encode import assemble_features
from purser.operators.joins import lookup_join
from purser.operators.splits import FOLD_COLUMN
from purser.runtime import SizedTable, checkpoint
from purser.sources.tables import from_records
from purser.stages import Setting

# Newton's method aggregates one Hessian per pattern, so models with more features fall back to MLlib's L-BFGS.
MAX_NEWTON_FEATURES = 32
_LBFGS_ITERATIONS = 500
_NORMAL_97_5 = 1.959964
_CODE_WEIGHT_BYTES = 16


def get_penalty_ratios(penalty: str, l1_ratio: float) -> tuple[float, float]:
    """Return the L1 and L2 fractions of the given penalty."""
    ratios = {
        "l1": (1.0, 0.0),
        "l2": (0.0, 1.0),
        "elasticnet": (l1_ratio, 1 - l1_ratio),
        "none": (0.0, 0.0),
    }
    if penalty not in ratios:
        raise ValueError(f"penalty must be one of {list(ratios)}, not {penalty!r}")
    return ratios[penalty]


class LinearModel(CategoricalFeaturesMixin, ClassifierModel):
    """Linear model that computes ``margin`` (intercept plus weighted features) with native column expressions."""

    intercept = Setting("the margin when all features are 0")
    weights = Setting("one weight per numeric feature")
    code_weights = Setting("a table of the weight of every category_no and code", None)
    code_counts = Setting("the number of codes of each category column", ())
    is_log_odds = Setting("whether the margin also gives a probability", False)

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.settings
        terms = (
            f"({weight!r}D) * {quoted(name)}"
            for name, weight in zip(s.features, s.weights)
        )
        margin = finite(F.expr(" + ".join([f"{s.intercept!r}D", *terms])))
        weight_cols = [f"_weight_{i}" for i in range(len(s.categories))]
        for i, (name, weight_col, n_codes) in enumerate(
            zip(s.categories, weight_cols, s.code_counts)
        ):
            weights_df = (
                s.code_weights.filter(F.col("category_no") == i)
                .select("code", "weight")
                .toDF(name, weight_col)
            )
            df = lookup_join(
                df,
                SizedTable(weights_df, n_codes, n_codes * _CODE_WEIGHT_BYTES),
                [name],
            )
            margin += F.coalesce(weight_col, F.lit(0.0))
        return (with_log_odds if s.is_log_odds else with_margin)(df, margin).drop(
            *weight_cols
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each numeric feature with its ``coefficient`` and descending rank (``place``)."""
        s = self.settings
        ranked = (
            {
                "feature": name,
                "coefficient": weight,
                "place": 1 + sum(other > weight for other in s.weights),
            }
            for name, weight in zip(s.features, s.weights)
        )
        return from_records(
            spark, ranked, "feature string, coefficient double, place int"
        )


def build_linear_model(
    features: Sequence[str], weights: np.ndarray, **settings: object
) -> LinearModel:
    """Build a model from ``weights``, which holds the intercept followed by the feature weights."""
    return LinearModel(
        features=features,
        intercept=float(weights[0]),
        weights=weights[1:].tolist(),
        **settings,
    )


def held_out_margins(
    patterns: Patterns,
    features: Sequence[str],
    weights: Mapping[tuple[int, int], np.ndarray],
) -> DataFrame:
    """Compute each pattern's out-of-fold ``margin`` from ``weights`` keyed by (candidate, held-out fold)."""
    records = (
        {"candidate_no": i, FOLD_COLUMN: fold, "_w": w.tolist()}
        for (i, fold), w in weights.items()
    )
    models_df = from_records(
        patterns.frame.sparkSession,
        records,
        f"candidate_no int, {FOLD_COLUMN} int, _w array<double>",
    )
    terms = (
        f"_w[{position}] * {term}"
        for position, term in enumerate(["1", *map(quoted, features)])
    )
    # Safe to broadcast: one small row per candidate and fold, regardless of the number of patterns.
    return (
        patterns.frame.join(F.broadcast(models_df), FOLD_COLUMN)
        .withColumn("margin", F.expr(" + ".join(terms)))
        .drop("_w")
    )


class _NewtonClassifier(Classifier):
    c = Setting("the weight of the summed loss against the penalty", 1.0)
    penalty = Setting(
        "'l2', 'l1', 'elasticnet' or 'none'; the intercept is never penalised", "l2"
    )
    l1_ratio = Setting("the share of the elastic net that is L1", 0.5)

    loss: newton.Loss

    @staticmethod
    def _problem(settings: SimpleNamespace, held_out: int = NO_FOLD) -> newton.Problem:
        l1, l2 = get_penalty_ratios(settings.penalty, settings.l1_ratio)
        return newton.Problem(l1 / settings.c, l2 / settings.c, held_out)

    def fit_patterns(self, patterns: Patterns) -> LinearModel:
        s = self.settings
        patterns.require_both_labels()
        (solution,) = newton.minimise(
            patterns, s.features, self.loss, [self._problem(s)]
        )
        if not solution.converged:
            warnings.warn(
                "the fit did not converge; the features may separate the labels",
                stacklevel=2,
            )
        return build_linear_model(
            s.features, solution.weights, is_log_odds=self.loss is newton.LOG_LOSS
        )

    def search_batches(self, candidates: Candidates) -> list[Candidates]:
        settings = self.resolved(candidates)
        return batch_candidates(
            candidates, lambda i: self._problem(settings[i]), groups_per_batch=64
        )

    def held_out_scores(
        self, patterns: Patterns, candidates: Candidates, folds: Sequence[int]
    ) -> DataFrame:
        features = self.settings.features
        settings = self.resolved(candidates)
        patterns.require_both_labels()
        problems = {
            (i, fold): self._problem(settings[i], fold)
            for i in candidates
            for fold in folds
        }
        solutions = newton.minimise(
            patterns, features, self.loss, list(dict.fromkeys(problems.values()))
        )
        if unconverged := [
            solution.problem for solution in solutions if not solution.converged
        ]:
            warnings.warn(
                f"{len(unconverged)} fits of the search did not converge, such as {unconverged[0]}",
                stacklevel=2,
            )
        weights = {solution.problem: solution.weights for solution in solutions}
        scored_df = held_out_margins(
            patterns,
            features,
            {key: weights[problem] for key, problem in problems.items()},
        )
        return (with_log_odds if self.loss is newton.LOG_LOSS else with_margin)(
            scored_df, F.col("margin")
        )


class LinearSvm(_NewtonClassifier):
    """A linear support vector classifier with squared hinge loss. For standard hinge loss, see ``KernelSvm``."""

    loss = newton.SQUARED_HINGE


class Logistic(CategoricalFeaturesMixin, _NewtonClassifier):
    """Penalised logistic regression on unscaled features."""

    loss = newton.LOG_LOSS

    def _is_wide(self) -> bool:
        return (
            bool(self.settings.categories)
            or len(self.settings.features) > MAX_NEWTON_FEATURES
        )

    def fit_patterns(self, patterns: Patterns) -> LinearModel:
        return (
            self._fit_sparse(patterns)
            if self._is_wide()
            else super().fit_patterns(patterns)
        )

    def held_out_scores(
        self, patterns: Patterns, candidates: Candidates, folds: Sequence[int]
    ) -> DataFrame:
        base_cls = Classifier if self._is_wide() else _NewtonClassifier
        return base_cls.held_out_scores(self, patterns, candidates, folds)

    def _fit_sparse(self, patterns: Patterns) -> LinearModel:
        s = self.settings
        patterns.require_both_labels()
        cardinalities = patterns.code_counts(s.categories)
        problem = self._problem(s)
        vectors_df = assemble_features(
            patterns.frame,
            s.features,
            dict(zip(s.categories, cardinalities)),
            "_vector",
        )
        weighted_df = vectors_df.selectExpr(
            "_vector", "stack(2, 1, positives, 0, n - positives) AS (label, weight)"
        )
        reg_strength = problem.l1 + problem.l2
        model = classification.LogisticRegression(
            featuresCol="_vector",
            weightCol="weight",
            regParam=reg_strength / patterns.n_rows,
            elasticNetParam=problem.l1 / reg_strength if reg_strength else 0.0,
            standardization=False,
            maxIter=_LBFGS_ITERATIONS,
        ).fit(weighted_df.filter("weight > 0"))
        if model.summary.totalIterations >= _LBFGS_ITERATIONS:
            warnings.warn(
                f"the fit did not converge within {_LBFGS_ITERATIONS} iterations",
                stacklevel=2,
            )
        weights, code_weights = np.split(
            np.r_[model.intercept, model.coefficients.toArray()], [1 + len(s.features)]
        )
        category_ids = np.repeat(
            np.arange(len(cardinalities)), np.array(cardinalities, int)
        )
        codes = (
            np.arange(len(code_weights)) - np.cumsum([0, *cardinalities])[category_ids]
        )
        table = pa.table(
            {"category_no": category_ids, "code": codes, "weight": code_weights}
        )
        code_weights_df = checkpoint(vectors_df.sparkSession.createDataFrame(table))
        category_settings = {
            "categories": s.categories,
            "code_weights": code_weights_df,
            "code_counts": cardinalities,
        }
        return build_linear_model(
            s.features, weights, **category_settings, is_log_odds=True
        )


class LogitModel(LinearModel):
    """A maximum-likelihood logistic model with standard errors for its coefficients."""

    std_errors = Setting("the standard error of the intercept and of each weight")
    n_rows = Setting("the number of fitted rows")
    log_likelihood = Setting("the summed log likelihood of the fit")
    null_log_likelihood = Setting(
        "the summed log likelihood of a model with only an intercept"
    )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each term's coefficient, standard error, z-test and 95% confidence interval, plus goodness of fit."""
        s = self.settings
        estimates = zip(
            ["intercept", *s.features], [s.intercept, *s.weights], s.std_errors
        )
        rows = (
            {
                "term": term,
                "coefficient": coefficient,
                "std_error": std_error,
                "z": coefficient / std_error,
                "p_value": math.erfc(abs(coefficient / std_error) / math.sqrt(2)),
                "ci_low": coefficient - _NORMAL_97_5 * std_error,
                "ci_high": coefficient + _NORMAL_97_5 * std_error,
                "n_rows": s.n_rows,
                "log_likelihood": s.log_likelihood,
                "pseudo_r2": 1 - s.log_likelihood / s.null_log_likelihood,
            }
            for term, coefficient, std_error in estimates
        )
        schema = (
            "term string, coefficient double, std_error double, z double, p_value double, ci_low double, "
            "ci_high double, n_rows bigint, log_likelihood double, pseudo_r2 double"
        )
        return from_records(spark, rows, schema).withColumn(
            "p_value", zero_if_negligible("p_value")
        )


class Logit(Classifier):
    """Unpenalised logistic regression. Fitting raises ``ValueError`` if there is no unique finite solution."""

    def fit_patterns(self, patterns: Patterns) -> LogitModel:
        features = self.settings.features
        patterns.require_both_labels()
        (solution,) = newton.minimise(
            patterns, features, newton.LOG_LOSS, [newton.Problem()]
        )
        if not solution.is_unique:
            raise ValueError(
                "no finite unique fit exists: the terms are collinear or separate the labels"
            )
        class_counts = patterns.n_positives, patterns.n_rows - patterns.n_positives
        return LogitModel(
            **vars(
                build_linear_model(
                    features, solution.weights, is_log_odds=True
                ).settings
            ),
            std_errors=np.sqrt(np.diag(np.linalg.inv(solution.curvature))).tolist(),
            n_rows=patterns.n_rows,
            log_likelihood=-float(solution.loss),
            null_log_likelihood=sum(
                count * math.log(count / patterns.n_rows) for count in class_counts
            ),
        )
