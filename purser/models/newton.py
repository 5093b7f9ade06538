"""Newton's method for linear models, using Spark SQL aggregations.

A single aggregation computes the loss, gradient and Hessian of every model that has not yet converged, so a
full cross-validated search takes about as many passes over the patterns as a single fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import array_literal, quoted
from purser.models.base import NO_FOLD, Patterns
from purser.operators.splits import FOLD_COLUMN
from purser.runtime import checkpoint, estimate_task_count

MAX_PASSES = 40
STEP_TOLERANCE = 1e-8
_RANK_TOLERANCE = 1e-12
_MAX_SWEEPS = 200
# Target number of (pattern, model) pairs per Spark task.
_PAIRS_PER_TASK = 20_000


@dataclass(frozen=True)
class Loss:
    """SQL expressions for a pattern's loss and its first two derivatives, in terms of margin ``m`` and label counts."""

    value: str
    slope: str
    curvature: str


LOG_LOSS = Loss(
    value="negatives * greatest(m, 0) + positives * greatest(-m, 0) + n * log1p(exp(-abs(m)))",
    slope="negatives / (1 + exp(-m)) - positives / (1 + exp(m))",
    curvature="n / (2 + exp(m) + exp(-m))",
)
SQUARED_HINGE = Loss(
    value="negatives * pow(greatest(1 + m, 0), 2) + positives * pow(greatest(1 - m, 0), 2)",
    slope="2 * (negatives * greatest(1 + m, 0) - positives * greatest(1 - m, 0))",
    curvature="2D * (if(m > -1, negatives, 0) + if(m < 1, positives, 0))",
)


@dataclass(frozen=True)
class Problem:
    """An objective to minimise: total loss + ``l1`` * sum(abs(w)) + ``l2`` * sum(w**2) / 2.

    The ``held_out`` fold is excluded from the loss. The intercept is not penalised.
    """

    l1: float = 0.0
    l2: float = 0.0
    held_out: int = NO_FOLD


class Solution:
    """Optimiser state for one problem. ``weights[0]`` is the intercept."""

    def __init__(self, problem: Problem, size: int):
        self.problem = problem
        self.weights = np.zeros(size)
        self.trial = np.zeros(size)
        self.loss, self.curvature = np.inf, np.eye(size)
        self.converged = False
        self._objective = np.inf

    @property
    def is_unique(self) -> bool:
        """Whether the fit converged to a unique solution. False for collinear terms or separable labels."""
        return (
            self.converged
            and np.linalg.eigvalsh(_equilibrate_hessian(self.curvature)[0])[0]
            > _RANK_TOLERANCE
        )

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Run one iteration using the loss, gradient and Hessian evaluated at ``trial``.

        If the objective is no worse, accept ``trial`` and compute the next step. Otherwise, halve the step.
        """
        l1 = self.problem.l1
        l2 = self.problem.l2
        coefficients = self.trial[1:]
        objective = (
            loss
            + l1 * np.abs(coefficients).sum()
            + l2 * (coefficients @ coefficients) / 2
        )
        if not objective <= self._objective * (1 + _RANK_TOLERANCE):
            self.trial = (self.weights + self.trial) / 2
            return
        self.weights, self.loss, self.curvature, self._objective = (
            self.trial,
            loss,
            hessian,
            objective,
        )
        ridge = np.r_[0.0, np.full(len(coefficients), l2)]
        gradient = gradient + ridge * self.weights
        hessian = hessian + np.diag(ridge)
        step = (
            _lasso_step(self.weights, gradient, hessian, l1)
            if l1
            else _newton_step(gradient, hessian)
        )
        self.trial = self.weights + step
        if (
            np.abs(step).max() < STEP_TOLERANCE
            and abs(gradient @ step) <= STEP_TOLERANCE * objective
        ):
            self.weights, self.converged = self.trial, True


def _equilibrate_hessian(hessian: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1.0))
    return hessian / np.outer(scale, scale), scale


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    scaled_hessian, scale = _equilibrate_hessian(hessian)
    return (
        -np.linalg.lstsq(scaled_hessian, gradient / scale, rcond=_RANK_TOLERANCE / 100)[
            0
        ]
        / scale
    )


def _lasso_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: float
) -> np.ndarray:
    """Return the step that minimises the quadratic approximation plus the L1 penalty.

    Coordinate descent identifies the active set and its signs. A single linear solve then gives the minimum
    on that set, which is accepted once no sign changes and the inactive weights satisfy the KKT conditions.
    """
    penalty = np.r_[0.0, np.full(len(weights) - 1, l1)]
    new_weights = weights.copy()
    grad_at_zero = gradient - hessian @ weights
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero(np.diag(hessian)):
            rho = (
                hessian[j, j] * new_weights[j]
                - grad_at_zero[j]
                - hessian[j] @ new_weights
            )
            new_weights[j] = (
                np.sign(rho) * max(abs(rho) - penalty[j], 0.0) / hessian[j, j]
            )
        active = (new_weights != 0) | (penalty == 0)
        step = np.zeros(len(new_weights))
        subgradient = (
            grad_at_zero + hessian @ new_weights + penalty * np.sign(new_weights)
        )
        step[active] = _newton_step(
            subgradient[active], hessian[np.ix_(active, active)]
        )
        sign_flips = np.flatnonzero(
            (penalty > 0) & (new_weights * (new_weights + step) < 0)
        )
        new_weights += step * np.min(
            -new_weights[sign_flips] / step[sign_flips], initial=1.0
        )
        if (
            not len(sign_flips)
            and (np.abs(grad_at_zero + hessian @ new_weights) <= l1 * (1 + 1e-9))[
                ~active
            ].all()
        ):
            break
    return new_weights - weights


def _aggregate_loss_terms(
    design_df: DataFrame, size: int, loss: Loss, solutions: Sequence[Solution]
) -> np.ndarray:
    """Compute the loss, gradient and upper triangle of the Hessian at each solution's trial weights."""
    trials = [
        {
            "trial_no": i,
            "held_out": solution.problem.held_out,
            "w": solution.trial.tolist(),
        }
        for i, solution in enumerate(solutions)
    ]
    terms = ["value", *(f"slope * x{i}" for i in range(size))]
    terms += [f"curvature * x{i} * x{j}" for i, j in zip(*np.triu_indices(size))]
    sums_df = (
        design_df.select(
            "*",
            F.inline(
                array_literal(
                    trials, "struct<trial_no: int, held_out: int, w: array<double>>"
                )
            ),
        )
        .filter(f"{FOLD_COLUMN} != held_out")
        .selectExpr("*", " + ".join(f"w[{i}] * x{i}" for i in range(size)) + " AS m")
        .selectExpr(
            "*", *(f"{formula} AS {name}" for name, formula in vars(loss).items())
        )
        .selectExpr(
            "trial_no", f"posexplode(array({', '.join(terms)})) AS (term_no, term)"
        )
        .groupBy("trial_no", "term_no")
        .sum("term")
    )
    totals = np.zeros((len(solutions), len(terms)))
    for trial_no, term_no, total in sums_df.collect():
        totals[trial_no, term_no] = total
    return totals


def minimise(
    patterns: Patterns, features: Sequence[str], loss: Loss, problems: Sequence[Problem]
) -> list[Solution]:
    """Solve all problems in shared passes over the data. ``converged`` is False for those with no finite minimum."""
    size = len(features) + 1
    design_df = patterns.frame.selectExpr(
        FOLD_COLUMN if FOLD_COLUMN in patterns.frame.columns else f"0 AS {FOLD_COLUMN}",
        "n",
        "positives",
        "n - positives AS negatives",
        *(
            f"double({term}) AS x{i}"
            for i, term in enumerate(["1", *map(quoted, features)])
        ),
    )
    n_tasks = estimate_task_count(
        design_df.sparkSession, patterns.n_patterns * len(problems), _PAIRS_PER_TASK
    )
    if len(problems) > 1 and n_tasks > 1:
        design_df = checkpoint(design_df.repartition(n_tasks, *design_df.columns))
    design_df = design_df.coalesce(n_tasks)
    solutions = [Solution(problem, size) for problem in problems]
    upper_indices = np.triu_indices(size)
    for _ in range(MAX_PASSES):
        pending = [solution for solution in solutions if not solution.converged]
        if not pending:
            break
        for solution, sums in zip(
            pending, _aggregate_loss_terms(design_df, size, loss, pending)
        ):
            hessian = np.zeros((size, size))
            hessian[upper_indices] = hessian.T[upper_indices] = sums[size + 1 :]
            solution.advance(sums[0], sums[1 : size + 1], hessian)
    return solutions
