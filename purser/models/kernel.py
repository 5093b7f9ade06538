"""Soft-margin support vector machines (SVMs) with linear, RBF and polynomial kernels.

Training cost is cubic in the number of points, so Spark first reduces the rows to a bounded number
of weighted prototypes. If the distinct rows fit within that limit, they are used as the prototypes
and the solution is exact. Otherwise prototypes are chosen by priority sampling, weighted by pattern
frequency, and all other rows are assigned to the nearest one. The SVMs in a hyperparameter search
are then fitted in separate tasks.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.functions.arrays import as_matrix
from purser.functions.columns import array_literal
from purser.functions.draws import uniform
from purser.models.base import (
    NO_FOLD,
    Candidates,
    Classifier,
    ClassifierModel,
    FoldScorer,
    Patterns,
    score_in_batches,
    batch_candidates,
    group_candidates,
    sum_label_counts,
    score_folds,
    with_margin,
)
from purser.models.shards import PatternBlock, select_block_columns, fit_in_parallel
from purser.operators.splits import FOLD_COLUMN
from purser.stages import Setting

_SCORING_ROWS = 32
MAX_ITERATIONS = 200
# Convergence tolerance for the duality gap, relative to the objective.
GAP_TOLERANCE = 1e-9
# A point is linearly dependent if less than this fraction of its squared norm lies outside the others' span.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Kernel:
    """'linear' is the dot product, 'rbf' exp(-gamma * squared distance), 'poly' (gamma * dot product) ** degree."""

    name: str
    gamma: float
    degree: int

    @classmethod
    def of(cls, s: SimpleNamespace) -> Kernel:
        if s.kernel not in ("linear", "rbf", "poly"):
            raise ValueError(
                f"kernel must be 'linear', 'rbf' or 'poly', not {s.kernel!r}"
            )
        return cls(
            s.kernel, 1 / len(s.features) if s.gamma is None else s.gamma, s.degree
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.name == "rbf":
            return np.exp(-self.gamma * _squared_distances(left, right))
        product = sum(np.outer(a, b) for a, b in zip(left.T, right.T))
        return (
            product if self.name == "linear" else (self.gamma * product) ** self.degree
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Sum one feature at a time so that a row's result is independent of the other rows in its batch.
    return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(left.T, right.T.copy()))


def _split_into_batches(x: np.ndarray) -> list[np.ndarray]:
    return np.split(x, range(_SCORING_ROWS, len(x), _SCORING_ROWS))


def _find_nearest_points(points: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _squared_distances(batch, points).argmin(axis=1)
            for batch in _split_into_batches(x)
        ]
    )


def _decision_values(
    kernel: Kernel, support: np.ndarray, machines: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Return one row of margins per SVM. Each SVM is an intercept followed by one weight per support vector."""
    grams = (kernel(batch, support) for batch in _split_into_batches(x))
    return np.hstack(
        [
            [(gram * coefs[1:]).sum(axis=1) + coefs[0] for coefs in machines]
            for gram in grams
        ]
    )


class KernelEmbedding(NamedTuple):
    """Feature vectors whose dot products reproduce the kernel, and the indices of the points that form a basis."""

    vectors: np.ndarray
    spanning: list[int]

    @classmethod
    def of(cls, gram: np.ndarray) -> KernelEmbedding:
        """Factor a kernel matrix using pivoted Cholesky decomposition."""
        residual = np.diag(gram).copy()
        factor = np.zeros_like(gram)
        pivots = []
        while (is_independent := residual > _RANK_TOLERANCE * np.diag(gram)).any():
            pivot = int(np.argmax(residual * is_independent))
            rank = len(pivots)
            factor[rank] = (
                gram[pivot] - factor[:rank, pivot] @ factor[:rank]
            ) / np.sqrt(residual[pivot])
            factor[rank, np.abs(factor[rank]) < 1e-20] = 0
            residual -= factor[rank] ** 2
            residual[pivot] = 0
            pivots.append(pivot)
        return cls(factor[: len(pivots)].T, pivots)


class SvmSolution(NamedTuple):
    """Coefficients in ``machine`` (intercept, then one weight per point), dual variables and relative duality gap."""

    machine: np.ndarray
    duals: np.ndarray
    gap: float


def solve_svm(
    points: KernelEmbedding, positive_cost: np.ndarray, negative_cost: np.ndarray
) -> SvmSolution:
    """Minimise half the squared norm plus the cost-weighted hinge losses, for costs of any magnitude.

    Uses a primal-dual interior-point method: unlike coordinate ascent, it needs about the same number of iterations
    whether a point represents one row or a billion. It updates the separating hyperplane directly, because its norm
    does not grow with the costs, whereas the dual weights would become huge and suffer catastrophic cancellation.
    """
    n_points = len(positive_cost)
    cost = np.r_[positive_cost, negative_cost]
    samples = np.flatnonzero(cost)
    point_idx = samples % n_points
    sign = np.where(samples < n_points, 1.0, -1.0)
    cost = cost[samples]
    if len(set(sign)) < 2:
        return SvmSolution(
            np.r_[sign[:1].sum(), np.zeros(n_points)], np.zeros(n_points), 0.0
        )

    # Per sample: Lagrange multipliers for the margin and slack constraints, and the matching surplus and slack.
    duals = np.tile(cost / 2, (2, 1))
    slacks = np.outer([1.0, 2.0], np.ones(len(cost)))
    design = np.c_[np.ones(n_points), points.vectors]
    coefs = np.zeros(design.shape[1])
    is_penalised = np.arange(design.shape[1]) > 0
    centring, infeasibility = 0.3, 1.0
    for _ in range(MAX_ITERATIONS):
        margin = sign * (design @ coefs)[point_idx]
        complementarity = (duals * slacks).sum()
        gap = max(
            complementarity
            / (coefs[1:] @ coefs[1:] / 2 + cost @ np.maximum(1 - margin, 0)),
            infeasibility,
        )
        if gap <= GAP_TOLERANCE:
            break
        target = centring * complementarity / duals.size / duals
        curvature = 1 / (slacks / duals).sum(axis=0)
        residual = 1 + target[0] - target[1] - margin
        weighted = (
            design * np.sqrt(np.bincount(point_idx, curvature, n_points))[:, None]
        )
        normal_matrix = weighted.T @ weighted
        # Slight damping keeps the matrix nonsingular when a few points have far higher curvature than the rest.
        np.fill_diagonal(
            normal_matrix, np.diag(normal_matrix) * (1 + 1e-14) + is_penalised
        )
        rhs = (
            design.T
            @ np.bincount(point_idx, sign * (duals[0] + curvature * residual), n_points)
            - is_penalised * coefs
        )
        coef_step = np.linalg.solve(normal_matrix, rhs)

        dual_step = np.outer(
            [1, -1], curvature * (residual - sign * (design @ coef_step)[point_idx])
        )
        slack_step = target - slacks * (1 + dual_step / duals)
        step_size = 0.99 / max(
            0.99, (-dual_step / duals).max(), (-slack_step / slacks).max()
        )
        coefs = coefs + step_size * coef_step
        duals = duals + step_size * dual_step
        slacks = slacks + step_size * slack_step
        centring = np.clip((1 - step_size) ** 2, 0.05, 0.3)
        infeasibility = infeasibility * (1 - step_size)

    weights = np.zeros(n_points)
    weights[points.spanning] = np.linalg.solve(
        points.vectors[points.spanning].T, coefs[1:]
    )
    return SvmSolution(
        np.r_[coefs[0], weights], np.bincount(point_idx, sign * duals[0], n_points), gap
    )


def _fit_svms(
    task: tuple[Kernel, int, Sequence[float]], block: PatternBlock
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit one SVM per value of c on the training folds. Return the support vectors, coefficients and largest gap."""
    kernel, held_out, c_values = task
    train_block = block.without(held_out)
    support, point_idx = np.unique(train_block.x, axis=0, return_inverse=True)
    positives, n = (
        np.bincount(point_idx.ravel(), counts)
        for counts in (train_block.positives, train_block.n)
    )
    embedding = KernelEmbedding.of(kernel(support, support))
    machines, _, gaps = zip(
        *(solve_svm(embedding, c * positives, c * (n - positives)) for c in c_values)
    )
    return support, np.array(machines), max(gaps)


def _fit_svms_in_parallel(
    prototypes: DataFrame, tasks: Sequence[tuple]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the support vectors and SVM coefficients for each task, warning about any that did not converge."""
    results = fit_in_parallel(prototypes, tasks, _fit_svms)
    for (kernel, _, c_values), (_, _, gap) in zip(tasks, results):
        if not gap <= GAP_TOLERANCE:
            warnings.warn(
                f"{kernel} with c in {c_values} did not converge; the gap is {gap:.1e}",
                stacklevel=2,
            )
    return [(support, machines) for support, machines, _ in results]


class KernelSvmModel(ClassifierModel):
    """Appends the decision value as ``margin``."""

    kernel = Setting("the kernel's name, gamma and degree")
    support = Setting("the prototypes")
    machine = Setting("the intercept, then the weight of each prototype")

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.settings
        decision_fn = partial(
            _decision_values,
            Kernel(**s.kernel),
            np.array(s.support),
            np.array([s.machine]),
        )
        return with_margin(
            df, score_in_batches(df, self.input_array(), lambda x: decision_fn(x)[0])
        )


class KernelSvm(Classifier):
    """Kernel SVM classifier with hinge loss summed over all rows and an unpenalised intercept."""

    kernel = Setting("'rbf', 'linear' or 'poly'", "rbf")
    c = Setting("the weight of the summed hinge loss", 1.0)
    gamma = Setting(
        "the kernel's scale; by default 1 over the number of features", None
    )
    degree = Setting("the power of the polynomial kernel", 3)
    max_prototypes = Setting(
        "the most points that a machine is solved on", 2048, fixed=True
    )
    seed = Setting("decides which patterns become prototypes", 0, fixed=True)

    def _prototypes(self, patterns: Patterns) -> DataFrame:
        """Assign every row to one of at most ``max_prototypes`` points and return their label counts per fold."""
        s = self.settings
        patterns_df = select_block_columns(patterns.frame, self.input_array())
        if patterns.n_patterns <= s.max_prototypes:
            return patterns_df
        priority = F.col("n") / (1 - uniform(["x"], s.seed))
        sampled_df = (
            patterns_df.groupBy("x")
            .agg(*sum_label_counts())
            .orderBy(priority.desc())
            .limit(s.max_prototypes)
        )
        points = as_matrix(sampled_df.toArrow()["x"])
        nearest_idx = score_in_batches(
            patterns_df, F.col("x"), partial(_find_nearest_points, points)
        ).cast("int")
        assigned_df = patterns_df.withColumn(
            "x", F.get(array_literal(points.tolist(), "array<double>"), nearest_idx)
        )
        return assigned_df.groupBy("x", FOLD_COLUMN).agg(*sum_label_counts())

    def fit_patterns(self, patterns: Patterns) -> KernelSvmModel:
        s = self.settings
        patterns.require_both_labels()
        kernel = Kernel.of(s)
        ((support, machines),) = _fit_svms_in_parallel(
            self._prototypes(patterns), [(kernel, NO_FOLD, [s.c])]
        )
        return KernelSvmModel(
            features=s.features,
            kernel=asdict(kernel),
            support=support.tolist(),
            machine=machines[0].tolist(),
        )

    def search_batches(self, candidates: Candidates) -> list[Candidates]:
        settings = self.resolved(candidates)
        return batch_candidates(
            candidates,
            lambda candidate: Kernel.of(settings[candidate]),
            groups_per_batch=16,
        )

    def held_out_scores(
        self, patterns: Patterns, candidates: Candidates, folds: Sequence[int]
    ) -> DataFrame:
        settings = self.resolved(candidates)
        by_kernel = group_candidates(
            candidates, lambda candidate: Kernel.of(settings[candidate])
        )
        tasks = [
            (kernel, fold, [settings[candidate].c for candidate in candidate_ids])
            for kernel, candidate_ids in by_kernel.items()
            for fold in folds
        ]
        results = _fit_svms_in_parallel(self._prototypes(patterns), tasks)
        scorers = [
            FoldScorer(
                fold,
                by_kernel[kernel],
                partial(_decision_values, kernel, support, machines),
            )
            for (kernel, fold, _), (support, machines) in zip(tasks, results)
        ]
        return score_folds(patterns, self.input_array(), scorers)
