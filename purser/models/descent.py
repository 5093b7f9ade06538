"""Linear classifiers trained by stochastic gradient descent (SGD): the hinge-loss classifier and the perceptron.

Each epoch is one Spark job. Every shard runs mini-batch SGD on its own patterns, and the shards'
weights are then averaged (iterative parameter mixing; McDonald, Hall and Mann, 2010). All models in a
hyperparameter search are trained together as rows of one weight matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.models.base import (
    NO_FOLD,
    Candidates,
    Classifier,
    Patterns,
    batch_candidates,
    with_margin,
)
from purser.models.linear import (
    LinearModel,
    held_out_margins,
    build_linear_model,
    get_penalty_ratios,
)
from purser.models.shards import PatternBlock, CachedShards
from purser.operators.splits import FOLD_COLUMN
from purser.stages import Setting

SCHEDULES = ("constant", "optimal", "invscaling", "adaptive")
PATTERNS_PER_SHARD = 512
BATCH_SIZE = 32
MIN_STEPS_PER_EPOCH = 128
# The adaptive schedule's learning rate divisor on a plateau, and the maximum number of reductions.
_SLOWDOWN, _MAX_SLOWDOWNS = 5.0, 3


class _SgdConfig(NamedTuple):
    """The hyperparameters and held-out fold that determine one model's weight updates."""

    l1: float
    l2: float
    schedule: str
    rate: float
    decay: float
    power: float
    held_out: int

    @classmethod
    def of(cls, s: SimpleNamespace, held_out: int) -> _SgdConfig:
        """Build a config from settings. Every schedule's rate at step t is ``rate / (1 + decay * t) ** power``."""
        if s.schedule not in SCHEDULES:
            raise ValueError(f"schedule must be one of {SCHEDULES}, not {s.schedule!r}")
        l1, l2 = get_penalty_ratios(s.penalty, s.l1_ratio)
        decay, power = {
            "optimal": (s.alpha * s.rate, 1.0),
            "invscaling": (1.0, s.power),
        }.get(s.schedule, (0.0, 0.0))
        return cls(
            s.alpha * l1, s.alpha * l2, s.schedule, s.rate, decay, power, held_out
        )

    def subset(self, model_ids: np.ndarray) -> _SgdConfig:
        """Select models from a vectorised config whose fields are arrays with one entry per model."""
        return _SgdConfig(*(field[model_ids] for field in self))


@dataclass(frozen=True)
class _SgdEpoch:
    """One epoch over a shard for several models, each with a row of weights for the standardised features."""

    runs: _SgdConfig
    weights: np.ndarray
    steps_taken: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    wanted_margin: float
    seed: Sequence[int]

    def __call__(self, block: PatternBlock) -> np.ndarray:
        """Return [1, pre-epoch mean loss, step count, averaged weights] per model, times its training row count."""
        sums = np.zeros((len(self.weights), 3 + self.weights.shape[1]))
        for held_out in np.unique(self.runs.held_out):
            model_ids = np.flatnonzero(self.runs.held_out == held_out)
            train_block = block.without(held_out)
            if len(train_block.x):
                sums[model_ids] = train_block.n.sum() * self._visit(
                    train_block, model_ids
                )
        return sums

    def _visit(self, block: PatternBlock, model_ids: np.ndarray) -> np.ndarray:
        configs = self.runs.subset(model_ids)
        scale = self.scales[model_ids[0]]
        design = np.c_[
            np.ones(len(block.x)), (block.x - self.centres[model_ids[0]]) / scale
        ]
        signed = np.r_[design, -design]
        sample_weight = (
            np.r_[block.positives, block.n - block.positives] / block.n.sum()
        )

        # Split frequent patterns into copies of similar weight, so that an epoch covers every row once.
        repeats = np.ceil(
            sample_weight * max(len(block.x), BATCH_SIZE * MIN_STEPS_PER_EPOCH)
        ).astype(int)
        order = np.random.default_rng([*self.seed, block.number]).permutation(
            np.repeat(np.arange(len(sample_weight)), repeats)
        )
        batches = np.array_split(order, len(order) // BATCH_SIZE)

        l1 = np.outer(configs.l1, np.r_[0, 1 / scale])
        l2 = np.outer(configs.l2, np.r_[0, 1 / scale**2])
        initial_weights = weights = self.weights[model_ids]
        loss = np.zeros(len(model_ids))
        avg_weights = np.zeros_like(weights)
        for step, batch in enumerate(batches):
            rows = signed[batch]
            row_weights = sample_weight[batch] / repeats[batch]
            violation = self.wanted_margin - initial_weights @ rows.T
            loss += (
                np.maximum(violation, 0) if self.wanted_margin else violation >= 0
            ) @ row_weights

            rate = (
                configs.rate
                * (1 + configs.decay * (self.steps_taken[model_ids] + step))
                ** -configs.power
            )[:, None]
            neg_gradient = (weights @ rows.T <= self.wanted_margin) @ (
                rows * row_weights[:, None] * len(batches)
            )
            weights = weights + rate * neg_gradient
            weights = (weights - np.clip(weights, -rate * l1, rate * l1)) / (
                1 + rate * l2
            )
            avg_weights += weights / len(batches)
        return np.c_[
            np.ones(len(model_ids)),
            loss,
            np.full(len(model_ids), len(batches)),
            avg_weights,
        ]


def _compute_scaling_stats(
    patterns: Patterns, features: Sequence[str], held_out: np.ndarray
) -> np.ndarray:
    """Compute feature means and standard deviations on each model's training rows, to scale updates evenly."""
    folds, fold_indices = np.unique(held_out, return_inverse=True)
    weight_exprs = [
        "n" if fold == NO_FOLD else f"if({FOLD_COLUMN} = {fold}, 0, n)"
        for fold in folds
    ]
    means, variances = patterns.moments(features, weight_exprs)
    # Round to single precision to mask differences caused by Spark's nondeterministic summation order.
    return np.float32([means, np.sqrt(np.where(variances > 0, variances, 1.0))]).astype(
        float
    )[:, fold_indices]


class _StochasticClassifier(Classifier):
    alpha = Setting("the strength of the penalty against the mean loss", 0.0001)
    l1_ratio = Setting("the share of the elastic net that is L1", 0.15)
    rate = Setting("the size of the first step", 0.1)
    power = Setting("the exponent of the 'invscaling' schedule", 0.5)
    max_passes = Setting("the most passes over the data", 1000)
    tolerance = Setting(
        "a pass that lowers the objective by less than this counts as stalled",
        0.001,
        fixed=True,
    )
    patience = Setting(
        "the stalled passes in a row after which a model stops or slows down",
        3,
        fixed=True,
    )
    seed = Setting("decides the order in which rows are visited", 0, fixed=True)

    # Rows at or below this signed margin trigger an update. At 0, the objective is the fraction of such rows.
    wanted_margin: float

    def fit_patterns(self, patterns: Patterns) -> LinearModel:
        s = self.settings
        best = self._descend(patterns, [_SgdConfig.of(s, NO_FOLD)], {s.max_passes})
        return build_linear_model(s.features, best[s.max_passes][0])

    def search_batches(self, candidates: Candidates) -> list[Candidates]:
        settings = self.resolved(candidates)
        return batch_candidates(
            candidates,
            lambda candidate: _SgdConfig.of(settings[candidate], NO_FOLD),
            groups_per_batch=512,
        )

    def held_out_scores(
        self, patterns: Patterns, candidates: Candidates, folds: Sequence[int]
    ) -> DataFrame:
        settings = self.resolved(candidates)
        trials = {
            (candidate, fold): _SgdConfig.of(settings[candidate], fold)
            for candidate in candidates
            for fold in folds
        }
        row_by_config = {
            config: row for row, config in enumerate(dict.fromkeys(trials.values()))
        }
        best = self._descend(
            patterns, list(row_by_config), {s.max_passes for s in settings.values()}
        )
        weights = {
            trial: best[settings[trial[0]].max_passes][row_by_config[config]]
            for trial, config in trials.items()
        }
        return with_margin(
            held_out_margins(patterns, self.settings.features, weights), F.col("margin")
        )

    def _descend(
        self,
        patterns: Patterns,
        model_configs: Sequence[_SgdConfig],
        epoch_limits: set[int],
    ) -> dict[int, np.ndarray]:
        """Run SGD and return every model's best intercept and weights within each epoch limit."""
        s = self.settings
        configs = _SgdConfig(*map(np.array, zip(*model_configs)))
        centres, scales = _compute_scaling_stats(patterns, s.features, configs.held_out)
        weights = np.zeros((len(model_configs), len(s.features) + 1))
        best = weights.copy()
        best_objective = np.full(len(model_configs), np.inf)
        steps_taken, stalled_epochs, rate_reductions = np.zeros((3, len(model_configs)))
        active, best_by_limit = np.arange(len(model_configs)), {}

        with CachedShards(patterns, self.input_array(), PATTERNS_PER_SHARD) as shards:
            for epoch in range(max(epoch_limits) + 1):
                active_configs = configs._replace(
                    rate=configs.rate / _SLOWDOWN**rate_reductions
                ).subset(active)
                state = (
                    array[active] for array in (weights, steps_taken, centres, scales)
                )
                sums = shards.total(
                    _SgdEpoch(
                        active_configs, *state, self.wanted_margin, (s.seed, epoch)
                    )
                )
                means = sums[:, 1:] / sums[:, :1]

                coefs = weights[active, 1:] / scales[active]
                penalty = (
                    active_configs.l1 * np.abs(coefs).sum(axis=1)
                    + active_configs.l2 * (coefs**2).sum(axis=1) / 2
                )
                objective = means[:, 0] + self.wanted_margin * penalty
                stalled_epochs[active] = np.where(
                    objective < best_objective[active] - s.tolerance,
                    0,
                    stalled_epochs[active] + 1,
                )
                improved = objective < best_objective[active]
                best_objective[active[improved]] = objective[improved]
                best[active[improved]] = np.c_[
                    weights[active, 0] - (coefs * centres[active]).sum(axis=1), coefs
                ][improved]
                if epoch in epoch_limits:
                    best_by_limit[epoch] = best.copy()

                steps_taken[active] += means[:, 1]
                weights[active] = means[:, 2:]
                reduce_rate = (
                    (stalled_epochs >= s.patience)
                    & (configs.schedule == "adaptive")
                    & (rate_reductions < _MAX_SLOWDOWNS)
                )
                rate_reductions[reduce_rate] += 1
                stalled_epochs[reduce_rate] = 0
                active = np.flatnonzero(stalled_epochs < s.patience)
                if not len(active):
                    break
        return {limit: best_by_limit.get(limit, best) for limit in epoch_limits}


class HingeSgd(_StochasticClassifier):
    """Minimises the mean hinge loss plus a penalty, and keeps the weights from the epoch with the lowest objective."""

    penalty = Setting(
        "'l2', 'l1', 'elasticnet' or 'none'; the intercept is never penalised", "l2"
    )
    schedule = Setting(
        "how steps shrink: 'constant', 'optimal', 'invscaling' or 'adaptive'",
        "adaptive",
    )

    wanted_margin = 1.0


class Perceptron(_StochasticClassifier):
    """Updates only on misclassified or zero-margin rows, and keeps the weights from the epoch with the fewest."""

    penalty = Setting(
        "'l2', 'l1', 'elasticnet' or 'none'; the intercept is never penalised", "none"
    )
    schedule = Setting(
        "how steps shrink: 'constant', 'optimal', 'invscaling' or 'adaptive'",
        "constant",
    )

    wanted_margin = 0.0
