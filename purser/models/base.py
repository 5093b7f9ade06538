"""Base classes and shared classifier utilities: training data aggregation and Arrow batch scoring."""

from __future__ import annotations

import hashlib
import json
from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.arrays import as_matrix
from purser.functions.columns import as_column, quoted
from purser.functions.numeric import binarize, sigmoid
from purser.operators.relational import drop_missing, union_all
from purser.operators.splits import FOLD_COLUMN
from purser.runtime import (
    checkpoint,
    run_concurrently,
    ship_package,
    estimate_task_count,
)
from purser.stages import Setting, Stage

NO_FOLD = -1
NO_CODE = -1
# Hyperparameter search is expensive per pattern, so even this few patterns justify a separate task.
PATTERNS_PER_SEARCH_TASK = 400

Candidates = Mapping[int, Mapping[str, Any]]


@dataclass(frozen=True)
class Patterns:
    """Labelled rows aggregated by distinct feature vector, with the counts ``n`` and ``positives``."""

    frame: DataFrame
    n_patterns: int
    n_rows: int
    n_positives: int
    digest: int

    @classmethod
    def of(cls, aggregated_df: DataFrame) -> Patterns:
        """Checkpoint aggregated rows and compute their totals and a content hash that identifies them on resume.

        Mean-based features have rounding differences between runs, so doubles are cast to float before hashing.
        """
        df = checkpoint(aggregated_df)
        hash_inputs = ", ".join(
            f"float({quoted(name)})" if dtype == "double" else quoted(name)
            for name, dtype in df.dtypes
        )
        totals = df.selectExpr(
            "count(*)", "sum(n)", "sum(positives)", f"bit_xor(xxhash64({hash_inputs}))"
        ).first()
        if totals[0] == 0:
            raise ValueError("there are no labelled rows whose features are all known")
        return cls(df, *totals)

    def require_both_labels(self) -> None:
        """Raise ``ValueError`` if the training data contains only one class."""
        if self.n_positives in (0, self.n_rows):
            raise ValueError("only one label occurs in the training rows")

    def moments(
        self, features: Sequence[str], weights: Sequence[str]
    ) -> list[np.ndarray]:
        """Return weighted means and population variances, with a row per SQL weight and a column per feature."""
        pairs = [
            (weight, f"double({quoted(name)})")
            for weight in weights
            for name in features
        ]

        def compute_weighted_means(terms: Sequence[str]) -> tuple[float, ...]:
            mean_exprs = (
                f"sum(({weight}) * {term}) / sum({weight})"
                for (weight, _), term in zip(pairs, terms)
            )
            return self.frame.selectExpr(*mean_exprs).first()

        means = compute_weighted_means([value for _, value in pairs])
        variances = compute_weighted_means(
            [f"pow({value} - ({mean!r}D), 2)" for (_, value), mean in zip(pairs, means)]
        )
        return [
            np.reshape(moment, (len(weights), len(features)))
            for moment in (means, variances)
        ]

    def code_counts(self, categories: Sequence[str]) -> list[int]:
        """Return the one-hot encoding size of each categorical column."""
        if not categories:
            return []
        max_codes = self.frame.agg(
            *(F.max(as_column(name)) for name in categories)
        ).first()
        return [0 if code is None else code + 1 for code in max_codes]


def fingerprint(*parts: Any) -> str:
    """Return a short, deterministic hash of ``parts``, used as a key to save and resume progress."""
    return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:16]


def label_counts(label: str) -> list[Column]:
    """Build the ``n`` and ``positives`` aggregate expressions. A label other than 0 or 1 fails the job."""
    value = as_column(label)
    validated = F.when(value.isin(0, 1), value.cast("int")).otherwise(
        F.raise_error(f"{label} must be 0 or 1")
    )
    return [F.count("*").alias("n"), F.sum(validated).alias("positives")]


def sum_label_counts() -> list[Column]:
    """Build the aggregate expressions that roll up pattern counts to a coarser grain."""
    return [F.sum("n").alias("n"), F.sum("positives").alias("positives")]


class _InputColumnsMixin(Stage):
    features = Setting(
        "the numeric columns; a row with a missing one is not fitted and gets null scores",
        fixed=True,
    )

    @property
    def inputs(self) -> list[str]:
        """The names of the model's input columns."""
        return list(self.settings.features)

    def input_array(self) -> Column:
        """Assemble the input columns into an array of doubles."""
        return F.array(*(as_column(name).cast("double") for name in self.inputs))


class CategoricalFeaturesMixin(_InputColumnsMixin):
    """Mixin for models that also accept one-hot features, stored compactly as one category code per column."""

    categories = Setting(
        "columns of zero-based codes that stand for indicators; null sets none",
        (),
        fixed=True,
    )

    @property
    def inputs(self) -> list[str]:
        return [*self.settings.features, *self.settings.categories]

    def input_array(self) -> Column:
        settings = self.settings
        codes = (
            F.coalesce(as_column(name), F.lit(NO_CODE)) for name in settings.categories
        )
        return F.array(
            *(
                value.cast("double")
                for value in [*map(as_column, settings.features), *codes]
            )
        )


class ClassifierModel(_InputColumnsMixin, Model):
    """A fitted classifier. ``transform`` appends ``prediction`` and a ``probability`` or a ``margin``."""


class Classifier(_InputColumnsMixin, Estimator):
    """An estimator that is fitted on patterns. Rows without a label are ignored."""

    label = Setting("the 0/1 column to predict", fixed=True)

    def condense(self, df: DataFrame, group_by: Sequence[str] = ()) -> Patterns:
        """Aggregate valid rows into patterns within each ``group_by`` group. The result is reusable across fits."""
        settings = self.settings
        valid_df = drop_missing(df, [*settings.features, settings.label])
        return Patterns.of(
            valid_df.groupBy(*group_by, *map(as_column, self.inputs)).agg(
                *label_counts(settings.label)
            )
        )

    @abstractmethod
    def fit_patterns(self, patterns: Patterns) -> ClassifierModel:
        """Fit a model on pre-aggregated training data."""

    def _fit(self, df: DataFrame) -> ClassifierModel:
        return self.fit_patterns(self.condense(df))

    def condense_folds(self, df: DataFrame, candidates: Candidates) -> Patterns:
        """Aggregate rows into per-fold patterns shared by all candidates in a hyperparameter search."""
        return self.condense(df, [FOLD_COLUMN])

    def search_batches(self, candidates: Candidates) -> list[Candidates]:
        """Split candidates into batches that share computation. Progress is saved after each batch."""
        return batch_candidates(
            candidates, lambda candidate_no: candidate_no, groups_per_batch=8
        )

    def held_out_scores(
        self, patterns: Patterns, candidates: Candidates, folds: Sequence[int]
    ) -> DataFrame:
        """Return each candidate's out-of-fold scores for the patterns, tagged with ``candidate_no``.

        By default this fits one model per candidate and fold; subclasses that can share computation override it.
        """
        spark = patterns.frame.sparkSession
        train_sets = run_concurrently(
            spark,
            lambda fold: Patterns.of(patterns.frame.filter(F.col(FOLD_COLUMN) != fold)),
            folds,
        )

        def fit_and_score(trial: tuple[int, int, Patterns]) -> DataFrame:
            candidate_no, fold, train_set = trial
            model = self.changed(**candidates[candidate_no]).fit_patterns(train_set)
            scored = model.transform(patterns.frame.filter(F.col(FOLD_COLUMN) == fold))
            return scored.withColumn("candidate_no", F.lit(candidate_no))

        trials = [
            (candidate_no, *split)
            for candidate_no in candidates
            for split in zip(folds, train_sets)
        ]
        return union_all(run_concurrently(spark, fit_and_score, trials))

    def resolved(self, candidates: Candidates) -> dict[int, SimpleNamespace]:
        """Return each candidate's full settings by applying its overrides to this estimator's settings."""
        defaults = vars(self.settings)
        return {
            candidate_no: SimpleNamespace(**{**defaults, **overrides})
            for candidate_no, overrides in candidates.items()
        }


def group_candidates(
    candidates: Mapping[int, Any], key: Callable[[int], Any]
) -> dict[Any, list[int]]:
    """Group candidate numbers by ``key``, in order of first appearance."""
    groups: dict[Any, list[int]] = {}
    for candidate_no in candidates:
        groups.setdefault(key(candidate_no), []).append(candidate_no)
    return groups


def batch_candidates(
    candidates: Candidates, key: Callable[[int], Any], groups_per_batch: int
) -> list[Candidates]:
    """Split candidates into batches, keeping those with the same ``key`` in the same batch."""
    groups = list(group_candidates(candidates, key).values())
    return [
        {
            candidate_no: candidates[candidate_no]
            for group in groups[start : start + groups_per_batch]
            for candidate_no in group
        }
        for start in range(0, len(groups), groups_per_batch)
    ]


def with_margin(df: DataFrame, margin: Column) -> DataFrame:
    """Append ``margin`` and a ``prediction`` based on its sign."""
    return df.withColumn("margin", margin).withColumn(
        "prediction", binarize("margin", 0.0)
    )


def with_probability(df: DataFrame, probability: Column) -> DataFrame:
    """Append ``probability`` and the most probable label as ``prediction``."""
    return df.withColumn("probability", probability).withColumn(
        "prediction", binarize("probability")
    )


def with_log_odds(df: DataFrame, log_odds: Column) -> DataFrame:
    """Append the log odds as ``margin``, then ``probability`` and ``prediction``."""
    return with_probability(df.withColumn("margin", log_odds), sigmoid("margin"))


def score_in_batches(
    df: DataFrame, inputs: Column, score_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Score rows with ``score_fn``, deduplicating inputs per batch. Missing or non-finite inputs give a null score."""
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def margin(arrays: pa.Array) -> pa.Array:
        x = as_matrix(arrays)
        is_valid = np.isfinite(x).all(axis=1)
        margins = np.full(len(x), np.nan)
        if is_valid.any():
            unique_rows, inverse_idx = np.unique(
                x[is_valid].view(f"V{x.shape[1] * x.itemsize}"), return_inverse=True
            )
            margins[is_valid] = score_fn(
                unique_rows.view(x.dtype).reshape(-1, x.shape[1])
            )[inverse_idx.ravel()]
        return pa.array(margins, mask=np.isnan(margins))

    return margin(inputs)


@dataclass(frozen=True)
class FoldScorer:
    """Scorer for models trained with ``fold`` held out; ``margins`` returns one row of scores per model."""

    fold: int
    candidate_nos: Sequence[int]
    margins: Callable[[np.ndarray], np.ndarray]


def score_folds(
    patterns: Patterns, inputs: Column, scorers: Sequence[FoldScorer]
) -> DataFrame:
    """Compute the out-of-fold ``margin`` and ``prediction`` for each pattern and candidate."""
    spark = patterns.frame.sparkSession
    ship_package(spark)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scorer in scorers:
                held_out = batch.filter(batch[FOLD_COLUMN].to_numpy() == scorer.fold)
                if held_out.num_rows:
                    for candidate_no, margins in zip(
                        scorer.candidate_nos, scorer.margins(as_matrix(held_out["x"]))
                    ):
                        scored = held_out.drop_columns("x").append_column(
                            "margin", pa.array(margins, pa.float64())
                        )
                        yield scored.append_column(
                            "candidate_no",
                            pa.array(np.full(len(held_out), candidate_no, np.int32)),
                        )

    input_df = patterns.frame.select(FOLD_COLUMN, "n", "positives", inputs.alias("x"))
    input_df = input_df.repartition(
        estimate_task_count(spark, patterns.n_patterns, PATTERNS_PER_SEARCH_TASK), "x"
    )
    scored = input_df.mapInArrow(
        score_partition,
        f"{FOLD_COLUMN} int, n bigint, positives bigint, margin double, candidate_no int",
    )
    return with_margin(scored, F.col("margin"))
