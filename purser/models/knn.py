"""k-nearest-neighbour classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import array_literal
from purser.functions.numeric import binarize
from purser.models.base import (
    Candidates,
    Classifier,
    ClassifierModel,
    Patterns,
    group_candidates,
    label_counts,
)
from purser.operators.joins import lookup_join
from purser.operators.neighbours import (
    Search,
    to_coordinates,
    find_nearest_neighbours,
    top_k_by_key,
)
from purser.operators.relational import drop_missing, union_all
from purser.operators.splits import FOLD_COLUMN
from purser.runtime import SizedTable, run_concurrently, materialize, measure_size
from purser.stages import Setting

WEIGHTINGS = ("uniform", "distance")
# Weighted vote totals within this tolerance are treated as a tie and resolve to label 0.
_TIE_TOLERANCE = 1e-9


def _with_vote_margin(df: DataFrame, weighting: Column) -> DataFrame:
    """Add ``margin`` (weighted ``neighbours`` votes for label 1 minus those for label 0) and ``prediction``.

    With distance weighting, only exact matches are counted if any exist.
    """
    neighbours = F.col("neighbours")

    def add_vote(acc: Column, neighbour: Column) -> Column:
        weight = (
            F.when(weighting == "uniform", 1.0)
            .when(
                neighbours[0]["distance"] == 0,
                (neighbour["distance"] == 0).cast("double"),
            )
            .otherwise(1 / neighbour["distance"])
        )
        return acc + weight * (2 * neighbour["point"]["label"] - 1)

    scored_df = df.withColumn("margin", F.aggregate(neighbours, F.lit(0.0), add_vote))
    return scored_df.withColumn("prediction", binarize("margin", _TIE_TOLERANCE))


class _VoteSettings:
    k = Setting("the number of neighbours", 5)
    p = Setting("1 for Manhattan distance, 2 for Euclidean", 2)
    weighting = Setting(
        "'uniform', or 'distance' for votes that weigh 1 / distance", "uniform"
    )


class NearestNeighboursModel(_VoteSettings, ClassifierModel):
    """Fitted k-NN model.

    Also adds ``votes`` (number of neighbours with label 1) and ``radius`` (distance to the farthest neighbour).
    """

    points = Setting("the labelled rows that can be somebody's neighbour")

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.settings
        queries_df = (
            drop_missing(df, s.features).select(to_coordinates(s.features)).distinct()
        )
        scored_df = _with_vote_margin(
            find_nearest_neighbours(queries_df, s.points, Search(s.k, s.p)),
            F.lit(s.weighting),
        )
        results_df = scored_df.selectExpr(
            "_at",
            "size(filter(neighbours, voter -> voter.point.label = 1)) AS votes",
            "array_max(neighbours.distance) AS radius",
            "margin",
            "prediction",
        )
        return lookup_join(
            df.select("*", to_coordinates(s.features)), materialize(results_df), ["_at"]
        ).drop("_at")


class NearestNeighbours(_VoteSettings, Classifier):
    """Exact k-NN classifier on unscaled features. Distance ties are broken by the smaller key."""

    key = Setting("a column that identifies a training row", fixed=True)

    def condense(self, df: DataFrame, by: Sequence[str] = ()) -> Patterns:
        """Aggregate rows into patterns, keeping the k rows with the smallest keys as each pattern's ``members``.

        Ties are broken by key, so no other row can be selected as a neighbour.
        """
        s = self.settings
        valid_df = drop_missing(df, [*s.features, s.label])
        keys = [*by, *s.features]
        member = F.struct(F.col(s.key).alias("key"), F.col(s.label).alias("label"))
        members_df = (
            top_k_by_key(valid_df, keys, s.key, s.k)
            .groupBy(*keys)
            .agg(F.collect_list(member).alias("members"))
        )
        return Patterns.of(
            valid_df.groupBy(*keys).agg(*label_counts(s.label)).join(members_df, keys)
        )

    def _points(self, patterns: Patterns, *passthrough_cols: str) -> SizedTable:
        coordinates = to_coordinates(self.settings.features)
        return measure_size(
            patterns.frame.select(
                *passthrough_cols, coordinates, F.explode("members").alias("_point")
            )
        )

    def fit_patterns(self, patterns: Patterns) -> NearestNeighboursModel:
        s = self.settings
        if s.weighting not in WEIGHTINGS:
            raise ValueError(
                f"weighting must be one of {WEIGHTINGS}, not {s.weighting!r}"
            )
        points = self._points(patterns)
        return NearestNeighboursModel(
            features=s.features, k=s.k, p=s.p, weighting=s.weighting, points=points
        )

    def condense_folds(self, df: DataFrame, candidates: Candidates) -> Patterns:
        return self.changed(
            k=max(s.k for s in self.resolved(candidates).values())
        ).condense(df, [FOLD_COLUMN])

    def search_batches(self, candidates: Candidates) -> list[Candidates]:
        return [candidates]

    def held_out_scores(
        self, patterns: Patterns, candidates: Candidates, folds: Sequence[int]
    ) -> DataFrame:
        """Score all folds, values of k and weightings with one neighbour search per distance metric."""
        settings = self.resolved(candidates)
        points = self._points(patterns, FOLD_COLUMN)
        queries_df = patterns.frame.select(
            FOLD_COLUMN, "n", "positives", to_coordinates(self.settings.features)
        )

        def score_candidates(candidate_ids: Sequence[int]) -> DataFrame:
            configs = [
                {
                    "candidate_no": i,
                    "k": settings[i].k,
                    "weighting": settings[i].weighting,
                }
                for i in candidate_ids
            ]
            search = Search(
                max(config["k"] for config in configs),
                settings[candidate_ids[0]].p,
                apart=FOLD_COLUMN,
            )
            config_cols = F.inline(
                array_literal(
                    configs, "struct<candidate_no: int, k: int, weighting: string>"
                )
            )
            knn_df = find_nearest_neighbours(queries_df, points, search).select(
                "*", config_cols
            )
            return _with_vote_margin(
                knn_df.withColumn("neighbours", F.slice("neighbours", 1, "k")),
                F.col("weighting"),
            )

        ids_by_metric = group_candidates(
            candidates, lambda candidate_id: settings[candidate_id].p
        )
        return union_all(
            run_concurrently(
                patterns.frame.sparkSession, score_candidates, ids_by_metric.values()
            )
        )
