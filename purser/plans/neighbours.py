"""k-nearest-neighbour jobs that match each scoring passenger to the most similar labelled passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purser.operators.neighbours import Search, knn_join
from purser.operators.relational import drop_missing
from purser.operators.scale import StandardScaler
from purser.recipes.codes import LABEL
from purser.sources.schemas import NUMERIC_ATTRIBUTES
from purser.sources.tables import read_manifest

EXACT_SEARCH = Search(k=5, p=1, decimals=6)
APPROXIMATE_SEARCH = Search(k=5, p=2, slack=0.5)
_PAIR_COLUMNS = [
    "passenger_id",
    "neighbour_no",
    "neighbour.passenger_id AS neighbour_id",
    "distance",
]


def nearest_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact five nearest labelled passengers by Manhattan distance on the raw numeric attributes."""
    score, train = (
        read_manifest(spark, input_dir, dataset) for dataset in ("score", "train")
    )
    pairs = knn_join(
        score, train, NUMERIC_ATTRIBUTES, EXACT_SEARCH, "passenger_id", carry=[LABEL]
    )
    return pairs.selectExpr(*_PAIR_COLUMNS, f"neighbour.{LABEL}")


def approx_nearest_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the approximate five nearest labelled passengers by Euclidean distance on standardised attributes.

    Reported distances are exact, and each is at most 1.5 times the distance to the true neighbour of that rank.
    """
    score, train = (
        read_manifest(spark, input_dir, dataset) for dataset in ("score", "train")
    )
    scaler = StandardScaler(columns={name: name for name in NUMERIC_ATTRIBUTES})
    scale = scaler.fit(drop_missing(train, NUMERIC_ATTRIBUTES)).transform
    pairs = knn_join(
        scale(score),
        scale(train),
        NUMERIC_ATTRIBUTES,
        APPROXIMATE_SEARCH,
        "passenger_id",
    )
    return pairs.selectExpr(*_PAIR_COLUMNS)
