"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.llm.rows import build_lookup_table
from purser.operators.joins import lookup_join
from purser.runtime import SizedTable, ship_package

# Finish in a single task once contraction leaves at most this many edges, avoiding a long tail of tiny iterations.
LAST_ROUND_LINKS = 100_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find within one task. Input and output labels are the smallest node index in each component."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _relabel(table: DataFrame, column: str, leaders: SizedTable) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = SizedTable(
        leaders.frame.toDF(column, "replacement"), leaders.n_rows, leaders.n_bytes
    )
    return (
        lookup_join(table, lookup, [column])
        .withColumn(column, F.coalesce("replacement", column))
        .drop("replacement")
    )


def _deduplicate_edges(links: DataFrame) -> SizedTable:
    canonical_edges = links.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return build_lookup_table(
        canonical_edges.filter(F.col("left") != F.col("right")).distinct()
    )


def _select_min_neighbours(links: DataFrame, salt: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(salt), column)

    min_endpoint = F.when(
        hash_node("left") < hash_node("right"), F.col("left")
    ).otherwise(F.col("right"))
    candidates = links.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("leader")
    )


def _resolve_components_locally(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique([links["left"], links["right"]], return_inverse=True)
    return pa.table(
        {
            "node": nodes,
            "leader": nodes[
                merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ],
        }
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return the component ``leader`` of each ``node`` connected to another by a (``left``, ``right``) edge.

    In each iteration, a node's leader is the node with the lowest hash among itself and its neighbours, and nodes
    sharing a leader are contracted into one. Rehashing every iteration shrinks any graph, including long chains, by
    a constant fraction in expectation (Łącki, Mirrokni and Włodarczyk 2018). High-degree nodes do not cause skew:
    minima are aggregated before the shuffle and hot join keys are salted.
    """
    ship_package(links.sparkSession)
    edges = _deduplicate_edges(links)
    leader_mappings = []
    while not leader_mappings or edges.n_rows > LAST_ROUND_LINKS:
        leader_mappings.append(
            leaders := build_lookup_table(
                _select_min_neighbours(edges.frame, len(leader_mappings))
            )
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges.frame, "left", leaders), "right", leaders)
        )
    components = edges.frame.groupBy().applyInArrow(
        _resolve_components_locally, "node long, leader long"
    )
    for leaders in reversed(leader_mappings):
        components = _relabel(leaders.frame, "leader", build_lookup_table(components))
    return components
