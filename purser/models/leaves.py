"""Distributed scoring for forests whose subtrees (``branches``) are too large to broadcast.

Rows are packed into bundles with unique IDs and routed through the top levels of all trees (``trunks``) in one pass,
regardless of depth. The rows of a bundle that reach the same subtree are shuffled to it as a single record.
The resulting leaf probabilities are then regrouped by bundle and summed per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.functions.arrays import (
    as_list_array,
    as_matrix,
    coalesce_batches,
    pack_array,
    unpack_array,
)
from purser.models.branches import (
    UNLIMITED,
    TreeArrays,
    PruningParams,
    sum_tree_probabilities,
)
from purser.models.trunks import PATTERNS_PER_BUNDLE, NODE_KEY, route_to_frontier
from purser.operators.joins import cogroup_in_tiles
from purser.runtime import checkpoint, ship_package, get_shuffle_partitions

TILE_ROWS = 250_000
# Maximum leaf probabilities per bundle (rows * ``n_groves``). The bundle size is reduced to stay within this limit.
_MAX_BUNDLE_SHARES = 5_000_000
_SHARES = pa.schema(
    {
        "bundle": pa.int64(),
        "grove": pa.int32(),
        "places": pa.binary(),
        "shares": pa.binary(),
    }
)


def _bundle_rows(rows: DataFrame, size: int) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, size):
            yield pa.record_batch(
                {"n_rows": [len(batch)], "x": pack_array(as_matrix(batch["x"]))}
            )

    bundles_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "x"
    ).mapInArrow(pack_batches, "n_rows long, x binary")
    return checkpoint(bundles_df.withColumn("bundle", F.monotonically_increasing_id()))


def _unpack_matrix(bundle: pa.RecordBatch | pa.Table) -> np.ndarray:
    return unpack_array(bundle["x"]).reshape(bundle["n_rows"][0].as_py(), -1)


def sum_leaf_probabilities(
    rows: DataFrame,
    trunks: DataFrame,
    branches: DataFrame,
    n_groves: int,
    n_numeric: int,
) -> DataFrame:
    """Return each row's ``x`` and the sum of its leaf probabilities as ``total``.

    ``trunks`` must be small enough to broadcast.
    """
    spark, splits, leaves = rows.sparkSession, [{} for _ in range(n_groves)], {}
    ship_package(spark)
    for node in trunks.collect():
        if node.column is None:
            leaves.setdefault(node.grove, {})[node.node] = node.share
        else:
            splits[node.grove][node.node] = {
                "column": node.column,
                "threshold": node.threshold,
            }
    splits, leaves = map(spark.sparkContext.broadcast, (splits, leaves))

    def split_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        for bundle in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            x = _unpack_matrix(bundle)
            for grove_id, nodes in enumerate(splits.value):
                for node, indices in route_to_frontier(
                    nodes, x, np.arange(len(x)), n_numeric
                ):
                    yield {
                        "grove": np.int32([grove_id]),
                        "node": [node],
                        "bundle": bundle["bundle"],
                    }, x, indices

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, indices in split_by_node(batches):
            yield pa.record_batch(key | {"n_rows": [len(indices)]})

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, x, indices in split_by_node(batches):
            yield pa.record_batch(
                key
                | {
                    "places": pack_array(np.int32(indices)),
                    "x": pack_array(x.take(indices, axis=0)),
                }
            )

    def score_rows(routed: pa.Table, subtree: pa.Table) -> pa.Table:
        if not len(routed):
            return _SHARES.empty_table()
        trees = TreeArrays(
            *(subtree[name][0].values.to_numpy() for name in TreeArrays._fields)
        )
        ends = np.cumsum(
            [len(unpack_array([packed], np.int32)) for packed in routed["places"]]
        )
        sums = sum_tree_probabilities(
            trees,
            unpack_array(routed["x"]).reshape(ends[-1], -1),
            n_numeric,
            [PruningParams(UNLIMITED, 0)],
        )
        probabilities = pa.concat_arrays(
            [pack_array(chunk) for chunk in np.split(sums, ends[:-1])]
        )
        return pa.table(
            [routed["bundle"], routed["grove"], routed["places"], probabilities],
            schema=_SHARES,
        )

    def sum_scores(bundle: pa.Table, scores: pa.Table) -> pa.Table:
        # Sum in a fixed order so that floating-point rounding, and hence the prediction on ties, is deterministic.
        x = _unpack_matrix(bundle)
        scores = scores.sort_by("grove")
        totals = np.bincount(
            unpack_array(scores["places"], np.int32),
            unpack_array(scores["shares"]),
            len(x),
        ).astype(float)
        for grove_id, probabilities in leaves.value.items():
            for node, indices in route_to_frontier(
                splits.value[grove_id], x, np.arange(len(x)), n_numeric
            ):
                totals[indices] += probabilities.get(node, 0.0)
        return pa.table(
            {"x": as_list_array(x, np.full(len(x), x.shape[1])), "total": totals}
        )

    bundles_df = _bundle_rows(
        rows, min(PATTERNS_PER_BUNDLE, _MAX_BUNDLE_SHARES // n_groves)
    )
    key_schema = "grove int, node string, bundle long"
    sizes_df = (
        bundles_df.mapInArrow(count_rows, f"{key_schema}, n_rows long")
        .groupBy(*NODE_KEY)
        .agg(F.sum("n_rows").alias("_size"))
    )
    routed_df = bundles_df.mapInArrow(
        route_rows, f"{key_schema}, places binary, x binary"
    )
    scores_df = cogroup_in_tiles(
        routed_df,
        branches,
        NODE_KEY,
        score_rows,
        from_arrow_schema(_SHARES),
        TILE_ROWS,
        left_sizes=sizes_df,
    )
    grouped_bundles, grouped_scores = (
        df.toDF(*df.columns).groupBy("bundle") for df in (bundles_df, scores_df)
    )
    return grouped_bundles.cogroup(grouped_scores).applyInArrow(
        sum_scores, "x array<double>, total double"
    )
