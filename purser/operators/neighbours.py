"""A k-nearest-neighbour join that avoids a full cross join.

1. Deduplicate both sides by coordinates. Among identical points, only the k smallest keys can be neighbours.
2. Build a k-d tree from a bounded sample to split space into balanced cells, much like a range partitioner.
3. Search each query's own cell. The k-th distance found there is an upper bound on the true k-th distance.
4. Replicate the query to all cells within that distance and keep the top k candidates across them.

The result is exact regardless of the sample, which only affects load balancing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purser.functions.arrays import as_list_array, as_matrix
from purser.functions.columns import as_column, quoted
from purser.operators.joins import cogroup_in_tiles, count_rows_by_key, lookup_join
from purser.operators.relational import drop_missing
from purser.runtime import (
    SizedTable,
    checkpoint,
    materialize,
    materialize_summary,
    ship_package,
)

CELL_POINTS = 512
SAMPLES_PER_CELL = 32
MAX_SAMPLE = 1 << 20
TILE_ROWS = 32_768
_DISTANCES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Search:
    """Nearest-neighbour search parameters. Distance ties are broken by the smaller key.

    ``p`` is 1 for Manhattan and 2 for Euclidean distance. If ``decimals`` is set, distances are rounded half up
    before comparison. A positive ``slack`` makes the search approximate by pruning cells that could improve the
    distance by a factor of at most 1 + ``slack``. If ``apart`` names a column, such as the cross-validation
    fold, a query and its neighbours must have different values in it.
    """

    k: int
    p: int = 2
    decimals: int | None = None
    slack: float = 0.0
    apart: str | None = None

    def __post_init__(self) -> None:
        if self.k < 1 or self.p not in (1, 2):
            raise ValueError("k must be at least 1, and p must be 1 or 2")

    def length(self, differences: Sequence[np.ndarray]) -> np.ndarray:
        """Compute distances from one array of coordinate differences per dimension."""
        norm = (
            sum(map(np.abs, differences))
            if self.p == 1
            else np.sqrt(sum(map(np.square, differences)))
        )
        return (
            norm
            if self.decimals is None
            else np.floor(norm * 10**self.decimals + 0.5) / 10**self.decimals
        )

    def best_pairs(
        self, queries: pa.Table, points: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, point indices and distances for each query's k nearest points in a tile.

        ``points`` must be sorted by key for ties to be broken correctly.
        """
        query_coords = as_matrix(queries["_at"])
        point_coords = np.ascontiguousarray(as_matrix(points["_at"]).T)
        batch_size = max(_DISTANCES_AT_ONCE // points.num_rows, 1)
        kth = min(self.k, points.num_rows) - 1
        results = []
        for start in range(0, len(query_coords), batch_size):
            batch = slice(start, start + batch_size)
            distances = self.length(
                a[:, None] - b for a, b in zip(query_coords[batch].T, point_coords)
            )
            if self.apart:
                distances[
                    queries[self.apart].to_numpy()[batch, None]
                    == points[self.apart].to_numpy()
                ] = np.nan
            radius = np.fmin(
                np.partition(distances, kth, axis=1)[:, kth],
                queries["_radius"].to_numpy()[batch],
            )
            query_idx, point_idx = np.nonzero(distances <= radius[:, None])
            order = np.lexsort((distances[query_idx, point_idx], query_idx))
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                < self.k
            ]
            results.append(
                (
                    query_idx[top_k] + start,
                    point_idx[top_k],
                    distances[query_idx[top_k], point_idx[top_k]],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))


@dataclass(frozen=True)
class _KdTree:
    """An array-backed k-d tree. A node's children are ``child`` and ``child + 1``; leaves (cells) have child 0."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def around(cls, points: SizedTable, k: int) -> _KdTree:
        stride = max(
            CELL_POINTS // SAMPLES_PER_CELL, math.ceil(points.n_rows / MAX_SAMPLE)
        )
        sampled = (
            points.frame.filter(F.pmod(F.xxhash64("_at", "_point"), stride) == 0)
            .select("_at")
            .toArrow()
        )
        regions = [as_matrix(sampled["_at"]) if sampled.num_rows else np.empty((0, 1))]
        nodes = []
        for sample in regions:
            axis, split = (
                cls._halving(sample, k) if len(sample) > SAMPLES_PER_CELL else (0, None)
            )
            nodes.append((0, 0.0, 0) if split is None else (axis, split, len(regions)))
            if split is not None:
                regions += [
                    sample[sample[:, axis] <= split],
                    sample[sample[:, axis] > split],
                ]
        return cls(*map(np.array, zip(*nodes)))

    @staticmethod
    def _halving(sample: np.ndarray, k: int) -> tuple[int, float | None]:
        """Find the split nearest the median with at least k points per side, trying high-variance axes first."""
        for axis in np.argsort(-sample.std(axis=0)):
            values = np.sort(sample[:, axis])
            midpoints = values[:-1] / 2 + values[1:] / 2
            left_counts = np.flatnonzero(midpoints < values[1:]) + 1
            left_counts = left_counts[
                np.minimum(left_counts, len(values) - left_counts) >= k
            ]
            if len(left_counts):
                return (
                    axis,
                    midpoints[
                        left_counts[np.abs(left_counts - len(values) / 2).argmin()] - 1
                    ],
                )
        return 0, None

    def within(self, radius: Column, search: Search) -> Column:
        """Return the cells within ``radius`` of the point ``_at``, always including the cell that contains it."""

        @F.arrow_udf("array<int>")
        def find_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
            coords = as_matrix(points)
            max_distance = radii.to_numpy() / (1 + search.slack)
            row = np.arange(len(coords))
            node = np.zeros(len(coords), int)
            offsets = np.zeros(coords.shape)
            leaves = []
            while len(row):
                is_internal = self.child[node] > 0
                leaves.append((row[~is_internal], node[~is_internal]))
                row = row[is_internal]
                node = node[is_internal]
                offsets = offsets[is_internal]
                split_offset = coords[row, self.axis[node]] - self.cut[node]
                far_offsets = offsets.copy()
                far_offsets[np.arange(len(row)), self.axis[node]] = split_offset
                visit_far = search.length(far_offsets.T) <= max_distance[row]
                node = np.r_[
                    self.child[node] + (split_offset > 0),
                    (self.child[node] + (split_offset <= 0))[visit_far],
                ]
                row = np.r_[row, row[visit_far]]
                offsets = np.r_[offsets, far_offsets[visit_far]]
            row, node = map(np.concatenate, zip(*leaves))
            return as_list_array(
                node[np.argsort(row)].astype(np.int32), np.bincount(row)
            )

        return find_cells("_at", radius)

    def home(self, search: Search) -> Column:
        """Return the cell that contains the point ``_at``."""
        return F.explode(self.within(F.lit(-1.0), search))


def to_coordinates(columns: Sequence[str]) -> Column:
    """Combine numeric columns into the coordinate array ``_at``."""
    return F.array(*(as_column(name).cast("double") for name in columns)).alias("_at")


def top_k_by_key(df: DataFrame, group: Sequence[str], key: str, k: int) -> DataFrame:
    """Return the k rows with the smallest keys per group. Spark prunes each partition before the shuffle."""
    columns = [as_column(name) for name in group]
    # A leading hash lets the sort resolve almost every comparison from its eight-byte prefix.
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*columns), *columns).orderBy(key)
    )
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") <= k)
        .drop("_position")
    )


def find_nearest_neighbours(
    queries: DataFrame, points: SizedTable, search: Search
) -> DataFrame:
    """Append ``neighbours``, an array of (distance, point) structs, to distinct ``queries`` with coordinates ``_at``.

    ``points`` must contain ``_at`` and a struct ``_point`` whose first field is a unique key. Queries with no
    neighbours are dropped.
    """
    ship_package(queries.sparkSession)
    tree = _KdTree.around(points, search.k)
    query_cols = queries.columns
    indexed_points = checkpoint(points.frame.withColumn("_cell", tree.home(search)))
    indexed_queries = checkpoint(
        queries.select(
            "*", F.lit(np.inf).alias("_radius"), tree.home(search).alias("_cell")
        )
    )

    def compute_radius_bound(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        query_idx, _, distances = search.best_pairs(tile_queries, tile_points)
        n_neighbours = np.bincount(query_idx, minlength=tile_queries.num_rows)
        radius = np.full(tile_queries.num_rows, np.inf)
        radius[n_neighbours == search.k] = distances[
            np.cumsum(n_neighbours)[n_neighbours == search.k] - 1
        ]
        return tile_queries.select(query_cols).append_column(
            "_radius", pa.array(radius)
        )

    def find_tile_neighbours(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        tile_points = tile_points.take(
            pc.sort_indices(pc.struct_field(tile_points["_point"], 0))
        )
        query_idx, point_idx, distances = search.best_pairs(tile_queries, tile_points)
        pairs = (
            tile_queries.select(query_cols)
            .take(query_idx)
            .append_column("distance", pa.array(distances))
        )
        return pairs.append_column("point", tile_points["_point"].take(point_idx))

    cell_sizes = materialize_summary(count_rows_by_key(indexed_points, ["_cell"])).frame
    search_cells = partial(
        cogroup_in_tiles,
        right=indexed_points,
        key=["_cell"],
        tile_rows=TILE_ROWS,
        right_sizes=cell_sizes,
    )
    bounds = search_cells(
        indexed_queries,
        work=compute_radius_bound,
        schema=indexed_queries.drop("_cell").schema,
    )
    query_radii = bounds.groupBy(*query_cols).agg(F.min("_radius").alias("_radius"))
    replicated_queries = checkpoint(
        query_radii.withColumn(
            "_cell", F.explode(tree.within(F.col("_radius"), search))
        )
    )
    pair_schema = (
        StructType(list(queries.schema))
        .add("distance", "double")
        .add("point", indexed_points.schema["_point"].dataType)
    )
    pairs = search_cells(
        replicated_queries, work=find_tile_neighbours, schema=pair_schema
    )
    top_k = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "point"))), 1, search.k
    )
    return pairs.groupBy(*query_cols).agg(top_k.alias("neighbours"))


def knn_join(
    rows: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    search: Search,
    key: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join each row to its nearest ``candidates``, appending ``neighbour_no``, ``distance`` and ``neighbour``.

    ``neighbour`` is a struct of the matched row's unique ``key`` and its ``carry`` columns. Rows with a missing
    coordinate are dropped from both sides.
    """
    queries = drop_missing(rows, columns).select("*", to_coordinates(columns))
    points = drop_missing(candidates, columns).select(
        to_coordinates(columns), key, *carry
    )
    points = top_k_by_key(points, ["_at"], key, search.k).select(
        "_at", F.struct(key, *carry).alias("_point")
    )
    neighbours = materialize(
        find_nearest_neighbours(
            queries.select("_at").distinct(), materialize(points), search
        )
    )
    pairs = lookup_join(queries, neighbours, ["_at"]).selectExpr(
        "*", "posexplode(neighbours) AS (_position, _pair)"
    )
    neighbour_exprs = (
        "_position + 1 AS neighbour_no",
        "_pair.distance",
        "_pair.point AS neighbour",
    )
    return pairs.selectExpr(*map(quoted, rows.columns), *neighbour_exprs)
