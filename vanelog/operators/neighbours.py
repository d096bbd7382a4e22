"""Exact k-nearest neighbours for low-dimensional vectors, without an all-pairs comparison.

A k-d tree partitions the space into cells with roughly equal point counts, like a multidimensional range
partitioner. Each point is first queried against its own cell, which gives an upper bound on the distance to its
true neighbours. It is then queried only against the other cells within that radius.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pandas_udf, row_number, when

from vanelog.sources.scratch import materialize

# Splits are computed from a sample of at most 32 points per cell, for up to 16,384 cells. They affect only how the
# work is partitioned, never the result.
_SAMPLE_PER_CELL, _MAX_DEPTH = 32, 14

_MAX_DISTANCES_PER_BATCH = 1_000_000


def nearest_peers(points: DataFrame, peers: int, cell_size: int = 512) -> DataFrame:
    """Return (station, place, peer, distance) from (station, vector), ranked by Euclidean distance, then name."""
    points, k = materialize(points), peers + 1
    # Among stations with identical vectors, only the first k by name can be neighbours, and one query covers them all.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("station"))
    candidates = points.withColumn("twin", duplicate_rank).where(col("twin") <= k)
    find_cells_within = _build_cell_lookup(candidates, cell_size)
    candidates = materialize(
        candidates.withColumn("cell", find_cells_within("vector", lit(0.0))[0])
    )
    queries = candidates.where(col("twin") == 1).select("cell", "vector")

    local_neighbours = materialize(_knn_within_cells(queries, candidates, k))
    radius = when(count("*") == k, F.max("distance") * (1 + 1e-9)).otherwise(math.inf)
    cross_cell_queries = (
        local_neighbours.groupBy(col("cell").alias("home"), "vector")
        .agg(radius.alias("radius"))
        .withColumn("cell", explode(find_cells_within("vector", "radius")))
        .where(col("cell") != col("home"))
    )
    neighbours = local_neighbours.unionByName(
        _knn_within_cells(cross_cell_queries.select("cell", "vector"), candidates, k)
    )
    top_k = materialize(
        _top_k_neighbours(neighbours, "vector", k).select("vector", "peer", "distance")
    )
    peer_pairs = points.join(top_k, "vector").where(col("peer") != col("station"))
    return _top_k_neighbours(peer_pairs, "station", peers).select(
        "station", "place", "peer", "distance"
    )


def _top_k_neighbours(neighbours: DataFrame, query_col: str, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(query_col).orderBy("distance", "peer"))
    return neighbours.withColumn("place", rank).where(col("place") <= k)


def _knn_within_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest candidates for each query point within its assigned cell."""

    def search_cell(
        cell_queries: pd.DataFrame, cell_candidates: pd.DataFrame
    ) -> pd.DataFrame:
        if cell_queries.empty or cell_candidates.empty:
            return pd.DataFrame()
        cell_candidates = cell_candidates.sort_values("station")
        names = cell_candidates["station"].to_numpy()
        vectors = np.stack(cell_candidates["vector"])
        results = []
        batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(cell_candidates))
        for start in range(0, len(cell_queries), batch_size):
            batch = cell_queries.iloc[start : start + batch_size]
            distances = np.linalg.norm(
                np.stack(batch["vector"])[:, None] - vectors, axis=2
            )
            top_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
            repeated_queries = batch.loc[batch.index.repeat(top_indices.shape[1])]
            top_distances = np.take_along_axis(distances, top_indices, axis=1)
            results.append(
                repeated_queries.assign(
                    peer=names[top_indices].ravel(), distance=top_distances.ravel()
                )
            )
        return pd.concat(results)

    by_cell = queries.groupBy("cell").cogroup(
        candidates.select("cell", "station", "vector").groupBy("cell")
    )
    return by_cell.applyInPandas(
        search_cell, "cell int, vector array<double>, peer string, distance double"
    )


def _build_cell_lookup(points: DataFrame, cell_size: int) -> Callable[..., Column]:
    """Build a UDF that lists the cells within a radius of a vector. A radius of zero gives exactly one cell."""
    num_points = max(points.count(), 1)
    depth = min(_MAX_DEPTH, math.ceil(math.log2(max(1.0, num_points / cell_size))))
    axes = np.zeros(2**depth, dtype=int)
    splits = np.zeros(2**depth)
    if depth:
        sample_size = _SAMPLE_PER_CELL * 2**depth
        sample = (
            points.select("vector")
            .sample(min(1.0, sample_size / num_points), seed=0)
            .take(sample_size)
        )
        _build_kd_tree(np.array([row["vector"] for row in sample]), 1, axes, splits)

    @pandas_udf("array<int>")
    def find_cells_within(vector: pd.Series, radius: pd.Series) -> pd.Series:
        vectors = np.stack(vector)
        radii = radius.to_numpy()
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=np.int32)
        for _ in range(depth):
            signed_distance = vectors[rows, axes[nodes]] - splits[nodes]
            branch, side = np.nonzero(
                np.column_stack(
                    [signed_distance <= radii[rows], signed_distance > -radii[rows]]
                )
            )
            rows = rows[branch]
            nodes = 2 * nodes[branch] + side
        return pd.Series(np.split(nodes, np.flatnonzero(np.diff(rows)) + 1))

    return find_cells_within


def _build_kd_tree(
    sample: np.ndarray, node: int, axes: np.ndarray, splits: np.ndarray
) -> None:
    """Recursively split the sample at the median of its highest-variance axis. Node n has children 2n and 2n + 1."""
    if node >= len(splits) or not len(sample):
        return
    axes[node] = sample.var(axis=0).argmax()
    splits[node] = np.median(sample[:, axes[node]])
    above_split = sample[:, axes[node]] > splits[node]
    _build_kd_tree(sample[~above_split], 2 * node, axes, splits)
    _build_kd_tree(sample[above_split], 2 * node + 1, axes, splits)
