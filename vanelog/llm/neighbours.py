"""Approximate nearest neighbour search by Euclidean distance, using an inverted file (IVF) index with early pruning.

A random rotation spreads each distance evenly across dimensions. Each inverted list stores the rotated vectors in
column blocks. After each block, a hypothesis test prunes candidates whose partial distance is too large for the
top k. See Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations" (2023).

Large lists are sharded and their queries batched, so a task holds one shard and one batch, both of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from vanelog.llm.batches import balanced_slices, share, with_batch_columns
from vanelog.llm.sampling import bounded_sample
from vanelog.sources.scratch import materialize

_BLOCK_COLUMNS = 16
_SHARD_VALUES = 1 << 15
_SECTION_SHARDS = 64
_BATCH_QUERIES = 128
_MAX_WORKING_CELLS = 1 << 21
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, list int"


@dataclass(frozen=True)
class VectorIndex:
    """IVF index. ``shards`` stores all ``vectors`` in scan layout; ``lists`` has vector and shard counts per list."""

    dimensions: int
    list_count: int
    centroids: Broadcast
    rotation: Broadcast
    lists: DataFrame
    shards: DataFrame
    vectors: DataFrame


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.98
) -> DataFrame:
    """Index ``vectors``, estimate the probe count needed for ``recall``, and find each query's nearest neighbours."""
    index = build_index(vectors)
    return search_index(
        index, queries, k, estimate_probes_for_recall(index, k, recall, queries=queries)
    )


def build_index(
    vectors: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> VectorIndex:
    """Build an IVF index over (vec_id, embedding), fitting k-means centroids on at most ``sample_rows`` rows.

    The list count is the square root of the vector count, capped at one list per eight sampled vectors.
    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically largest vector.
    """
    spark = vectors.sparkSession
    valid_df = materialize(_valid_vectors(vectors))
    vector_count, max_length = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
    dimensions = max_length or 1
    sample_df = bounded_sample(valid_df, sample_rows, col("vec_id"))
    points = _to_matrix(sample_df.toArrow().sort_by("vec_id")["vector"], dimensions)
    rng = np.random.default_rng(seed)
    list_count = max(1, min(math.isqrt(vector_count), len(points) // 8))
    centroids = share(spark, _k_means(points, list_count, rng))
    rotation = share(spark, np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q)

    assigned_df = materialize(
        _with_nearest_lists(valid_df, centroids, 1).withColumn("list", col("lists")[0])
    )
    shard_rows = max(_SHARD_VALUES // dimensions, 1)
    lists_df = materialize(
        assigned_df.groupBy("list")
        .count()
        .withColumn("shards", ceil(col("count") / shard_rows))
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        originals = _to_matrix(rows["vector"], dimensions)
        blocks = [
            _serialize_matrix(block, 1e-7)
            for block in _column_blocks(originals @ rotation.value)
        ]
        payload = {
            "ids": [rows["vec_id"].to_numpy()],
            "originals": [_serialize_matrix(originals, 0)],
            "blocks": [blocks],
        }
        return pa.table(
            {"list": rows["list"][:1], "shard": rows["shard"][:1], **payload}
        )

    shards_df = (
        assigned_df.join(lists_df, "list")
        .select(
            "list",
            pmod(xxhash64("vec_id"), "shards").alias("shard"),
            "vec_id",
            "vector",
        )
        .groupBy("list", "shard")
        .applyInArrow(
            build_shard,
            "list int, shard long, ids array<long>, originals binary, blocks array<binary>",
        )
    )
    return VectorIndex(
        dimensions,
        list_count,
        centroids,
        rotation,
        lists_df,
        materialize(shards_df),
        valid_df,
    )


def estimate_probes_for_recall(
    index: VectorIndex,
    k: int = 10,
    recall: float = 0.98,
    sample_size: int = 200,
    queries: DataFrame | None = None,
) -> int:
    """Estimate the minimum number of lists to probe for ``recall``, using exact search on ``sample_size`` vectors.

    The sample is drawn from ``queries``, or from all indexed vectors if no queries are given.
    """
    source_df = index.vectors if queries is None else _valid_queries(index, queries)
    # Use a different hash key from the k-means sample: vectors used to fit the centroids underestimate the probe count.
    sample_df = bounded_sample(
        source_df, sample_size, bitwise_not("vec_id")
    ).withColumn("radius", lit(math.inf))
    sample = (
        sample_df.withColumnRenamed("vec_id", "query_id").toArrow().sort_by("query_id")
    )
    if not len(sample):
        return 1
    sample_bc = share(sample_df.sparkSession, sample.to_struct_array().combine_chunks())
    ground_truth = _top_k(
        _scan_shards(index, index.shards, lambda _: sample_bc.value, k, significance=0),
        k,
    ).toArrow()
    probe_order = _nearest_centroids(
        _to_matrix(sample["vector"], index.dimensions),
        index.centroids.value,
        index.list_count,
    )
    query_idx = np.searchsorted(
        sample["query_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    probe_ranks = np.sort(
        probe_order.argsort(1)[query_idx, ground_truth["list"].to_numpy()]
    )
    return (
        int(probe_ranks[math.ceil(recall * len(probe_ranks)) - 1]) + 1
        if len(probe_ranks)
        else 1
    )


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    significance: float = 1e-3,
) -> DataFrame:
    """Return the approximate top ``k`` for each (vec_id, embedding) query, as (query_id, rank, vec_id, score).

    ``score`` is the double-precision distance between the original vectors. Ties go to the smaller id, and
    self-matches are excluded by id. Each query probes its ``num_probes`` nearest lists, or more if those might hold
    fewer than ``k`` vectors. ``significance`` is the probability that a single test prunes a true neighbour; the
    search is exact when it is 0 and all lists are probed. Queries are validated like indexed rows, and those with
    more dimensions than the index return no results.
    """
    list_sizes = np.sort(index.lists.toArrow()["count"].to_numpy())
    min_probes = (
        index.list_count
        - len(list_sizes)
        + int(np.searchsorted(np.cumsum(list_sizes), k + 1))
        + 1
    )
    valid_df = _valid_queries(index, queries).withColumnRenamed("vec_id", "query_id")
    routed_df = materialize(
        _with_nearest_lists(
            valid_df,
            index.centroids,
            min(max(num_probes, min_probes), index.list_count),
        )
    )

    def scan_lists(queries_df: DataFrame, list_ids: Column) -> DataFrame:
        probes_df = queries_df.select(
            "query_id", "vector", "radius", explode(list_ids).alias("list")
        )
        return _scan_shards(
            index,
            _join_shards_with_queries(index, probes_df),
            lambda row: row["queries"].values,
            k,
            significance,
        )

    # Scan each query's nearest list first. Its k-th distance becomes the pruning radius for the remaining lists.
    initial_df = materialize(
        _top_k(
            scan_lists(
                routed_df.withColumn("radius", lit(math.inf)), F.slice("lists", 1, 1)
            ),
            k,
        )
    )
    radii_df = initial_df.filter(col("rank") == k).select(
        "query_id", col("score").alias("radius")
    )
    bounded_df = routed_df.join(radii_df, "query_id", "left").fillna(math.inf, "radius")
    candidates_df = initial_df.drop("rank").unionByName(
        scan_lists(bounded_df, F.slice("lists", 2, index.list_count))
    )
    return _top_k(candidates_df, k).select("query_id", "rank", "vec_id", "score")


def _join_shards_with_queries(index: VectorIndex, probes_df: DataFrame) -> DataFrame:
    """Join each query batch to every shard of its list. A batch is shuffled once per section (a group of shards)."""
    sections = sequence(lit(0), floor((col("shards") - 1) / _SECTION_SHARDS))
    batch_counts_df = probes_df.groupBy("list").agg(
        ceil(F.count("*") / _BATCH_QUERIES).alias("batches")
    )
    return (
        probes_df.join(materialize(batch_counts_df.join(index.lists, "list")), "list")
        .groupBy("list", "shards", pmod(xxhash64("query_id"), "batches"))
        .agg(collect_list(struct("query_id", "vector", "radius")).alias("queries"))
        .select("list", explode(sections).alias("section"), "queries")
        .join(
            index.shards.withColumn("section", floor(col("shard") / _SECTION_SHARDS)),
            ["list", "section"],
        )
    )


def _scan_shards(
    index: VectorIndex,
    shards_df: DataFrame,
    get_queries: Callable[[pa.StructScalar], pa.StructArray],
    k: int,
    significance: float,
) -> DataFrame:
    rotation = index.rotation
    thresholds = _pruning_thresholds(index.dimensions, significance)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield _scan_shard(
                    shard, get_queries(shard), rotation.value, k, thresholds
                )

    return shards_df.mapInArrow(scan_partition, _CANDIDATES_SCHEMA)


def _scan_shard(
    shard: pa.StructScalar,
    queries: pa.StructArray,
    rotation: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> pa.RecordBatch:
    """For each query in a batch, return the shard's ``k`` nearest vectors within the query's radius."""
    query_ids = queries.field("query_id").to_numpy()
    radius = queries.field("radius").to_numpy()
    query_vectors = _to_matrix(queries.field("vector"), len(rotation))
    query_blocks = _column_blocks(query_vectors @ rotation)
    ids = shard["ids"].values.to_numpy()
    originals = _deserialize_matrix(shard["originals"], len(ids), len(rotation))
    blocks = [
        _deserialize_matrix(block, len(ids), query_block.shape[1])
        for block, query_block in zip(shard["blocks"], query_blocks)
    ]

    partial_sq_dist = _squared_distances(query_blocks[0], blocks[0])
    if len(ids) > k:
        # Any k candidates bound the radius; the closest in the first block bound it tightly. Add one for a self-match.
        closest_idx = np.argpartition(partial_sq_dist, k)[:, : k + 1]
        radius = np.minimum(
            radius, _distances(query_vectors[:, None], originals[closest_idx]).max(1)
        )
    # Add a tolerance for rounding error in the rotated vectors, so ties and duplicates are not pruned.
    bounds = np.outer(thresholds, radius**2) + 1e-6 * (
        radius**2 + np.square(query_vectors).sum(1)
    )

    query_idx, candidate_idx = np.nonzero(
        (partial_sq_dist <= bounds[0][:, None]) & (query_ids[:, None] != ids)
    )
    partial_sq_dist = partial_sq_dist[query_idx, candidate_idx]
    for query_block, block, bound in zip(query_blocks[1:], blocks[1:], bounds[1:]):
        partial_sq_dist += np.square(query_block[query_idx] - block[candidate_idx]).sum(
            1
        )
        mask = partial_sq_dist <= bound[query_idx]
        query_idx = query_idx[mask]
        candidate_idx = candidate_idx[mask]
        partial_sq_dist = partial_sq_dist[mask]

    scores = _distances(query_vectors[query_idx], originals[candidate_idx])
    order = np.lexsort((ids[candidate_idx], scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    arrays = [
        query_ids[query_idx[top_k]],
        ids[candidate_idx[top_k]],
        scores[top_k],
        pa.repeat(shard["list"], len(top_k)),
    ]
    return pa.record_batch(arrays, names=["query_id", "vec_id", "score", "list"])


def _pruning_thresholds(dimensions: int, significance: float) -> np.ndarray:
    """Return, per block, the cumulative fraction of a squared distance exceeded with probability ``significance``.

    Under a random rotation, the fraction in d of D dimensions follows a Beta(d / 2, (D - d) / 2) distribution.
    """
    scanned_dims = np.arange(_BLOCK_COLUMNS, dimensions, _BLOCK_COLUMNS)[:, None]
    if not significance:
        return np.ones(len(scanned_dims) + 1)
    grid = np.linspace(0, 1, 10_001)[1:-1]
    log_density = (scanned_dims / 2 - 1) * np.log(grid) + (
        (dimensions - scanned_dims) / 2 - 1
    ) * np.log1p(-grid)
    cumulative_mass = np.exp(log_density - log_density.max(1, keepdims=True)).cumsum(1)
    return np.append(
        grid[(cumulative_mass < (1 - significance) * cumulative_mass[:, -1:]).sum(1)]
        + grid[0],
        1,
    )


def _top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    non_null_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    ).dropna()
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = non_null_df.filter(
        is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return _valid_vectors(queries).filter(size("vector") <= index.dimensions)


def _with_nearest_lists(
    vectors: DataFrame, centroids: Broadcast, count: int
) -> DataFrame:
    def assign_lists(batch: pa.Array) -> list[list[np.ndarray]]:
        return [
            list(
                _nearest_centroids(
                    _to_matrix(batch, centroids.value.shape[1]), centroids.value, count
                )
            )
        ]

    return with_batch_columns(vectors, col("vector"), assign_lists, "lists array<int>")


def _k_means(
    points: np.ndarray, count: int, rng: np.random.Generator, iterations: int = 10
) -> np.ndarray:
    if not len(points):
        return np.zeros((count, points.shape[1]))
    centroids = rng.choice(points, count, replace=False)
    for _ in range(iterations):
        assignments = _nearest_centroids(points, centroids, 1)[:, 0]
        cluster_sums = np.column_stack(
            [np.bincount(assignments, column, count) for column in points.T]
        )
        cluster_sizes = np.bincount(assignments, minlength=count)[:, None]
        np.divide(cluster_sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = np.empty((len(points), count), np.int32)
    for chunk in balanced_slices(
        np.full(len(points), len(centroids)), _MAX_WORKING_CELLS
    ):
        distances = _squared_distances(points[chunk], centroids)
        nearest[chunk] = (
            distances.argmin(1)[:, None]
            if count == 1
            else distances.argsort(1, "stable")[:, :count]
        )
    return nearest


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    mask = np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _serialize_matrix(matrix: np.ndarray, tolerance: float) -> bytes:
    """Serialize as float32, keeping the original precision if any relative error would exceed ``tolerance``."""
    with np.errstate(over="ignore"):
        matrix_f32 = matrix.astype(np.float32)
    return (
        matrix_f32 if np.allclose(matrix_f32, matrix, tolerance, 0) else matrix
    ).tobytes()


def _deserialize_matrix(
    serialized: pa.BinaryScalar, rows: int, columns: int
) -> np.ndarray:
    buffer = serialized.as_buffer()
    return (
        np.frombuffer(buffer, f"f{len(buffer) // (rows * columns)}")
        .reshape(rows, columns)
        .astype(np.float64)
    )


def _column_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return [
        matrix[:, start : start + _BLOCK_COLUMNS].copy()
        for start in range(0, matrix.shape[1], _BLOCK_COLUMNS)
    ]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(1)[:, None] - 2 * left @ right.T + np.square(right).sum(1)
    )


def _distances(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - other).sum(-1))
