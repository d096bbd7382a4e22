"""Per-task computation of one tile of the product of an incidence matrix and its transpose."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vanelog.llm.batches import balanced_slices
from vanelog.llm.words import concat_ranges

# A column that contributes to more than this fraction of a tile's cells is cheaper to multiply as a dense vector.
_DENSITY_THRESHOLD = 1 / 256
_MAX_WORKING_CELLS = 1 << 20


def find_links_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link the document pairs in this tile whose Jaccard similarity is at least ``threshold``.

    Return one row per linked document, with the minimum document ID in its tile-local connected
    component and its link count, weighted by each neighbor's number of copies.
    """
    tile = tile.sort_by("doc_id")
    ids, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies", "block")
    )
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left_rows = np.flatnonzero(blocks == low_block)
    right_rows = np.flatnonzero(blocks == high_block)

    overlap = overlap_counts(
        tile["columns"].take(left_rows), tile["columns"].take(right_rows)
    )
    is_linked = overlap * (
        threshold.numerator + threshold.denominator
    ) >= threshold.numerator * np.add.outer(sizes[left_rows], sizes[right_rows])
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if low_block == high_block else is_linked
    )
    src = left_rows[left_idx]
    dst = right_rows[right_idx]

    link_counts = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    result = pa.table(
        {
            "doc_id": ids,
            "connected_to": ids[_component_roots(len(ids), src, dst)],
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def overlap_counts(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse binary matrices given as lists of nonzero columns per row."""
    left_values = pc.list_flatten(left).to_numpy()
    right_values = pc.list_flatten(right).to_numpy()
    codes, uniques = pd.factorize(np.append(left_values, right_values))
    left_csc = _CscMatrix(left, codes[: len(left_values)], len(uniques))
    right_csc = _CscMatrix(right, codes[len(left_values) :], len(uniques))
    overlap = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_csc.heights * right_csc.heights
    is_dense = pair_counts > _DENSITY_THRESHOLD * overlap.size

    sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for batch in balanced_slices(pair_counts[sparse_columns], _MAX_WORKING_CELLS):
        repeated_columns = np.repeat(
            sparse_columns[batch], left_csc.heights[sparse_columns[batch]]
        )
        left_idx = np.repeat(
            left_csc.rows_of(sparse_columns[batch]), right_csc.heights[repeated_columns]
        )
        np.add.at(
            overlap.ravel(),
            left_idx * len(right) + right_csc.rows_of(repeated_columns),
            1,
        )
    dense_columns = np.flatnonzero(is_dense)
    for batch in balanced_slices(
        np.full(len(dense_columns), len(left) + len(right)), _MAX_WORKING_CELLS
    ):
        overlap += (
            left_csc.dense(dense_columns[batch]).T
            @ right_csc.dense(dense_columns[batch])
        ).astype(np.int64)
    return overlap


class _CscMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(self, rows: pa.ChunkedArray, column_indices: np.ndarray, columns: int):
        self.heights = np.bincount(column_indices, minlength=columns)
        self._starts = np.cumsum(self.heights) - self.heights
        self._rows = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows).to_numpy()
        )[np.argsort(column_indices)]
        self._size = len(rows)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self._size), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.heights[columns]),
            self.rows_of(columns),
        ] = 1
        return matrix


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's connected component, given undirected edges ``(src, dst)``."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        crosses_components = parents[src] != parents[dst]
        src = parents[src[crosses_components]]
        dst = parents[dst[crosses_components]]
    return parents
