"""NumPy kernels that compute tree scores and Shapley values for a batch of rows within one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GROUP_NODES = 512
_SCORING_CELLS = 1 << 15
_SHAPLEY_CELLS = 1 << 19


class TreeBlock:
    """A block of trees stored as flat node arrays. Input rows are a matrix with NaN for missing values."""

    def __init__(self, nodes: pa.ChunkedArray, features: Sequence[str]):
        trees = nodes.combine_chunks()
        flat_nodes = trees.flatten()

        def read_field(name: str, fill_value: float) -> np.ndarray:
            return flat_nodes.field(name).fill_null(fill_value).to_numpy()

        sizes = trees.value_lengths().to_numpy().astype(np.intp)
        self.roots = sizes.cumsum() - sizes
        self.is_leaf = read_field("left_child", -1) < 0
        root_offsets = np.repeat(self.roots, sizes)
        node_ids = np.arange(len(flat_nodes))
        self.left, self.right = (
            np.where(self.is_leaf, node_ids, root_offsets + read_field(side, 0))
            for side in ("left_child", "right_child")
        )
        feature_indices = (
            pc.index_in(flat_nodes.field("feature"), pa.array(features))
            .fill_null(-1)
            .to_numpy()
        )
        if (feature_indices[~self.is_leaf] < 0).any():
            raise ValueError("A tree splits on a feature that the rows lack.")
        self.feature = np.maximum(feature_indices, 0).astype(np.intp)
        self.threshold = read_field("threshold", 0)
        self.cover = read_field("cover", 0)
        self.value = read_field("leaf_value", 0)

    def leaf_sums(self, rows: np.ndarray) -> np.ndarray:
        """Sum the values of the leaves each row reaches, returning a single-column matrix."""
        children = np.column_stack([self.left, self.right]).ravel()
        flat_values = _replace_non_finite(rows).ravel()
        totals = np.empty((len(rows), 1))
        chunk_size = max(1, _SCORING_CELLS // len(self.roots))
        for start in range(0, len(rows), chunk_size):
            row_offsets = (
                np.arange(start, min(start + chunk_size, len(rows)))[:, None]
                * rows.shape[1]
            )
            node = np.tile(self.roots, (len(row_offsets), 1))
            while not self.is_leaf[node].all():
                node = children[
                    2 * node
                    + (
                        flat_values[row_offsets + self.feature[node]]
                        > self.threshold[node]
                    )
                ]
            totals[start : start + chunk_size, 0] = self.value[node].sum(axis=1)
        return totals

    def shapley_sums(self, rows: np.ndarray) -> np.ndarray:
        """Return exact path-dependent Shapley values per row and feature, summed over the trees."""
        columns = np.ascontiguousarray(_replace_non_finite(rows).T)
        phi = np.zeros(columns.shape)
        for roots in np.split(
            self.roots, np.flatnonzero(np.diff(self.roots // _GROUP_NODES)) + 1
        ):
            explainer = _LinearTreeShap(self, roots, len(columns))
            for start in range(0, len(rows), explainer.rows_at_once):
                chunk = slice(start, start + explainer.rows_at_once)
                explainer.add_values(columns[:, chunk], phi[:, chunk])
        return phi.T


@dataclass(frozen=True)
class _TreeLevel:
    """The split nodes at one depth and their edges, with all left edges ordered before all right edges."""

    parents: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    edges: np.ndarray
    earlier: np.ndarray
    leaf_worth: np.ndarray


class _LinearTreeShap:
    """Shapley value explainer for a small group of trees (Yu et al., Linear TreeShap, 2022).

    For a leaf and a feature on its path, let z be the fraction of the cover that satisfies the feature's splits,
    p = 1/z if the row satisfies them and 0 otherwise, and g(t) = 1 - t + t*p. The leaf's contribution to the
    feature is its cover-weighted value times the integral over [0, 1] of (p - 1) / g(t) times the product of
    all features' g(t). The integrand is a polynomial, so Gauss-Legendre quadrature is exact.

    One top-down pass multiplies the g factors, and one bottom-up pass sums the leaves below each edge. An edge
    that splits on a feature again replaces the factor of the ``earlier`` edge. Edge 0 is a sentinel for no edge.
    """

    def __init__(self, trees: TreeBlock, roots: np.ndarray, num_features: int):
        self.levels: list[_TreeLevel] = []
        nodes, root_cover = roots, trees.cover[roots]
        last_edge = np.zeros((len(roots), num_features), np.intp)
        cover_ratio = np.ones(1)
        prev_edges_by_level = [np.zeros(1, np.intp)]
        degree = 1
        while len(parents := np.flatnonzero(~trees.is_leaf[nodes])):
            splits = nodes[parents]
            edge_parents = np.tile(parents, 2)
            edge_feature_index = (
                np.arange(len(edge_parents)),
                trees.feature[nodes[edge_parents]],
            )
            children = np.concatenate([trees.left[splits], trees.right[splits]])
            last_edge = last_edge[edge_parents]
            root_cover = root_cover[edge_parents]
            prev_edges = last_edge[edge_feature_index]
            edges = len(cover_ratio) + np.arange(len(edge_parents))
            last_edge[edge_feature_index] = edges
            cover_ratio = np.append(
                cover_ratio,
                cover_ratio[prev_edges]
                * trees.cover[children]
                / trees.cover[nodes[edge_parents]],
            )
            weighted_values = trees.value[children] * trees.cover[children] / root_cover
            self.levels.append(
                _TreeLevel(
                    parents,
                    trees.feature[splits],
                    trees.threshold[splits],
                    edges,
                    prev_edges,
                    weighted_values,
                )
            )
            prev_edges_by_level.append(prev_edges)
            nodes = children
            degree = max(degree, np.count_nonzero(last_edge, axis=1).max())

        t, weights = np.polynomial.legendre.leggauss((degree + 1) // 2)
        t, weights = (t + 1) / 2, weights / 2
        g = 1 - t + t / cover_ratio[:, None]
        gain = (1 / cover_ratio[:, None] - 1) / g
        prev_edges = np.concatenate(prev_edges_by_level)
        # Three lookup entries per edge: the row failed an earlier split condition, fails this one, or passes all.
        self.factors = np.stack(
            [np.ones_like(g), (1 - t) / g[prev_edges], g / g[prev_edges]], axis=1
        ).reshape(-1, len(t))
        gains = np.stack(
            [np.zeros_like(g), 1 / (t - 1) - gain[prev_edges], gain - gain[prev_edges]],
            axis=1,
        )
        self.gains = gains.reshape(-1, len(t)) * weights
        self.rows_at_once = max(8, _SHAPLEY_CELLS // g.size)

    def add_values(self, columns: np.ndarray, phi: np.ndarray) -> None:
        """Add a batch's Shapley values to ``phi`` in place. Both arrays have shape (features, rows)."""
        passes = np.ones((len(self.factors) // 3, columns.shape[1]), np.uint8)
        lookup_indices, products = [], []
        for level in self.levels:
            goes_right = columns[level.features] > level.thresholds[:, None]
            passed_previous = passes[level.earlier]
            passes[level.edges] = passed_all = passed_previous & np.concatenate(
                [~goes_right, goes_right]
            )
            lookup_indices.append(
                3 * level.edges[:, None] + (passed_previous + passed_all)
            )
            product = self.factors.take(lookup_indices[-1], axis=0)
            if products:
                child_products = product.reshape(2, len(level.parents), -1)
                child_products *= products[-1][level.parents].reshape(
                    len(level.parents), -1
                )
            products.append(product)

        subtree_sums = None
        for level, lookup_index, total in zip(
            reversed(self.levels), reversed(lookup_indices), reversed(products)
        ):
            total *= level.leaf_worth[:, None, None]
            if subtree_sums:
                total[subtree_sums[0]] = subtree_sums[1]
            num_splits = len(level.parents)
            edge_phi = np.einsum(
                "erq,erq->er", total, self.gains.take(lookup_index, axis=0)
            )
            phi += (np.arange(len(phi))[:, None] == level.features).astype(float) @ (
                edge_phi[:num_splits] + edge_phi[num_splits:]
            )
            subtree_sums = level.parents, total[:num_splits] + total[num_splits:]


def _replace_non_finite(rows: np.ndarray) -> np.ndarray:
    """Replace NaN and infinite values with -inf so they never exceed a split threshold."""
    return np.where(np.isfinite(rows), rows, -np.inf)
