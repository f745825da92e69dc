"""Exact path-dependent Shapley values of a tree ensemble (Lundberg, Erion and Lee, 2018).

The ensemble is a sum of leaves, and Shapley values are additive. A leaf's contribution to a row depends only on which
of its few path conditions the row satisfies, and neighbouring leaves share most conditions. Contributions are therefore
precomputed once per model for groups of leaves, with one lookup table entry per cell of their threshold grid, and tasks
only look them up for each Arrow batch. Long paths have too many cells to precompute and are evaluated per row.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

# Cell indices must fit in one byte.
MAX_TABLE_CELLS = 256


class PathCondition(NamedTuple):
    """The condition lo < value <= hi. ``share`` is the fraction of training weight following this feature's splits."""

    lo: float = -math.inf
    hi: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's output value and its path condition for each feature."""

    value: float
    conditions: dict[int, PathCondition]


def extract_leaves(nodes: Sequence[Row]) -> list[Leaf]:
    """Extract the leaves from tree table rows, reducing each path to one condition per feature."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes}

    def traverse(node: Row, conditions: dict[int, PathCondition]) -> Iterator[Leaf]:
        if node.feature_no is None:
            yield Leaf(node.leaf_value, conditions)
            return
        lo, hi, share = conditions.get(node.feature_no, PathCondition())
        branches = {
            node.left_child: (lo, min(hi, node.threshold)),
            node.right_child: (max(lo, node.threshold), hi),
        }
        for child_no, bounds in branches.items():
            child = nodes_by_id[node.tree_no, child_no]
            child_condition = PathCondition(
                *bounds, share * child.training_weight / node.training_weight
            )
            yield from traverse(child, {**conditions, node.feature_no: child_condition})

    return [
        leaf
        for key in sorted(nodes_by_id)
        if key[1] == 0
        for leaf in traverse(nodes_by_id[key], {})
    ]


def base_value(leaves: Sequence[Leaf]) -> float:
    """Return the expected model output when no feature values are known."""
    return math.fsum(
        leaf.value * math.prod(c.share for c in leaf.conditions.values())
        for leaf in leaves
    )


def group_leaves(leaves: Sequence[Leaf]) -> list[list[Leaf]]:
    """Group consecutive leaves whose grid fits one lookup table. A leaf with an oversized grid gets its own group."""
    groups: list[list[Leaf]] = []
    for leaf in (leaf for leaf in leaves if leaf.conditions):
        if (
            groups
            and math.prod(map(len, _build_threshold_grid([*groups[-1], leaf]).values()))
            <= MAX_TABLE_CELLS
        ):
            groups[-1].append(leaf)
        else:
            groups.append([leaf])
    return groups


def _build_threshold_grid(leaves: Sequence[Leaf]) -> dict[int, list[float]]:
    """Return, per feature, the sorted upper bounds of the intervals defined by the leaves' thresholds."""
    bounds: dict[int, set[float]] = {}
    for leaf in leaves:
        for feature, (lo, hi, _) in leaf.conditions.items():
            bounds.setdefault(feature, {math.inf}).update((lo, hi))
    return {feature: sorted(edges - {-math.inf}) for feature, edges in bounds.items()}


def shapley_values(features: Column, leaves: Sequence[Leaf], n_features: int) -> Column:
    """Compute one Shapley value per element of ``features``, an array of doubles."""
    quadrature = {
        n: np.polynomial.legendre.leggauss(n // 2 + 1)
        for n in {len(leaf.conditions) for leaf in leaves}
    }

    # Use only nested functions and plain arrays, so that executors depend only on NumPy and Arrow.
    def compute_unit_contributions(
        shares: np.ndarray, satisfied: np.ndarray
    ) -> np.ndarray:
        """Return the Shapley value per condition and column of ``satisfied``, for a leaf of value 1.

        If each feature is known with probability t, the leaf's weight is a product of terms linear in t. A feature's
        value is the integral of its partial derivative from 0 to 1 (Owen, 1972); Gauss-Legendre quadrature is exact here.
        """
        gains = satisfied - shares[:, None]
        integral = np.zeros(satisfied.shape)
        for node, weight in zip(*quadrature[len(shares)]):
            terms = shares[:, None] + (node + 1) / 2 * gains
            integral += weight / 2 * terms.prod(axis=0) / terms
        return gains * integral

    def compute_leaf_contributions(
        value: float, conditions: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        lo, hi, shares = conditions.T
        return value * compute_unit_contributions(
            shares, (inputs > lo[:, None]) & (inputs <= hi[:, None])
        )

    tables, long_paths = [], []
    for group in group_leaves(leaves):
        grid = _build_threshold_grid(group)
        feature_ids, shape = list(grid), [len(edges) for edges in grid.values()]
        paths = [
            (list(conditions), value, np.array(list(conditions.values())))
            for value, conditions in group
        ]
        if math.prod(shape) > MAX_TABLE_CELLS:
            long_paths += paths
            continue
        corners = np.reshape(
            np.meshgrid(*grid.values(), indexing="ij"), (len(grid), -1)
        )
        table = np.zeros(corners.shape)
        for path_features, value, conditions in paths:
            axes = [feature_ids.index(feature) for feature in path_features]
            table[axes] += compute_leaf_contributions(value, conditions, corners[axes])
        strides = {
            (f, edge): math.prod(shape[i + 1 :])
            for i, f in enumerate(feature_ids)
            for edge in grid[f][:-1]
        }
        tables.append((feature_ids, strides, table))
    thresholds = {threshold for _, strides, _ in tables for threshold in strides}

    @F.arrow_udf("array<double>")
    def compute_shapley_batch(batch: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(
            batch.flatten().to_numpy().reshape(-1, n_features).T
        )
        totals = np.zeros_like(values)
        is_above = {
            (feature, edge): (values[feature] > edge).view(np.uint8)
            for feature, edge in thresholds
        }
        for feature_ids, strides, table in tables:
            cells = sum(
                is_above[threshold] * stride for threshold, stride in strides.items()
            ).astype(np.intp)
            for feature, contributions in zip(feature_ids, table):
                totals[feature] += contributions.take(cells, mode="clip")
        for feature_ids, value, conditions in long_paths:
            totals[feature_ids] += compute_leaf_contributions(
                value, conditions, values[feature_ids]
            )
        offsets = np.arange(0, totals.size + 1, n_features, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, totals.T.ravel())

    return compute_shapley_batch(features)
