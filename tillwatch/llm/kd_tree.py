"""A k-d tree over vectors of small counts (Bentley, 1975), with vectorized build and search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

MAX_COUNT = np.iinfo(np.int8).max

# Maximum number of (query, bounding box) pairs tested at once, to bound search memory.
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree, rooted at node 0, with bounding boxes from ``low`` to ``high``.

    An internal node routes points with a value of at most ``cut`` on its ``axis`` to the left node
    ``child``, and all others to ``child + 1``. For a leaf, ``child`` is 0.
    """

    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: float = 1) -> KdTree:
        """Build a tree level by level until each leaf fits ``leaf_size`` or has only equal points.

        Each node is split at its mean, on the axis that gives the most balanced split.
        """
        levels = []
        sizes = np.array([len(points)])
        node_count = 1
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            nodes = np.arange(len(sizes))
            point_nodes = np.repeat(nodes, sizes)
            means = np.add.reduceat(points, starts, dtype=np.int64) // sizes[:, None]
            is_above = points > means.astype(np.int8)[point_nodes]
            above_counts = np.add.reduceat(is_above, starts, dtype=np.int64)
            min_child_sizes = np.minimum(above_counts, sizes[:, None] - above_counts)
            axis = min_child_sizes.argmax(axis=1)
            should_split = (min_child_sizes[nodes, axis] > 0) & (sizes > leaf_size)
            child = np.where(
                should_split, node_count + 2 * (np.cumsum(should_split) - 1), 0
            )
            bounds = np.minimum.reduceat(points, starts), np.maximum.reduceat(
                points, starts
            )
            levels.append((*bounds, axis, means[nodes, axis], child, sizes))

            rows = np.flatnonzero(should_split[point_nodes])
            target = (
                child[point_nodes[rows]]
                + is_above[rows, axis[point_nodes[rows]]]
                - node_count
            )
            points = points[rows[np.argsort(target, kind="stable")]]
            sizes = np.bincount(target)
            node_count += len(sizes)
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    def covering(self) -> KdTree:
        """Return a copy with the same splits and boxes expanded to cover every possible point."""
        low = np.zeros_like(self.low)
        high = np.full_like(self.high, MAX_COUNT)
        for node in np.flatnonzero(self.child):
            left = self.child[node]
            axis = self.axis[node]
            split_value = self.cut[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, axis], low[left + 1, axis] = split_value, split_value + 1
        return replace(self, low=low, high=high)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point is routed to."""
        nodes = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self.child[nodes[rows]] > 0]):
            parents = nodes[rows]
            nodes[rows] = self.child[parents] + (
                points[rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def leaves_near(
        self, queries: np.ndarray, max_decrease: int, max_increase: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding batches of matching (query indices, leaf indices).

        A leaf matches if the query can reach its bounding box by lowering its counts by at most
        ``max_decrease`` and raising them by at most ``max_increase`` in total. This restricts the
        L1 ball of radius ``max_decrease + max_increase`` to the part with a feasible sum of counts.
        """
        stack = [(np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64))]
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > _PAIR_BATCH_SIZE:
                stack += zip(
                    np.array_split(rows, 2), np.array_split(nodes, 2), strict=True
                )
                continue
            counts = queries.take(rows, axis=0)
            in_range = _excess(counts, self.high.take(nodes, axis=0)) <= max_decrease
            in_range &= _excess(self.low.take(nodes, axis=0), counts) <= max_increase
            rows, nodes = rows[in_range], nodes[in_range]
            children = self.child[nodes]
            is_leaf = children == 0
            if is_leaf.any():
                yield rows[is_leaf], nodes[is_leaf]
            if len(left := children[~is_leaf]):
                stack.append(
                    (np.tile(rows[~is_leaf], 2), np.concatenate([left, left + 1]))
                )


def _excess(counts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return the total amount by which each row's counts exceed their limits."""
    return np.einsum("ij->i", np.maximum(counts, limits) - limits, dtype=np.int16)
