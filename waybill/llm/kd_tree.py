"""A k-d tree over count vectors, with construction and search vectorised per level.

The distance from a query to a node's bounding box is updated incrementally during descent (Arya and
Mount, 1993). It has two components: the total increase (gain) and total decrease (loss) in the
query's counts needed to reach the box. Their sum is the L1 distance.
"""

from typing import NamedTuple

import numpy as np

from waybill.llm import arrays


class _Level(NamedTuple):
    """The nodes at one depth. ``leaf`` holds the leaf id, or -1 for an internal node.

    An internal node's box spans ``low`` to ``high`` along its split ``axis``. Values up to and
    including ``cut`` go to node ``child`` of the next level, and the rest to ``child + 1``.
    """

    leaf: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray


class KdTree:
    """Split non-empty ``points`` at the mean of the highest-variance axis, down to ``leaf_size``.

    The leaf boxes partition the whole space, so unseen vectors also map to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._levels: list[_Level] = []
        self.leaves = 0
        sizes = np.array([len(points)])
        low = np.zeros((1, points.shape[1]), np.int32)
        high = np.full_like(low, np.iinfo(np.int32).max)
        while len(points):
            bounds = arrays.sizes_to_offsets(sizes)
            nodes = np.arange(len(sizes))
            point_nodes = arrays.list_parent_indices(bounds)
            mean = np.add.reduceat(points, bounds[:-1], dtype=float) / sizes[:, None]
            sum_squares = np.add.reduceat(np.square(points, dtype=float), bounds[:-1])
            axis = (sum_squares / sizes[:, None] - mean**2).argmax(axis=1)
            cut = mean[nodes, axis].astype(np.int32)
            is_right = (
                points[np.arange(len(points)), axis[point_nodes]] > cut[point_nodes]
            )

            is_internal = (sizes > leaf_size) & np.logical_or.reduceat(
                is_right, bounds[:-1]
            )
            leaf = np.where(is_internal, -1, self.leaves + np.cumsum(~is_internal) - 1)
            child = 2 * np.cumsum(is_internal) - 2
            self._levels.append(
                _Level(leaf, axis, cut, low[nodes, axis], high[nodes, axis], child)
            )
            self.leaves += np.count_nonzero(~is_internal)

            low, high = (
                np.repeat(limit[is_internal], 2, axis=0) for limit in (low, high)
            )
            high[child[is_internal], axis[is_internal]] = cut[is_internal]
            low[child[is_internal] + 1, axis[is_internal]] = cut[is_internal] + 1
            next_nodes = (child[point_nodes] + is_right)[is_internal[point_nodes]]
            points = points[is_internal[point_nodes]][
                np.argsort(next_nodes, kind="stable")
            ]
            sizes = np.bincount(next_nodes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf containing each point."""
        point, leaf = self.leaves_in_range(points, 0, 0)
        return leaf[np.argsort(point)]

    def leaves_in_range(
        self, queries: np.ndarray, max_gain: int, max_loss: int
    ) -> np.ndarray:
        """Return stacked query and leaf indices for boxes within ``max_gain`` and ``max_loss``."""
        matches = []
        state = np.zeros((4, len(queries)), np.int32)
        state[0], state[2], state[3] = np.arange(len(queries)), max_gain, max_loss
        for level in self._levels:
            leaf = level.leaf[state[1]]
            matches.append(np.stack([state[0], leaf]).compress(leaf >= 0, axis=1))
            state = state.compress(leaf < 0, axis=1)

            query, node, gain_budget, loss_budget = state
            value = queries[query, level.axis[node]]
            cut = level.cut[node]
            delta = np.clip(value, level.low[node], level.high[node]) - cut
            is_right, child = delta > 0, level.child[node]
            gain_budget = gain_budget - ~is_right * (1 - delta)
            loss_budget = loss_budget - is_right * delta
            far_state = np.stack(
                [query, child + ~is_right, gain_budget, loss_budget], dtype=np.int32
            )
            state[1] = child + is_right
            state = np.hstack(
                [state, far_state.compress((gain_budget | loss_budget) >= 0, axis=1)]
            )
        return np.hstack(matches)
