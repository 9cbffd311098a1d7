"""A decision tree grown level by level from histograms that can be computed per partition.

A *histogram* holds one node's row count and target sum by candidate feature, bin and class label.
Its axes are (candidate, bin, count or target sum, class).
"""

from collections.abc import Callable, Iterator
from typing import Self

import numpy as np

MAX_BINS = 32
ROOT_NODE_ID = 1
# Smaller gains are floating-point noise.
MIN_GAIN = 1e-24


class Tree:
    """An array-backed binary decision tree.

    Node n has children 2n and 2n + 1, and may split on the features in ``candidates[n]``.
    """

    def __init__(self, candidates: np.ndarray) -> None:
        num_nodes = 2 * len(candidates)
        self.candidates = candidates.astype(np.int16)
        self.input = np.full(num_nodes, -1, np.int16)
        self.last_left_bin = np.zeros(num_nodes, np.uint8)
        self.gain = np.zeros(num_nodes)
        self.sums = np.zeros((num_nodes, 2, 2))
        self.open = [ROOT_NODE_ID]

    def leaves(
        self,
        get_left_mask: Callable[[int, int], np.ndarray],
        row_mask: np.ndarray,
        node: int = ROOT_NODE_ID,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with a mask of the rows in ``row_mask`` that are routed to it.

        ``get_left_mask`` takes a feature index and the last bin of the left child. It must return
        a new mask over all rows, since the mask is modified in place.
        """
        if self.input[node] < 0:
            yield node, row_mask
            return
        left_mask = get_left_mask(int(self.input[node]), int(self.last_left_bin[node]))
        left_mask &= row_mask
        yield from self.leaves(get_left_mask, left_mask, 2 * node)
        yield from self.leaves(get_left_mask, row_mask ^ left_mask, 2 * node + 1)

    def split(self, histograms: np.ndarray, class_weights: np.ndarray) -> Self:
        """Apply the split with the largest weighted variance reduction, if any, to each open node."""
        left_sums = histograms.cumsum(axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        (left_weight, left_mean), (right_weight, right_mean) = (
            compute_weight_and_mean(sums, class_weights)
            for sums in (left_sums, right_sums)
        )
        left_fraction = left_weight / np.maximum(
            left_weight + right_weight, np.finfo(float).tiny
        )
        gains = left_fraction * (1 - left_fraction) * (left_mean - right_mean) ** 2
        nodes, self.open = self.open, []
        for index, node in enumerate(nodes):
            candidate, last_left_bin = divmod(gains[index].argmax(), MAX_BINS)
            best_split = index, candidate, last_left_bin
            self.sums[node] = left_sums[best_split] + right_sums[best_split]
            if gains[best_split] > MIN_GAIN:
                self.input[node] = self.candidates[node, candidate]
                self.last_left_bin[node], self.gain[node] = (
                    last_left_bin,
                    gains[best_split],
                )
                self.sums[2 * node], self.sums[2 * node + 1] = (
                    left_sums[best_split],
                    right_sums[best_split],
                )
                self.open += [2 * node, 2 * node + 1]
        return self


def compute_weight_and_mean(
    sums: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and weighted mean target (0 if empty) from per-class sums."""
    weight, target_sum = np.moveaxis(
        sums[..., 0] * class_weights[0] + sums[..., 1] * class_weights[1], -1, 0
    )
    return weight, target_sum / np.where(weight > 0, weight, 1)
