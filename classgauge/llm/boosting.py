"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees as parallel arrays. Leaves point to themselves, so every row can take ``depth`` steps."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each row, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(goes_right, self.right[nodes], self.left[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return the midpoints of adjacent quantiles, so that splits fall between those values rather than on them."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="nearest"))
        if len(values)
        else values
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _bounded_newton_step(gradient, hessian, lower: float, upper: float):
    """Return the Newton step for a summed gradient and Hessian, clipped to the bounds, and its loss reduction."""
    step = np.clip(-gradient / (hessian + _L2_PENALTY), lower, upper)
    return step, -(gradient * step + (hessian + _L2_PENALTY) * step**2 / 2)


class _TreeBuilder:
    """Builds trees sequentially on binned features, appending their nodes to a shared list."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        rate: float,
        min_leaf: int,
    ):
        self.labels = labels
        self.directions = constraints[:, None]
        self.rate = rate
        self.min_leaf = min_leaf
        self.thresholds = [_candidate_thresholds(column) for column in features.T]
        self.bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self.thresholds, features.T)]
        )
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.margins = np.full(len(labels), self.bias)
        self.nodes: list[tuple] = []

    def grow(
        self,
        rows: np.ndarray,
        depth: int,
        lower: float = -np.inf,
        upper: float = np.inf,
    ) -> int:
        """Build a subtree for ``rows`` with all leaf steps clipped to the bounds, and return its root index."""
        predicted = _sigmoid(self.margins[rows])
        gradient = predicted - self.labels[rows]
        hessian = predicted * (1 - predicted)
        split = (
            self._best_split(rows, gradient, hessian, lower, upper) if depth else None
        )
        if split is None:
            value = (
                self.rate
                * _bounded_newton_step(gradient.sum(), hessian.sum(), lower, upper)[0]
            )
            self.margins[rows] += value
            node = (0, 0.0, len(self.nodes), len(self.nodes), value)
        else:
            feature, split_bin, mid = split
            # To preserve monotonicity, the leaf value ranges on the two sides of a constrained split must not overlap.
            bounds = {
                1: [(lower, mid), (mid, upper)],
                -1: [(mid, upper), (lower, mid)],
                0: [(lower, upper)] * 2,
            }
            left_bounds, right_bounds = bounds[self.directions[feature, 0]]
            goes_right = self.bins[rows, feature] > split_bin
            left = self.grow(rows[~goes_right], depth - 1, *left_bounds)
            right = self.grow(rows[goes_right], depth - 1, *right_bounds)
            node = (feature, self.thresholds[feature][split_bin], left, right, 0.0)
        self.nodes.append(node)
        return len(self.nodes) - 1

    def _best_split(
        self, rows, gradient, hessian, lower, upper
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and mean child step of the highest-gain valid split, or None if none reduces loss."""
        num_features = self.bins.shape[1]
        flat_bins = (self.bins[rows] + np.arange(num_features) * _NUM_BINS).ravel()
        left_sums = [
            np.bincount(
                flat_bins, np.repeat(weights, num_features), num_features * _NUM_BINS
            )
            .reshape(num_features, _NUM_BINS)
            .cumsum(axis=1)
            for weights in (gradient, hessian, np.ones(len(rows)))
        ]
        right_sums = [sums[:, -1:] - sums for sums in left_sums]
        left_step, left_gain = _bounded_newton_step(
            left_sums[0], left_sums[1], lower, upper
        )
        right_step, right_gain = _bounded_newton_step(
            right_sums[0], right_sums[1], lower, upper
        )
        is_valid = (np.minimum(left_sums[2], right_sums[2]) >= self.min_leaf) & (
            self.directions * (right_step - left_step) >= 0
        )
        gains = is_valid * (
            left_gain
            + right_gain
            - _bounded_newton_step(gradient.sum(), hessian.sum(), lower, upper)[1]
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_step[best] + right_step[best]) / 2)
            if gains[best] > 1e-6
            else None
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    min_samples_leaf: int = 2,
) -> Forest:
    """Fit boosted trees to 0/1 ``labels`` with logistic loss. With no training rows, the model always predicts 0.5.

    ``monotone_constraints`` has one entry per feature: 1 for non-decreasing, -1 for non-increasing, 0 for unconstrained.
    """
    builder = _TreeBuilder(
        features, labels, monotone_constraints, learning_rate, min_samples_leaf
    )
    roots = [builder.grow(np.arange(len(labels)), max_depth) for _ in range(num_trees)]
    return Forest(
        builder.bias, max_depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )
