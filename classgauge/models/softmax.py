"""Resumable softmax regression, fitted to a guaranteed tolerance.

Spark ML's logistic regression neither regularises the bias nor resumes from saved parameters,
so this module has its own optimisation loop. Each step costs one pass over the examples, which yields
the loss, the gradient and a Hessian approximation: one vector per class and one shared matrix.
L-BFGS preconditioned with that approximation converges in about a dozen steps.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from classgauge.functions.vectors import to_matrix
from classgauge.models.classifiers import Network, TrainingError, softmax
from classgauge.models.sums import Terms, sum_arrays
from classgauge.runtime import collect_bounded
from classgauge.sources.files import Journal

_LBFGS_HISTORY_SIZE = 20
_MAX_BACKTRACKING_STEPS = 40
_SUFFICIENT_DECREASE = 1e-4
# Decay of the preconditioner's moving average. Outliers make the curvature fluctuate between steps, so it is smoothed.
_CURVATURE_THRESHOLD = 0.8


@dataclass(frozen=True)
class SoftmaxFit:
    model: Network
    examples: dict[str, int]
    objective: float
    iterations: int


@dataclass(frozen=True)
class _ObjectiveState:
    """Parameters (one row of bias and weights per label) with the objective, gradient and curvature at that point.

    With each example weighted by the label's predictive variance p * (1 - p), ``centres`` holds each label's sum of
    (1, features), and ``products`` holds the sum of their outer products over all labels.
    """

    parameters: np.ndarray
    objective: float
    gradient: np.ndarray
    centres: np.ndarray
    products: np.ndarray
    penalty: float
    lowest_possible: float

    @cached_property
    def _curvature(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shared eigenbasis and each label's approximate Hessian in it, as a diagonal plus a rank-one term."""
        weights = np.maximum(self.centres[:, :1], np.finfo(float).tiny)
        vectors = self.centres / np.sqrt(weights)
        eigenvalues, eigenvectors = np.linalg.eigh(self.products - vectors.T @ vectors)
        return (
            eigenvectors,
            weights / weights.sum() * np.maximum(eigenvalues, 0) + 2 * self.penalty,
            vectors @ eigenvectors,
        )

    def scaled(self, direction: np.ndarray) -> np.ndarray:
        """Apply the approximate inverse Hessian, then centre across labels, as softmax is invariant to a common shift."""
        eigenvectors, diagonals, vectors = self._curvature
        scaled_direction = direction @ eigenvectors / diagonals
        scaled_vectors = vectors / diagonals
        correction = (vectors * scaled_direction).sum(axis=1, keepdims=True) / (
            1 + (vectors * scaled_vectors).sum(axis=1, keepdims=True)
        )
        per_label = (scaled_direction - correction * scaled_vectors) @ eigenvectors.T
        return per_label - per_label.mean(axis=0)


def _evaluate_objective(
    examples: DataFrame, labels: list[str], penalty: float, parameters: np.ndarray
) -> _ObjectiveState:
    params_per_label = parameters.shape[1]

    def compute_terms(batch: pa.RecordBatch) -> Terms:
        design_matrix = np.insert(
            to_matrix(batch["features"], params_per_label - 1), 0, 1.0, axis=1
        )
        target_indices = (
            np.arange(len(design_matrix)),
            pc.index_in(batch["label"], pa.array(labels)).to_numpy(),
        )
        logits = design_matrix @ parameters.T
        probs = softmax(logits)
        loss = logits.max(axis=1) - np.log(probs.max(axis=1)) - logits[target_indices]
        yield ("loss",), np.array([loss.sum(), len(design_matrix)])
        variances = probs * (1 - probs)
        probs[target_indices] -= 1
        yield ("gradient",), probs.T @ design_matrix
        yield ("centres",), variances.T @ design_matrix
        yield ("products",), (design_matrix.T * variances.sum(axis=1)) @ design_matrix

    sums = sum_arrays(examples, compute_terms)
    loss, count = sums[("loss",)]
    means = (
        sums[(name,)].reshape(-1, params_per_label) / count
        for name in ("gradient", "centres", "products")
    )
    gradient, centres, products = means
    objective = float(loss / count + penalty * np.square(parameters).sum())
    gradient = gradient + 2 * penalty * parameters
    # The L2 penalty makes the objective strongly convex, so the gradient norm gives a lower bound on the optimum.
    lower_bound = objective - np.square(gradient).sum() / (4 * penalty)
    return _ObjectiveState(
        parameters, objective, gradient, centres, products, penalty, lower_bound
    )


def _lbfgs_direction(point: _ObjectiveState, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over past (step, gradient change) pairs."""
    direction, alphas = -point.gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = point.scaled(direction)
    if history:
        step, grad_delta = history[-1]
        direction *= np.vdot(step, grad_delta) / np.vdot(
            grad_delta, point.scaled(grad_delta)
        )
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta)
        )
    return direction


def _next_point(
    evaluate: Callable[[np.ndarray], _ObjectiveState],
    point: _ObjectiveState,
    history: deque,
) -> _ObjectiveState:
    step = _lbfgs_direction(point, history)
    for _ in range(_MAX_BACKTRACKING_STEPS):
        trial = evaluate(point.parameters + step)
        if trial.objective < point.objective + _SUFFICIENT_DECREASE * np.vdot(
            step, point.gradient
        ):
            history.append((step, trial.gradient - point.gradient))
            return replace(
                trial,
                centres=_CURVATURE_THRESHOLD * point.centres
                + (1 - _CURVATURE_THRESHOLD) * trial.centres,
                products=_CURVATURE_THRESHOLD * point.products
                + (1 - _CURVATURE_THRESHOLD) * trial.products,
                lowest_possible=max(point.lowest_possible, trial.lowest_possible),
            )
        step = step / 2
    raise TrainingError(
        f"The fit stalled at an objective of {point.objective} before reaching the tolerance."
    )


def fit_softmax(
    examples: DataFrame, width: int, journal: Journal, penalty: float, tolerance: float
) -> SoftmaxFit:
    """Minimise mean log loss plus ``penalty`` times the squared L2 norm of the parameters, to a relative ``tolerance``.

    Parameters are checkpointed to ``journal`` after every step, and a fit with the same labels and width
    resumes from the latest checkpoint.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be positive.")
    examples = examples.select("label", "features").persist()
    try:
        counts = dict(
            sorted(collect_bounded(examples.groupBy("label").count(), "labels"))
        )
        if not counts:
            raise TrainingError("There are no examples to train on.")
        labels = list(counts)
        entry_no, saved_state = journal.latest()
        if (
            saved_state.get("labels") == labels
            and len(saved_state["parameters"][0]) == width + 1
        ):
            initial_params, iterations = (
                np.array(saved_state["parameters"]),
                saved_state["iterations"],
            )
        else:
            log_counts = np.log(list(counts.values()))
            initial_params, iterations = (
                np.pad((log_counts - log_counts.mean())[:, None], [(0, 0), (0, width)]),
                0,
            )

        evaluate = partial(_evaluate_objective, examples, labels, penalty)
        point, history = evaluate(initial_params), deque(maxlen=_LBFGS_HISTORY_SIZE)
        while point.objective > (1 + tolerance) * point.lowest_possible:
            point, iterations, entry_no = (
                _next_point(evaluate, point, history),
                iterations + 1,
                entry_no + 1,
            )
            journal.add(
                entry_no,
                {
                    "labels": labels,
                    "parameters": point.parameters.tolist(),
                    "iterations": iterations,
                },
            )
    finally:
        examples.unpersist()
    model = Network(labels, [(point.parameters[:, 1:], point.parameters[:, 0])])
    return SoftmaxFit(model, counts, point.objective, iterations)
