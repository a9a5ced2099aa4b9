"""Fast training with linear and quadratic discriminant analysis (LDA and QDA).

The sufficient statistics for LDA are each class's count and feature sum, plus one Gram
matrix over all classes. A single pass computes them for every cross-validation fold, without
shuffling the examples. QDA needs one more pass to compute a Gram matrix per class along a
bounded number of principal axes, and any number of QDA models can share the result.
In the residual dimensions, QDA separates classes by their means, using the pooled covariance.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgauge.functions.vectors import to_matrix
from classgauge.models.classifiers import Gaussians, Network, require_two_classes
from classgauge.models.sums import Terms, sum_arrays

MAX_QDA_COMPONENTS = 64

# Fraction of the median variance added to every variance, so fitting works with few examples or constant features.
_RIDGE = 1e-3
# Variances below this fraction of the features' mean square are treated as rounding noise.
_NOISE_FLOOR = 1e-12


@dataclass(frozen=True)
class Moments:
    """Per-label sums of (1, features), and the sum of the features' outer products over all examples."""

    sums: Mapping[str, np.ndarray]
    products: np.ndarray


@dataclass(frozen=True)
class ProjectedClassMoments:
    """Projection axes (as columns) and per-label sums of the outer products of (1, projected features).

    A class with several mixture components has a stack of these sums, one per component.
    ``moments`` holds the unprojected moments of the same examples.
    """

    axes: np.ndarray
    products: Mapping[str, np.ndarray]
    moments: Moments


def iter_row_groups(
    batch: pa.RecordBatch, *columns: str
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Group the batch by the given columns and return an iterator of (key, row indices) pairs."""
    indexed = pa.table(batch.select(columns)).append_column(
        "place", pa.array(np.arange(len(batch)))
    )
    groups = indexed.group_by(list(columns), use_threads=False).aggregate(
        [("place", "list")]
    )
    keys = zip(*(groups[name].to_pylist() for name in columns))
    return zip(keys, (indices.values.to_numpy() for indices in groups["place_list"]))


def compute_fold_moments(examples: DataFrame, width: int) -> dict[int, Moments]:
    """Compute the moments of every ``fold`` in a single pass over the examples."""

    def compute_partial_sums(batch: pa.RecordBatch) -> Terms:
        features = to_matrix(batch["features"], width)
        for key, indices in iter_row_groups(batch, "fold"):
            yield key, features[indices].T @ features[indices]
        for key, indices in iter_row_groups(batch, "fold", "label"):
            yield key, np.append(len(indices), features[indices].sum(axis=0))

    totals = sum_arrays(
        examples.select("fold", "label", "features"), compute_partial_sums
    )

    def build_moments(fold: int) -> Moments:
        sums = {
            key[1]: total
            for key, total in totals.items()
            if key[0] == fold and len(key) > 1
        }
        return Moments(sums, totals[(fold,)].reshape(width, width))

    return {key[0]: build_moments(key[0]) for key in totals if len(key) == 1}


def class_moments(examples: DataFrame, width: int) -> Moments:
    """Compute the moments over all examples."""
    return merge_moments(
        compute_fold_moments(examples.withColumn("fold", F.lit(0)), width).values()
    )


def merge_moments(partials: Iterable[Moments]) -> Moments:
    """Combine the moments of several sets of examples."""
    sums, products = {}, np.float64(0)
    for partial in partials:
        products = products + partial.products
        for label, total in partial.sums.items():
            sums[label] = sums.get(label, 0.0) + total
    return Moments(sums, products)


class _PooledEstimates:
    """Class counts, means and log priors, and the regularized pooled covariance."""

    def __init__(self, moments: Moments):
        self.labels = sorted(moments.sums)
        require_two_classes(self.labels)
        sums = np.stack([moments.sums[label] for label in self.labels])
        self.counts = sums[:, 0]
        self.means = sums[:, 1:] / sums[:, :1]
        pooled_cov = (moments.products - sums[:, 1:].T @ self.means) / self.counts.sum()
        variances = np.linalg.eigvalsh(pooled_cov)
        variances = variances[
            variances > _NOISE_FLOOR * moments.products.trace() / self.counts.sum()
        ]
        # Use the median because a single outlier or large-scale feature would dominate the mean.
        self.floor = _RIDGE * (np.median(variances) if variances.size else 1.0)
        self.pooled = pooled_cov + self.floor * np.eye(len(pooled_cov))
        self.log_priors = np.log(self.counts / self.counts.sum())


def class_shapes(
    examples: DataFrame, moments: Moments, most_axes: int = MAX_QDA_COMPONENTS
) -> ProjectedClassMoments:
    """Compute per-class moments along at most ``most_axes`` leading principal axes of the examples."""
    stats = _PooledEstimates(moments)
    mean = stats.counts @ stats.means / stats.counts.sum()
    axes = np.linalg.eigh(moments.products / stats.counts.sum() - np.outer(mean, mean))[
        1
    ][:, -most_axes:]

    def compute_partial_sums(batch: pa.RecordBatch) -> Terms:
        design = np.insert(
            to_matrix(batch["features"], len(axes)) @ axes, 0, 1.0, axis=1
        )
        return (
            (key, design[indices].T @ design[indices])
            for key, indices in iter_row_groups(batch, "label")
        )

    totals = sum_arrays(examples.select("label", "features"), compute_partial_sums)
    products = {
        label: total.reshape(axes.shape[1] + 1, -1)
        for (label,), total in totals.items()
    }
    return ProjectedClassMoments(axes, products, moments)


def fit_linear_discriminant(moments: Moments) -> Network:
    """Fit an LDA model, in which all classes share one covariance matrix."""
    stats = _PooledEstimates(moments)
    weights = stats.means @ np.linalg.pinv(stats.pooled, hermitian=True)
    bias = stats.log_priors - (weights * stats.means).sum(axis=1) / 2
    return Network(stats.labels, [(weights, bias)])


def _residual_linear_terms(
    projected: ProjectedClassMoments,
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights and biases for the residual dimensions: the full LDA scores minus the projected ones."""
    stats = _PooledEstimates(projected.moments)
    axes = projected.axes
    projected_precision = (
        axes @ np.linalg.pinv(axes.T @ stats.pooled @ axes, hermitian=True) @ axes.T
    )
    weights = stats.means @ (
        np.linalg.pinv(stats.pooled, hermitian=True) - projected_precision
    )
    return weights, -(weights * stats.means).sum(axis=1) / 2


def fit_quadratic_discriminant(
    projected: ProjectedClassMoments, pooling: float = 1.0
) -> Gaussians:
    """Fit a QDA model with one covariance matrix per class or mixture component.

    Each covariance is shrunk toward the pooled one, which is weighted as ``pooling`` pseudo-examples per axis.
    """
    labels = sorted(projected.products)
    sums = np.concatenate(
        [np.array(projected.products[label], ndmin=3) for label in labels]
    )
    stats = _PooledEstimates(
        Moments(dict(enumerate(sums[:, 0])), sums[:, 1:, 1:].sum(axis=0))
    )
    scatters = sums[:, 1:, 1:] - sums[:, 1:, :1] * stats.means[:, None, :]
    n_pseudo = pooling * len(stats.pooled)
    variances, eigvecs = np.linalg.eigh(
        (scatters + n_pseudo * stats.pooled) / (stats.counts + n_pseudo)[:, None, None]
    )
    variances = np.maximum(variances, stats.floor)
    log_weights = stats.log_priors - np.log(variances).sum(axis=1) / 2
    whitening = eigvecs / np.sqrt(variances)[:, None, :]
    slopes, bias = (
        _residual_linear_terms(projected)
        if projected.axes.shape[1] < len(projected.axes)
        else (None, np.zeros(len(labels)))
    )
    log_weights += bias.repeat(len(sums) // len(labels))
    return Gaussians(
        labels, projected.axes, stats.means, whitening, log_weights, slopes
    )


def fit_default_model(examples: DataFrame, width: int) -> Network:
    """Fit the default model, LDA, which has no hyperparameters to tune."""
    return fit_linear_discriminant(class_moments(examples, width))
