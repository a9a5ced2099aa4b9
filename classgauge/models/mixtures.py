"""Mixture discriminant analysis: several Gaussians per class, for multimodal classes such as mirrored poses.

See Hastie and Tibshirani, "Discriminant analysis by Gaussian mixtures" (1996). Each expectation-maximization (EM)
step takes one pass over the examples without shuffling them, and any number of models can share that pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from classgauge.functions.vectors import to_matrix
from classgauge.models.classifiers import Gaussians, softmax
from classgauge.models.discriminant import (
    ProjectedClassMoments,
    Moments,
    fit_quadratic_discriminant,
    iter_row_groups,
)
from classgauge.models.sums import Terms, sum_arrays

# Minimum responsibility of each component for every example in its class, so that no component becomes empty.
_MIN_COMPONENT_WEIGHT = 1e-9


@dataclass(frozen=True)
class MixtureSettings:
    clusters: int
    pooling: float
    start: int

    def __str__(self) -> str:
        return f"mixture of {self.clusters} Gaussians per class, pooling {self.pooling:g}, start {self.start}"


def generate_mixture_settings(seed: int) -> Iterator[MixtureSettings]:
    """Yield random hyperparameters indefinitely. The maximum component count grows with the number of trials."""
    rng = np.random.default_rng(seed)
    for trial in count(1):
        n_components = rng.integers(2, max(math.log2(trial), 3), endpoint=True)
        yield MixtureSettings(
            int(n_components), round(2 ** rng.uniform(-1, 7), 2), trial
        )


def initialize_mixture(base: Gaussians, settings: MixtureSettings) -> Gaussians:
    """Split each class's Gaussian into symmetric pairs of narrower components, mostly along high-variance axes."""
    stddevs = 1 / np.linalg.norm(base.whitening, axis=1)[:, None]
    noise = np.random.default_rng(settings.start).normal(
        size=(len(stddevs), settings.clusters, stddevs.shape[2])
    )
    noise *= (stddevs / stddevs.max(axis=2, keepdims=True)) ** 6
    indices = np.arange(settings.clusters)
    directions = (noise / np.linalg.norm(noise, axis=2, keepdims=True))[
        :, indices // 2
    ] * (-1) ** indices[:, None]
    means = base.means[:, None] + (directions * stddevs**2) @ base.whitening.mT
    whitening, log_weights = (
        param.repeat(settings.clusters, axis=0)
        for param in (base.whitening, base.log_weights)
    )
    return replace(
        base,
        means=np.concatenate(means),
        whitening=3 * whitening,
        log_weights=log_weights,
    )


def improve_all(
    models: Sequence[Gaussians],
    poolings: Sequence[float],
    split_examples: DataFrame,
    moments: Moments,
) -> tuple[list[Gaussians], list[int]]:
    """Run one EM step for every model on the ``train`` split and evaluate on the ``test`` split, in a single pass.

    Return the updated models and each model's number of correct test predictions before the update.
    The models must share the same axes and labels. ``moments`` are those of the train split.
    """
    axes = models[0].axes
    labels = list(models[0].labels)
    label_to_index = {label: index for index, label in enumerate(labels)}

    def compute_responsibilities(
        model: Gaussians, label: str, projected: np.ndarray
    ) -> np.ndarray:
        if label not in label_to_index:
            return np.full((len(projected), model.clusters), 1 / model.clusters)
        return (
            softmax(model.cluster_scores(label_to_index[label], projected))
            + _MIN_COMPONENT_WEIGHT
        )

    def compute_partial_sums(batch: pa.RecordBatch) -> Terms:
        features = to_matrix(batch["features"], len(axes))
        for (split, label), indices in iter_row_groups(batch, "split", "label"):
            if split == "train":
                design = np.insert(features[indices] @ axes, 0, 1.0, axis=1)
                responsibilities = np.hstack(
                    [
                        compute_responsibilities(model, label, design[:, 1:])
                        for model in models
                    ]
                )
                yield (label,), np.array(
                    [design.T * weights @ design for weights in responsibilities.T]
                )
        is_test = pc.equal(batch["split"], "test").to_numpy(zero_copy_only=False)
        if is_test.any():
            y_true = (
                pc.index_in(batch["label"].filter(is_test), pa.array(labels))
                .fill_null(-1)
                .to_numpy()
            )
            yield (), np.array(
                [
                    (model.scores(features[is_test]).argmax(axis=1) == y_true).sum()
                    for model in models
                ]
            )

    totals = sum_arrays(
        split_examples.select("split", "label", "features"), compute_partial_sums
    )
    dim = axes.shape[1] + 1
    correct_counts, updated_models, offset = (
        totals.pop((), np.zeros(len(models))),
        [],
        0,
    )
    for model, pooling in zip(models, poolings):
        products = {
            label: sums.reshape(-1, dim, dim)[offset : offset + model.clusters]
            for (label,), sums in totals.items()
        }
        updated_models.append(
            fit_quadratic_discriminant(
                ProjectedClassMoments(axes, products, moments), pooling
            )
        )
        offset += model.clusters
    return updated_models, correct_counts.astype(int).tolist()
