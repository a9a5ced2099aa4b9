"""Fitted classifiers. Each stores its labels, scores a DataFrame, and can be saved and loaded."""

import io
import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.functions.vectors import to_matrix, to_vectors
from classgauge.operators.scoring import FAILED, SCORED, with_prediction
from classgauge.sources.files import Location

# Used as maxIter for Spark ML estimators that should stop only on their convergence tolerance.
UNLIMITED_ITERATIONS = 2**31 - 1


class TrainingError(RuntimeError):
    """Raised when no model can be fitted."""


def require_two_classes(labels: Sequence[str]) -> None:
    if len(labels) < 2:
        raise TrainingError(
            f"Training needs examples of at least two classes, but found {len(labels)}."
        )


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _transform_vectors(
    features: Column, width: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix function to batches of feature vectors, preserving nulls."""

    @F.arrow_udf("array<double>")
    def apply_model(vectors: pa.Array) -> pa.Array:
        return to_vectors(
            batch_fn(to_matrix(vectors, width)),
            vectors.is_valid().to_numpy(zero_copy_only=False),
        )

    return apply_model(features)


def _apply_sigmoid_layers(
    activations: np.ndarray, layers: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    for weights, bias in layers:
        activations = (1 + np.tanh((activations @ weights.T + bias) / 2)) / 2
    return activations


def _save_arrays(folder: Location, arrays: Sequence[np.ndarray]) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    (folder / "parameters.npz").write_bytes(buffer.getvalue())


def _load_arrays(folder: Location) -> list[np.ndarray]:
    return list(np.load(io.BytesIO((folder / "parameters.npz").read_bytes())).values())


def valid_features() -> Column:
    """Return the ``features`` column, set to null for rows with an ``error``."""
    return F.when(F.col("error").isNull(), F.col("features"))


def to_outcomes(df: DataFrame) -> DataFrame:
    """Convert items with a ``probs`` column to outcomes with a status and prediction."""
    status = F.when(F.col("error").isNull(), SCORED).otherwise(FAILED)
    return with_prediction(
        df.withColumnRenamed("label", "true_label")
        .withColumn("status", status)
        .drop("features")
    )


@dataclass(frozen=True, eq=False)
class Classifier(ABC):
    """Base class for fitted models. Every subclass exposes its feature dimension as ``width``.

    ``labels`` are sorted by code point, so ties resolve to the lowest label.
    For image models, ``preparation`` holds the preprocessing arguments for ``FeatureSource.pictures``.
    """

    labels: Sequence[str]
    preparation: dict | None = field(default=None, kw_only=True)

    def predict(self, df: DataFrame, name: str = "unnamed") -> DataFrame:
        """Return one outcome per row, with ``model`` set to ``name``. Rows with an ``error`` are marked as failed."""
        if not self.labels:
            df = df.withColumn("error", F.coalesce("error", F.lit("no_tags")))
        scored_df = self._with_probabilities(df)
        return to_outcomes(
            scored_df.withColumns(
                {"probs": self.by_label(F.col("probs")), "model": F.lit(name)}
            )
        )

    def by_label(self, probabilities: Column) -> Column:
        """Convert an array in ``labels`` order to a map keyed by label."""
        return F.map_from_arrays(
            F.lit(list(self.labels)).cast("array<string>"), probabilities
        )

    def save(self, folder: Location) -> None:
        """Save the model to a new folder. The metadata file is written last and acts as the commit marker."""
        self._save_parameters(folder)
        metadata = {
            "kind": type(self).__name__,
            "labels": list(self.labels),
            "preparation": self.preparation,
        }
        (folder / "model.json").write_atomically(
            json.dumps(metadata, ensure_ascii=False).encode()
        )

    @staticmethod
    def load(folder: Location) -> "Classifier":
        if not (folder / "model.json").exists():
            raise FileNotFoundError(f"No complete model is saved at {folder.path}.")
        metadata = json.loads((folder / "model.json").read_bytes())
        model_cls = {
            subclass.__name__: subclass for subclass in Classifier.__subclasses__()
        }[metadata["kind"]]
        return model_cls(
            metadata["labels"],
            *model_cls._load_parameters(folder),
            preparation=metadata["preparation"],
        )

    @abstractmethod
    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a ``probs`` array column in label order, null for rows with an error."""

    @abstractmethod
    def _save_parameters(self, folder: Location) -> None:
        """Save the subclass-specific fields."""

    @staticmethod
    @abstractmethod
    def _load_parameters(folder: Location) -> Sequence:
        """Load the subclass-specific fields, in constructor order."""


@dataclass(frozen=True, eq=False)
class Network(Classifier):
    """A feedforward network of (weights, bias) layers with sigmoid hidden activations and a softmax output.

    A single-layer network is a linear model.
    """

    layers: Sequence[tuple[np.ndarray, np.ndarray]]

    @property
    def width(self) -> int:
        return self.layers[0][0].shape[1]

    def probabilities(self, features: Column) -> Column:
        *hidden, (weights, bias) = self.layers

        def predict_batch(inputs: np.ndarray) -> np.ndarray:
            # Unlike matmul, einsum rounds identically for every row and label, which preserves exact ties.
            return softmax(
                np.einsum("ij,kj->ik", _apply_sigmoid_layers(inputs, hidden), weights)
                + bias
            )

        return _transform_vectors(features, self.width, predict_batch)

    def embedding(self, features: Column) -> Column:
        """Return the activations of the last hidden layer, rescaled to [-1, 1]."""
        hidden = self.layers[:-1]
        return _transform_vectors(
            features,
            self.width,
            lambda inputs: 2 * _apply_sigmoid_layers(inputs, hidden) - 1,
        )

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probs", self.probabilities(valid_features()))

    def _save_parameters(self, folder: Location) -> None:
        _save_arrays(folder, [array for layer in self.layers for array in layer])

    @staticmethod
    def _load_parameters(folder: Location) -> Sequence:
        arrays = _load_arrays(folder)
        return [list(zip(arrays[::2], arrays[1::2]))]


@dataclass(frozen=True, eq=False)
class Gaussians(Classifier):
    """A Gaussian mixture per label, in the shared subspace spanned by ``axes``.

    Every label has the same number of components, each with a mean, a whitening matrix and a log weight.
    If there are more features than axes, each label's ``slopes`` add a linear score for the residual dimensions.
    """

    axes: np.ndarray
    means: np.ndarray
    whitening: np.ndarray
    log_weights: np.ndarray
    slopes: np.ndarray | None = None

    @property
    def width(self) -> int:
        return len(self.axes)

    @property
    def clusters(self) -> int:
        return len(self.means) // len(self.labels)

    def cluster_scores(self, label_index: int, projected: np.ndarray) -> np.ndarray:
        """Return the weighted log density of each row under each mixture component of one label."""
        components = slice(
            label_index * self.clusters, (label_index + 1) * self.clusters
        )
        whitened = (projected - self.means[components, None]) @ self.whitening[
            components
        ]
        return (
            self.log_weights[components]
            - np.einsum("kij,kij->ik", whitened, whitened) / 2
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the unnormalized log probability of each label for each row of features."""
        projected = features @ self.axes
        component_scores = np.stack(
            [self.cluster_scores(i, projected) for i in range(len(self.labels))], axis=1
        )
        scores = np.logaddexp.reduce(component_scores, axis=2)
        return scores if self.slopes is None else scores + features @ self.slopes.T

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        probs = _transform_vectors(
            valid_features(), self.width, lambda inputs: softmax(self.scores(inputs))
        )
        return df.withColumn("probs", probs)

    def _save_parameters(self, folder: Location) -> None:
        arrays = self.axes, self.means, self.whitening, self.log_weights, self.slopes
        _save_arrays(folder, [array for array in arrays if array is not None])

    @staticmethod
    def _load_parameters(folder: Location) -> Sequence:
        return _load_arrays(folder)


@dataclass(frozen=True, eq=False)
class SparkModel(Classifier):
    """A fitted ``pyspark.ml`` pipeline that reads ``features`` and outputs ``probability``."""

    fitted: PipelineModel
    width: int

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        # Spark ML models reject nulls, so score invalid rows as zero vectors and mask their results afterwards.
        vector = array_to_vector(
            F.coalesce(valid_features(), F.array_repeat(F.lit(0.0), self.width))
        )
        probs = F.when(F.col("error").isNull(), vector_to_array(F.col("probability")))
        return self.fitted.transform(df.withColumn("features", vector)).select(
            *df.columns, probs.alias("probs")
        )

    def _save_parameters(self, folder: Location) -> None:
        self.fitted.save((folder / "stages").path)
        _save_arrays(folder, [np.array(self.width)])

    @staticmethod
    def _load_parameters(folder: Location) -> Sequence:
        return PipelineModel.load((folder / "stages").path), int(
            _load_arrays(folder)[0]
        )
