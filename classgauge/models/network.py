"""Import, pretraining and transfer learning for small image classification networks."""

import math
from collections.abc import Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from classgauge.models.classifiers import (
    UNLIMITED_ITERATIONS,
    Network,
    require_two_classes,
)
from classgauge.models.discriminant import fit_default_model
from classgauge.runtime import collect_bounded

Layer = tuple[np.ndarray, np.ndarray]


class MalformedNetworkError(ValueError):
    """Raised when a table's rows do not form a complete, valid network."""


def _convert_to_sigmoid_inputs(layer: Layer) -> Layer:
    """Convert a layer from tanh inputs to sigmoid inputs, using tanh(z) = 2 * sigmoid(2 * z) - 1."""
    weights, bias = layer
    return 2 * weights, bias - weights.sum(axis=1)


def _find_layer_error(layers: list[list[Row]]) -> str | None:
    layer_ids = [units[0].layer for units in layers]
    if (
        len(layers) < 2
        or layer_ids != list(range(1, len(layers) + 1))
        or not all(row.tag_name for row in layers[-1])
    ):
        return "a layer is missing"
    if any([row.unit for row in units] != list(range(len(units))) for units in layers):
        return "a unit is missing or repeated"
    if len({row.tag_name for row in layers[-1]}) < len(layers[-1]):
        return "a tag repeats"
    n_pixels = max(math.isqrt(len(layers[0][0].weights or ())), 1) ** 2
    if any(
        len(row.weights or ()) != dim
        for units, dim in zip(layers, [n_pixels, *map(len, layers)])
        for row in units
    ):
        return "a list of weights has the wrong length"
    if not all(
        np.isfinite(np.array([row.bias, *row.weights], float)).all()
        for units in layers
        for row in units
    ):
        return "a number is null or not finite"
    return None


def import_network(networks_df: DataFrame, name: str) -> Network:
    """Load the named tanh network from a ``picture_networks`` table. The network takes plain square thumbnails."""
    units_df = (
        networks_df.filter(F.col("network") == name).distinct().orderBy("layer", "unit")
    )
    by_layer = [
        list(units)
        for _, units in groupby(
            collect_bounded(units_df, "units"), lambda row: row.layer
        )
    ]
    if error := _find_layer_error(by_layer):
        raise MalformedNetworkError(f"The network {name!r} is malformed: {error}.")
    by_layer[-1].sort(key=lambda row: row.tag_name)
    first, *rest = (
        tuple(np.array([row[col] for row in units]) for col in ("weights", "bias"))
        for units in by_layer
    )
    *hidden, output_layer = first, *map(_convert_to_sigmoid_inputs, rest)
    layers = [*((2 * weights, 2 * bias) for weights, bias in hidden), output_layer]
    preprocessing = {"side": math.isqrt(first[0].shape[1]), "plain": True}
    return Network(
        [row.tag_name for row in by_layer[-1]], layers, preparation=preprocessing
    )


def export_network(spark: SparkSession, network: Network, name: str) -> DataFrame:
    """Export an equivalent tanh network in the ``picture_networks`` schema. Inverse of ``import_network``."""
    *hidden, output_layer = network.layers
    first, *rest = *((weights / 2, bias / 2) for weights, bias in hidden), output_layer
    layers = [
        first,
        *((weights / 2, bias + weights.sum(axis=1) / 2) for weights, bias in rest),
    ]
    tags = [*([""] * len(bias) for _, bias in hidden), network.labels]
    rows = [
        {
            "network": name,
            "layer": depth,
            "unit": unit,
            "tag_name": tag,
            "bias": bias[unit],
            "weights": weights[unit],
        }
        for depth, ((weights, bias), layer_tags) in enumerate(zip(layers, tags), 1)
        for unit, tag in enumerate(layer_tags)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def collect_labels(examples: DataFrame) -> list[str]:
    return sorted(
        row.label
        for row in collect_bounded(examples.select("label").distinct(), "labels")
    )


def init_random_network(
    examples: DataFrame, preprocessing: dict, hidden_sizes: Sequence[int], seed: int
) -> Network:
    """Randomly initialize a network for the examples' labels and the thumbnail size in ``preprocessing``."""
    labels = collect_labels(examples)
    require_two_classes(labels)
    rng = np.random.default_rng(seed)
    layers = [
        (rng.normal(0, fan_in**-0.5, (fan_out, fan_in)), np.zeros(fan_out))
        for fan_in, fan_out in pairwise(
            [preprocessing["side"] ** 2, *hidden_sizes, len(labels)]
        )
    ]
    return Network(labels, layers, preparation=preprocessing)


def fit_new_head(
    pretrained: Network, examples: DataFrame, labels: Sequence[str]
) -> Network:
    """Freeze the hidden layers and fit a new output layer for the examples' ``labels`` in a single pass."""
    *hidden, (weights, _) = pretrained.layers
    if len(labels) == 1:
        return Network(
            labels,
            [*hidden, (0 * weights[:1], np.zeros(1))],
            preparation=pretrained.preparation,
        )
    head = fit_default_model(
        examples.withColumn("features", pretrained.embedding(F.col("features"))),
        weights.shape[1],
    )
    return Network(
        head.labels,
        [*hidden, _convert_to_sigmoid_inputs(head.layers[0])],
        preparation=pretrained.preparation,
    )


def train_network(network: Network, examples: DataFrame, tolerance: float) -> Network:
    """Train all layers with Spark ML, starting from the weights of ``network``.

    Training stops when the loss improves by less than ``tolerance`` times the initial loss over 20 iterations.
    """
    sizes = [network.layers[0][0].shape[1], *(len(bias) for _, bias in network.layers)]
    # Spark ML stores all weights in a single column-major vector.
    params = np.concatenate(
        [array.ravel(order="F") for layer in network.layers for array in layer]
    )
    indexed_df = StringIndexerModel.from_labels(
        list(network.labels), "label", "label_no"
    ).transform(examples)
    mlp = MultilayerPerceptronClassifier(
        labelCol="label_no", layers=sizes, initialWeights=Vectors.dense(params)
    )
    mlp.setMaxIter(UNLIMITED_ITERATIONS).setTol(tolerance)
    params = mlp.fit(
        indexed_df.select("label_no", array_to_vector("features").alias("features"))
    ).weights.toArray()
    layers = []
    for fan_in, fan_out in pairwise(sizes):
        weights, bias, params = np.split(
            params, [fan_in * fan_out, (fan_in + 1) * fan_out]
        )
        layers.append((weights.reshape(fan_in, fan_out).T.copy(), bias))
    return Network(network.labels, layers, preparation=network.preparation)
