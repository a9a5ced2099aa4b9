"""Export a network to ONNX for inference outside Spark.

The graph needs only three operators, so the protobuf message is encoded directly.
The integer tags are the field numbers from the public ``onnx.proto``.
"""

import json

import numpy as np

from classgauge.models.classifiers import Network

_IR_VERSION, _OPSET, _FLOAT = 8, 13, 1


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(op_type: str, inputs: list[str], output: str) -> tuple[int, bytes]:
    return 1, _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type)
    )


def _encode_initializer(name: str, tensor: np.ndarray) -> tuple[int, bytes]:
    dims = ((1, size) for size in tensor.shape)
    return 5, _encode_message(
        *dims, (2, _FLOAT), (8, name), (9, tensor.astype("<f4").tobytes())
    )


def _encode_value_info(name: str, n_columns: int) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "rows"))), (1, _encode_message((1, n_columns)))
    )
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, _FLOAT), (2, shape)))))
    )


def to_onnx(network: Network) -> bytes:
    """Serialize the network as an ONNX model with input ``features`` and output ``probabilities``.

    The labels and preprocessing arguments are stored as model metadata.
    """
    graph_fields, input_name = [], "features"
    for depth, (weights, bias) in enumerate(network.layers, 1):
        is_output_layer = depth == len(network.layers)
        output_name = "probabilities" if is_output_layer else f"layer{depth}"
        graph_fields += [
            _encode_initializer(f"weights{depth}", weights.T),
            _encode_initializer(f"bias{depth}", bias),
            _encode_node(
                "Gemm",
                [input_name, f"weights{depth}", f"bias{depth}"],
                f"scores{depth}",
            ),
            _encode_node(
                "Softmax" if is_output_layer else "Sigmoid",
                [f"scores{depth}"],
                output_name,
            ),
        ]
        input_name = output_name
    graph = _encode_message(
        *graph_fields,
        (2, "classifier"),
        (11, _encode_value_info("features", network.layers[0][0].shape[1])),
        (12, _encode_value_info("probabilities", len(network.labels))),
    )
    metadata = {"labels": list(network.labels), "preparation": network.preparation}
    metadata_props = (
        (14, _encode_message((1, key), (2, json.dumps(value))))
        for key, value in metadata.items()
    )
    return _encode_message(
        (1, _IR_VERSION), (7, graph), (8, _encode_message((2, _OPSET))), *metadata_props
    )
