"""A small nonlinear network with fixed weights, implemented in NumPy and as an ONNX model.

The protobuf messages are encoded manually, using field numbers from the public ONNX schema.
"""

import numpy as np

_RNG = np.random.default_rng(7)
HIDDEN_WEIGHTS = _RNG.normal(0, 1, (16, 12)).astype("<f4")
HEAD_WEIGHTS = _RNG.normal(0, 0.1, (12, 136)).astype("<f4")


def predict(image: np.ndarray) -> np.ndarray:
    pooled = (image / 127.5 - 1).reshape(4, 56, 4, 56).mean(axis=(1, 3)).ravel()
    return np.tanh(pooled @ HIDDEN_WEIGHTS) @ HEAD_WEIGHTS


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_batch_value_info(name: str, *dims: int) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "n"))),
        *((1, _encode_message((1, dim))) for dim in dims),
    )
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, 1), (2, shape)))))
    )


def _encode_initializer(name: str, values: np.ndarray) -> bytes:
    return _encode_message(
        *((1, dim) for dim in values.shape), (2, 1), (8, name), (9, values.tobytes())
    )


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: list[int]
) -> bytes:
    attribute_fields = (
        (5, _encode_message((1, name), *((8, value) for value in values), (20, 7)))
        for name, values in attributes.items()
    )
    return _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def build_onnx_model(outputs: int = 136) -> bytes:
    nodes = [
        _encode_node(
            "AveragePool", ["frames"], "cells", kernel_shape=[56, 56], strides=[56, 56]
        ),
        _encode_node("Flatten", ["cells"], "flat"),
        _encode_node("MatMul", ["flat", "hidden"], "mixed"),
        _encode_node("Tanh", ["mixed"], "bent"),
        _encode_node("MatMul", ["bent", "head"], "points"),
    ]
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "tiny"),
        (5, _encode_initializer("hidden", HIDDEN_WEIGHTS)),
        (5, _encode_initializer("head", HEAD_WEIGHTS[:, :outputs])),
        (11, _encode_batch_value_info("frames", 1, 224, 224)),
        (12, _encode_batch_value_info("points", outputs)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
