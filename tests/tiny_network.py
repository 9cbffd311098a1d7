"""A synthetic single-layer ONNX model for tests, in the directory layout of an exported transformer.

It encodes the token weights, so its scores must match those of the linear model.
"""

import json
from pathlib import Path

import numpy as np

from reviewtide.models.sentiment import TIE_BREAK_ORDER, TOKEN_PATTERN, WEIGHT_UNIT

SPECIAL_TOKENS = ["[PAD]", "[UNK]"]
# ONNX tensor element types (TensorProto.DataType).
INT64, DOUBLE = 7, 11


def write_onnx_model(weight_rows: list, model_dir: Path) -> str:
    token_weights = [[0, 0, 0]] * len(SPECIAL_TOKENS)
    token_weights += [
        [row[f"{label}_weight"] for label in TIE_BREAK_ORDER] for row in weight_rows
    ]
    id2label = {index: label.title() for index, label in enumerate(TIE_BREAK_ORDER)}
    file_contents = {
        "model.onnx": _build_onnx_model(np.array(token_weights, dtype="<f8")),
        "tokenizer.json": _build_tokenizer_json(
            SPECIAL_TOKENS + [row["token"] for row in weight_rows]
        ).encode(),
        "config.json": json.dumps({"id2label": id2label, "pad_token_id": 0}).encode(),
    }
    for filename, content in file_contents.items():
        (model_dir / filename).write_bytes(content)
    return str(model_dir)


def _build_tokenizer_json(vocabulary: list[str]) -> str:
    from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

    token_ids = {token: index for index, token in enumerate(vocabulary)}
    tokenizer = Tokenizer(models.WordLevel(token_ids, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(TOKEN_PATTERN), "removed", invert=True
    )
    return tokenizer.to_str()


def _build_onnx_model(token_weights: np.ndarray) -> bytes:
    """Serialize a model that computes logits = sum of unmasked token weights / WEIGHT_UNIT.

    The integer keys are field numbers from onnx.proto.
    """

    def make_tensor(name: str, values: np.ndarray) -> bytes:
        return _encode_protobuf_message(
            {1: list(values.shape), 2: DOUBLE, 8: name, 9: values.tobytes()}
        )

    def make_value_info(name: str, element_type: int) -> bytes:
        return _encode_protobuf_message(
            {
                1: name,
                2: _encode_protobuf_message(
                    {1: _encode_protobuf_message({1: element_type})}
                ),
            }
        )

    def make_node(
        op_type: str, inputs: list[str], output: str, *attributes: dict
    ) -> bytes:
        return _encode_protobuf_message(
            {
                1: inputs,
                2: output,
                4: op_type,
                5: list(map(_encode_protobuf_message, attributes)),
            }
        )

    graph = {
        1: [
            make_node("Gather", ["evidence", "input_ids"], "per_token"),
            make_node("Cast", ["attention_mask"], "mask", {1: "to", 3: DOUBLE, 20: 2}),
            make_node(
                "Einsum",
                ["per_token", "mask"],
                "sums",
                {1: "equation", 4: "btc,bt->bc", 20: 3},
            ),
            make_node("Div", ["sums", "unit"], "logits"),
        ],
        2: "token_weights",
        5: [
            make_tensor("evidence", token_weights),
            make_tensor("unit", np.array([WEIGHT_UNIT], dtype="<f8")),
        ],
        11: [
            make_value_info("input_ids", INT64),
            make_value_info("attention_mask", INT64),
        ],
        12: make_value_info("logits", DOUBLE),
    }
    return _encode_protobuf_message(
        {1: 8, 7: _encode_protobuf_message(graph), 8: _encode_protobuf_message({2: 17})}
    )


def _encode_protobuf_message(fields: dict[int, object]) -> bytes:
    """Encode integers, strings and nested messages as a protobuf message.

    Implemented by hand because the onnx package is not available.
    """
    encoded = b""
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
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


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
