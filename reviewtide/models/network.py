"""Sentiment scoring with a pretrained neural network, such as a transformer exported to ONNX.

Executors need the optional packages ``onnxruntime`` and ``tokenizers``.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, repartition_by_row_count
from reviewtide.models.sentiment import MAX_CHARACTERS, MAX_TOKENS
from reviewtide.schemas import DOUBLE, STRING, record

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
MAX_MODEL_BYTES = 1_000_000_000
BATCH_SIZE = 32
# A few minutes of transformer inference on one core.
TEXTS_PER_TASK = 20_000
RESULT_SCHEMA = record(sentiment_label=STRING, sentiment_score=DOUBLE)


@dataclass(frozen=True)
class OnnxSentimentModel:
    """An ONNX text classifier stored in a shared folder and loaded once per Python worker.

    The folder contains ``model.onnx`` (mapping ``input_ids`` and ``attention_mask`` to logits),
    ``tokenizer.json``, and ``config.json`` with ``id2label`` and ``pad_token_id``. Each core loads
    its own copy, so the model is rejected if its files total more than ``max_model_bytes``.
    Increase the limit if your executors have enough memory.
    """

    folder: str
    batch_size: int = BATCH_SIZE
    max_characters: int = MAX_CHARACTERS
    max_tokens: int = MAX_TOKENS
    max_model_bytes: int = MAX_MODEL_BYTES

    def score(self, texts_df: DataFrame) -> DataFrame:
        """Return the predicted label, in lower case, and its probability for each text."""
        make_predict_fn = partial(
            _load_classifier, self._broadcast(texts_df.sparkSession), self.max_tokens
        )
        classify_udf = predict_batch_udf(
            make_predict_fn, return_type=RESULT_SCHEMA, batch_size=self.batch_size
        )
        truncated_text = F.substring("review_text", 1, self.max_characters)
        # Sort by length so that similar-length texts share a batch, which minimizes padding.
        return (
            repartition_by_row_count(materialize(texts_df), TEXTS_PER_TASK)
            .sortWithinPartitions(F.length(truncated_text))
            .select("recommendation_id", classify_udf(truncated_text).alias("result"))
            .select("recommendation_id", "result.*")
        )

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the contents of the model files, keyed by file name."""
        files_df = spark.read.load(
            [f"{self.folder}/{name}" for name in MODEL_FILES], "binaryFile"
        )
        if files_df.agg(F.sum("length")).first()[0] > self.max_model_bytes:
            raise ValueError(
                f"the model in {self.folder} is too large to load once per core"
            )
        file_rows = files_df.select(
            F.substring_index("path", "/", -1), "content"
        ).collect()
        return spark.sparkContext.broadcast(
            {name: bytes(content) for name, content in file_rows}
        )


def _load_classifier(files: Broadcast, max_tokens: int) -> Callable[[np.ndarray], dict]:
    import onnxruntime
    from tokenizers import Tokenizer

    config = json.loads(files.value["config.json"])
    id2label = config["id2label"]
    labels = np.array([id2label[str(index)].lower() for index in range(len(id2label))])
    tokenizer = Tokenizer.from_str(files.value["tokenizer.json"].decode())
    tokenizer.enable_truncation(max_tokens)
    tokenizer.enable_padding(pad_id=config.get("pad_token_id", 0))
    options = onnxruntime.SessionOptions()
    # Spark already runs one worker per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(files.value["model.onnx"], options)
    input_names = [model_input.name for model_input in session.get_inputs()]

    def classify(texts: np.ndarray) -> dict[str, np.ndarray]:
        encodings = tokenizer.encode_batch(texts.tolist())
        tensors = {
            "input_ids": [encoding.ids for encoding in encodings],
            "attention_mask": [encoding.attention_mask for encoding in encodings],
            "token_type_ids": [encoding.type_ids for encoding in encodings],
        }
        input_feed = {
            name: np.array(tensors[name], dtype=np.int64) for name in input_names
        }
        logits = session.run(None, input_feed)[0].astype(np.float64)
        softmax_denominator = np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return {
            "sentiment_label": labels[logits.argmax(axis=1)],
            "sentiment_score": 1 / softmax_denominator,
        }

    return classify
