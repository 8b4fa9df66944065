"""Domain classifier that predicts a probability distribution over domains for each text.

Uses softmax regression on byte bigram frequencies, which distinguishes languages, code, tables
and noise in any script without a vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from hazelake.llm.corpus import sample_labelled_documents, configure_arrow_batch_size
from hazelake.llm.text import sanitise_text

# Maximum number of labelled training documents. Each one takes 2 KB of features.
MAX_EXAMPLES = 10_000

_FEATURE_BITS = 9
_FIT_STEPS = 300
_RIDGE_PENALTY = 0.01


def byte_bigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed byte bigram frequencies (L2 norm 1 or 0)."""
    n_features = 1 << _FEATURE_BITS
    buckets = (np.arange(1 << 16, dtype=np.uint32) * np.uint32(2654435761)) >> (
        32 - _FEATURE_BITS
    )
    features = np.zeros((len(texts), n_features), np.float32)
    for row, text in zip(features, texts):
        utf8 = np.frombuffer(text.as_buffer(), np.uint8).astype(np.uint16)
        if len(utf8) > 1:
            row[:] = np.bincount(
                buckets.take(utf8[:-1] << 8 | utf8[1:]), minlength=n_features
            )
            row /= len(utf8) - 1
    return np.sqrt(features)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax model with one ``weights`` column and ``bias`` entry per domain, in sorted order."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        return _softmax(byte_bigram_features(texts) @ self.weights + self.bias)

    def posterior(self, text: Column | str) -> Column:
        """Return class probabilities in ``domains`` order. Null text is treated as empty."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return to_list_array(self.predict(texts))

        return arrow_udf(predict_batch, "array<double>")(sanitise_text(text))


def train_classifier(
    documents: DataFrame, labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train on up to ``max_examples`` documents that have a ``domain`` in ``labelled``.

    The classes are the domains present in the sample. An empty sample gives no classes.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                0, "features", to_list_array(byte_bigram_features(batch["text"]))
            )

    configure_arrow_batch_size(documents.sparkSession)
    labels = labelled.select("doc_id", col("domain").cast("string").alias("label"))
    sample = sample_labelled_documents(documents, labels, max_examples)
    examples = sample.mapInArrow(
        extract_features, "features array<float>, label string"
    ).toArrow()
    if not examples.num_rows:
        return DomainClassifier((), np.zeros((1 << _FEATURE_BITS, 0)), np.zeros(0))
    domains, class_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    features = to_matrix(examples["features"].combine_chunks(), 1 << _FEATURE_BITS)
    return DomainClassifier(
        tuple(domains),
        *_fit_softmax_regression(features, np.eye(len(domains))[class_ids]),
    )


def _fit_softmax_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases by Nesterov gradient descent, with a step that cannot overshoot."""
    mean = features.mean(axis=0, dtype=float)
    centred = features - mean
    ridge = _RIDGE_PENALTY / len(targets)
    step_size = 1 / (np.vdot(centred, centred) / len(targets) / 2 + ridge)
    weights = lookahead = np.zeros((len(mean), targets.shape[1]))
    bias = np.log(targets.mean(axis=0))
    for iteration in range(_FIT_STEPS):
        errors = (_softmax(centred @ lookahead + bias) - targets) / len(targets)
        bias -= errors.sum(axis=0)
        weights, prev_weights = (
            lookahead - step_size * ((errors.T @ centred).T + ridge * lookahead),
            weights,
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights, bias - mean @ weights
