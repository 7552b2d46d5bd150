"""A quality classifier: pooled word vectors, a two-layer network and a calibrated probability."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farflung.functions.ids import DEFAULT_SEED
from farflung.llm.arrays import matrix_to_list_array, split_text_batches
from farflung.llm.frames import labelled_examples, select_doc_texts
from farflung.llm.learning import Adam, sigmoid
from farflung.llm.word_vectors import WordVectors, learn_word_vectors

_CALIBRATION_FOLDS = 5
_STEPS = 3000
_BATCH_ROWS = 256
_WEIGHT_DECAY = 1e-4
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU layer and temperature scaling."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, n_hidden: int) -> Network:
        """Train with cross-entropy loss. With no examples, the network always predicts 0.5."""
        rng = np.random.default_rng(DEFAULT_SEED)
        n_features = features.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, n_hidden))
        parameters = [
            hidden_weights,
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), *parameters)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, *parameters)
        optimizer = Adam(parameters, rate=0.01, n_steps=_STEPS)
        for _ in range(_STEPS):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            optimizer.descend(
                network._gradients(features[batch_indices], labels[batch_indices])
            )
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Network:
        """Return the network with its temperature fitted to held-out data (Guo et al., 2017).

        Targets are smoothed as in Platt (1999) to avoid overconfidence on a few easy examples.
        """
        if not len(labels):
            return self
        n_pos = labels.sum()
        targets = np.where(
            labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
        )
        logits = self._forward(features)[-1] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self._forward(features)[-1] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.center) / self.scale
        # Unlike matmul, einsum's rounding does not depend on a row's position in the batch.
        weighted_sums = np.einsum("ij,jk->ik", inputs, self.hidden_weights)
        hidden = np.maximum(weighted_sums + self.hidden_bias, 0)
        return (
            inputs,
            hidden,
            (hidden * self.output_weights).sum(axis=1) + self.output_bias,
        )

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._forward(features)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ grad_hidden + _WEIGHT_DECAY * self.hidden_weights,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden + _WEIGHT_DECAY * self.output_weights,
            grad_logits.sum(keepdims=True),
        ]


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that classifies a text from its pooled vectors."""

    vectors: WordVectors
    network: Network


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000, n_hidden: int = 32
) -> QualityModel:
    """Fit the model to ``labels`` (``doc_id, label``), where a label above 0 means high quality.

    Word vectors are trained on all of ``docs``. The network uses at most ``max_examples`` labelled
    documents, sampled by id, with a fifth held out for calibration. Examples are deduplicated by
    text, keeping the highest label. Null labels are ignored. With no labels, every score is 0.5.
    """
    vectors = learn_word_vectors(docs)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            features = matrix_to_list_array(
                vectors.pool(batch["text"]).astype(np.float32)
            )
            yield batch.drop_columns("text").append_column("features", features)

    examples = labelled_examples(docs, labels, max_examples)
    sample = examples.mapInArrow(
        featurize_batches, "key long, label long, features array<float>"
    ).toArrow()
    sample = sample.sort_by("key")
    features = sample["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(len(sample), vectors.n_features).astype(float)
    is_positive = sample["label"].to_numpy() > 0
    is_held_out = np.arange(1, len(sample) + 1) % _CALIBRATION_FOLDS == 0
    network = Network.fit(features[~is_held_out], is_positive[~is_held_out], n_hidden)
    return QualityModel(
        vectors, network.calibrated(features[is_held_out], is_positive[is_held_out])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row, where ``score`` is the probability of high quality.

    The score depends only on the text, and all texts without words get the same score. Rows with
    null or duplicate ids are also scored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            scores = model.network.probabilities(model.vectors.pool(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_doc_texts(docs).mapInArrow(score_batches, "doc_id long, score double")
