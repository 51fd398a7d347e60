"""A quality classifier built from pooled random-indexing vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from driftload.llm.batches import to_list_array, map_texts, to_matrix
from driftload.llm.calibration import fit_temperature, prior_logit, sigmoid
from driftload.llm.corpus import sample_labelled_documents, texts
from driftload.llm.word_vectors import WordVectors

MAX_EXAMPLES = 20_000

# Every fifth example of each class is held out from training and used for calibration.
_CALIBRATION_STRIDE = 5
_STEPS, _BATCH = 800, 256
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.003
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A binary classifier with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_dim: int = 32,
        seed: int = 0,
    ) -> "TwoLayerNetwork":
        """Minimise the log loss with Adam. With fewer than two classes, the network always predicts the class prior."""
        rng = np.random.default_rng(seed)
        input_dim = features.shape[1]
        first_layer = [
            rng.normal(0, input_dim**-0.5, (input_dim, hidden_dim)),
            np.zeros(hidden_dim),
        ]
        parameters = [*first_layer, np.zeros(hidden_dim), np.array(prior_logit(labels))]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(input_dim), np.ones(input_dim), *parameters)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-6, *parameters)
        moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH)
            gradients = network.gradients(
                features[batch_indices], labels[batch_indices]
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - _SQUARE_MOMENTUM**step) ** 0.5
                / (1 - _MOMENTUM**step)
            )
            for parameter, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
                parameter -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, decay: float = _WEIGHT_DECAY
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, with weight decay, for each layer's weights and bias."""
        inputs, hidden, logits = self._layers(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + decay * self.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + decay * self.output_weights,
            errors.sum(),
        ]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: TwoLayerNetwork
    temperature: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityClassifier":
        """Fit word vectors on all ``documents`` and train the network on at most ``max_examples`` labelled ones.

        ``labels`` has columns ``doc_id`` and ``label`` (1 for high quality); rows with a null are ignored. Only
        the examples' pooled vectors are collected to the driver. If either class is missing, every text is scored
        with the smoothed class prior, which is 0.5 when there are no labels.
        """
        vectors = WordVectors.fit(documents)

        def pool_batch(batch: pa.RecordBatch) -> list:
            return [
                batch["doc_id"],
                batch["label"],
                to_list_array(vectors.pool(batch["text"])),
            ]

        sample_df = sample_labelled_documents(documents, labels, max_examples)
        features_df = map_texts(
            sample_df, pool_batch, "doc_id BIGINT, label INT, features ARRAY<FLOAT>"
        )
        examples = features_df.withColumn("draw", xxhash64("doc_id")).toArrow()
        examples = examples.sort_by([("label", "ascending"), ("draw", "ascending")])
        features = (
            to_matrix(examples["features"])
            if len(examples)
            else np.zeros((0, 2 * vectors.contexts.shape[1]))
        )
        targets = examples["label"].to_numpy()
        held_out = np.arange(1, len(targets) + 1) % _CALIBRATION_STRIDE == 0
        network = TwoLayerNetwork.fit(features[~held_out], targets[~held_out])
        return cls(
            vectors,
            network,
            fit_temperature(network.logits(features[held_out]), targets[held_out]),
        )

    def probabilities(self, text_array: pa.Array) -> np.ndarray:
        return sigmoid(
            self.network.logits(self.vectors.pool(text_array)) / self.temperature
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of label 1) for every row, including duplicates.

        A score depends only on the row's full text, so no shuffle is needed. Null, empty and blank texts are
        all scored as a zero vector. ``doc_id`` may be null, and other columns are dropped.
        """

        def score_batch(batch: pa.RecordBatch) -> list:
            return [batch["doc_id"], self.probabilities(batch["text"])]

        return map_texts(texts(documents), score_batch, "doc_id BIGINT, score DOUBLE")
