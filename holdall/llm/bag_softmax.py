"""A binary softmax classifier over mean-pooled embeddings, trained end to end in NumPy."""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa

from holdall.llm.arrays import group_sums, sizes_to_offsets

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class Bags:
    """Flattened sparse features: embedding indices (`rows`), weights (`shares`) and bag `sizes`."""

    SPARK_TYPE: ClassVar[str] = "array<struct<row: int, share: float>>"

    rows: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Bags":
        rows, shares = (field.to_numpy() for field in list_array.flatten().flatten())
        return cls(rows, shares, list_array.value_lengths().to_numpy())

    def to_arrow(self) -> pa.ListArray:
        columns = {
            "row": self.rows.astype(np.int32),
            "share": self.shares.astype(np.float32),
        }
        structs = pa.record_batch(columns).to_struct_array()
        return pa.ListArray.from_arrays(sizes_to_offsets(self.sizes), structs)

    def means(self, row_values: np.ndarray) -> np.ndarray:
        """Return each text's weighted mean of `row_values`, which is indexed by embedding row."""
        return group_sums(
            row_values[self.rows] * self.shares, sizes_to_offsets(self.sizes)
        )

    def spread(self, text_grads: np.ndarray, n_rows: int) -> np.ndarray:
        """Backpropagate per-text gradients to embedding rows (the transpose of `means`)."""
        return np.bincount(
            self.rows, np.repeat(text_grads, self.sizes) * self.shares, n_rows
        )


@dataclass(frozen=True)
class BagSoftmax:
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return class probabilities with one row per text and one column per class.

        The output layer is linear, so it can be applied to the embedding table before pooling.
        """
        class_scores = (self.embeddings @ self.weights).T
        logits = (
            np.stack([bags.means(scores) for scores in class_scores], axis=1)
            + self.bias
        )
        return np.exp(logits - np.logaddexp(*logits.T)[:, None])


def train_bag_softmax(
    bags: Bags,
    labels: np.ndarray,
    n_rows: int,
    embedding_dim: int = 8,
    steps: int = 200,
    learning_rate: float = 0.5,
    weight_decay: float = 0.001,
    seed: int = 0,
) -> BagSoftmax:
    """Jointly fit embeddings, weights and bias by minimising cross-entropy with full-batch Adam.

    Weight decay on both embeddings and weights stops rare n-grams from overfitting single texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels, minlength=2) + np.array([2, 1])
    model = BagSoftmax(
        rng.normal(0, 0.01, (n_rows, embedding_dim)),
        rng.normal(0, 1, (embedding_dim, 2)),
        np.log(class_counts / class_counts.sum()),
    )
    parameters = (model.embeddings, model.weights, model.bias)
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, steps + 1):
        # The two classes' errors differ only in sign, so one backward pass covers both.
        errors = model.probabilities(bags)[:, 1] - labels
        row_grads = np.outer(bags.spread(errors, n_rows), [-1, 1])
        gradients = (
            row_grads @ model.weights.T + weight_decay * model.embeddings,
            model.embeddings.T @ row_grads + weight_decay * model.weights,
            errors.sum() * np.array([-1, 1]),
        )
        step_size = learning_rate * (1 - (step - 1) / steps)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (1 - _FIRST_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SECOND_DECAY) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - _SECOND_DECAY**step)) + 1e-12
            param -= step_size * first_moment / (1 - _FIRST_DECAY**step) / denominator
    return model
