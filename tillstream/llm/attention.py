"""Gated attention over bags of instances: Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018).

Each instance is a passage, whose input x concatenates its style features with the sum of its learned word embeddings.
It is encoded as h = tanh(xE + e), with attention logit w(tanh(hV) * sigmoid(hU)). Each bag is pooled as the mean of
its h, weighted by the softmax of those logits, and scored by a logistic output unit. Labels are bag-level only.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillstream.llm.passages import WORD_BUCKETS, Passages

EMBEDDING_UNITS = 2
HIDDEN_UNITS = 32
ATTENTION_UNITS = 16

_TRAINING_STEPS = 1200
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01

# Scale down word embeddings so that they capture what the style features cannot, without overfitting to examples.
_WORD_SCALE = 0.03

# L2 regularization strength relative to the mean loss: a prior term that shrinks with more bags, plus a constant.
_PRIOR_PRECISION = 0.05
_MIN_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention network. Bags are passed as concatenated passages, with each bag's length in `bag_sizes`."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, centre: np.ndarray, log_odds: float, seed: int = 0
    ) -> "GatedAttention":
        """Initialize a network that predicts the same `log_odds` for every bag."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(size=shape) / np.sqrt(shape[0])

        weights = {
            "embedding": np.zeros((EMBEDDING_UNITS, WORD_BUCKETS)),
            "word_encoder": init_weights(EMBEDDING_UNITS, HIDDEN_UNITS),
            "encoder": init_weights(len(centre), HIDDEN_UNITS),
            "encoder_bias": np.zeros(HIDDEN_UNITS),
            "content": init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            "attention": init_weights(ATTENTION_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "output_bias": np.array([log_odds]),
        }
        return cls(centre, weights)

    @classmethod
    def fit(
        cls, bags: Sequence[Passages], labels: np.ndarray, seed: int = 0
    ) -> "GatedAttention":
        """Train with Adam, minimizing cross-entropy against labels in [0, 1]. Deterministic for a given seed."""
        centre = np.mean([bag.styles.mean(axis=0) for bag in bags], axis=0) / 255
        network = cls.untrained(
            centre, np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)), seed
        )
        weight_decay = _MIN_WEIGHT_DECAY + _PRIOR_PRECISION / len(bags)
        bag_sizes = np.array([len(bag.styles) for bag in bags])
        first_moments, second_moments = (
            dict.fromkeys(network.weights, 0.0) for _ in range(2)
        )
        rng = np.random.default_rng(seed)
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.choice(len(bags), min(_BAGS_PER_STEP, len(bags)), replace=False)
            gradients = network.gradients(
                Passages.joined(bags[i] for i in batch), bag_sizes[batch], labels[batch]
            )
            lr = (
                _LEARNING_RATE
                * (1 - (step - 1) / _TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, weight in network.weights.items():
                gradient = gradients[name] + (
                    0 if name == "output_bias" else weight_decay * weight
                )
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                weight -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return network

    def predict(
        self, instances: Passages, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight within its bag."""
        *_, hidden = self._encode(instances)
        attention, _, probs = self._pool(hidden, *self._gates(hidden), bag_sizes)
        return probs, attention

    def gradients(
        self, instances: Passages, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean cross-entropy with respect to each parameter."""
        weights = self.weights
        styles, embeddings, hidden = self._encode(instances)
        content, gate = self._gates(hidden)
        attention, pooled, probs = self._pool(hidden, content, gate, bag_sizes)

        errors = (probs - labels) / len(labels)
        weighted_errors = np.repeat(errors, bag_sizes) * attention
        grad_logit = weighted_errors * (
            (hidden - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
        )
        grad_product = np.outer(grad_logit, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_hidden = np.outer(weighted_errors, weights["output"])
        grad_hidden += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoding = grad_hidden * (1 - hidden**2)
        grad_word = np.repeat(
            weights["word_encoder"] @ grad_encoding.T * _WORD_SCALE,
            instances.word_counts,
            axis=1,
        )
        return {
            "embedding": np.array(
                [np.bincount(instances.words, unit, WORD_BUCKETS) for unit in grad_word]
            ),
            "word_encoder": embeddings.T @ grad_encoding,
            "encoder": styles.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "content": hidden.T @ grad_content,
            "gate": hidden.T @ grad_gate,
            "attention": grad_logit @ (content * gate),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def _encode(self, instances: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = self.weights
        num_instances = len(instances.styles)
        instance_ids = np.repeat(np.arange(num_instances), instances.word_counts)
        sums = [
            np.bincount(instance_ids, unit[instances.words], num_instances)
            for unit in weights["embedding"]
        ]
        styles = instances.styles / 255 - self.centre
        embeddings = np.transpose(sums) * _WORD_SCALE
        hidden = np.tanh(
            styles @ weights["encoder"]
            + embeddings @ weights["word_encoder"]
            + weights["encoder_bias"]
        )
        return styles, embeddings, hidden

    def _gates(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tanh(hidden @ self.weights["content"]), _sigmoid(
            hidden @ self.weights["gate"]
        )

    def _pool(
        self,
        hidden: np.ndarray,
        content: np.ndarray,
        gate: np.ndarray,
        bag_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = np.cumsum(bag_sizes) - bag_sizes
        logits = (content * gate) @ self.weights["attention"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, offsets)
        return (
            attention,
            pooled,
            _sigmoid(pooled @ self.weights["output"] + self.weights["output_bias"]),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
