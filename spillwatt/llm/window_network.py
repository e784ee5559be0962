"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer. The output is a class-factored softmax (Goodman,
ICASSP 2001): it predicts the token's class, then its index within that class, so a vocabulary of
``branching ** 2`` tokens needs only ``2 * branching`` logits per prediction.
"""

import math
from dataclasses import dataclass

import numpy as np

from spillwatt.llm.arrays import Ragged, ragged_ranges, find_run_starts

# Adam's decay rates (beta1, beta2) for the first and second moments of the gradient.
_MOMENTUM, _MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class NetworkShape:
    """The context size per side (``reach``), layer widths and softmax ``branching`` factor."""

    reach: int = 2
    embedding: int = 12
    hidden: int = 32
    branching: int = 32

    @property
    def tokens(self) -> int:
        """The vocabulary size, which is also the id of the padding token."""
        return self.branching**2

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings, then the hidden, class and within-class weights and biases."""
        input_dim = 2 * self.reach * self.embedding
        branching = self.branching
        return [
            (self.tokens + 1, self.embedding),
            (self.hidden, input_dim),
            (self.hidden, 1),
            (branching, self.hidden),
            (branching, 1),
            (branching, branching, self.hidden),
            (branching, branching, 1),
        ]

    def unpack(self, params: np.ndarray) -> list[np.ndarray]:
        """Split a flat parameter vector into per-layer views."""
        ends = np.cumsum([math.prod(layer) for layer in self.layers])
        return [
            part.reshape(layer)
            for part, layer in zip(np.split(params, ends), self.layers)
        ]

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return weights that predict the unigram distribution of ``counts`` in any context."""
        params = np.zeros(sum(map(math.prod, self.layers)), np.float32)
        embeddings, hidden_weights, _, _, class_bias, _, token_bias = self.unpack(
            params
        )
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        smoothed = counts.reshape(token_bias.shape) + 0.5
        class_bias[:], token_bias[:] = np.log(smoothed.sum(axis=1)), np.log(smoothed)
        return params

    def laid_out(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate texts with padding around each; return the sequence and token positions."""
        ordinals = np.arange(1, len(texts.offsets))
        positions = ragged_ranges(
            texts.offsets[:-1] + self.reach * ordinals, texts.lengths
        ).values
        row = np.full(
            len(positions) + self.reach * len(texts.offsets), self.tokens, np.int32
        )
        row[positions] = texts.values
        return row, positions


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=0)
    return scores


class MaskedBatch:
    """A forward pass that predicts the tokens at ``positions`` in ``row`` from their context.

    Activations have one column per token, and the columns are sorted by class.
    """

    def __init__(
        self, shape: NetworkShape, layers: list, row: np.ndarray, positions: np.ndarray
    ):
        self._shape, self._layers = shape, layers
        (
            embeddings,
            hidden_weights,
            hidden_bias,
            class_weights,
            class_bias,
            token_weights,
            token_bias,
        ) = layers
        self._order = (
            row[positions]
            .astype(np.min_scalar_type(shape.tokens))
            .argsort(kind="stable")
        )
        positions = positions[self._order]
        classes, indices_in_class = np.divmod(row[positions], shape.branching)
        starts = find_run_starts(classes).tolist()
        self._runs = list(
            zip(classes[starts].tolist(), map(slice, starts, [*starts[1:], None]))
        )
        self._truth = [
            (labels, np.arange(len(positions)))
            for labels in (classes, indices_in_class)
        ]

        context_offsets = [
            offset for offset in range(-shape.reach, shape.reach + 1) if offset
        ]
        self._context = row[positions[:, None] + context_offsets]
        self._inputs = embeddings.take(self._context, axis=0).reshape(
            len(positions), -1
        )
        self._hidden = np.maximum(hidden_weights @ self._inputs.T + hidden_bias, 0)
        logits = token_bias[:, :, 0].T.take(classes, axis=1)
        for class_id, run in self._runs:
            logits[:, run] += token_weights[class_id] @ self._hidden[:, run]
        self._chances = _softmax(class_weights @ self._hidden + class_bias), _softmax(
            logits
        )

    def log_probabilities(self) -> np.ndarray:
        """Return each token's log-probability given its context, in the order of ``positions``."""
        tiny = np.finfo(np.float32).tiny
        result = np.empty(len(self._order))
        levels = zip(self._chances, self._truth)
        result[self._order] = sum(
            np.log(probs[targets] + tiny) for probs, targets in levels
        )
        return result

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood as a flat vector.

        This overwrites the stored probabilities, so the batch cannot be reused.
        """
        embeddings, hidden_weights, _, class_weights, _, token_weights, token_bias = (
            self._layers
        )
        for probs, targets in zip(self._chances, self._truth):
            probs[targets] -= 1
        class_errors, token_errors = self._chances
        hidden_errors = class_weights.T @ class_errors
        token_weight_grad = np.zeros_like(token_weights)
        token_bias_grad = np.zeros_like(token_bias)
        for class_id, run in self._runs:
            token_weight_grad[class_id] = token_errors[:, run] @ self._hidden[:, run].T
            hidden_errors[:, run] += token_weights[class_id].T @ token_errors[:, run]
        class_ids, starts = zip(
            *((class_id, run.start) for class_id, run in self._runs)
        )
        token_bias_grad[class_ids, :, 0] = np.add.reduceat(
            token_errors, starts, axis=1
        ).T
        hidden_errors *= self._hidden > 0

        input_grad = (hidden_weights.T @ hidden_errors).reshape(
            -1, self._shape.embedding, hidden_errors.shape[1]
        )
        context = self._context.T.ravel().astype(np.intp)
        embedding_grad = [
            np.bincount(context, dim_grad.ravel(), len(embeddings))
            for dim_grad in input_grad.swapaxes(0, 1)
        ]
        grads = [
            np.column_stack(embedding_grad),
            hidden_errors @ self._inputs,
            hidden_errors.sum(axis=1),
            class_errors @ self._hidden.T,
            class_errors.sum(axis=1),
            token_weight_grad,
            token_bias_grad,
        ]
        return np.concatenate(grads, axis=None, dtype=hidden_weights.dtype) / len(
            self._order
        )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a flat ``weights`` vector in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean, self._square = np.zeros((2, len(weights)), weights.dtype)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        # The epsilons also keep inactive weights' moments from decaying into slow denormals.
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean + 1e-20)
        self._square += (1 - _MEMORY) * (gradient * gradient - self._square + 1e-12)
        step_size = (
            self._rate
            * math.sqrt(1 - _MEMORY**self._steps)
            / (1 - _MOMENTUM**self._steps)
        )
        self.weights -= step_size * self._mean / np.sqrt(self._square)
