"""A small neural network that predicts a masked token from its left and right context."""

import numpy as np

from rxlists.llm.batches import lengths_to_offsets

# Padding token added at both ends of a document.
BOUNDARY_TOKEN = 0

_TOKENS_PER_PREDICTION = 4096


class WindowNetwork:
    """One embedding table per window position, a tanh layer, and a two-level hierarchical softmax.

    The vocabulary of ``side ** 2`` tokens forms a square grid. The network predicts a token's row,
    then its column given that row, which needs ``2 * side`` outputs. Log frequencies from
    ``token_counts`` are added to the logits, so an untrained network acts as a unigram model.

    Training only updates ``state``, which holds the weights and AdaGrad's sums of squared
    gradients. Independently trained networks are merged by averaging their ``state``.
    """

    def __init__(
        self, token_counts: np.ndarray, reach: int, width: int, seed: int
    ) -> None:
        self.reach = reach
        self.side = round(len(token_counts) ** 0.5)
        counts = (token_counts + 0.1).reshape(self.side, self.side)
        self._row_prior = np.log(counts.sum(axis=1) / counts.sum(), dtype=np.float32)
        self._column_priors = np.log(
            counts / counts.sum(axis=1, keepdims=True), dtype=np.float32
        )
        self._shifts = np.array(
            [offset for offset in range(-reach, reach + 1) if offset]
        )
        n_inputs = len(self._shifts) * len(token_counts)
        self.state = np.ones((2, n_inputs + 3 * self.side, width), np.float32)
        self.state[0] = np.random.default_rng(seed).normal(
            0, 0.05, self.state.shape[1:]
        )

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return log P(token | context) for each token of the concatenated documents."""
        padded, positions = self._padded(tokens, lengths)
        log_probs = []
        for batch_positions in np.array_split(
            positions, len(positions) // _TOKENS_PER_PREDICTION + 1
        ):
            levels = self._forward(
                self._inputs(padded, batch_positions), padded[batch_positions]
            )
            indices = np.arange(len(batch_positions))
            log_probs.append(
                sum(np.log(probs[indices, labels]) for labels, _, probs in levels)
            )
        return np.concatenate(log_probs)

    def train(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        batch_size: int,
        rate: float,
        seed: list[int],
    ) -> None:
        """Train for one epoch, masking tokens in random order with one AdaGrad step per batch."""
        padded, positions = self._padded(tokens, lengths)
        np.random.default_rng(seed).shuffle(positions)
        weights, squared_gradient_sums = self.state
        for start in range(0, len(positions), batch_size):
            batch_positions = positions[start : start + batch_size]
            gradient = self._gradient(
                self._inputs(padded, batch_positions), padded[batch_positions]
            )
            squared_gradient_sums += gradient * gradient
            gradient *= rate / np.sqrt(squared_gradient_sums)
            weights -= gradient

    def _padded(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens padded by ``reach`` around each document, and non-padding positions."""
        padded = np.insert(
            tokens, np.repeat(lengths_to_offsets(lengths), self.reach), BOUNDARY_TOKEN
        )
        return padded, np.flatnonzero(padded != BOUNDARY_TOKEN)

    def _inputs(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the embedding indices of each position's context, excluding the target token."""
        table_offsets = np.arange(len(self._shifts)) * self.side**2
        return padded.take(positions + self._shifts[:, None]) + table_offsets[:, None]

    def _layers(self, values: np.ndarray) -> list[np.ndarray]:
        """Return views of the context embeddings, the row embeddings and the two output layers."""
        return np.split(values, [-3 * self.side, -2 * self.side, -self.side])

    def _forward(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return (labels, hidden activations, probabilities) for the row and column levels."""
        embeddings, row_embeddings, row_weights, column_weights = self._layers(
            self.state[0]
        )
        rows, columns = np.divmod(targets.astype(np.intp), self.side)
        context = embeddings.take(inputs, axis=0).sum(axis=0)
        row_hidden = np.tanh(context)
        column_hidden = np.tanh(context + row_embeddings.take(rows, axis=0))
        return [
            (rows, row_hidden, _softmax(row_hidden @ row_weights.T, self._row_prior)),
            (
                columns,
                column_hidden,
                _softmax(column_hidden @ column_weights.T, self._column_priors[rows]),
            ),
        ]

    def _gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over the batch."""
        gradient = np.zeros_like(self.state[0])
        embedding_grad, row_embedding_grad, *output_grads = self._layers(gradient)
        levels = self._forward(inputs, targets)
        output_weights = self._layers(self.state[0])[2:]
        preactivation_grads = []
        for (labels, hidden, errors), weights, output_grad in zip(
            levels, output_weights, output_grads
        ):
            errors[np.arange(len(labels)), labels] -= 1
            output_grad += errors.T @ hidden
            preactivation_grads.append((errors @ weights) * (1 - hidden * hidden))
        _scatter_add_rows(row_embedding_grad, levels[0][0], preactivation_grads[1])
        context_grad = preactivation_grads[0] + preactivation_grads[1]
        for embedding_indices in inputs:
            _scatter_add_rows(embedding_grad, embedding_indices, context_grad)
        return gradient


def _softmax(logits: np.ndarray, log_priors: np.ndarray) -> np.ndarray:
    """Compute the softmax of ``logits + log_priors`` in place, overwriting ``logits``.

    Logits are clipped for numerical stability, which is cheaper than finding each row's maximum.
    """
    logits += log_priors
    probs = np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    probs *= 1 / (probs @ np.ones((probs.shape[1], 1), probs.dtype))
    return probs


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating over duplicate row indices.

    The arrays are flattened because ``np.add.at`` is only fast in one dimension.
    """
    flat_indices = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))
