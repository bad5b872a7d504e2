"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context token embeddings are multiplied by per-position matrices and summed to give a predicted embedding. An
output's score is the dot product of its embedding with that prediction, plus its bias and log frequency. Outputs
are tokens and classes of consecutive tokens. A token's probability factors into P(class) * P(token | class), so
exact normalization takes two small softmaxes instead of one over the whole vocabulary. Their average size is
minimized when the square roots of the relative token frequencies sum to one in each class, which puts frequent
tokens in small classes.
"""

from __future__ import annotations

import numpy as np

from reeltally.llm.kernels.arrays import lengths_to_offsets, parent_indices, run_offsets

# End-of-text token, also used to left-pad the context at the start of a text.
END_TOKEN = 0

TRAINING_BATCH_SIZE = 2048
SCORING_BATCH_SIZE = 1024
# Each group of NOISE_GROUP examples shares NOISE_SAMPLES noise samples, so scoring the noise is a matrix product.
NOISE_GROUP, NOISE_SAMPLES = 32, 8
LEARNING_RATE = 0.15


class LogBilinear:
    """A model over tokens ``0 .. len(counts) - 1``, initialized to the unigram distribution of the positive ``counts``.

    ``state`` holds all parameters and optimizer state in one flat vector, so that model replicas can be averaged.
    """

    def __init__(
        self,
        counts: np.ndarray,
        dimensions: int,
        context: int,
        state: np.ndarray | None = None,
    ):
        self.counts = counts
        self.dimensions = dimensions
        self.context = context
        unigram_probs = counts / counts.sum()
        self._class_of = np.append(0, np.cumsum(np.sqrt(unigram_probs[:-1]))).astype(
            np.int32
        )
        self._class_offsets = run_offsets(self._class_of)
        class_probs = np.bincount(self._class_of, unigram_probs)
        self._cumulative = np.cumsum(unigram_probs)[:-1]
        self._log_shares = np.log(np.concatenate((unigram_probs, class_probs))).astype(
            np.float32
        )
        self._shapes = [(len(counts), dimensions), (context * dimensions, dimensions)]
        self._shapes.append((len(self._log_shares), dimensions + 1))
        self.state = (
            self._initial_state() if state is None else state.astype(np.float32)
        )

    def with_state(self, state: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with a copy of ``state``."""
        return LogBilinear(self.counts, self.dimensions, self.context, state)

    def examples(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build ``(contexts, targets)`` with one example per token, plus one for each text's end token."""
        targets = np.insert(tokens.astype(np.int32), offsets[1:], END_TOKEN)
        offsets = offsets + np.arange(len(offsets))
        positions = np.arange(len(targets)) - offsets[parent_indices(offsets)]
        contexts = [
            np.where(positions >= lag, np.roll(targets, lag), END_TOKEN)
            for lag in range(1, self.context + 1)
        ]
        return np.stack(contexts, axis=1), targets

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one NCE epoch over the shuffled examples, sampling noise from the unigram distribution."""
        layers = self._layers(self.state)
        # Repeat a few examples to pad the last noise group.
        order = np.resize(
            rng.permutation(len(targets)), -(-len(targets) // NOISE_GROUP) * NOISE_GROUP
        )
        for batch_start in range(0, len(order), TRAINING_BATCH_SIZE):
            batch = order[batch_start : batch_start + TRAINING_BATCH_SIZE]
            noise = np.searchsorted(
                self._cumulative, rng.random((len(batch) // NOISE_GROUP, NOISE_SAMPLES))
            )
            grads = self.gradients(contexts.take(batch, axis=0), targets[batch], noise)
            for (weights, squared_grad_sums), (rows, grad) in zip(layers, grads):
                squared_grad_sums[rows] += (
                    np.einsum("ij,ij->i", grad, grad) / grad.shape[1]
                )
                weights[rows] = (
                    weights.take(rows, axis=0)
                    + grad * (LEARNING_RATE / np.sqrt(squared_grad_sums[rows]))[:, None]
                )

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> list[tuple]:
        """Return ``(rows, gradients)`` of the NCE log-likelihood for the input, position and output matrices."""
        (input_embeddings, _), (position_weights, _), (output_embeddings, _) = (
            self._layers(self.state)
        )
        context_vectors = input_embeddings.take(contexts, axis=0).reshape(
            len(targets), -1
        )
        predicted = _with_bias_term(context_vectors @ position_weights)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])

        noise_rows = np.concatenate((noise, self._class_row(noise)), axis=1)
        noise_vectors = output_embeddings.take(noise_rows, axis=0)
        noise_score_grads = -_nce_data_probability(
            grouped @ noise_vectors.transpose(0, 2, 1)
        )
        prediction_grads = (noise_score_grads @ noise_vectors).reshape(predicted.shape)
        rows = [noise_rows.ravel()]
        output_grads = [
            (noise_score_grads.transpose(0, 2, 1) @ grouped).reshape(
                noise_rows.size, -1
            )
        ]
        for target_rows in (targets, self._class_row(targets)):
            target_vectors = output_embeddings.take(target_rows, axis=0)
            target_score_grads = (
                1
                - _nce_data_probability(
                    np.einsum("ij,ij->i", predicted, target_vectors)
                )[:, None]
            )
            prediction_grads += target_score_grads * target_vectors
            rows.append(target_rows)
            output_grads.append(target_score_grads * predicted)

        prediction_grads = prediction_grads[:, :-1]
        return [
            _sum_by_row(
                contexts.ravel(),
                (prediction_grads @ position_weights.T).reshape(contexts.size, -1),
                len(input_embeddings),
            ),
            (np.arange(len(position_weights)), context_vectors.T @ prediction_grads),
            _sum_by_row(
                np.concatenate(rows),
                np.concatenate(output_grads),
                len(output_embeddings),
            ),
        ]

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalized over the whole vocabulary."""
        (input_embeddings, _), (position_weights, _), (output_embeddings, _) = (
            self._layers(self.state)
        )
        output_embeddings = output_embeddings.copy()
        output_embeddings[:, -1] += self._log_shares
        token_vectors, class_vectors = np.split(output_embeddings, [len(self.counts)])
        target_classes = self._class_of[targets]
        member_indices = targets - self._class_offsets[target_classes]
        order = np.argsort(target_classes.astype(np.uint16), kind="stable")
        bounds = lengths_to_offsets(np.bincount(target_classes)).tolist()
        result = np.empty(len(targets))
        for class_id, (start, end) in enumerate(zip(bounds, bounds[1:])):
            member_vectors = token_vectors[
                self._class_offsets[class_id] : self._class_offsets[class_id + 1]
            ]
            for batch_start in range(start, end, SCORING_BATCH_SIZE):
                batch = order[batch_start : min(batch_start + SCORING_BATCH_SIZE, end)]
                context_vectors = input_embeddings.take(
                    contexts.take(batch, axis=0), axis=0
                ).reshape(len(batch), -1)
                predicted = _with_bias_term(context_vectors @ position_weights).T
                class_log_probs = _log_softmax_at(
                    class_vectors @ predicted, target_classes[batch]
                )
                result[batch] = class_log_probs + _log_softmax_at(
                    member_vectors @ predicted, member_indices[batch]
                )
        return result

    def _class_row(self, tokens: np.ndarray) -> np.ndarray:
        return len(self.counts) + self._class_of[tokens]

    def _layers(self, state: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each weight matrix and its per-row AdaGrad accumulator of squared gradients."""
        layers, offset = [], 0
        for n_rows, n_cols in self._shapes:
            weights_end = offset + n_rows * n_cols
            layers.append(
                (
                    state[offset:weights_end].reshape(n_rows, n_cols),
                    state[weights_end : weights_end + n_rows],
                )
            )
            offset = weights_end + n_rows
        return layers

    def _initial_state(self) -> np.ndarray:
        state = np.ones(
            sum(n_rows * (n_cols + 1) for n_rows, n_cols in self._shapes), np.float32
        )
        (input_embeddings, _), (position_weights, _), (output_embeddings, _) = (
            self._layers(state)
        )
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        position_weights[:] = (
            np.tile(np.eye(self.dimensions), (self.context, 1)) / self.context
        )
        output_embeddings[:] = 0
        return state


def _with_bias_term(vectors: np.ndarray) -> np.ndarray:
    extended = np.ones((len(vectors), vectors.shape[1] + 1), vectors.dtype)
    extended[:, :-1] = vectors
    return extended


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that an output is the target rather than noise. Its log frequency cancels out."""
    return 1 / (1 + NOISE_SAMPLES * np.exp(np.minimum(-scores, 50)))


def _log_softmax_at(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=0)
    target_scores = scores[rows, np.arange(len(rows))]
    return target_scores - np.log(np.exp(scores, out=scores).sum(axis=0))


def _sum_by_row(
    rows: np.ndarray, grads: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    n_cols = grads.shape[1]
    has_grad = np.zeros(n_rows, bool)
    has_grad[rows] = True
    unique_rows = np.flatnonzero(has_grad)
    compact_indices = np.empty(n_rows, np.intp)
    compact_indices[unique_rows] = np.arange(len(unique_rows))
    flat_indices = (
        np.arange(len(unique_rows) * n_cols)
        .reshape(-1, n_cols)
        .take(compact_indices[rows], axis=0)
    )
    sums = np.zeros(len(unique_rows) * n_cols, grads.dtype)
    np.add.at(sums, flat_indices.ravel(), grads.ravel())
    return unique_rows, sums.reshape(-1, n_cols)
