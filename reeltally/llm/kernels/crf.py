"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reeltally.llm.kernels.arrays import (
    is_duplicated,
    lengths_to_offsets,
    parent_indices,
)
from reeltally.llm.kernels.features import FeatureFamily
from reeltally.llm.kernels.hashing import HashTable
from reeltally.llm.kernels.optimize import minimize
from reeltally.llm.kernels.texts import WordBlock

FeatureExtractor = Callable[[pa.Array], Iterable[FeatureFamily]]


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is a single matrix product."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        sequence_ids = parent_indices(offsets)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        time_steps = np.arange(len(sequence_ids)) - offsets[sequence_ids]
        bounds = lengths_to_offsets(np.bincount(time_steps))
        self._slots = bounds[time_steps] + length_ranks[sequence_ids]
        self._bounds = bounds.tolist()
        self.followers = np.flatnonzero(time_steps)

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each label at each position, given the emission ``scores``."""
        forward, backward, _, _ = self._forward_backward(scores, np.exp(transitions))
        forward *= backward
        return forward.take(self._slots, axis=0)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed log partition functions, the marginals and the expected transition counts."""
        exp_transitions = np.exp(transitions)
        forward, backward, messages, log_partition = self._forward_backward(
            scores, exp_transitions
        )
        from_slots = self._slots[self.followers - 1]
        to_slots = self._slots[self.followers]
        expected_transitions = (
            forward.take(from_slots, axis=0).T
            @ messages.take(to_slots, axis=0)
            * exp_transitions
        )
        return (
            log_partition,
            (forward * backward).take(self._slots, axis=0),
            expected_transitions,
        )

    def _forward_backward(
        self, scores: np.ndarray, exp_transitions: np.ndarray
    ) -> tuple:
        """Run the forward-backward algorithm, normalizing the forward values at each step to avoid underflow."""
        bounds = self._bounds
        ones = np.ones((len(exp_transitions), 1))
        max_scores = np.maximum.reduce(scores.T.copy())[:, None]
        messages = np.empty(scores.shape)
        messages[self._slots] = np.exp(scores - max_scores)
        forward = messages.copy()
        scales = np.empty(max_scores.shape)
        for prev_start, start, end in zip([0, *bounds], bounds, bounds[1:]):
            current = forward[start:end]
            if start:
                current *= forward[prev_start : prev_start + end - start].dot(
                    exp_transitions
                )
            current /= current.dot(ones, out=scales[start:end])
        messages /= scales
        backward = np.ones(scores.shape)
        reverse_transitions = exp_transitions.T.copy()
        for prev_start, start, end in zip(bounds[-3::-1], bounds[-2::-1], bounds[::-1]):
            current = messages[start:end]
            current *= backward[start:end]
            current.dot(
                reverse_transitions, out=backward[prev_start : prev_start + end - start]
            )
        return forward, backward, messages, np.log(scales).sum() + max_scores.sum()


@dataclass(frozen=True)
class LabeledSequences:
    """Labeled training sequences: word ``i`` is ``spellings[ids[i]]`` and has label ``labels[i]``."""

    spellings: pa.Array
    ids: np.ndarray
    labels: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, labels: np.ndarray, lengths: np.ndarray
    ) -> LabeledSequences:
        """Dictionary-encode ``words`` and group them with their ``labels`` into sequences of the given ``lengths``."""
        encoded = words.dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.intp)
        return cls(
            encoded.dictionary, ids, labels.astype(np.intp), lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class CrfTagger:
    """A CRF tagger. An emission score is the label's bias plus the ``weights`` of the features from ``describe``."""

    describe: FeatureExtractor
    weights: HashTable
    biases: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: LabeledSequences,
        n_labels: int,
        extract_features: FeatureExtractor,
        l2_penalty: float,
        max_iter: int = 60,
    ) -> CrfTagger:
        """Maximize the log-likelihood minus ``l2_penalty`` times half the squared L2 norm of the parameters."""
        spelling_ids, feature_ids, feature_hashes = _find_recurring_features(
            sequences, extract_features
        )
        packed = PackedSequences(sequences.offsets)
        ids = sequences.ids
        labels = sequences.labels
        positions = np.arange(len(ids))
        n_spellings = len(sequences.spellings)
        observed_transitions = np.zeros((n_labels, n_labels))
        np.add.at(
            observed_transitions,
            (labels[packed.followers - 1], labels[packed.followers]),
            1,
        )

        # The parameter matrix has one row per feature, one bias row and one transition row per source label.
        # Precondition it so that frequently used rows take smaller steps, which greatly speeds up convergence.
        feature_counts = np.bincount(
            feature_ids,
            np.bincount(ids, minlength=n_spellings)[spelling_ids],
            len(feature_hashes),
        )
        preconditioner = (
            np.append(feature_counts, np.full(1 + n_labels, len(ids))) + 1.0
        )[:, None] ** -0.25

        def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
            parameters = x.reshape(-1, n_labels) * preconditioner
            weights, biases, transitions = np.split(
                parameters, [len(feature_hashes), len(feature_hashes) + 1]
            )
            scores = (
                _sum_rows(spelling_ids, weights.take(feature_ids, axis=0), n_spellings)
                + biases
            ).take(ids, axis=0)
            log_partition, errors, expected_transitions = packed.expectations(
                scores, transitions
            )
            errors[positions, labels] -= 1
            errors = _sum_rows(ids, errors, n_spellings)
            weight_grads = _sum_rows(
                feature_ids, errors.take(spelling_ids, axis=0), len(feature_hashes)
            )
            gradient = (
                np.vstack(
                    (
                        weight_grads,
                        errors.sum(axis=0),
                        expected_transitions - observed_transitions,
                    )
                )
                + l2_penalty * parameters
            )
            loss = (
                log_partition
                - scores[positions, labels].sum()
                - (observed_transitions * transitions).sum()
            )
            return (
                loss + l2_penalty / 2 * (parameters**2).sum(),
                (gradient * preconditioner).ravel(),
            )

        fitted_parameters = (
            minimize(
                objective, np.zeros(len(preconditioner) * n_labels), max_iter
            ).reshape(-1, n_labels)
            * preconditioner
        )
        weights, biases, transitions = np.split(
            fitted_parameters, [len(feature_hashes), len(feature_hashes) + 1]
        )
        return cls(
            extract_features,
            HashTable(feature_hashes, weights.astype(np.float32), 0),
            biases[0],
            transitions,
        )

    def marginals(self, words: WordBlock) -> np.ndarray:
        """Return the marginal probability of each label for each word, conditioned on its whole text."""
        scores = np.tile(self.biases, (len(words.spellings), 1))
        for spelling_ids, hashes in self.describe(words.spellings):
            scores += _sum_rows(spelling_ids, self.weights.get(hashes), len(scores))
        return PackedSequences(words.offsets).marginals(
            scores.take(words.ids, axis=0), self.transitions
        )


def _find_recurring_features(
    sequences: LabeledSequences, extract_features: FeatureExtractor
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(spelling_ids, feature_ids, feature_hashes)``, dropping features seen once as they do not generalize."""
    spelling_counts = np.bincount(sequences.ids, minlength=len(sequences.spellings))
    recurring = []
    for spelling_ids, hashes in extract_features(sequences.spellings):
        is_recurring = (spelling_counts[spelling_ids] > 1) | is_duplicated(hashes)
        recurring.append((spelling_ids[is_recurring], hashes[is_recurring]))
    spelling_ids, hashes = map(np.concatenate, zip(*recurring))
    feature_hashes, feature_ids = np.unique(hashes, return_inverse=True)
    return spelling_ids, feature_ids, feature_hashes


def _sum_rows(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T], axis=1
    )
