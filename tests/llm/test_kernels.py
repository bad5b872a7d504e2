"""Test the array kernels against naive reference implementations."""

from __future__ import annotations

import os
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.kernels import arrays, gray_index
from reeltally.llm.kernels.crf import PackedSequences
from reeltally.llm.kernels.hashing import HashTable, mix64
from reeltally.llm.kernels.log_bilinear import NOISE_SAMPLES, LogBilinear
from reeltally.llm.kernels.optimize import minimize
from reeltally.llm.kernels.suffix_array import permuted_common_prefixes, suffix_array
from reeltally.llm.kernels.texts import TextBlock, WordBlock
from tests.llm.corpus import block, split_words

property_test_settings = settings(deadline=None, database=None, max_examples=150)


@property_test_settings
@given(st.lists(st.none() | st.text(" \t\naéZ🎞\x00 "), min_size=1))
def test_words_do_not_cross_document_boundaries(texts):
    sliced_block = TextBlock.of(pa.array(["before", *texts, "after"])[1:-1])
    words = WordBlock.of(sliced_block)
    decoded_words = [
        word.decode() for word in words.spellings.take(words.ids).to_pylist()
    ]
    assert [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [*map(split_words, texts)]
    spans = zip(words.owners, *sliced_block.char_spans(words.starts, words.ends))
    assert [
        texts[doc_index][start:end] for doc_index, start, end in spans
    ] == decoded_words


def test_plain_words_are_lowercased_and_stripped_of_punctuation():
    words = WordBlock.plain(block("«Été», well-KNOWN — 42!", "…"))
    assert words.spellings.take(words.ids).to_pylist() == ["été", "well", "known", "42"]
    assert words.offsets.tolist() == [0, 4, 4]


@property_test_settings
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 17))
def test_sliding_reduce_preserves_order_within_each_window(digits, width):
    reduced = arrays.sliding_reduce(
        np.array(digits, np.int64), width, lambda left, right, n: left * 10**n + right
    )
    assert reduced.tolist() == [
        int("".join(map(str, digits[i : i + width])))
        for i in range(len(digits) - width + 1)
    ]


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6))))
def test_merge_spans_combines_overlapping_and_adjacent_spans(spans):
    doc_indices, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_spans(doc_indices, starts, starts + lengths)))
    covered = {
        (doc_index, offset)
        for doc_index, start, length in spans
        for offset in range(start, start + length)
    }
    assert [
        (doc_index, offset)
        for doc_index, start, end in merged
        for offset in range(start, end)
    ] == sorted(covered)
    assert not any((doc_index, end) in covered for doc_index, _, end in merged)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_table_returns_stored_value_or_default(size):
    table = HashTable(mix64(np.arange(size)), np.arange(size), -1)
    lookup_keys = np.append(
        mix64(np.arange(size + 100)), np.array([0, 2**64 - 1], np.uint64)
    )
    assert table.get(lookup_keys).tolist() == [*range(size), *[-1] * 102]


def assert_suffixes_sorted(symbols: list[int]) -> None:
    text = [*symbols, 0]
    order = suffix_array(np.array(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    if symbols:
        assert permuted_common_prefixes(np.array(text), order)[order].tolist() == [
            0,
            *lcp_lengths,
        ]


@property_test_settings
@given(
    st.lists(st.integers(1, 3), max_size=25)
    | st.lists(st.integers(1, 300), max_size=25),
    st.integers(1, 5),
)
def test_suffix_array_matches_naive_sort(symbols, n_repeats):
    assert_suffixes_sorted(symbols * n_repeats)


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, current = [1], [1, 2]
    while len(current) < 1500:
        previous, current = current, current + previous
    assert_suffixes_sorted(current)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = gray_index.GrayIndex(np.arange(256, dtype=np.uint64) << 56).codes
    assert (np.bitwise_count(codes[1:] ^ codes[:-1]) == 1).all()


@pytest.mark.parametrize(
    ("size", "distance"), [(0, 2), (1, 2), (5, 64), (400, 0), (400, 2), (400, 5)]
)
def test_gray_index_finds_exactly_the_pairs_within_hamming_distance(
    monkeypatch, size, distance
):
    monkeypatch.setattr(gray_index, "FRONTIER", 100)
    rng = np.random.default_rng(size)
    bit_flips = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 64, (2, size), np.uint64)
    )
    index = gray_index.GrayIndex(mix64(rng.integers(0, 6, size)) ^ bit_flips)
    codes = index.codes.tolist()
    expected = [
        (a, b)
        for a, b in combinations(range(len(codes)), 2)
        if (codes[a] ^ codes[b]).bit_count() <= distance
    ]
    assert (
        sorted(
            pair
            for later, earlier in index.links(distance)
            for pair in zip(earlier, later)
        )
        == expected
    )
    for leaf in range(len(codes)):
        masks = [
            int(level[0][leaf // gray_index.FANOUT**height])
            for height, level in enumerate(reversed(index.levels))
        ]
        assert sum(masks) == 2**64 - 1 and sum(mask.bit_count() for mask in masks) == 64


def test_forward_backward_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(0)
    offsets = arrays.lengths_to_offsets(np.array([2, 0, 5, 1, 4]))
    scores = rng.normal(0, 2, (12, 3))
    transitions = rng.normal(0, 2, (3, 3))
    log_partition = 0.0
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        paths, positions = [
            np.array(path, int) for path in product(range(3), repeat=end - start)
        ], np.arange(start, end)
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        PackedSequences(offsets).expectations(scores, transitions),
        (log_partition, marginals, transition_counts),
    ):
        assert actual == pytest.approx(expected)
    assert PackedSequences(offsets).marginals(
        scores + 5000, transitions
    ) == pytest.approx(marginals)


def test_minimize_converges_on_ill_conditioned_quadratic():
    coefficients = np.array([1.0, 30, 900])
    solution = minimize(
        lambda x: (coefficients @ (x - 2) ** 2, 2 * coefficients * (x - 2)),
        np.zeros(3),
        50,
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-3)


def make_random_network() -> LogBilinear:
    network = LogBilinear(np.arange(11.0, 0, -1), dimensions=3, context=2)
    return network.with_state(
        np.random.default_rng(1).normal(0, 0.5, len(network.state))
    )


def test_token_probabilities_sum_to_one_in_any_context():
    for context in ([0, 0], [3, 10]):
        log_probs = make_random_network().log_probabilities(
            np.tile(context, (11, 1)), np.arange(11)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_gradients_match_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    contexts, targets = network.examples(rng.integers(1, 11, 6), np.array([0, 4, 6]))
    noise = rng.integers(0, 11, (2, NOISE_SAMPLES))
    embeddings, position_weights, output_weights = matrices = [
        values.astype(float) for values, _ in network._layers(network.state)
    ]
    classes = 11 + np.array([0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 3])

    def compute_log_likelihood() -> float:
        total = 0.0
        for i, (context, target) in enumerate(zip(contexts, targets)):
            odds = (
                np.exp(
                    output_weights
                    @ np.append(embeddings[context].ravel() @ position_weights, 1)
                )
                / NOISE_SAMPLES
            )
            for positive, negatives in (
                (target, noise[i // 4]),
                (classes[target], classes[noise[i // 4]]),
            ):
                total += (
                    np.log(odds[positive] / (1 + odds[positive]))
                    - np.log1p(odds[negatives]).sum()
                )
        return total

    for matrix, (rows, gradients) in zip(
        matrices, network.gradients(contexts, targets, noise)
    ):
        perturbation = rng.normal(0, 1e-6, matrix.shape)
        baseline = compute_log_likelihood()
        matrix += perturbation
        assert compute_log_likelihood() - baseline == pytest.approx(
            (perturbation[rows] * gradients).sum(), rel=1e-2
        )
