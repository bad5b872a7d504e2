"""Hashed word features. Each feature family is a pair of arrays: spelling indices and feature hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.kernels.arrays import lengths_to_offsets, parent_indices
from reeltally.llm.kernels.hashing import mix64, string_hashes
from reeltally.llm.kernels.texts import TextBlock

FeatureFamily = tuple[np.ndarray, np.ndarray]

# Separate hash seeds avoid collisions between feature families.
_PREFIX, _SUFFIX, _NGRAM, _TAG = (n << 60 for n in range(1, 5))


def whole_words(spellings: pa.Array) -> FeatureFamily:
    """Hash each whole spelling as a single feature."""
    return np.arange(len(spellings)), string_hashes(spellings)


def tags(tag_ids: np.ndarray) -> FeatureFamily:
    """Hash one integer tag per spelling."""
    return np.arange(len(tag_ids)), mix64(tag_ids + _TAG)


def prefixes(spellings: pa.Array, lengths: range) -> Iterator[FeatureFamily]:
    """Yield prefix features for each of ``lengths``, skipping spellings that are too short."""
    chars, offsets = _code_points(spellings)
    return _hash_affixes(chars, offsets[:-1], np.diff(offsets), lengths, _PREFIX)


def suffixes(spellings: pa.Array, lengths: range) -> Iterator[FeatureFamily]:
    """Yield suffix features for each of ``lengths``, skipping spellings that are too short."""
    chars, offsets = _code_points(spellings)
    return _hash_affixes(
        chars[::-1], len(chars) - offsets[1:], np.diff(offsets), lengths, _SUFFIX
    )


def ngrams(spellings: pa.Array, max_length: int) -> Iterator[FeatureFamily]:
    """Yield character n-gram features for each length from 1 to ``max_length``."""
    chars, offsets = _code_points(spellings)
    spelling_ids = parent_indices(offsets)
    positions = np.arange(len(chars))
    for starts, hashes in _hash_affixes(
        chars,
        positions,
        offsets[spelling_ids + 1] - positions,
        range(1, max_length + 1),
        _NGRAM,
    ):
        yield spelling_ids[starts], hashes


def _code_points(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer(
        TextBlock.of(spellings).raw.decode().encode("utf-32-le"), "<u4"
    )
    return chars, lengths_to_offsets(pc.utf8_length(spellings).to_numpy())


def _hash_affixes(
    chars: np.ndarray,
    starts: np.ndarray,
    max_lengths: np.ndarray,
    lengths: range,
    seed: int,
) -> Iterator[FeatureFamily]:
    indices = np.arange(len(starts))
    hashes = np.full(len(starts), seed, np.uint64)
    for length in range(1, lengths.stop):
        in_bounds = max_lengths[indices] >= length
        indices = indices[in_bounds]
        hashes = mix64(hashes[in_bounds] + chars[starts[indices] + length - 1])
        if length in lengths:
            yield indices, hashes
