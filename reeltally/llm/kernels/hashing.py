"""64-bit hashing of integers, sliding windows and strings, and a lookup table of sorted hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from reeltally.llm.kernels.arrays import lengths_to_offsets, sliding_reduce

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Return uniformly distributed unsigned SplitMix64 hashes. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive values."""
    return mix64(
        sliding_reduce(
            values.astype(np.uint64),
            width,
            lambda left, right, n: left * pow(GOLDEN_GAMMA, n, 2**64) + right,
        )
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string's bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class HashTable:
    """A hash-to-value lookup table stored as two arrays sorted by hash. Missing hashes map to ``default``.

    Hashes are uniformly distributed, so bucketing by their leading bits finds an entry within a probe or two.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float):
        hashes = hashes.view(np.uint64)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.concatenate(
            (values[order], np.full((1, *values.shape[1:]), default, values.dtype))
        )
        bucket_bits = len(hashes).bit_length() + 1
        self._shift = 64 - bucket_bits
        self._first = lengths_to_offsets(
            np.bincount(self._lead(hashes), minlength=2**bucket_bits)
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self.hashes) - 1

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the value for each of ``hashes``."""
        slots = self._first[self._lead(hashes)].astype(np.intp)
        pending = np.flatnonzero(self.hashes[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.hashes[slots[pending]] < hashes[pending]]
        slots[self.hashes[slots] != hashes] = len(self)
        return self.values.take(slots, axis=0)

    def _lead(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
