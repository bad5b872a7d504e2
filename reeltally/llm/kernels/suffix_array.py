"""Suffix array construction by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

Based on Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction" (2011), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A ``text`` is an array of
non-negative integers terminated by a sentinel 0, which must not occur anywhere else.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reeltally.llm.kernels.arrays import lengths_to_offsets, concat_ranges

_PENDING_SLOT = -1
_COMPARISON_WIDTH = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the lexicographically sorted suffixes."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _is_s_type(text)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)
    initial_order = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    names = _name_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms) - 1)[sorted_lms]
    )
    if names.max() + 1 < len(names):
        sorted_lms = lms_positions[suffix_array(names)]
    return _induced_sort(text, is_s_type, sorted_lms)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, indexed by text position.

    When both suffixes are preceded by the same symbol, the length is one less than at the previous position. Only
    the remaining (irreducible) positions are compared directly.
    """
    positions = np.arange(len(text))
    previous = np.empty_like(order)
    previous[order] = np.roll(order, 1)
    preceding_symbols = np.roll(text, 1)
    pending = np.flatnonzero(preceding_symbols != preceding_symbols[previous])
    windows = sliding_window_view(
        np.pad(text, (0, _COMPARISON_WIDTH)), _COMPARISON_WIDTH
    )
    match_ends, depth = positions.copy(), 0
    while len(pending):
        mismatches = windows[pending + depth] != windows[previous[pending] + depth]
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[pending] = pending + depth + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        depth = depth + _COMPARISON_WIDTH
    return np.maximum.accumulate(match_ends) - positions


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those smaller than the next). A run of equal symbols has the type of its last position."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    same_length = np.flatnonzero(lengths[:-1] == lengths[1:])
    positions = concat_ranges(
        starts[same_length], starts[same_length] + lengths[same_length]
    )
    mismatches = (
        text[positions]
        != text[
            positions
            + np.repeat(
                starts[same_length + 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    is_new = np.ones(len(order), bool)
    is_new[same_length + 1] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[same_length])[:-1]
    )
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(is_new) - 1
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from ``lms_positions``: a forward L-type pass, then a backward S-type pass."""
    symbols = text.astype(np.int32)
    bounds = lengths_to_offsets(np.bincount(symbols))
    s_type_starts = bounds[:-1] + np.bincount(
        symbols[~is_s_type], minlength=len(bounds) - 1
    )
    # The backward pass reuses the forward pass with both the array and the alphabet reversed.
    mirrored = len(bounds) - 2 - symbols
    mirrored_heads = len(text) - bounds[:0:-1]
    # Suffix 0 has no predecessor to induce, so it is a safe placeholder for unused slots.
    order = np.zeros(len(text), np.int64)
    _append_to_buckets(
        order[::-1],
        mirrored_heads.copy(),
        mirrored[lms_positions[::-1]],
        lms_positions[::-1],
    )
    order[concat_ranges(bounds[:-1], s_type_starts)] = _PENDING_SLOT
    _induce_pass(order, bounds[:-1].copy(), np.where(is_s_type, -1, symbols))
    order[concat_ranges(s_type_starts[1:], bounds[2:])] = _PENDING_SLOT
    _induce_pass(
        order[::-1], mirrored_heads, np.where(is_s_type & (symbols > 0), mirrored, -1)
    )
    return order


def _induce_pass(
    order: np.ndarray, heads: np.ndarray, suffix_buckets: np.ndarray
) -> None:
    """Scan ``order`` once, appending each suffix's predecessor to its bucket unless the bucket is -1.

    All slots before the first pending slot are final, so they are processed as one batch.
    """
    cursor, lookahead = 0, 256
    while cursor < len(order):
        batch = order[cursor : cursor + lookahead]
        min_index = batch.argmin()
        predecessors = (
            batch[:min_index] if batch[min_index] == _PENDING_SLOT else batch
        ) - 1
        cursor = cursor + len(predecessors)
        lookahead = 2 * len(predecessors) + 256
        buckets = suffix_buckets[predecessors]
        induced = (buckets >= 0).nonzero()[0]
        _append_to_buckets(order, heads, buckets[induced], predecessors[induced])


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write ``suffixes`` at the ``heads`` of their ``buckets`` in stable order, then advance the heads."""
    indices = np.arange(len(buckets))
    keys = buckets.astype(np.int64) << 32 | indices
    keys.sort()
    buckets = keys >> 32
    run_starts = indices.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    order[heads[buckets] + indices - np.maximum.accumulate(run_starts)] = suffixes[
        keys & 0xFFFFFFFF
    ]
    np.add.at(heads, buckets, 1)
