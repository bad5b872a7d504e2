"""Utilities for ragged arrays, stored as a flat value array plus ``offsets`` marking the list boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list ``lengths`` to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into a single array."""
    offsets = lengths_to_offsets(ends - starts)
    indices = np.repeat(starts - offsets[:-1], ends - starts)
    indices += np.arange(offsets[-1])
    return indices


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, steps: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Split ranges into subranges no longer than ``steps``, returning ``(parent indices, starts, ends)``."""
    steps = np.broadcast_to(steps, starts.shape)
    offsets = lengths_to_offsets(-((starts - ends) // steps))
    parents = parent_indices(offsets)
    split_starts = (
        starts[parents] + (np.arange(len(parents)) - offsets[parents]) * steps[parents]
    )
    return (
        parents,
        split_starts,
        np.minimum(split_starts + steps[parents], ends[parents]),
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def run_minimum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its run."""
    return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))


def group_minimum(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among elements with the same key."""
    order = np.argsort(keys)
    minimums = np.empty_like(values)
    minimums[order] = run_minimum(values[order], run_offsets(keys[order]))
    return minimums


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a key that appears more than once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per row, returning ``(row_indices, starts, ends)`` in ascending order."""
    base = row_indices.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values in O(log ``width``) passes.

    ``combine(left, right, right_width)`` merges the partial results of two adjacent subwindows.
    """
    if len(values) < width:
        return values[:0]
    acc, acc_width = values, 1
    for bit in f"{width:b}"[1:]:
        acc = combine(acc[:-acc_width], acc[acc_width:], acc_width)
        acc_width = 2 * acc_width
        if bit == "1":
            acc = combine(acc[:-1], values[acc_width:], 1)
            acc_width = acc_width + 1
    return acc


def batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totaling at most ``max_elements``. An oversized list gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def list_array(
    row_indices: np.ndarray, n_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` Arrow lists. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
